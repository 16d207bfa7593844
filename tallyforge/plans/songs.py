"""Linear regression pipelines that predict a song's release year from its audio features.

The label is the release year minus the earliest year in the dataset. Songs are split 80/10/10 by ``line_id``. Models
are fitted on the training set and selected on the validation set; the test set is used only for reporting.
"""

from collections.abc import Sequence
from dataclasses import replace
from itertools import pairwise, product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.functions.arrays import polynomial_expansion
from tallyforge.operators import datasets, evaluation, linear
from tallyforge.operators.audit import audit_lines
from tallyforge.operators.descent import GradientDescent, argmin_or_none
from tallyforge.operators.linear import LinearModel, SquaredLoss, Trial
from tallyforge.operators.splits import (
    SPLIT_SEED,
    SPLIT_WEIGHTS,
    TRAIN,
    VALIDATION,
    filter_split,
    split_dataset,
    split_sizes,
)
from tallyforge.runtime import (
    materialize,
    run_concurrently,
    make_scratch_path,
    create_df_from_rows,
)
from tallyforge.sources.files import get_table_path
from tallyforge.sources.formats import (
    NUM_SONG_FEATURES,
    get_valid_rows,
    parse_songs,
    nullify_valid_raw_lines,
)
from tallyforge.sources.lines import read_lines
from tallyforge.sources.model_cards import YEAR, ModelCard
from tallyforge.sources.readers import read_songs
from tallyforge.sources.tables import read_table, write_tables

UNREGULARIZED_PARAMS = GradientDescent(step=1.0, l2=0.0, iterations=50)
RIDGE_PARAMS = GradientDescent(step=1.0, l2=0.1, iterations=500)
RIDGE_GRID = [replace(RIDGE_PARAMS, l2=l2) for l2 in (0.1, 1e-10, 1e-5, 1.0)]
INTERACTION_PARAMS = replace(RIDGE_PARAMS, l2=1e-10)
STEP_SWEEP_GRID = [
    GradientDescent(step, iterations=iterations)
    for step, iterations in product((1e-5, 10.0), (500, 5))
]
PENALTY_SWEEP_GRID = [
    GradientDescent(1.0, l2, iterations)
    for iterations, l2 in product(
        (10, 50, 100, 250, 500, 1000), (1e-8, 1e-6, 1e-4, 0.01, 0.1, 1.0)
    )
]

COEFFICIENTS_SCHEMA = "term string, weight double"

LossBySplit = dict[str, SquaredLoss]


def compare_year_models(
    spark: SparkSession, songs: str, output: str, features: int = NUM_SONG_FEATURES
) -> dict[str, DataFrame]:
    """Fit five models, from a mean baseline to a two-way interaction model, and write their RMSE and weights."""
    parsed_df = materialize(
        nullify_valid_raw_lines(parse_songs(read_lines(spark, songs), features))
    )
    audit, expanded_losses = run_concurrently(
        spark,
        lambda: audit_lines({"song_lines": parsed_df}),
        lambda: _summarize_splits(
            get_valid_rows(parsed_df), polynomial_expansion("features")
        ),
    )
    # The base features are a prefix of the expanded features, so one pass over the data covers both feature sets.
    base_losses = {
        name: loss.first_features(features) for name, loss in expanded_losses.items()
    }
    models = _fit_comparison_models(base_losses, expanded_losses)
    error_rows = [
        (name, split_name, loss.count, l2, loss.rmse(model))
        for name, (model, l2, losses) in models.items()
        for split_name, loss in losses.items()
    ]
    weight_rows = [
        (name, *term, model.label_shift)
        for name, (model, _, _) in models.items()
        for term in model.terms()
    ]
    size_rows = [(name, loss.count) for name, loss in base_losses.items()]
    return write_tables(
        output,
        {
            **audit.tables(),
            "profile": datasets.profile_dataset(
                get_valid_rows(parsed_df), "release_year", "year"
            ),
            "split_sizes": create_df_from_rows(
                spark, size_rows, "split_name string, size bigint"
            ),
            "weights": create_df_from_rows(
                spark,
                weight_rows,
                f"model string, {COEFFICIENTS_SCHEMA}, label_shift double",
            ),
            "descent_trace": _build_descent_history(
                spark, base_losses, UNREGULARIZED_PARAMS
            ),
            "errors": create_df_from_rows(
                spark,
                error_rows,
                "model string, split_name string, songs bigint, l2 double, rmse double",
            ),
        },
    )


def split_songs(
    spark: SparkSession,
    songs: str,
    output: str,
    weights: Sequence[float] = SPLIT_WEIGHTS,
    seed: int = SPLIT_SEED,
) -> dict[str, DataFrame]:
    """Write each song with its shifted label and assigned split, along with the size of each split."""
    split_df = split_dataset(
        datasets.shift_labels(read_songs(spark, songs), "release_year"), weights, seed
    )
    tables = write_tables(
        output, {"split": split_df.select("line_id", "split_name", "label", "features")}
    )
    return tables | write_tables(output, {"split_sizes": split_sizes(tables["split"])})


def store_interaction_model(
    spark: SparkSession,
    songs: str,
    output: str,
    descent: GradientDescent = INTERACTION_PARAMS,
    features: int = NUM_SONG_FEATURES,
) -> dict[str, DataFrame]:
    """Fit the two-way interaction model and save it with its label shift.

    If the training set is empty, only the model card is written, recording that no model was fitted.
    """
    losses = _summarize_splits(
        read_songs(spark, songs, features), polynomial_expansion("features")
    )
    trial = linear.fit_by_descent(losses.get(TRAIN), descent)
    model_tables = {"year_model": trial.model.to_table(spark)} if trial.model else {}
    return write_tables(
        output,
        model_tables | ModelCard(YEAR, features, bool(model_tables)).tables(spark),
    )


def predict_years(songs: DataFrame, model_folder: str) -> DataFrame:
    """Add a ``predicted_year`` column using the interaction model saved in ``model_folder``."""
    model = LinearModel.from_table(
        read_table(songs.sparkSession, model_folder, "year_model")
    )
    return songs.withColumn(
        "predicted_year",
        model.predict(polynomial_expansion("features")) + model.label_shift,
    )


def score_songs(
    spark: SparkSession, songs: str, model_folder: str, output: str
) -> dict[str, DataFrame]:
    """Score each song with the interaction model in ``model_folder`` and write the predicted years."""
    predictions_df = predict_years(
        read_songs(spark, songs, ModelCard.read(spark, model_folder).size), model_folder
    )
    return write_tables(output, {"predicted_years": predictions_df.drop("features")})


def _load_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_songs(spark, get_table_path(data_dir, "song_lines"))


def _load_labelled_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return datasets.shift_labels(_load_songs(spark, data_dir), "release_year")


def _summarize_splits(
    songs: DataFrame, features: Column | str = "features"
) -> LossBySplit:
    return linear.summarize(
        split_dataset(songs), features, "release_year", shift_label=True
    )


def _run_grid_search(losses: LossBySplit, grid: list[GradientDescent]) -> list[Trial]:
    return [
        linear.fit_by_descent(losses.get(TRAIN), descent, losses.get(VALIDATION))
        for descent in grid
    ]


def _fit_comparison_models(
    base_losses: LossBySplit, expanded_losses: LossBySplit
) -> dict[str, tuple[LinearModel, float | None, LossBySplit]]:
    """Return ``(model, L2 penalty, losses to evaluate on)`` by model name, or an empty dict without training data."""
    if TRAIN not in expanded_losses:
        return {}
    best_trial = linear.best_trial(_run_grid_search(base_losses, RIDGE_GRID))
    return {
        "baseline": (linear.fit_mean(base_losses[TRAIN]), None, base_losses),
        "descent": (
            linear.descend(base_losses[TRAIN], UNREGULARIZED_PARAMS, intercept=False)[
                -1
            ],
            None,
            base_losses,
        ),
        "ridge": (
            linear.fit_by_descent(base_losses[TRAIN], RIDGE_PARAMS).model,
            RIDGE_PARAMS.l2,
            base_losses,
        ),
        "best_ridge": (best_trial.model, best_trial.descent.l2, base_losses),
        "interactions": (
            linear.fit_by_descent(expanded_losses[TRAIN], INTERACTION_PARAMS).model,
            INTERACTION_PARAMS.l2,
            expanded_losses,
        ),
    }


def _build_descent_history(
    spark: SparkSession, losses: LossBySplit, descent: GradientDescent
) -> DataFrame:
    models = (
        linear.descend(losses[TRAIN], descent, intercept=False)
        if TRAIN in losses
        else []
    )
    rows = [
        (iteration, losses[TRAIN].rmse(previous_model), updated_model.weights.tolist())
        for iteration, (previous_model, updated_model) in enumerate(
            pairwise(models), start=1
        )
    ]
    return create_df_from_rows(
        spark, rows, "iteration int, train_rmse double, weights array<double>"
    )


def _add_predictions(songs: DataFrame, model: LinearModel | None) -> DataFrame:
    """Add ``split_name``, ``label`` and ``prediction`` columns. The prediction is null if ``model`` is None."""
    if model is None:
        return split_dataset(datasets.shift_labels(songs, "release_year")).selectExpr(
            "*", "double(NULL) AS prediction"
        )
    label = F.col("release_year") - model.label_shift
    return split_dataset(songs).withColumns(
        {"label": label, "prediction": model.predict("features")}
    )


def _fit_ridge_model(songs: DataFrame) -> LinearModel | None:
    return linear.fit_by_descent(
        _summarize_splits(songs).get(TRAIN), RIDGE_PARAMS
    ).model


def _get_rmse_unless_diverged(trial: Trial) -> float | None:
    return None if trial.diverged else trial.validation_rmse


def song_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each song with its shifted label and assigned split."""
    return split_songs(
        spark, get_table_path(data_dir, "song_lines"), make_scratch_path(spark)
    )["split"]


def song_split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the songs in each split."""
    return split_sizes(split_dataset(_load_songs(spark, data_dir)))


def song_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, min, max and sum of the release year and of each feature."""
    return datasets.profile_dataset(
        _load_songs(spark, data_dir), "release_year", "year"
    ).withColumnRenamed("rows", "songs")


def song_year_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the song count and shifted label for each release year."""
    year_counts_df = materialize(
        datasets.label_histogram(_load_songs(spark, data_dir), "release_year")
    )
    return datasets.shift_labels(year_counts_df, "release_year").selectExpr(
        "release_year", "label", "rows AS songs"
    )


def song_feature_subset(
    spark: SparkSession, data_dir: str, songs: int = 10, features: int = 3
) -> DataFrame:
    """Return the first few features of the first few training songs, as a sample small enough to check by hand."""
    train_df = filter_split(split_dataset(_load_labelled_songs(spark, data_dir)), TRAIN)
    return datasets.feature_subset(train_df, songs, features).select(
        "line_id", "label", "features"
    )


def two_way_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each song's 12 features followed by their 144 ordered pairwise products."""
    return datasets.add_two_way_interactions(
        _load_labelled_songs(spark, data_dir)
    ).select("line_id", "label", "features")


def mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-split RMSE of a baseline that always predicts the mean training label."""
    losses = _summarize_splits(_load_songs(spark, data_dir))
    model = linear.fit_mean(losses[TRAIN]) if TRAIN in losses else None
    rows = [
        (name, loss.count, model.intercept, loss.rmse(model))
        for name, loss in losses.items()
        if model
    ]
    return create_df_from_rows(
        spark, rows, "split_name string, songs bigint, prediction double, rmse double"
    )


def squared_loss_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the training loss gradient at the mean baseline, showing which features carry signal that it misses."""
    songs = _load_songs(spark, data_dir)
    losses = _summarize_splits(songs)
    if TRAIN not in losses:
        return create_df_from_rows(spark, [], "feature int, gradient double")
    baseline = linear.fit_mean(losses[TRAIN])
    return linear.squared_loss_gradient(
        filter_split(_add_predictions(songs, baseline), TRAIN), baseline
    )


def gradient_descent_fit(
    spark: SparkSession, data_dir: str, descent: GradientDescent = UNREGULARIZED_PARAMS
) -> DataFrame:
    """Run gradient descent with no intercept; return the training RMSE before each update and the weights after it."""
    return _build_descent_history(
        spark, _summarize_splits(_load_songs(spark, data_dir)), descent
    )


def ridge_fit(
    spark: SparkSession, data_dir: str, descent: GradientDescent = RIDGE_PARAMS
) -> DataFrame:
    """Fit ridge regression by gradient descent and return the intercept and weights."""
    model = linear.fit_by_descent(
        _summarize_splits(_load_songs(spark, data_dir)).get(TRAIN), descent
    ).model
    return create_df_from_rows(
        spark, model.terms() if model else [], COEFFICIENTS_SCHEMA
    )


def ridge_converged_fit(
    spark: SparkSession, data_dir: str, l2: float = RIDGE_PARAMS.l2
) -> DataFrame:
    """Return the closed-form ridge solution, which needs no step size tuning."""
    losses = _summarize_splits(_load_songs(spark, data_dir))
    return create_df_from_rows(
        spark,
        linear.fit_exactly(losses[TRAIN], l2).terms() if TRAIN in losses else [],
        COEFFICIENTS_SCHEMA,
    )


def ridge_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ridge model's predicted label for each song."""
    songs = _load_songs(spark, data_dir)
    return _add_predictions(songs, _fit_ridge_model(songs)).select(
        "line_id", "split_name", "label", "prediction"
    )


def ridge_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ridge model's RMSE on each split from its row-level predictions."""
    return evaluation.rmse(ridge_predictions(spark, data_dir), ["split_name"])


def ridge_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the validation RMSE for four L2 penalties and flag the lowest RMSE."""
    rmses = [
        trial.validation_rmse
        for trial in _run_grid_search(
            _summarize_splits(_load_songs(spark, data_dir)), RIDGE_GRID
        )
    ]
    rows = [
        (i + 1, descent.l2, rmses[i], i == argmin_or_none(rmses))
        for i, descent in enumerate(RIDGE_GRID)
    ]
    return create_df_from_rows(
        spark,
        rows,
        "grid_index int, l2 double, validation_rmse double, is_best boolean",
    )


def best_ridge_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label, prediction and squared error of the tuned ridge model for each validation song."""
    songs = _load_songs(spark, data_dir)
    best_trial = linear.best_trial(
        _run_grid_search(_summarize_splits(songs), RIDGE_GRID)
    )
    residuals_df = evaluation.residuals(
        filter_split(_add_predictions(songs, best_trial.model), VALIDATION)
    )
    return residuals_df.select("line_id", "label", "prediction", "squared_error")


def step_size_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate too-small and too-large step sizes with the tuned L2 penalty, flagging runs that diverge."""
    losses = _summarize_splits(_load_songs(spark, data_dir))
    l2 = linear.best_trial(_run_grid_search(losses, RIDGE_GRID)).descent.l2
    rows = [
        (
            index,
            trial.descent.step,
            trial.descent.iterations,
            l2,
            trial.diverged,
            _get_rmse_unless_diverged(trial),
        )
        for index, trial in enumerate(
            _run_grid_search(
                losses, [replace(descent, l2=l2) for descent in STEP_SWEEP_GRID]
            ),
            start=1,
        )
    ]
    schema = "grid_index int, step double, iterations int, l2 double, diverged boolean, validation_rmse double"
    return create_df_from_rows(spark, rows, schema)


def iteration_penalty_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the validation RMSE over a grid of six iteration counts and six L2 penalties."""
    trials = _run_grid_search(
        _summarize_splits(_load_songs(spark, data_dir)), PENALTY_SWEEP_GRID
    )
    rows = [
        (
            i,
            trial.descent.iterations,
            trial.descent.l2,
            _get_rmse_unless_diverged(trial),
        )
        for i, trial in enumerate(trials, 1)
    ]
    return create_df_from_rows(
        spark, rows, "grid_index int, iterations int, l2 double, validation_rmse double"
    )


def interaction_year_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the interaction model, then use the saved model to predict each song's release year."""
    songs = split_dataset(_load_songs(spark, data_dir))
    model_folder = make_scratch_path(spark)
    if "year_model" in store_interaction_model(
        spark, get_table_path(data_dir, "song_lines"), model_folder
    ):
        predictions_df = predict_years(songs, model_folder)
    else:
        predictions_df = songs.selectExpr("*", "double(NULL) AS predicted_year")
    return predictions_df.select(
        "line_id", "split_name", "release_year", "predicted_year"
    )


def song_year_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-split RMSE of the baseline and four linear models."""
    return compare_year_models(
        spark, get_table_path(data_dir, "song_lines"), make_scratch_path(spark)
    )["errors"]
