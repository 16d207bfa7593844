"""Click-through rate (CTR) prediction from the categorical fields of ads.

Records are split 80/10/10 by ``line_id``. Feature dictionaries and weights are fitted on the training set only.
"""

import logging
from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from tallyforge.operators import categorical, click_models, evaluation, sketches
from tallyforge.operators.audit import audit_lines
from tallyforge.operators.categorical import FEATURE_KEY, HASH_BUCKETS
from tallyforge.operators.click_models import HashedTrial
from tallyforge.operators.descent import GradientDescent, argmin_or_none
from tallyforge.operators.splits import TRAIN, VALIDATION, filter_split, split_dataset
from tallyforge.runtime import (
    map_concurrently,
    materialize,
    run_concurrently,
    make_scratch_path,
    create_df_from_rows,
)
from tallyforge.sources.files import get_table_path
from tallyforge.sources.formats import (
    get_valid_rows,
    parse_ads,
    nullify_valid_raw_lines,
)
from tallyforge.sources.lines import read_lines
from tallyforge.sources.model_cards import CLICK, ModelCard
from tallyforge.sources.readers import read_ads
from tallyforge.sources.tables import read_table, write_tables

logger = logging.getLogger(__name__)

ONEHOT_PARAMS = GradientDescent(step=10.0, l2=1e-6, iterations=50)
HASHED_PARAM_GRID = tuple(
    GradientDescent(step, l2, 500) for step, l2 in product((1.0, 10.0), (1e-6, 1e-3))
)
HASHED_SWEEP_GRID = tuple(
    GradientDescent(step, l2, 500)
    for step, l2 in product(
        (3.0, 6.0, 9.0, 12.0, 15.0, 18.0), (1e-7, 1e-6, 1e-5, 1e-4, 1e-3, 1e-2)
    )
)
CONVERGED_L2 = 1e-3
HASH_SIZES = (2**10, 2**15, 2**20, 2**25)
HASH_SIZE_SEARCH_PARAMS = GradientDescent(step=10.0, l2=1e-6, iterations=500)


def compare_click_models(
    spark: SparkSession,
    ads: str,
    output: str,
    onehot: GradientDescent = ONEHOT_PARAMS,
    grid: Sequence[GradientDescent] = HASHED_PARAM_GRID,
    buckets: int = HASH_BUCKETS,
) -> dict[str, DataFrame]:
    """Fit a one-hot model and tune a hashed model, then write their weights and losses with the baseline loss."""
    parsed_df = materialize(nullify_valid_raw_lines(parse_ads(read_lines(spark, ads))))
    ads_df = split_dataset(get_valid_rows(parsed_df))

    def fit_and_write_onehot() -> dict[str, DataFrame]:
        model = click_models.fit_onehot(filter_split(ads_df, TRAIN), onehot)
        scored_df = materialize(click_models.score_onehot(ads_df, model))
        return write_tables(
            output,
            {
                **audit_lines({"ad_lines": parsed_df}).tables(),
                "baseline_losses": evaluation.baseline_log_loss(scored_df),
                "onehot_weights": model,
                "onehot_losses": evaluation.mean_log_loss(scored_df, ["split_name"]),
                "onehot_roc_curve": evaluation.roc_curve(
                    filter_split(scored_df, VALIDATION)
                ),
            },
        )

    tables, trials = run_concurrently(
        spark,
        fit_and_write_onehot,
        lambda: click_models.search_hashed(ads_df, grid, buckets),
    )
    best_trial = click_models.best_hashed(trials)
    baseline_rows = tables["baseline_losses"].collect()
    losses_by_model = {
        ("baseline", None, None): {
            row.split_name: row.log_loss for row in baseline_rows
        },
        ("onehot", onehot.step, onehot.l2): {
            row.split_name: row.log_loss for row in tables["onehot_losses"].collect()
        },
        ("hashed", best_trial.descent.step, best_trial.descent.l2): best_trial.log_loss,
    }
    rows = [
        (
            model_name,
            split.split_name,
            split.records,
            step,
            l2,
            loss_by_split[split.split_name],
        )
        for (model_name, step, l2), loss_by_split in losses_by_model.items()
        for split in baseline_rows
    ]
    schema = "model string, split_name string, records bigint, step double, l2 double, log_loss double"
    summary_tables = {"losses": create_df_from_rows(spark, rows, schema)}
    return tables | write_tables(
        output, summary_tables | _build_search_tables(spark, trials, buckets)
    )


def store_dictionary(
    spark: SparkSession, ads: str, output: str
) -> dict[str, DataFrame]:
    """Index the features of the training set and write the feature dictionary."""
    train_df = filter_split(split_dataset(read_ads(spark, ads)), TRAIN)
    return write_tables(
        output, {"dictionary": categorical.build_feature_dictionary(train_df)}
    )


def store_onehot_model(
    spark: SparkSession, ads: str, output: str, descent: GradientDescent = ONEHOT_PARAMS
) -> dict[str, DataFrame]:
    """Fit the one-hot model on the training set, log its intercept, and write it with its five lowest weights."""
    model = click_models.fit_onehot(
        filter_split(split_dataset(read_ads(spark, ads)), TRAIN), descent
    )
    logger.info(
        "The one-hot model's intercept is %f.", click_models.onehot_intercept(model)
    )
    return write_tables(
        output,
        {"onehot_weights": model, "lowest_weights": click_models.lowest_weights(model)},
    )


def tune_hashed_model(
    spark: SparkSession,
    ads: str,
    output: str,
    grid: Sequence[GradientDescent] = HASHED_PARAM_GRID,
    buckets: int = HASH_BUCKETS,
) -> dict[str, DataFrame]:
    """Grid-search the hashed model and write the validation loss for each ``grid`` entry and the best weights."""
    trials = click_models.search_hashed(
        split_dataset(read_ads(spark, ads)), grid, buckets
    )
    return write_tables(output, _build_search_tables(spark, trials, buckets))


def tune_hash_size(
    spark: SparkSession,
    ads: str,
    output: str,
    sizes: Sequence[int] = HASH_SIZES,
    descent: GradientDescent = HASH_SIZE_SEARCH_PARAMS,
) -> dict[str, DataFrame]:
    """Write the hash collisions and validation loss for each bucket count in ``sizes``, along with the best model.

    Losses are compared to 9 decimal places, and ties go to the smallest bucket count. Training only keeps weights for
    the buckets in use, so a large, sparse hash table costs no more than a small one.
    """
    sizes, ads_df = sorted(set(sizes)), materialize(split_dataset(read_ads(spark, ads)))
    observed_stats = {
        size: counts
        for size, *counts in categorical.count_hash_collisions(
            filter_split(ads_df, TRAIN), sizes
        ).collect()
    }
    collision_stats = dict.fromkeys(sizes, (0, 0, 0)) | observed_stats

    def run_trial(size: int) -> HashedTrial:
        _, used_buckets, _ = collision_stats[size]
        hashed_df = materialize(categorical.hash_indices(ads_df, size))
        return click_models.try_hashed(
            hashed_df, descent, used_buckets, jobs=len(sizes)
        )

    trials = map_concurrently(spark, run_trial, sizes)
    losses = [trial.validation_loss for trial in trials]
    best_index = argmin_or_none([loss and round(loss, 9) for loss in losses])
    rows = [
        (size, *collision_stats[size], losses[i], i == best_index)
        for i, size in enumerate(sizes)
    ]
    stats_schema = "features bigint, used_buckets bigint, collided_features bigint"
    report_df = create_df_from_rows(
        spark,
        rows,
        f"num_buckets int, {stats_schema}, validation_loss double, is_best boolean",
    )
    model_tables = _build_model_tables(
        trials[best_index or 0].weights,
        sizes[best_index or 0],
        trained=bool(observed_stats),
    )
    return write_tables(output, {"hash_sizes": report_df} | model_tables)


def converge_hashed_model(
    spark: SparkSession,
    ads: str,
    output: str,
    l2: float = CONVERGED_L2,
    buckets: int = HASH_BUCKETS,
) -> dict[str, DataFrame]:
    """Fit the hashed model to convergence and write it with its log loss and the baseline log loss for each split."""
    hashed_df = materialize(
        categorical.hash_indices(split_dataset(read_ads(spark, ads)), buckets)
    )
    weights_df = click_models.converge_hashed(
        filter_split(hashed_df, TRAIN), l2, buckets
    )
    losses_df = evaluation.mean_log_loss(
        click_models.score_hashed(hashed_df, weights_df), ["split_name"]
    )
    baseline_df = evaluation.baseline_log_loss(hashed_df).selectExpr(
        "split_name", "log_loss AS baseline_log_loss"
    )
    model_tables = _build_model_tables(
        weights_df, buckets, trained=not filter_split(hashed_df, TRAIN).isEmpty()
    )
    return write_tables(
        output,
        model_tables | {"hashed_losses": losses_df.join(baseline_df, "split_name")},
    )


def score_by_onehot_model(
    spark: SparkSession, ads: str, model_folder: str, output: str
) -> dict[str, DataFrame]:
    """Score each record with the one-hot model in ``model_folder`` and write the click probabilities."""
    scores_df = click_models.score_onehot(
        read_ads(spark, ads), read_table(spark, model_folder, "onehot_weights")
    )
    return write_tables(output, {"click_scores": scores_df})


def score_by_hashed_model(
    spark: SparkSession, ads: str, model_folder: str, output: str
) -> dict[str, DataFrame]:
    """Score each record with the hashed model in ``model_folder`` and write the click probabilities."""
    hashed_df = categorical.hash_indices(
        read_ads(spark, ads), ModelCard.read(spark, model_folder).size
    )
    scores_df = click_models.score_hashed(
        hashed_df, read_table(spark, model_folder, "hashed_weights")
    )
    return write_tables(output, {"click_scores": scores_df})


def _build_model_tables(
    weights_df: DataFrame, buckets: int, trained: bool
) -> dict[str, DataFrame]:
    return {"hashed_weights": weights_df} | ModelCard(CLICK, buckets, trained).tables(
        weights_df.sparkSession
    )


def _build_search_tables(
    spark: SparkSession, trials: Sequence[HashedTrial], buckets: int
) -> dict[str, DataFrame]:
    best_index = argmin_or_none([trial.validation_loss for trial in trials])
    rows = [
        (i + 1, t.descent.step, t.descent.l2, t.validation_loss, i == best_index)
        for i, t in enumerate(trials)
    ]
    schema = "grid_index int, step double, l2 double, validation_loss double, is_best boolean"
    best_trial = click_models.best_hashed(trials)
    model_tables = _build_model_tables(
        best_trial.weights, buckets, trained=TRAIN in best_trial.log_loss
    )
    return {"hashed_grid": create_df_from_rows(spark, rows, schema)} | model_tables


def _get_ads_path(data_dir: str) -> str:
    return get_table_path(data_dir, "ad_lines")


def _load_split_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_dataset(read_ads(spark, _get_ads_path(data_dir))).select(
        "line_id", "split_name", "label", "fields"
    )


def _load_train_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_split(_load_split_ads(spark, data_dir), TRAIN)


def click_rate_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log loss of the baseline, the one-hot model and the tuned hashed model on each split."""
    return compare_click_models(
        spark, _get_ads_path(data_dir), make_scratch_path(spark)
    )["losses"]


def feature_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record count for each distinct feature in the training set."""
    return categorical.feature_counts(_load_train_ads(spark, data_dir))


def field_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact cardinality of each field in the training set."""
    return categorical.field_cardinality(_load_train_ads(spark, data_dir))


def approx_field_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each field's cardinality with HyperLogLog, to help choose between a dictionary and feature hashing."""
    sketches_df = sketches.build_hll_sketches(
        categorical.explode_features(_load_split_ads(spark, data_dir)),
        ["field"],
        "field_value",
    )
    return sketches_df.selectExpr(
        "field", "rows AS records", "hll_sketch_estimate(sketch) AS approx_values"
    )


def onehot_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the feature dictionary: each training feature with its index and record count."""
    return store_dictionary(spark, _get_ads_path(data_dir), make_scratch_path(spark))[
        "dictionary"
    ]


def onehot_encode(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Encode each record as indices into the training dictionary. With ``strict``, fail on an unseen feature."""
    dictionary_df = categorical.build_feature_dictionary(
        _load_train_ads(spark, data_dir)
    )
    return categorical.encode(_load_split_ads(spark, data_dir), dictionary_df, strict)


def feature_count_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of one-hot feature frequencies in the training set, using power-of-two buckets."""
    return categorical.feature_count_histogram(feature_counts(spark, data_dir))


def hash_features(
    spark: SparkSession, data_dir: str, buckets: int = HASH_BUCKETS
) -> DataFrame:
    """Encode each record as a sparse vector using feature hashing, which needs no dictionary."""
    return categorical.hash_features(read_ads(spark, _get_ads_path(data_dir)), buckets)


def feature_sparsity(
    spark: SparkSession, data_dir: str, buckets: int = HASH_BUCKETS
) -> DataFrame:
    """Return the fraction of non-zero entries in the one-hot and hashed training vectors."""
    train_df = _load_train_ads(spark, data_dir)
    dictionary_size = categorical.feature_counts(train_df).count()
    onehot_df = categorical.compute_sparsity(
        train_df.selectExpr("size(fields) AS nonzeros"), dictionary_size
    )
    nonzeros_df = categorical.hash_indices(train_df, buckets).selectExpr(
        "size(array_distinct(indices)) AS nonzeros"
    )
    hashed_df = categorical.compute_sparsity(nonzeros_df, buckets)
    return onehot_df.selectExpr("'onehot' AS encoding", "*").union(
        hashed_df.selectExpr("'hashed'", "*")
    )


def onehot_logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hot model's weight for each training feature, with the intercept as field -1."""
    tables = store_onehot_model(
        spark, _get_ads_path(data_dir), make_scratch_path(spark)
    )
    return tables["onehot_weights"].select(*FEATURE_KEY, "weight")


def click_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hot model's click probability and log loss for each record."""
    model = click_models.fit_onehot(_load_train_ads(spark, data_dir), ONEHOT_PARAMS)
    return evaluation.with_log_loss(
        click_models.score_onehot(_load_split_ads(spark, data_dir), model)
    ).drop("unseen")


def onehot_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hot model's mean log loss on each split."""
    return evaluation.mean_log_loss(click_probability(spark, data_dir), ["split_name"])


def baseline_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log loss on each split for a baseline that always predicts the training click rate."""
    return evaluation.baseline_log_loss(_load_split_ads(spark, data_dir))


def _score_validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    model = click_models.fit_onehot(_load_train_ads(spark, data_dir), ONEHOT_PARAMS)
    return click_models.score_onehot(
        filter_split(_load_split_ads(spark, data_dir), VALIDATION), model
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hot model's true and false positive rates at each score threshold on the validation set."""
    return evaluation.roc_curve(_score_validation_split(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hot model's validation ROC AUC, which measures ranking quality regardless of calibration."""
    return evaluation.area_under_roc(_score_validation_split(spark, data_dir))


def hashed_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hashed model's validation loss over a 2x2 grid of step sizes and L2 penalties, flagging the best."""
    return tune_hashed_model(spark, _get_ads_path(data_dir), make_scratch_path(spark))[
        "hashed_grid"
    ]


def hashed_step_penalty_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hashed model's validation loss over a 6x6 grid of step sizes and L2 penalties."""
    return tune_hashed_model(
        spark, _get_ads_path(data_dir), make_scratch_path(spark), HASHED_SWEEP_GRID
    )["hashed_grid"].drop("is_best")


def hashed_converged_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the converged hashed model's weights, with the intercept as bucket -1. Needs no step size tuning."""
    return converge_hashed_model(
        spark, _get_ads_path(data_dir), make_scratch_path(spark)
    )["hashed_weights"]


def hash_size_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hash collision counts and the hashed model's validation loss for four bucket counts."""
    return tune_hash_size(spark, _get_ads_path(data_dir), make_scratch_path(spark))[
        "hash_sizes"
    ]
