"""Rating statistics and movie recommendations.

Ratings are split 60/20/20 into training, validation and test sets by ``line_id``. The rank of the ALS model is tuned
on the validation set, and the test set is used only for evaluation.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.operators import evaluation, factorization, recommend
from tallyforge.operators.audit import audit_lines
from tallyforge.operators.descent import finite_or_none, argmin_or_none
from tallyforge.operators.factorization import (
    MOVIE,
    USER,
    Factorization,
    held_out_error,
    of_kind,
)
from tallyforge.operators.joins import lookup_join
from tallyforge.operators.ratings import (
    baseline_errors,
    movie_stats,
    split_ratings,
    top_rated,
    top_weighted_movies,
    with_titles,
    with_weighted_rating,
)
from tallyforge.operators.splits import TEST, TRAIN, VALIDATION, filter_split
from tallyforge.runtime import (
    map_concurrently,
    materialize,
    run_concurrently,
    make_scratch_path,
    create_df_from_rows,
)
from tallyforge.sources.files import get_table_path
from tallyforge.sources.formats import get_valid_rows, parse_movies, parse_ratings
from tallyforge.sources.lines import read_lines
from tallyforge.sources.model_cards import RATING, ModelCard
from tallyforge.sources.readers import get_latest_movies, read_movies, read_ratings
from tallyforge.sources.tables import read_table, write_tables

RANK_GRID = tuple(Factorization(rank) for rank in (4, 8, 12))
MIN_POPULAR_RATINGS = 75
NUM_RECOMMENDATIONS = 20


def recommend_to_newcomers(
    spark: SparkSession,
    ratings: str,
    new_ratings: str,
    movies: str,
    output: str,
    grid: Sequence[Factorization] = RANK_GRID,
    min_ratings: int = MIN_POPULAR_RATINGS,
    k: int = NUM_RECOMMENDATIONS,
) -> dict[str, DataFrame]:
    """Tune an ALS model, refit it with the new users' ratings, and write their top ``k`` popular, unrated movies."""
    parsed_inputs = {
        "rating_lines": parse_ratings(read_lines(spark, ratings)),
        "new_rating_lines": parse_ratings(read_lines(spark, new_ratings)),
        "movie_lines": parse_movies(read_lines(spark, movies)),
    }
    split_df = materialize(split_ratings(get_valid_rows(parsed_inputs["rating_lines"])))
    new_ratings_df = get_valid_rows(parsed_inputs["new_rating_lines"])
    refit_result, audit, popular_movies_df = run_concurrently(
        spark,
        lambda: _tune_and_refit(split_df, new_ratings_df, grid),
        lambda: audit_lines(parsed_inputs),
        lambda: _get_popular_movies(
            split_df, get_latest_movies(parsed_inputs["movie_lines"]), min_ratings
        ),
    )
    new_user_factors_df = materialize(
        of_kind(refit_result.model, USER).join(
            new_ratings_df.select("user_id").distinct(), "user_id"
        )
    )
    user_ratings_df = recommend.filter_ratings_by_users(
        new_user_factors_df, split_df.drop("split_name").unionByName(new_ratings_df)
    )
    recommendations_df = _recommend(
        new_user_factors_df, refit_result.model, popular_movies_df, user_ratings_df, k
    )
    return write_tables(
        output,
        {
            "recommendations": recommendations_df,
            **_build_model_tables(refit_result.model, refit_result.settings),
            "rank_search": refit_result.search,
            "test_errors": refit_result.report,
            **audit.tables(),
        },
    )


def recommend_to_everyone(
    spark: SparkSession,
    ratings: str,
    movies: str,
    output: str,
    settings: Factorization = Factorization(),
    min_ratings: int = MIN_POPULAR_RATINGS,
    k: int = NUM_RECOMMENDATIONS,
) -> dict[str, DataFrame]:
    """Fit an ALS model on all ratings, and write its factors and each user's top ``k`` popular, unrated movies."""
    ratings_df = materialize(read_ratings(spark, ratings))
    model, popular_movies_df = run_concurrently(
        spark,
        lambda: factorization.fit_factors(ratings_df, settings),
        lambda: _get_popular_movies(
            ratings_df, read_movies(spark, movies), min_ratings
        ),
    )
    recommendations_df = _recommend(
        of_kind(model, USER), model, popular_movies_df, ratings_df, k
    )
    return write_tables(
        output,
        {"recommendations": recommendations_df.drop("ratings")}
        | _build_model_tables(model, settings),
    )


def recommend_without_refit(
    spark: SparkSession,
    model_folder: str,
    ratings: str,
    new_ratings: str,
    movies: str,
    output: str,
    l2: float = Factorization.l2,
    min_ratings: int = MIN_POPULAR_RATINGS,
    k: int = NUM_RECOMMENDATIONS,
) -> dict[str, DataFrame]:
    """Recommend movies to new users by folding them into the model in ``model_folder``, solving only for their factors.

    Cold-start users, who have rated none of the model's movies, cannot be folded in. They fall back to the popular
    movies with the highest weighted mean rating, in rows with ``personal`` set to false.
    """
    model = read_table(spark, model_folder, "factors")
    existing_ratings_df = read_ratings(spark, ratings)
    new_ratings_df = read_ratings(spark, new_ratings)
    new_users_df = materialize(new_ratings_df.select("user_id").distinct())
    user_ratings_df, popular_movies_df = run_concurrently(
        spark,
        lambda: materialize(
            recommend.filter_ratings_by_users(
                new_users_df, existing_ratings_df.union(new_ratings_df)
            )
        ),
        lambda: _get_popular_movies(
            existing_ratings_df, read_movies(spark, movies), min_ratings
        ),
    )
    tables = write_tables(
        output,
        {"newcomer_factors": factorization.fold_in_users(user_ratings_df, model, l2)},
    )
    new_user_factors_df = of_kind(tables["newcomer_factors"], USER)
    personalized_df = _recommend(
        new_user_factors_df, model, popular_movies_df, user_ratings_df, k
    )

    # Ranking by a single score per movie is equivalent to a rank-1 model in which every user factor is 1.
    cold_start_users_df = materialize(
        new_users_df.join(new_user_factors_df, "user_id", "left_anti").selectExpr(
            "*", "array(1D) AS factors"
        )
    )
    fallback_model = with_weighted_rating(popular_movies_df).selectExpr(
        f"'{MOVIE}' AS kind",
        "movie_id AS entity_id",
        "ratings",
        "array(weighted_rating) AS factors",
    )
    fallback_df = _recommend(
        cold_start_users_df, fallback_model, popular_movies_df, user_ratings_df, k
    )
    recommendations_df = personalized_df.withColumn("personal", F.lit(True)).union(
        fallback_df.withColumn("personal", F.lit(False))
    )
    return tables | write_tables(output, {"recommendations": recommendations_df})


def store_factors(
    spark: SparkSession,
    ratings: str,
    output: str,
    settings: Factorization = Factorization(),
) -> dict[str, DataFrame]:
    """Fit an ALS model on the training set and write it to ``output``."""
    train_df = materialize(
        filter_split(split_ratings(read_ratings(spark, ratings)), TRAIN).drop(
            "line_id", "split_name"
        )
    )
    return write_tables(
        output,
        _build_model_tables(factorization.fit_factors(train_df, settings), settings),
    )


def predict_ratings(
    spark: SparkSession, ratings: str, model_folder: str, output: str
) -> dict[str, DataFrame]:
    """Write a prediction for each rating whose user and movie are both in the model saved in ``model_folder``."""
    predictions_df = factorization.predict(
        read_ratings(spark, ratings), read_table(spark, model_folder, "factors")
    )
    return write_tables(output, {"predictions": predictions_df})


def evaluate_factors(
    spark: SparkSession,
    ratings: str,
    output: str,
    settings: Factorization = Factorization(),
) -> dict[str, DataFrame]:
    """Fit an ALS model on the training set, and write its test set predictions and their RMSE."""
    split_df = materialize(split_ratings(read_ratings(spark, ratings)))
    model = factorization.fit_factors(filter_split(split_df, TRAIN), settings)
    tables = write_tables(
        output,
        {
            "predictions": factorization.predict(
                filter_split(split_df, TEST).drop("split_name"), model
            )
        },
    )
    return tables | write_tables(
        output, {"test_error": evaluation.rmse(tables["predictions"], label="rating")}
    )


@dataclass(frozen=True)
class _TuningResult:
    settings: Factorization
    model: DataFrame
    search: DataFrame


@dataclass(frozen=True)
class _RefitResult:
    settings: Factorization
    model: DataFrame
    search: DataFrame
    report: DataFrame


def _build_model_tables(
    model: DataFrame, settings: Factorization
) -> dict[str, DataFrame]:
    return {"factors": model} | ModelCard(
        RATING, settings.rank, not model.isEmpty()
    ).tables(model.sparkSession)


def _tune(split_df: DataFrame, grid: Sequence[Factorization]) -> _TuningResult:
    spark = split_df.sparkSession
    train_df = filter_split(split_df, TRAIN)
    validation_df = filter_split(split_df, VALIDATION)
    models = factorization.fit_each(train_df, grid)
    errors = map_concurrently(
        spark,
        lambda model: held_out_error(validation_df, model, train_df).collect()[0],
        models,
    )
    best_index = argmin_or_none([finite_or_none(error.rmse) for error in errors]) or 0
    rows = [
        (settings.rank, *errors[i], i == best_index) for i, settings in enumerate(grid)
    ]
    schema = "factor_rank int, scored bigint, baseline_rmse double, validation_rmse double, is_best boolean"
    return _TuningResult(
        grid[best_index], models[best_index], create_df_from_rows(spark, rows, schema)
    )


def _tune_and_refit(
    split_df: DataFrame, new_ratings_df: DataFrame, grid: Sequence[Factorization]
) -> _RefitResult:
    spark = split_df.sparkSession
    tuning_result = _tune(split_df, grid)
    train_df = filter_split(split_df, TRAIN).drop("split_name")
    extended_train_df = train_df.unionByName(new_ratings_df)
    refitted_model = factorization.fit_factors(
        extended_train_df, tuning_result.settings
    )

    def evaluate_stage(
        stage: str, model: DataFrame, stage_train_df: DataFrame
    ) -> tuple:
        errors = held_out_error(
            filter_split(split_df, TEST), model, stage_train_df
        ).collect()[0]
        return stage, tuning_result.settings.rank, stage_train_df.count(), *errors

    rows = run_concurrently(
        spark,
        lambda: evaluate_stage("before", tuning_result.model, train_df),
        lambda: evaluate_stage("after", refitted_model, extended_train_df),
    )
    schema = "stage string, factor_rank int, fitted bigint, scored bigint, baseline_rmse double, test_rmse double"
    return _RefitResult(
        tuning_result.settings,
        refitted_model,
        tuning_result.search,
        create_df_from_rows(spark, rows, schema),
    )


def _get_popular_movies(
    ratings: DataFrame, movies: DataFrame, min_ratings: int
) -> DataFrame:
    return materialize(
        with_titles(
            movie_stats(ratings).filter(F.col("ratings") >= min_ratings), movies
        )
    )


def _recommend(
    user_factors_df: DataFrame,
    model: DataFrame,
    popular_movies_df: DataFrame,
    user_ratings_df: DataFrame,
    k: int,
) -> DataFrame:
    candidates_df = materialize(
        popular_movies_df.join(of_kind(model, MOVIE).drop("ratings"), "movie_id")
    )
    recommendations_df = lookup_join(
        recommend.recommend(user_factors_df, candidates_df, user_ratings_df, k),
        popular_movies_df,
        ["movie_id"],
    )
    return recommendations_df.select(
        "user_id", "place", "movie_id", "title", "ratings", "prediction"
    )


def _load_ratings(
    spark: SparkSession, data_dir: str, table_name: str = "rating_lines"
) -> DataFrame:
    return read_ratings(spark, get_table_path(data_dir, table_name))


def _load_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_movies(spark, get_table_path(data_dir, "movie_lines"))


def movie_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each new user's top 20 popular, unrated movies, ranked by the tuned and refitted model."""
    paths = (
        get_table_path(data_dir, name)
        for name in ("rating_lines", "new_rating_lines", "movie_lines")
    )
    return recommend_to_newcomers(spark, *paths, make_scratch_path(spark))[
        "recommendations"
    ]


def newcomer_fold_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each new user's top 20 popular, unrated movies by fold-in to a saved model, without refitting it."""
    scratch_dir = make_scratch_path(spark)
    paths = [
        get_table_path(data_dir, name)
        for name in ("rating_lines", "new_rating_lines", "movie_lines")
    ]
    store_factors(spark, paths[0], scratch_dir)
    return recommend_without_refit(spark, scratch_dir, *paths, scratch_dir)[
        "recommendations"
    ]


def item_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean rating of each rated movie, including those missing from the movies table."""
    return movie_stats(_load_ratings(spark, data_dir))


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title, rating count and mean rating of each rated movie in the movies table."""
    return with_titles(
        item_rating_stats(spark, data_dir), _load_movies(spark, data_dir)
    )


def top_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 highest-rated movies among those with more than 500 ratings."""
    return top_rated(movie_rating_stats(spark, data_dir))


def weighted_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 movies by Bayesian average.

    Movies with few ratings are shrunk towards the global mean instead of being filtered out.
    """
    return top_weighted_movies(
        materialize(item_rating_stats(spark, data_dir)), _load_movies(spark, data_dir)
    )


def rating_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-split RMSE of the global-mean and per-movie-mean baselines, both fitted on the training set."""
    return baseline_errors(split_ratings(_load_ratings(spark, data_dir)))


def als_factors(
    spark: SparkSession, data_dir: str, settings: Factorization = Factorization()
) -> DataFrame:
    """Fit, write and return the latent factors of every user and movie in the training set."""
    return store_factors(
        spark,
        get_table_path(data_dir, "rating_lines"),
        make_scratch_path(spark),
        settings,
    )["factors"]


def als_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ALS prediction for each test rating whose user and movie both appear in the training set."""
    return evaluate_factors(
        spark, get_table_path(data_dir, "rating_lines"), make_scratch_path(spark)
    )["predictions"]


def repeat_rating_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate label noise as the RMSE between held-out and training ratings of the same user and movie."""
    split_df = split_ratings(_load_ratings(spark, data_dir))
    predictions_df = filter_split(split_df, TRAIN).withColumnRenamed(
        "rating", "prediction"
    )
    held_out_df = split_df.filter(F.col("split_name") != TRAIN)
    return evaluation.keyed_rmse(
        predictions_df, held_out_df, ["user_id", "movie_id"], "rating"
    )


def als_rank_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation RMSE of ranks 4, 8 and 12 and of the training-mean baseline, flagging the best rank."""
    return _tune(
        materialize(split_ratings(_load_ratings(spark, data_dir))), RANK_GRID
    ).search


def als_refit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tuned model's test RMSE before and after adding the new users' ratings to the training set."""
    split_df = materialize(split_ratings(_load_ratings(spark, data_dir)))
    return _tune_and_refit(
        split_df, _load_ratings(spark, data_dir, "new_rating_lines"), RANK_GRID
    ).report


def unrated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each new user, every movie in the movies table that they have not rated."""
    new_ratings_df = _load_ratings(spark, data_dir, "new_rating_lines")
    users_df, movies_df = map_concurrently(
        spark,
        materialize,
        [new_ratings_df.select("user_id").distinct(), _load_movies(spark, data_dir)],
    )
    return recommend.find_unrated_movies(
        users_df,
        movies_df,
        recommend.filter_ratings_by_users(
            users_df, _load_ratings(spark, data_dir).union(new_ratings_df)
        ),
    )


def recommend_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each user's top 20 popular, unrated movies."""
    paths = (get_table_path(data_dir, name) for name in ("rating_lines", "movie_lines"))
    return recommend_to_everyone(spark, *paths, make_scratch_path(spark))[
        "recommendations"
    ]
