"""Statistics over ``(user_id, movie_id, rating)`` rows. Repeated ratings of a user-movie pair are not deduplicated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.operators.ordering import top_k
from tallyforge.operators.splits import TRAIN, split_dataset


def split_ratings(ratings: DataFrame) -> DataFrame:
    """Add ``split_name``, with 60% of the ratings for training and 20% each for validation and test."""
    return split_dataset(ratings, weights=(6, 2, 2), seed=0)


def movie_stats(ratings: DataFrame) -> DataFrame:
    """Return the number of ``ratings`` and the ``mean_rating`` for each rated movie."""
    return ratings.groupBy("movie_id").agg(
        F.count("*").alias("ratings"), F.avg("rating").alias("mean_rating")
    )


def with_titles(stats: DataFrame, movies: DataFrame, how: str = "inner") -> DataFrame:
    """Add ``title`` after ``movie_id``. Movies missing from ``movies`` are dropped unless ``how`` is left."""
    return stats.join(movies, "movie_id", how).select(
        "movie_id", "title", *stats.drop("movie_id").columns
    )


def top_rated(
    stats_with_titles: DataFrame, count_threshold: int = 500, k: int = 20
) -> DataFrame:
    """Return the top ``k`` movies with more than ``count_threshold`` ratings.

    Movies are ordered by mean rating rounded to three decimals, then by title, both descending.
    """
    order_by = [F.round("mean_rating", 3).desc(), F.desc("title"), "movie_id"]
    return top_k(
        stats_with_titles.filter(F.col("ratings") > count_threshold), order_by, k
    )


def with_weighted_rating(stats: DataFrame, prior_ratings: int = 75) -> DataFrame:
    """Add ``weighted_rating``, a Bayesian average that gives each movie ``prior_ratings`` ratings at the global mean.

    Unlike a minimum rating count, this keeps every movie eligible and shrinks means with few ratings the most.
    """
    global_mean = stats.selectExpr("sum(ratings * mean_rating) / sum(ratings)").scalar()
    weighted_rating = (
        F.col("ratings") * F.col("mean_rating") + global_mean * prior_ratings
    ) / (F.col("ratings") + prior_ratings)
    return stats.withColumn("weighted_rating", weighted_rating)


def top_weighted_movies(
    stats: DataFrame, movies: DataFrame, prior_ratings: int = 75, k: int = 20
) -> DataFrame:
    """Return the top ``k`` movies in ``movies`` by weighted rating."""
    stats_with_titles = with_titles(with_weighted_rating(stats, prior_ratings), movies)
    return top_k(
        stats_with_titles, [F.round("weighted_rating", 9).desc(), "movie_id"], k
    )


def baseline_errors(ratings: DataFrame) -> DataFrame:
    """Compute the RMSE per split of two baseline predictors: the global training mean and the per-movie training mean.

    The squared error of a constant prediction can be derived from a group's count, mean and variance. The ratings are
    therefore aggregated once and never joined back, so popular movies cause no skew.
    """
    group_stats = ratings.groupingSets(
        [["split_name", "movie_id"], ["split_name"]], "split_name", "movie_id"
    ).agg(
        F.count("*").alias("n"),
        F.avg("rating").alias("mean"),
        F.var_pop("rating").alias("variance"),
    )
    predictions = group_stats.selectExpr(
        "*",
        "IF(movie_id IS NULL, 'global_mean', 'movie_mean') AS predictor",
        f"max(IF(split_name = '{TRAIN}', mean, NULL)) OVER (PARTITION BY movie_id) AS prediction",
    )
    totals = predictions.groupBy("predictor", "split_name").agg(
        F.expr("sum(n) AS ratings"),
        F.expr("sum(IF(prediction IS NULL, 0, n)) AS scored"),
        F.expr("sum(n * (variance + pow(mean - prediction, 2))) AS squared_error"),
    )
    return totals.filter("scored > 0").selectExpr(
        "* EXCEPT (squared_error)", "sqrt(squared_error / scored) AS rmse"
    )
