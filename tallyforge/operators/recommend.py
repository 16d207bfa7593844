"""Movies that a user has not rated, and the best of them.

Neither users nor movies need to fit anywhere whole. Movies are dealt onto *shelves* of bounded size, and a user meets
one shelf at a time, together with what they have rated on it.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.arrays import arrow_to_matrix
from tallyforge.operators.joins import PAIRS_PER_TASK, lookup_join
from tallyforge.operators.ordering import top_k_per_group
from tallyforge.runtime import materialize

MOVIES_PER_BLOCK = 20_000
USERS_PER_GROUP = 20_000
MAX_SCORES_PER_BATCH = 500_000


def filter_ratings_by_users(users: DataFrame, ratings: DataFrame) -> DataFrame:
    """The ratings of the given distinct users."""
    return lookup_join(ratings, users.select("user_id"), ["user_id"])


def find_unrated_movies(
    users: DataFrame,
    movies: DataFrame,
    ratings: DataFrame,
    shelf_size: int = MOVIES_PER_BLOCK,
) -> DataFrame:
    """``(user_id, movie_id)`` for each of the distinct ``movies`` that one of the distinct ``users`` has not rated."""
    movie_count = movies.count()
    shelves = max(math.ceil(movie_count / shelf_size), 1)
    stock = materialize(
        movies.groupBy(_movie_block_id(shelves)).agg(
            F.collect_list("movie_id").alias("listed")
        )
    )
    # The output dwarfs the input, so the number of tasks follows the output.
    tasks = max(
        users.sparkSession.sparkContext.defaultParallelism,
        users.count() * movie_count // PAIRS_PER_TASK,
    )
    visits = _build_user_block_pairs(users, movies, ratings, shelves).repartition(
        tasks, F.xxhash64("user_id", "shelf")
    )
    return lookup_join(visits, stock, ["shelf"]).selectExpr(
        "user_id", "explode(array_except(listed, rated)) AS movie_id"
    )


def recommend(
    users: DataFrame,
    movies: DataFrame,
    ratings: DataFrame,
    k: int = 20,
    shelf_size: int = MOVIES_PER_BLOCK,
) -> DataFrame:
    """Each user's ``k`` unrated movies with the highest ``prediction``, by ``place``; ties go to the smaller id.

    ``users`` and ``movies`` carry ``factors``. A task multiplies a group of users with one shelf and keeps ``k`` movies
    per user, so the search is exact although only those winners ever become rows.
    """
    shelves = max(math.ceil(movies.count() / shelf_size), 1)
    cores = users.sparkSession.sparkContext.defaultParallelism
    groups = max(math.ceil(users.count() / USERS_PER_GROUP), 4 * cores)
    tasks = max(cores, groups * shelves // 4)

    visits = _build_user_block_pairs(
        users.select("user_id", "factors"), movies, ratings, shelves
    )
    visitors = visits.selectExpr(
        f"pmod(xxhash64(user_id), {groups}) AS user_group", "*"
    )
    stock = movies.select(
        F.expr(f"explode(sequence(0L, {groups - 1})) AS user_group"),
        _movie_block_id(shelves),
        "*",
    )
    left, right = (
        side.repartition(tasks, "user_group", "shelf").groupBy("user_group", "shelf")
        for side in (
            visitors,
            stock.selectExpr(
                "user_group", "shelf", "movie_id", "factors AS movie_factors"
            ),
        )
    )

    def pick(visiting: pa.Table, shelf: pa.Table) -> pa.Table:
        return _top_k_in_block(visiting, shelf, k)

    winners = left.cogroup(right).applyInArrow(
        pick, "user_id bigint, movie_id bigint, prediction double, place int"
    )
    if shelves == 1:
        return winners
    return top_k_per_group(winners, ["user_id"], [F.desc("prediction"), "movie_id"], k)


def _movie_block_id(shelves: int) -> Column:
    return F.expr(f"pmod(xxhash64(movie_id), {shelves}) AS shelf")


def _build_user_block_pairs(
    users: DataFrame, movies: DataFrame, ratings: DataFrame, shelves: int
) -> DataFrame:
    """One row per user and shelf with the movies on it that the user has ``rated``, which a shelf's size bounds."""
    on_shelves = lookup_join(
        ratings.select("user_id", "movie_id"), movies.select("movie_id"), ["movie_id"]
    )
    rated = on_shelves.groupBy("user_id", _movie_block_id(shelves)).agg(
        F.collect_set("movie_id").alias("rated")
    )
    visits = users.selectExpr("*", f"explode(sequence(0L, {shelves - 1})) AS shelf")
    return visits.join(rated, ["user_id", "shelf"], "left").withColumn(
        "rated", F.expr("coalesce(rated, array())")
    )


def _top_k_in_block(visitors: pa.Table, shelf: pa.Table, k: int) -> pa.Table:
    schema = pa.schema(
        {
            "user_id": pa.int64(),
            "movie_id": pa.int64(),
            "prediction": pa.float64(),
            "place": pa.int32(),
        }
    )
    if not len(visitors) or not len(shelf):
        return schema.empty_table()
    shelf = shelf.sort_by("movie_id")
    movie_ids = shelf["movie_id"].to_numpy()
    rank = len(shelf["movie_factors"][0])
    movie_factors = arrow_to_matrix(shelf["movie_factors"].combine_chunks(), rank)

    winners = []
    for batch in visitors.to_batches(max(MAX_SCORES_PER_BATCH // len(shelf), 1)):
        scores = arrow_to_matrix(batch["factors"], rank) @ movie_factors.T
        raters = np.repeat(
            np.arange(len(batch)), batch["rated"].value_lengths().to_numpy()
        )
        scores[
            raters, np.searchsorted(movie_ids, batch["rated"].flatten().to_numpy())
        ] = -np.inf
        rows, columns, places = _top_k_per_row(scores, k)
        found = [
            batch["user_id"].take(rows),
            movie_ids[columns],
            scores[rows, columns],
            places.astype(np.int32),
        ]
        winners.append(pa.record_batch(found, schema=schema))
    return pa.Table.from_batches(winners, schema)


def _top_k_per_row(
    scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and place of each row's ``k`` highest scores above minus infinity; ties go to the first column."""
    cut = max(scores.shape[1] - k, 0)
    rows, columns = np.nonzero(
        (scores >= np.partition(scores, cut, axis=1)[:, [cut]]) & (scores > -np.inf)
    )
    order = np.lexsort((columns, -scores[rows, columns], rows))
    rows, columns = rows[order], columns[order]
    places = np.arange(len(rows)) - np.searchsorted(rows, rows) + 1
    return rows[places <= k], columns[places <= k], places[places <= k]
