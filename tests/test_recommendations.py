"""Test ALS models for optimality and held-out error, and compare recommendations with a brute-force ranking."""

import gzip
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallyforge.operators import recommend
from tallyforge.plans import ingest_sql, movies
from tallyforge.runtime import create_df_from_rows
from tests.support import (
    assert_rows_equal,
    name_of,
    run_sql,
    get_expected_split,
    read_table_lines,
    collect_tuples,
    write_text,
)

RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating double"


def load_ratings(data_dir: str, split: str | None = None) -> list[tuple]:
    rows = collect_tuples(run_sql(data_dir, ingest_sql.TYPED_RATINGS))
    return [
        row[1:]
        for row in rows
        if split in (None, get_expected_split(row[0], 0, (0.6, 0.8)))
    ]


def get_user_and_movie_factors(model) -> tuple[dict, dict]:
    rows = collect_tuples(model)
    return tuple(
        {key: np.array(f) for k, key, _, f in rows if k == kind}
        for kind in ("user", "movie")
    )


def assert_model_fits_ratings(model, ratings: list[tuple], l2: float = 0.1) -> None:
    """Assert that every user and movie has the right rating count and user factors are optimal given movie factors."""
    counts = Counter(
        key for user, movie, _ in ratings for key in (("user", user), ("movie", movie))
    )
    assert_rows_equal(
        model.drop("factors"), [(*key, count) for key, count in counts.items()]
    )
    assert_user_factors_optimal(*get_user_and_movie_factors(model), ratings, l2)


def assert_user_factors_optimal(
    user_factors: dict, movie_factors: dict, ratings: list[tuple], l2: float = 0.1
) -> None:
    examples_by_user = defaultdict(list)
    for user, movie, rating in ratings:
        examples_by_user[user].append((movie_factors[movie], rating))
    for user, examples in examples_by_user.items():
        x, y = map(np.array, zip(*examples))
        expected = np.linalg.solve(x.T @ x + l2 * len(y) * np.eye(x.shape[1]), x.T @ y)
        np.testing.assert_allclose(user_factors[user], expected, atol=1e-4)


def brute_force_top_k(
    user_factors: dict, movie_factors: dict, rated_pairs: set, k: int
) -> list[tuple]:
    rows = []
    for user, user_vector in user_factors.items():
        ranked = sorted(
            (-float(user_vector @ f), movie)
            for movie, f in movie_factors.items()
            if (user, movie) not in rated_pairs
        )
        rows += [
            (user, movie, -score, rank)
            for rank, (score, movie) in enumerate(ranked[:k], start=1)
        ]
    return rows


def rmse(pairs) -> float:
    return math.sqrt(np.mean([(a - b) ** 2 for a, b in pairs]))


def test_factors_are_optimal_for_training_ratings(spark, some_data):
    assert_model_fits_ratings(
        movies.als_factors(spark, some_data), load_ratings(some_data, "train")
    )


def test_held_out_predictions_beat_mean_baseline(spark, sample_data, tmp_path):
    tables = movies.evaluate_factors(
        spark, f"{sample_data}/rating_lines.parquet", str(tmp_path)
    )
    user_counts, movie_counts, rating_counts = map(
        Counter, zip(*load_ratings(sample_data, "train"))
    )
    scorable = [
        row
        for row in load_ratings(sample_data, "test")
        if row[0] in user_counts and row[1] in movie_counts
    ]
    assert_rows_equal(
        tables["predictions"].select("user_id", "movie_id", "rating"), scorable
    )
    model_rmse = rmse(row[3:] for row in collect_tuples(tables["predictions"]))
    assert_rows_equal(tables["test_error"], [(len(scorable), model_rmse)])
    train_mean = np.mean(list(rating_counts.elements()))
    assert model_rmse < rmse((rating, train_mean) for _, _, rating in scorable)


def test_recommends_top_unrated_popular_movies_to_new_users(
    spark, sample_data, tmp_path
):
    gzip_path = tmp_path / "ratings.dat.gz"
    gzip_path.write_bytes(
        gzip.compress("\n".join(read_table_lines(sample_data, "rating_lines")).encode())
    )
    names = "new_rating_lines", "movie_lines"
    paths = [
        write_text(tmp_path / name, read_table_lines(sample_data, name))
        for name in names
    ]
    tables = movies.recommend_to_newcomers(
        spark, str(gzip_path), *paths, str(tmp_path / "out")
    )

    training_rows = collect_tuples(
        run_sql(sample_data, ingest_sql.TRAINING_AND_NEW_RATINGS)
    )
    new_ratings = [row[2:] for row in training_rows if row[0] == "new"]
    old_ratings = load_ratings(sample_data)
    assert_model_fits_ratings(tables["factors"], [row[2:] for row in training_rows])
    titles = dict(collect_tuples(run_sql(sample_data, ingest_sql.CURRENT_MOVIES)))
    counts = Counter(row[1] for row in old_ratings)
    user_factors, movie_factors = get_user_and_movie_factors(tables["factors"])
    eligible = {
        movie: f
        for movie, f in movie_factors.items()
        if movie in titles and counts[movie] >= 75
    }
    ranked = brute_force_top_k(
        {row[0]: user_factors[row[0]] for row in new_ratings},
        eligible,
        {row[:2] for row in old_ratings + new_ratings},
        20,
    )
    assert ranked
    assert_rows_equal(
        tables["recommendations"],
        [(u, rank, m, titles[m], counts[m], p) for u, m, p, rank in ranked],
    )

    results_by_rank = {row.factor_rank: row for row in tables["rank_search"].collect()}
    best = min(results_by_rank.values(), key=lambda row: row.validation_rmse)
    assert [row for row in results_by_rank.values() if row.is_best] == [
        best
    ] and results_by_rank.keys() == {4, 8, 12}
    assert all(
        results_by_rank[rank].validation_rmse < results_by_rank[rank].baseline_rmse
        for rank in (8, 12)
    )
    stages = {row.stage: row for row in tables["test_errors"].collect()}
    assert (stages["before"].fitted, stages["after"].fitted) == (
        len(training_rows) - len(new_ratings),
        len(training_rows),
    )
    assert all(
        row.factor_rank == best.factor_rank and row.test_rmse < row.baseline_rmse
        for row in stages.values()
    )


def test_recommends_top_unrated_popular_movies_to_all_users(spark, some_data, tmp_path):
    paths = (f"{some_data}/{name}.parquet" for name in ("rating_lines", "movie_lines"))
    tables = movies.recommend_to_everyone(spark, *paths, str(tmp_path))
    ratings = load_ratings(some_data)
    titles = dict(collect_tuples(run_sql(some_data, ingest_sql.CURRENT_MOVIES)))
    counts = Counter(row[1] for row in ratings)
    user_factors, movie_factors = get_user_and_movie_factors(tables["factors"])
    eligible = {
        movie: f
        for movie, f in movie_factors.items()
        if movie in titles and counts[movie] >= 75
    }
    ranked = brute_force_top_k(user_factors, eligible, {row[:2] for row in ratings}, 20)
    assert ranked
    assert_rows_equal(
        tables["recommendations"],
        [(u, rank, m, titles[m], p) for u, m, p, rank in ranked],
    )


def test_rank_search_excludes_cold_start_users_and_movies(spark, odd_data):
    train_users, train_movies, train_ratings = zip(*load_ratings(odd_data, "train"))
    scorable = [
        r
        for user, movie, r in load_ratings(odd_data, "validation")
        if user in train_users and movie in train_movies
    ]
    expected = [
        (rank, len(scorable), rmse((r, np.mean(train_ratings)) for r in scorable))
        for rank in (4, 8, 12)
    ]
    assert_rows_equal(
        movies.als_rank_search(spark, odd_data).select(
            "factor_rank", "scored", "baseline_rmse"
        ),
        expected,
    )


@pytest.mark.parametrize("shelf_size", [4, 1000])
def test_results_are_independent_of_block_size_with_tied_scores(spark, shelf_size):
    rng = random.Random(1)
    user_factors, movie_factors = (
        {k: np.array([rng.randint(-1, 2), rng.randint(0, 2)], float) for k in range(n)}
        for n in (15, 30)
    )
    rated_pairs = {
        (user, movie)
        for user in user_factors
        for movie in [*movie_factors, 777]
        if user == 0 or rng.random() < user / 15
    }
    users_df, movies_df = (
        create_df_from_rows(
            spark,
            [(key, f.tolist()) for key, f in factors.items()],
            f"{id_column} bigint, factors array<double>",
        )
        for factors, id_column in (
            (user_factors, "user_id"),
            (movie_factors, "movie_id"),
        )
    )
    ratings_df = create_df_from_rows(
        spark, [(*pair, 3.0) for pair in rated_pairs] * 2, RATINGS_SCHEMA
    )
    assert_rows_equal(
        recommend.recommend(users_df, movies_df, ratings_df, 5, shelf_size),
        brute_force_top_k(user_factors, movie_factors, rated_pairs, 5),
    )
    unrated_pairs = [
        (user, movie)
        for user in user_factors
        for movie in movie_factors
        if (user, movie) not in rated_pairs
    ]
    assert_rows_equal(
        recommend.find_unrated_movies(users_df, movies_df, ratings_df, shelf_size),
        unrated_pairs,
    )


@pytest.mark.parametrize(
    "query",
    [
        movies.als_factors,
        movies.als_test_predictions,
        movies.movie_recommendation,
        movies.newcomer_fold_in,
        movies.recommend_all_users,
    ],
    ids=name_of,
)
def test_empty_ratings_return_no_rows(spark, no_data, query):
    assert query(spark, no_data).count() == 0


def test_empty_ratings_return_null_rmse(spark, no_data):
    expected = [(stage, 4, 0, 0, None, None) for stage in ("before", "after")]
    assert_rows_equal(movies.als_refit_report(spark, no_data), expected)
