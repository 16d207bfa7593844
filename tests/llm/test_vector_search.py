import math

import numpy as np
import pytest

from tallyforge.llm import queries
from tallyforge.llm.cover_tree import BASE, DualTreeSearch, build_cover_tree
from tallyforge.llm.small_world import build_hnsw_graph
from tallyforge.llm.vector_search import (
    SEARCH_BEAM_WIDTH,
    SHARD_ROWS,
    approximate_top_k,
    build_graph_index,
    exact_top_k,
)
from tallyforge.runtime import create_df_from_rows
from tests.llm.corpus import read_rows, add_conflicting_columns
from tests.support import assert_rows_equal, get_executed_plan, collect_tuples

INVALID_VECTORS = [
    (90, None),
    (91, [1.0, None]),
    (92, [math.nan, 1.0]),
    (93, [1.0, -math.inf]),
    (None, [9.0, 9.0]),
]


def create_vectors_df(spark, rows):
    return create_df_from_rows(spark, rows, "vec_id bigint, embedding array<double>")


def quantize_vectors(rows):
    return [
        (vec_id, [math.floor(64 * value) for value in vector])
        for vec_id, vector in rows
    ]


def brute_force_knn(rows, k, every=1):
    for query_id, query in (row for row in rows if row[0] % every == 0):
        candidates = (
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(candidates)[:k], 1)
        )


def assert_approx_neighbours(actual, rows, k, every):
    """Assert that each query has a full, correctly ranked list of exact scores, and overall recall is at least 90%."""
    actual, expected, vectors_by_id = (
        sorted(collect_tuples(actual)),
        list(brute_force_knn(rows, k, every)),
        dict(rows),
    )
    assert [hit[:2] for hit in actual] == sorted(hit[:2] for hit in expected)
    assert actual == sorted(actual, key=lambda hit: (hit[0], -hit[3], hit[2]))
    assert all(
        score
        == pytest.approx(
            np.dot(vectors_by_id[query_id], vectors_by_id[vec_id]), abs=1e-12
        )
        for query_id, _, vec_id, score in actual
    )
    assert len(
        {hit[::2] for hit in actual} & {hit[::2] for hit in expected}
    ) >= 0.9 * len(expected)


def test_exact_search_matches_brute_force_on_sample_data(spark, sample_data):
    result_df = queries.exact_neighbours(spark, sample_data)
    assert_rows_equal(
        result_df,
        brute_force_knn(
            quantize_vectors(
                read_rows(sample_data, "embeddings", "vec_id", "embedding")
            ),
            20,
            every=20,
        ),
    )
    assert "Cartesian" not in get_executed_plan(
        result_df
    ) and "Broadcast" not in get_executed_plan(result_df)


def test_exact_search_breaks_ties_across_shards(spark):
    points = np.random.default_rng(0).integers(-3, 4, (600, 3)) / 64
    points[::3] = points[0]
    rows = list(enumerate(points.tolist(), -300))
    vectors_df = create_vectors_df(spark, rows)
    assert_rows_equal(
        exact_top_k(vectors_df, vectors_df, 7, shard_rows=150, block_rows=200),
        brute_force_knn(quantize_vectors(rows), 7),
    )


def test_exact_search_handles_edge_case_vectors(spark):
    rows = [
        (1, [0.0, 0.0]),
        (2, [-0.001, 1.0]),
        (3, [2.0]),
        (4, []),
        (5, [1.0, 1.0, 5.0]),
    ]
    rows += [(6, [2.0**24 + 1 / 64, 1 / 64]), (7, [2.0**24 + 3 / 64, 2 / 64])]
    vectors_df = add_conflicting_columns(
        create_vectors_df(spark, [*rows, rows[1], (3, [7.0]), *INVALID_VECTORS])
    )
    assert_rows_equal(
        exact_top_k(vectors_df, vectors_df, 20, shard_rows=2),
        brute_force_knn(quantize_vectors(rows), 20),
    )


def test_scores_saturate_on_int64_overflow(spark):
    vectors_df = create_vectors_df(spark, [(1, [1e30]), (2, [1e30]), (3, [-1e30])])
    assert_rows_equal(
        exact_top_k(vectors_df.filter("vec_id = 1"), vectors_df, 2),
        [(1, 1, 2, 2**63 - 1), (1, 2, 3, 1 - 2**63)],
    )


def test_cover_tree_satisfies_invariants_and_prunes_search():
    rng = np.random.default_rng(0)
    points = rng.integers(-1000, 1000, (40, 6))[
        rng.integers(40, size=20_000)
    ] + rng.integers(-30, 30, (20_000, 6))
    tree = build_cover_tree(np.arange(len(points)), points)
    for node in np.flatnonzero(tree.n_children > 1):
        children = tree.children(np.array([node]))
        centres = tree.centres(children)
        pairwise_distances = np.linalg.norm(centres[:, None] - centres, axis=2)[
            np.triu_indices(len(children), 1)
        ]
        assert tree.first_point[children[0]] == tree.first_point[node]
        assert pairwise_distances.min() > max(
            tree.radius[children].max(), tree.radius[node] / BASE - 1e-6
        )

    query_tree = build_cover_tree(-1 - np.arange(2000), points[:2000])
    search = DualTreeSearch(query_tree, tree, 5)
    assert search.scored < 0.25 * 2000 * len(points)
    assert (
        search.scores[::10]
        == -np.sort(-query_tree.points[::10] @ points.T, axis=1)[:, :5]
    ).all()


def test_approximate_search_recall_on_sample_data(spark, sample_data):
    rows = read_rows(sample_data, "embeddings", "vec_id", "embedding")
    assert_approx_neighbours(
        queries.approximate_neighbours(spark, sample_data), rows, 20, every=20
    )


def test_saved_index_handles_clusters_with_unequal_norms_and_duplicate_vectors(
    spark, tmp_path
):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(30, 16))[rng.integers(30, size=3000)] + rng.normal(
        scale=0.2, size=(3000, 16)
    )
    points *= rng.lognormal(sigma=0.5, size=(3000, 1))
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    vectors_df = create_vectors_df(spark, rows)
    build_graph_index(vectors_df, shard_rows=1500).write.parquet(
        str(tmp_path / "index")
    )
    index_df = spark.read.parquet(str(tmp_path / "index"))
    assert index_df.selectExpr("count(*)", "sum(size(ids))").first() == (2, 3000)
    assert_approx_neighbours(
        approximate_top_k(
            vectors_df.filter("vec_id % 50 = 0"), index_df, 10, block_rows=25
        ),
        rows,
        10,
        every=50,
    )


def test_approximate_search_is_exact_on_small_edge_case_input(spark):
    rows = [
        (1, [1e-30, 0.0]),
        (2, [-1.0, 1.0]),
        (3, [2.0]),
        (4, [1e30, 1.0, 5.0]),
        (5, [-1.0, 1.0]),
    ]
    vectors_df = add_conflicting_columns(
        create_vectors_df(
            spark, [*rows, rows[1], (6, [0.0, -0.0]), (7, []), *INVALID_VECTORS]
        )
    )
    assert_rows_equal(
        approximate_top_k(vectors_df, build_graph_index(vectors_df), 20),
        brute_force_knn(rows, 20),
    )


def test_hnsw_recall_on_full_shard_of_random_vectors():
    points = np.random.default_rng(0).normal(size=(SHARD_ROWS + 200, 64))
    query_points, points = np.split(
        points / np.linalg.norm(points, axis=1, keepdims=True), [200]
    )
    query_indices, neighbour_ids, _ = build_hnsw_graph(
        np.arange(SHARD_ROWS), points, degree=16, beam=64
    ).search(query_points, 20, SEARCH_BEAM_WIDTH)
    expected_ids = np.argsort(-query_points @ points.T, axis=1)[:, :20]
    assert (
        expected_ids[query_indices] == neighbour_ids[:, None]
    ).sum() >= 0.95 * expected_ids.size
