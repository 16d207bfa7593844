import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tallyforge.llm import queries
from tallyforge.llm.components import build_spanning_edges
from tallyforge.llm.hyperminhash import SketchBatch, compute_sketches
from tallyforge.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tallyforge.operators.components import connected_components
from tallyforge.runtime import create_df_from_rows
from tests.llm.corpus import (
    create_docs_df,
    apply_random_edits,
    generate_text,
    read_rows,
    add_conflicting_columns,
    words,
)
from tests.support import assert_rows_equal


def build_union_find(edges):
    parent = {}

    def find(node):
        while parent.get(node, node) != node:
            node = parent[node]
        return node

    for left, right in edges:
        min_root, max_root = sorted((find(left), find(right)))
        parent[max_root] = min_root
    return find


def brute_force_near_duplicates(rows, shingle_size, threshold_percent=80):
    shingle_sets = []
    inverted_index = defaultdict(list)
    for row_index, (doc_id, text) in enumerate(rows):
        tokens = (text or "").encode().lower().split()
        shingle_sets.append(
            {
                tuple(tokens[k : k + shingle_size])
                for k in range(max(len(tokens) - shingle_size + 1, 1))
                if tokens
            }
        )
        for shingle in shingle_sets[-1] if doc_id is not None else ():
            inverted_index[shingle].append(row_index)
    intersection_sizes = Counter(
        pair
        for row_indices in inverted_index.values()
        for pair in combinations(row_indices, 2)
    )
    similar_pairs = [
        (a, b)
        for (a, b), count in intersection_sizes.items()
        if 100 * count >= threshold_percent * len(shingle_sets[a] | shingle_sets[b])
    ]
    find = build_union_find((rows[a][0], rows[b][0]) for a, b in similar_pairs)
    return [
        (doc_id, len(shingles), find(doc_id), find(doc_id) == doc_id)
        for (doc_id, _), shingles in zip(rows, shingle_sets)
    ]


def test_sample_document_groups_match_brute_force(spark, sample_data):
    expected = brute_force_near_duplicates(
        read_rows(sample_data, "documents", "doc_id", "text"), 4
    )
    assert_rows_equal(queries.near_duplicates(spark, sample_data), expected)


def test_edge_case_rows_and_threshold_boundary(spark):
    long_doc_words = words(1, 300_000)
    boundary_words = words(2, 13)
    texts = [
        None,
        "",
        " \t\n",
        "",
        "a b c",
        "A\tB  c",
        "a b b c",
        "É",
        "é",
        " ".join(long_doc_words),
        apply_random_edits(long_doc_words, 50, 3),
    ]
    # 10, 8 and 6 shingles: Jaccard similarity is exactly 80% for the first two and 75% for the last two.
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:11]),
        " ".join(boundary_words[:9]),
        "x " * 500,
        "x x x x",
    ]
    rows = [
        *enumerate(texts),
        (4, "a b c"),
        (None, "a b c"),
        (-5, "é"),
        (30, "É"),
        (30, "x x x x x"),
    ]
    groups_df = find_near_duplicate_groups(
        add_conflicting_columns(create_docs_df(spark, rows)), SimilarityConfig(4)
    )
    assert_rows_equal(groups_df, brute_force_near_duplicates(rows, 4))


def test_groups_larger_than_block_size_match_brute_force(spark, as_if_large):
    original_words = words(1, 120)
    sliding_window_words = words(2, 400)
    shared_passage = generate_text(3, 70)
    texts = [apply_random_edits(original_words, seed % 6, seed) for seed in range(150)]
    texts += [
        " ".join(sliding_window_words[start : start + 100])
        for start in range(0, 300, 8)
    ]
    texts += [
        f"{shared_passage} {generate_text(seed, 8 + seed % 9)}"
        for seed in range(1000, 1080)
    ]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    assert_rows_equal(
        find_near_duplicate_groups(create_docs_df(spark, rows), block_size=16),
        brute_force_near_duplicates(rows, 5),
    )


def test_deduplication_keeps_one_row_per_group_and_all_columns(spark):
    original_words = words(1, 200)
    rows = [
        (1, " ".join(original_words)),
        (1, " ".join(original_words)),
        (2, apply_random_edits(original_words, 1, 2)),
        (3, None),
        (None, "a"),
    ]
    docs_df = add_conflicting_columns(create_docs_df(spark, [*rows, rows[2]]))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"), [rows[0], rows[3], rows[4]]
    )


def test_connected_components_of_path_and_star_graphs_across_partitions(spark):
    rng = random.Random(0)
    path_nodes = rng.sample(range(150), 150)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((999, leaf) for leaf in range(200, 320)),
        (7, 7),
        (-1, 2**62),
    ]
    find = build_union_find(edges)
    components_df = connected_components(
        create_df_from_rows(spark, edges, "a bigint, b bigint"), links_per_task=50
    )
    assert_rows_equal(
        components_df,
        {(node, find(node)) for edge in edges for node in edge if find(node) != node},
    )


def test_spanning_edges_are_independent_of_row_order(spark):
    for nodes in ([3, 1, 2], [2, 3, 1]):
        members_df = create_df_from_rows(
            spark,
            [(0, node, 1) for node in nodes],
            "group bigint, node bigint, weight int",
        )
        assert_rows_equal(
            build_spanning_edges(
                members_df, lambda tile: lambda index, candidates: candidates, 10
            ),
            [(2, 1), (3, 1)],
        )


@pytest.mark.parametrize("size", [10, 1_000, 100_000])
@pytest.mark.parametrize("similarity", [0.0, 0.8])
def test_jaccard_estimates_are_unbiased(size, similarity):
    rng = np.random.default_rng(size)
    num_shared = round(size * similarity)
    estimates = []
    for _ in range(100):
        hashes = rng.integers(2**64, size=size, dtype=np.uint64)
        hash_sets = [
            np.sort(np.append(hashes[:num_shared], hashes[num_shared + offset :: 2]))
            for offset in (0, 1)
        ]
        sketches = SketchBatch(
            [row.tobytes() for row in compute_sketches(hash_sets)],
            np.array(list(map(len, hash_sets))),
        )
        estimates.append(sketches.jaccard(0, np.array([1]))[0])
    assert np.mean(estimates) == pytest.approx(
        similarity, abs=0.008 if similarity else 0.0002
    )
