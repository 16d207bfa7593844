import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyforge.llm import queries
from tallyforge.llm.mixing import MixtureConfig, mix_sources, compute_source_weights
from tallyforge.runtime import create_df_from_rows
from tests.llm.corpus import generate_text, read_rows, add_conflicting_columns
from tests.support import collect_tuples

SOURCE_SIZES = np.array([1_000_000, 50_000, 20_000, 400])
SOURCES = ["hot"] * 14 + ["mid"] * 4 + ["rare", None]
ROWS = [
    (doc_id, generate_text(doc_id, 5 + doc_id % 23), SOURCES[doc_id % 20])
    for doc_id in range(2000)
]


def create_source_docs_df(spark, rows):
    return create_df_from_rows(spark, rows, "doc_id bigint, text string, source string")


def grid_search_weights(sizes, mix):
    weights = sizes ** np.linspace(0, 1, 200_001)[:, None]
    weights /= weights.sum(axis=1, keepdims=True)
    meets_entropy_target = (
        -(weights * np.log(weights)).sum(axis=1)
        >= mix.entropy * math.log(len(sizes)) - 1e-12
    )
    within_max_epochs = (weights * mix.budget * sizes.sum() / sizes).max(
        axis=1
    ) <= mix.max_epochs + 1e-12
    return weights[
        max(
            np.flatnonzero(meets_entropy_target)[-1],
            np.flatnonzero(within_max_epochs)[0],
        )
    ]


def assert_sample_matches_mix(sampled_df, rows, mix):
    tokens_by_source = Counter()
    for _, text, source in rows:
        tokens_by_source[source] += len(text.split())
    max_doc_tokens = max(len(text.split()) for _, text, _ in rows)
    rows_by_source = defaultdict(list)
    for row in sampled_df.orderBy("token_offset").collect():
        rows_by_source[row.source].append(row)

    for (source, source_tokens), weight in zip(
        tokens_by_source.items(),
        grid_search_weights(np.array(list(tokens_by_source.values())), mix),
    ):
        source_rows, quota = (
            rows_by_source[source],
            weight * mix.budget * tokens_by_source.total(),
        )
        assert (
            abs(sum(row.n_tokens for row in source_rows) - quota)
            <= max_doc_tokens / 2 + 2
        )
        assert [row.token_offset for row in source_rows] == [
            0,
            *np.cumsum([row.n_tokens for row in source_rows[:-1]]),
        ]
        assert all(
            row.epoch == row.token_offset // source_tokens < mix.max_epochs
            for row in source_rows
        )
        assert len({(row.doc_id, row.epoch) for row in source_rows}) == len(source_rows)
    return rows_by_source


@pytest.mark.parametrize(
    "mix",
    [
        MixtureConfig(0.6, max_epochs=1000),
        MixtureConfig(1, max_epochs=4),
        MixtureConfig(0.1),
        MixtureConfig(1, max_epochs=1000),
        MixtureConfig(1, 1, 1),
    ],
    ids=str,
)
def test_weights_meet_entropy_target_or_epoch_limit(spark, mix):
    totals_df = create_df_from_rows(
        spark, enumerate(SOURCE_SIZES.tolist()), "source int, source_tokens bigint"
    )
    weights = [
        weight
        for _, weight in sorted(
            collect_tuples(
                compute_source_weights(totals_df, mix).select("source", "weight")
            )
        )
    ]
    assert weights == pytest.approx(
        grid_search_weights(SOURCE_SIZES, mix), rel=1e-4
    ) and sum(weights) == pytest.approx(1)


def test_sample_data_mixture_matches_source_weights(spark, sample_data):
    rows = read_rows(sample_data, "documents", "doc_id", "text", "source")
    assert_sample_matches_mix(
        queries.source_mixture(spark, sample_data), rows, MixtureConfig()
    )


def test_downsamples_hot_source_and_upsamples_rare_sources_in_new_order_each_epoch(
    spark, request
):
    mix = MixtureConfig(entropy=0.95, max_epochs=3, budget=1, block_tokens=200)
    sampled_df = mix_sources(create_source_docs_df(spark, ROWS), mix)
    rare_rows = assert_sample_matches_mix(sampled_df, ROWS, mix)["rare"]
    first_epoch_ids, second_epoch_ids = (
        [row.doc_id for row in rare_rows if row.epoch == epoch] for epoch in (0, 1)
    )
    assert first_epoch_ids != second_epoch_ids and sorted(first_epoch_ids) == sorted(
        second_epoch_ids
    )

    expected = Counter(collect_tuples(sampled_df.drop("weight")))
    request.getfixturevalue("as_if_large")
    assert (
        Counter(
            collect_tuples(
                mix_sources(
                    create_source_docs_df(spark, ROWS[::-1]).repartition(5), mix
                ).drop("weight")
            )
        )
        == expected
    )


def test_heavily_duplicated_row_is_spread_across_blocks(spark):
    rows = [*ROWS, *[(None, generate_text(0, 10), "hot")] * 1000]
    mix = MixtureConfig(entropy=0, max_epochs=1, budget=1, block_tokens=500)
    sampled_rows = (
        mix_sources(create_source_docs_df(spark, rows), mix).drop("weight").collect()
    )
    assert Counter(row[:3] for row in sampled_rows) == Counter(rows)
    assert (
        max(Counter(row.block for row in sampled_rows if row.doc_id is None).values())
        < 50
    )

    hot_spans = sorted(
        (row.token_offset, row.n_tokens) for row in sampled_rows if row.source == "hot"
    )
    assert [offset for offset, _ in hot_spans] == [
        0,
        *np.cumsum([n_tokens for _, n_tokens in hot_spans[:-1]]),
    ]
    resampled_rows = (
        mix_sources(create_source_docs_df(spark, rows[::-1]).repartition(5), mix)
        .drop("weight")
        .collect()
    )
    assert Counter(resampled_rows) == Counter(sampled_rows)


def test_edge_case_rows(spark):
    rows = [
        (1, None, "a"),
        (2, " ", "b"),
        (3, "x y", "a"),
        (3, "x y", "a"),
        (None, "z", "a"),
    ]
    rows += [(4, generate_text(1, 300_000), "a")]
    sampled_df = mix_sources(
        add_conflicting_columns(create_source_docs_df(spark, rows)),
        MixtureConfig(budget=2),
    )
    expected = {(3, 2, "extra"): 4, (None, 1, "extra"): 2, (4, 300_000, "extra"): 2}
    assert (
        Counter(collect_tuples(sampled_df.select("doc_id", "n_tokens", "origin")))
        == expected
    )


def test_explicit_token_counts_override_word_counts(spark):
    sampled_df = mix_sources(
        create_source_docs_df(spark, [(7, "a b", "a"), (0, "c", "b")]),
        MixtureConfig(budget=1),
        tokens=F.col("doc_id"),
    )
    assert collect_tuples(sampled_df.select("doc_id", "n_tokens", "weight")) == [
        (7, 7, 1.0)
    ]


def test_budget_exceeding_max_epochs_raises():
    with pytest.raises(ValueError, match="max_epochs"):
        MixtureConfig(max_epochs=2, budget=3)
