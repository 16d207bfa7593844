"""Test entity resolution against a plain Python connected-components reference."""

import pytest

from tallyforge.operators.components import connected_components
from tallyforge.operators.copies import Copies
from tallyforge.operators.entities import resolve_entities
from tallyforge.operators.linkage import Corpus
from tallyforge.plans import ingest_sql, products, products_sql
from tallyforge.runtime import create_df_from_rows
from tallyforge.settings import BROADCAST_BYTES
from tests.support import (
    assert_rows_equal,
    recorded_work,
    run_sql,
    session_settings,
    collect_tuples,
)

RECORDS_SCHEMA = "catalog_name string, record_id string, record_text string"


def compute_expected_entities(data_dir: str) -> list[tuple]:
    records = collect_tuples(
        run_sql(data_dir, ingest_sql.CURRENT_RECORDS).select(
            ["catalog_name", "record_id"]
        )
    )
    components = {record: {record} for record in records}
    for shop_id, feed_id, similarity, _, outcome in collect_tuples(
        run_sql(data_dir, products_sql.BEST_THRESHOLD_LINKS)
    ):
        if outcome != "false_neg" and similarity > 0:
            merged = components["shop", shop_id] | components["feed", feed_id]
            components |= dict.fromkeys(merged, merged)
    return [
        (
            *record,
            min(map(":".join, members)),
            *(
                sum(name == catalog for name, _ in members)
                for catalog in ("shop", "feed")
            ),
        )
        for record, members in components.items()
    ]


def test_entities_are_connected_components_of_links(spark, any_data):
    assert_rows_equal(
        products.product_entities(spark, any_data), compute_expected_entities(any_data)
    )


def test_large_input_code_paths_produce_same_entities(spark, odd_data, as_if_large):
    assert_rows_equal(
        products.product_entities(spark, odd_data), compute_expected_entities(odd_data)
    )


@pytest.mark.parametrize("threshold_pct", [0, 30])
def test_long_chain_forms_one_entity_and_unlinked_duplicates_stay_separate(
    spark, threshold_pct
):
    chain = [(("shop", "feed")[k % 2], str(k), f"w{k} w{k + 1}") for k in range(300)]
    unlinked = [("shop", "a", "twin"), ("shop", "b", "twin"), ("feed", "a", "")]
    entities_df = resolve_entities(
        Corpus.of(create_df_from_rows(spark, chain + unlinked, RECORDS_SCHEMA)),
        threshold_pct,
    )
    singletons = [
        ("shop", "a", "shop:a", 1, 0),
        ("shop", "b", "shop:b", 1, 0),
        ("feed", "a", "feed:a", 0, 1),
    ]
    assert_rows_equal(
        entities_df,
        [(catalog, record_id, "feed:1", 150, 150) for catalog, record_id, _ in chain]
        + singletons,
    )


@pytest.mark.parametrize(
    ("threshold_pct", "sizes"),
    [(0, {20_000: 2, 1: 20_000}), (50, {20_000: 1, 1: 40_000})],
)
def test_skewed_text_or_token_does_not_cause_pair_explosion(
    spark, threshold_pct, sizes
):
    text_expr = "CASE k % 3 WHEN 0 THEN 'same text' WHEN 1 THEN concat('hot m', k) ELSE concat('m', k) END AS record_text"
    ids_df = spark.range(60_000).selectExpr(
        "id AS k", "explode(array('shop', 'feed')) AS catalog_name"
    )
    corpus = Corpus.of(
        ids_df.selectExpr("catalog_name", "string(k) AS record_id", text_expr)
    )
    entities_df = (
        resolve_entities(corpus, threshold_pct)
        .select("entity_id", "shop_records")
        .distinct()
    )
    assert dict(collect_tuples(entities_df.groupBy("shop_records").count())) == sizes


def test_connected_components_spanning_multiple_tasks(spark):
    links_df = create_df_from_rows(
        spark, [(k + 2, k) for k in range(60)], "a bigint, b bigint"
    )
    assert_rows_equal(
        connected_components(links_df, links_per_task=30),
        [(k, k % 2) for k in range(2, 62)],
    )


def test_long_ids_are_not_shuffled_with_tokens_or_pairs(spark):
    num_records, id_length = 300, 3200
    id_expr = f"array_join(transform(sequence(1, {id_length // 32}), n -> md5(concat(id, '/', n))), '') AS record_id"
    text_expr = "array_join(transform(sequence(1, 20), n -> concat('w', pmod(hash(id, n), 500))), ' ') AS record_text"
    corpus = Corpus.of(
        spark.range(num_records).selectExpr(
            "IF(id % 2 = 0, 'shop', 'feed') AS catalog_name", id_expr, text_expr
        )
    )
    assert corpus.copies.largest_group() == 1
    with recorded_work(spark) as metrics:
        sizes = collect_tuples(
            resolve_entities(corpus, 1).select("shop_records", "feed_records")
        )
    assert sizes == [(num_records // 2, num_records // 2)] * num_records
    assert metrics.shuffled_bytes < 6 * num_records * id_length


def test_unique_vectors_are_not_shuffled(spark):
    num_records, num_tokens = 2000, 40
    text_expr = f"concat_ws(' ', transform(sequence(1, {num_tokens}), n -> string(pmod(hash(id % 1990, n), 500)))) AS record_text"
    id_exprs = (
        "IF(id % 2 = 0, 'shop', 'feed') AS catalog_name",
        "string(id) AS record_id",
    )
    vectors_df = Corpus.of(
        spark.range(num_records).selectExpr(*id_exprs, text_expr)
    ).vectors
    with recorded_work(spark) as metrics:
        duplicate_groups = Copies.among(vectors_df)
    assert_rows_equal(
        duplicate_groups.distinct.groupBy("copies").count(), [(1, 1980), (2, 10)]
    )
    assert metrics.shuffled_bytes < 2 * num_records * num_tokens


@pytest.mark.parametrize("broadcast_bytes", [0, 200, BROADCAST_BYTES.default])
def test_deduplication_of_edge_case_records_is_independent_of_broadcast_limit(
    spark, broadcast_bytes
):
    shop = [
        ("b", "red lamp"),
        ("a", "lamp red"),
        (None, "red lamp"),
        ("c", "lamp"),
        ("d", None),
        ("e", ""),
    ]
    feed = [
        ("a", "red lamp"),
        ("b", "lamp"),
        ("c", "lamp"),
        (None, "red"),
        ("twice", "red"),
        ("twice", "red"),
    ]
    records = [("shop", *row) for row in shop] + [("feed", *row) for row in feed]
    vectors_df = Corpus.of(create_df_from_rows(spark, records, RECORDS_SCHEMA)).vectors
    with session_settings(spark, {BROADCAST_BYTES.key: broadcast_bytes}):
        distinct_df = Copies.among(vectors_df).distinct
    groups = {
        "shop": [("a", 3), ("c", 1)],
        "feed": [("a", 1), ("b", 2), (None, 1), ("twice", 1)],
    }
    expected = [(catalog, *group) for catalog in groups for group in groups[catalog]]
    assert_rows_equal(
        distinct_df.select("catalog_name", "record_id", "copies"), expected
    )
    assert distinct_df.select("group_number").distinct().count() == len(expected)
