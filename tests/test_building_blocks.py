"""Test joins, ordering, splits, sketches and array expressions against plain Python reference results."""

import random
import re
from collections import Counter
from itertools import accumulate
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyforge.functions import arrays
from tallyforge.functions.series import sum_by_block, sum_by_phase
from tallyforge.operators import sketches, tfidf, traffic
from tallyforge.operators.joins import lookup_join, measure_table_bytes, tiled_join
from tallyforge.operators.ordering import add_global_row_numbers
from tallyforge.operators.splits import split_dataset
from tallyforge.plans import clicks, ingest_sql, weblog
from tallyforge.runtime import (
    materialize,
    make_scratch_path,
    get_shared_dir,
    create_df_from_rows,
)
from tallyforge.settings import PAIRS_PER_TILE
from tallyforge.sources.readers import read_requests
from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    run_sql,
    session_settings,
    get_expected_split,
    collect_tuples,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}


def get_largest_partition_share(df) -> float:
    partition_sizes = Counter(collect_tuples(df.select(F.spark_partition_id())))
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_lookup_join_avoids_partition_skew_on_hot_keys(spark, as_if_large, how):
    key_expr = "CASE WHEN id % 5 < 2 THEN 1 WHEN id % 5 < 4 THEN -1 WHEN id % 7 > 0 THEN id % 91 END AS key"
    skewed_df = spark.range(3000, numPartitions=8).selectExpr("id", key_expr)
    lookup_df = spark.range(60).selectExpr("id AS key", "-id AS value")
    with session_settings(spark, NO_COALESCE_CONF):
        joined_df = lookup_join(skewed_df, lookup_df, ["key"], how)
        assert_rows_equal(
            joined_df, collect_tuples(skewed_df.join(lookup_df, "key", how))
        )
        assert get_largest_partition_share(joined_df) < 0.25


def test_lookup_join_broadcasts_only_when_measured_size_is_small(spark):
    lookup_df = spark.range(100).selectExpr(
        "id", "map('k', array(named_struct('text', repeat('x', 1000000)))) AS nested"
    )
    assert measure_table_bytes(lookup_df) == pytest.approx(
        (100_000_000, 1_000_000), rel=0.001
    )
    assert "SortMergeJoin" in get_executed_plan(
        lookup_join(spark.range(5), lookup_df, ["id"])
    )
    assert "SortMergeJoin" not in get_executed_plan(
        lookup_join(spark.range(5), lookup_df.select("id"), ["id"])
    )


def test_tiled_join_distributes_hot_key_output_across_partitions(spark):
    left_df, right_df = (
        spark.range(300).selectExpr(f"id AS {name}", "greatest(id, 199) AS key")
        for name in "ab"
    )
    with session_settings(spark, {PAIRS_PER_TILE.key: 400}):
        joined_df = tiled_join(left_df, right_df, ["key"])
    assert_rows_equal(joined_df, collect_tuples(left_df.join(right_df, "key")))
    assert get_largest_partition_share(joined_df) < 0.25


def test_tiled_join_salts_key_skewed_on_one_side(spark):
    left_df = spark.range(900).selectExpr("id AS a", "greatest(id, 890) AS key")
    right_df = spark.range(895, 905).toDF("key")
    with session_settings(spark, {PAIRS_PER_TILE.key: 400}):
        joined_df = tiled_join(left_df, right_df, ["key"])
    assert_rows_equal(joined_df, [(key, key) for key in range(895, 900)])
    assert re.search(r"hashpartitioning\(key#\w+, _row#", get_executed_plan(joined_df))


def test_row_numbers_and_running_totals_span_partitions(spark):
    keys = random.Random(2).sample(range(10_000), 2000)
    df = create_df_from_rows(
        spark, [(key, key % 7) for key in keys], "key bigint, amount bigint"
    )
    sorted_keys = sorted(keys, reverse=True)
    amounts = [key % 7 for key in sorted_keys]
    expected = list(zip(sorted_keys, amounts, range(1, 2001), accumulate(amounts)))
    with session_settings(spark, NO_COALESCE_CONF):
        numbered_df = add_global_row_numbers(
            df, [F.desc("key")], "place", first=1, totals=["amount"]
        )
        assert_rows_equal(numbered_df, expected)
        assert get_largest_partition_share(numbered_df) < 0.5


@pytest.mark.parametrize(
    ("weights", "seed", "cuts"),
    [((6, 2, 2), 0, (0.6, 0.8)), ((1, 0, 0), 3, (1, 1)), ((0, 1, 99), -4, (0, 0.01))],
)
def test_split_respects_weights_and_seed(spark, weights, seed, cuts):
    split_df = split_dataset(
        spark.range(2000, numPartitions=5).toDF("line_id"), weights, seed
    )
    assert_rows_equal(
        split_df, [(k, get_expected_split(k, seed, cuts)) for k in range(2000)]
    )


@pytest.mark.parametrize("weights", [(1, 1), (0, 0, 0), (2, -1, 1)])
def test_split_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        split_dataset(spark.range(1).toDF("line_id"), weights)


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.lists(st.integers(-3, 3), max_size=12), min_size=5, max_size=30))
def test_value_counts(spark, value_lists):
    df = create_df_from_rows(
        spark, [(values,) for values in value_lists], "v array<int>"
    )
    actual = [
        [tuple(entry) for entry in row[0]]
        for row in df.select(arrays.value_counts("v")).collect()
    ]
    assert actual == [sorted(Counter(values).items()) for values in value_lists]


def test_array_functions_return_expected_values(spark):
    vector = arrays.vector_literal(range(6))
    df = spark.sql("SELECT map('x', 2D, 'y', 3D) AS a, map('y', 5D, 'z', 7D) AS b")
    cases = [
        (sum_by_phase(vector, 2), [6, 9]),
        (sum_by_phase(vector, 3), [3, 5, 7]),
        (sum_by_block(vector, 3), [3, 12]),
        (sum_by_block(vector, 4), [6, 9]),
        (
            arrays.polynomial_expansion(arrays.vector_literal([2, 3])),
            [2, 3, 4, 6, 6, 9],
        ),
        (arrays.sparse_dot("a", "b"), 15),
    ]
    assert list(df.select(*(column for column, _ in cases)).first()) == [
        expected for _, expected in cases
    ]


@pytest.mark.parametrize("in_plan", [100, 1])
def test_stop_word_removal_preserves_token_order_and_duplicates(spark, in_plan):
    rows = [
        ("c", "1", "The fox, the FOX_2 & a fox!"),
        ("c", "2", "a"),
        ("c", "3", None),
    ]
    records_df = create_df_from_rows(
        spark, rows, "catalog_name string, record_id string, record_text string"
    )
    stop_words_df = create_df_from_rows(
        spark, [("the",), ("a",), ("a",), (None,), ("Fox",)], "word string"
    )
    filtered_df = tfidf.remove_stop_words(
        tfidf.with_tokens(records_df), stop_words_df, in_plan
    )
    assert_rows_equal(
        filtered_df,
        [("c", "1", ["fox", "fox_2", "fox"]), ("c", "2", []), ("c", "3", [])],
    )


def test_day_of_month_traffic_aggregates_across_months(spark, odd_data):
    request_counts_df = traffic.to_request_counts(
        read_requests(spark, f"{odd_data}/access_log.parquet")
    )
    expected_counts = Counter(
        row[4].day
        for row in collect_tuples(run_sql(odd_data, ingest_sql.TYPED_REQUESTS))
    )
    daily_df = traffic.compute_daily_host_traffic(
        request_counts_df, by_day_of_month=True
    )
    assert_rows_equal(
        daily_df.select("day_of_month", "requests"), expected_counts.items()
    )


def assert_distinct_estimates(actual_df, groups: dict[object, list]) -> None:
    rows = collect_tuples(actual_df)
    assert {key: count for key, count, _ in rows} == {
        key: len(values) for key, values in groups.items()
    }
    for key, _, estimate in rows:
        assert estimate == pytest.approx(len(set(groups[key])), rel=0.05, abs=2)


def test_approx_daily_hosts_is_within_tolerance(spark, any_data):
    hosts_by_period = {"all": []}
    for _, host, _, _, timestamp, *_ in collect_tuples(
        run_sql(any_data, ingest_sql.TYPED_REQUESTS)
    ):
        for period in ("all", timestamp.date().isoformat()):
            hosts_by_period.setdefault(period, []).append(host)
    assert_distinct_estimates(
        weblog.approx_daily_hosts(spark, any_data), hosts_by_period
    )


def test_approx_field_cardinality_is_within_tolerance(spark, any_data):
    values_by_field = {}
    for _, _, values in collect_tuples(run_sql(any_data, ingest_sql.TYPED_ADS)):
        for field_index, value in enumerate(values):
            values_by_field.setdefault(field_index, []).append(value)
    assert_distinct_estimates(
        clicks.approx_field_cardinality(spark, any_data), values_by_field
    )


def assert_heavy_hitters(actual_df, counts: Counter) -> None:
    total = counts.total()
    rows = collect_tuples(actual_df)
    assert {value for value, _, _ in rows} >= {
        value for value, count in counts.items() if count >= 0.01 * total
    }
    for value, estimate, reported_total in rows:
        assert reported_total == total and counts[value] >= 0.009 * total
        assert 0 <= counts[value] - estimate <= 0.001 * total


def test_approx_heavy_endpoints_is_within_tolerance(spark, any_data):
    counts = Counter(
        row[6] for row in collect_tuples(run_sql(any_data, ingest_sql.TYPED_REQUESTS))
    )
    assert_heavy_hitters(weblog.approx_heavy_endpoints(spark, any_data), counts)


def test_heavy_hitters_near_threshold_in_high_cardinality_column(spark):
    value_expr = "CASE WHEN id % 100 = 0 THEN 'just enough' WHEN id % 113 = 0 THEN 'too few' ELSE string(id) END AS v"
    df = spark.range(200_000, numPartitions=3).selectExpr(value_expr)
    assert_heavy_hitters(
        sketches.find_heavy_hitters(df, "v"), Counter(v for (v,) in collect_tuples(df))
    )


def test_scratch_data_uses_configured_directory(spark):
    assert make_scratch_path(spark).startswith(get_shared_dir(spark))
    assert materialize(spark.range(3)).count() == 3
    assert get_shared_dir(spark) in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_shared_checkpoint_directory():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
