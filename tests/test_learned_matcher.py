"""Test the learned matcher's training, check for label leakage, and recompute its metrics from its output rows."""

import random
from pathlib import Path

import numpy as np
import pytest

from tallyforge.operators import matcher
from tallyforge.operators.linkage import Corpus
from tallyforge.plans import products, products_sql
from tallyforge.runtime import create_df_from_rows
from tallyforge.settings import BROADCAST_BYTES
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    recorded_work,
    run_sql,
    session_settings,
    get_expected_split,
    collect_tuples,
    write_data_dir,
)

INPUT_TABLES = "shop_catalog", "feed_catalog", "stop_words", "gold_lines"


def run_learn_matcher(spark, data_dir: str, output_dir: Path) -> dict:
    return products.learn_matcher(
        spark, *(f"{data_dir}/{name}.parquet" for name in INPUT_TABLES), str(output_dir)
    )


def write_ambiguous_match_data(directory: Path, wrong_test_labels: bool = False) -> str:
    """Write catalogs where each feed record matches two shop products on text and only price identifies the true match."""
    rng = random.Random(3)
    shop = []
    feed = []
    gold = []
    for k in range(300):
        prices, match_index = (10 + k, 10 * (10 + k)), rng.randrange(2)
        shop += [
            f"s{k}-{variant},lamp x{k},,acme,{price}.00"
            for variant, price in enumerate(prices)
        ]
        feed.append(
            f"f{k},X{k},,,{prices[match_index] * rng.uniform(0.9, 1.1):.2f} eur"
        )
        gold.append(
            f"s{k}-{match_index ^ (wrong_test_labels and get_expected_split(f'f{k}') == 'test')},f{k}"
        )
    return write_data_dir(
        directory, shop_catalog=shop, feed_catalog=feed, gold_lines=gold
    )


@pytest.fixture(scope="module")
def learned(spark, tmp_path_factory) -> dict:
    return run_learn_matcher(
        spark,
        write_ambiguous_match_data(tmp_path_factory.mktemp("alike")),
        tmp_path_factory.mktemp("matcher"),
    )


def test_candidates_are_classified_with_best_validation_cutoff(
    spark, any_data, tmp_path
):
    tables = run_learn_matcher(spark, any_data, tmp_path)
    candidates_df = tables["candidates"]
    assert_matches_sql(
        candidates_df.select("shop_id", "feed_id", "similarity"),
        any_data,
        products_sql.ALL_SIMILARITIES,
    )
    rows = candidates_df.collect()
    gold_pairs = {
        row[:2]
        for row in collect_tuples(run_sql(any_data, products_sql.GOLD_PAIR_SCORES))
    }
    assert all(
        row.split_name == get_expected_split(row.feed_id) and 0 <= row.probability <= 1
        for row in rows
    )
    probability_pcts = dict.fromkeys(gold_pairs, 0.0) | {
        row[:2]: round(100 * row.probability, 7) for row in rows
    }
    splits = {pair: get_expected_split(pair[1]) for pair in probability_pcts}

    def compute_f_measure(split_name: str, cutoff: int) -> float:
        predicted = {
            pair
            for pair, pct in probability_pcts.items()
            if pct >= cutoff and splits[pair] == split_name
        }
        return (
            2
            * len(predicted & gold_pairs)
            / max(
                len(predicted) + sum(splits[pair] == split_name for pair in gold_pairs),
                1,
            )
        )

    best_cutoff = max(
        range(100), key=lambda cutoff: round(compute_f_measure("validation", cutoff), 9)
    )
    assert tables["cutoff"].first().cutoff == best_cutoff / 100
    assert all(row.linked == (probability_pcts[row[:2]] >= best_cutoff) for row in rows)
    assert_rows_equal(tables["links"], [row[:-1] for row in rows if row.linked])
    reported_f_measure = (
        tables["test_measures"].filter("method = 'learned'").first().f_measure
    )
    assert (reported_f_measure or 0) == pytest.approx(
        compute_f_measure("test", best_cutoff)
    )


def test_price_disambiguates_identical_texts(learned):
    f_measures = dict(
        collect_tuples(learned["test_measures"].select("method", "f_measure"))
    )
    assert f_measures == pytest.approx({"learned": 1, "similarity": 2 / 3})
    weights_by_ratio = dict(
        collect_tuples(
            learned["matcher_weights"]
            .filter("comparison = 'price'")
            .select("agreement_from", "weight")
        )
    )
    assert weights_by_ratio[0.9] > weights_by_ratio[0.0] + 3


def test_predictions_are_independent_of_test_labels_and_large_input_code_paths(
    spark, learned, as_if_large, tmp_path
):
    mislabeled_tables = run_learn_matcher(
        spark,
        write_ambiguous_match_data(tmp_path, wrong_test_labels=True),
        tmp_path / "out",
    )
    assert_rows_equal(
        mislabeled_tables["candidates"],
        collect_tuples(learned["candidates"]),
        tolerance=1e-7,
    )


def test_probability_falls_back_to_similarity_without_gold_labels(spark, tmp_path):
    feed = [f"f{k},red lamp w{k},,,free" for k in range(20)]
    data_dir = write_data_dir(
        tmp_path, shop_catalog=["s,red lamp,,,"], feed_catalog=feed
    )
    rows = products.learned_product_matching(spark, data_dir).collect()
    assert len(rows) == 20 and all(
        row.probability == row.similarity and row.linked for row in rows
    )


def test_empty_or_invalid_attributes_are_null(spark):
    prices = {
        "12.50 eur": 12.5,
        "$1,299.00": 1299.0,
        "7,5": 7.5,
        "0": None,
        "": None,
        "call us": None,
        "9" * 400: None,
    }
    rows = [("shop", price, "The X200 lamp lamp", "the", price) for price in prices]
    schema = "catalog_name string, record_id string, title string, manufacturer string, price string"
    attributes_df = matcher.extract_attributes(
        create_df_from_rows(spark, rows, schema),
        create_df_from_rows(spark, [("the",)], "word string"),
    )
    assert_rows_equal(
        attributes_df,
        [
            ("shop", text, price, ["x200", "lamp"], None, ["x200"])
            for text, price in prices.items()
        ],
    )


def test_gradient_is_zero_at_fitted_weights(spark):
    rng = np.random.default_rng(1)
    names = [comparison.name for comparison in matcher.COMPARISONS]
    levels = np.column_stack(
        [
            rng.integers(comparison.levels, size=3000)
            for comparison in matcher.COMPARISONS
        ]
    )
    labels = rng.random(3000) < levels[:, 0] / 20
    rows = [
        ("train", bool(label), dict(zip(names, row)))
        for label, row in zip(labels, levels.tolist())
    ]
    schema = f"split_name string, is_gold boolean, levels struct<{', '.join(f'{name}: int' for name in names)}>"
    weights = matcher.fit_matcher(
        create_df_from_rows(spark, rows, schema), l2=2.0
    ).weights
    errors = (
        1
        / (
            1
            + np.exp(
                -sum(
                    weights[name][comparison_levels]
                    for name, comparison_levels in zip(names, levels.T)
                )
            )
        )
        - labels
    )
    for name, comparison_levels in zip(names, levels.T):
        for level, weight_delta in enumerate(np.diff(weights[name], prepend=0)):
            assert errors[
                comparison_levels >= level
            ].sum() + 2.0 * weight_delta == pytest.approx(0, abs=1e-5)


def test_attributes_are_not_shuffled_with_every_candidate(spark):
    id_exprs = "IF(id < 400, 'shop', 'feed') AS catalog_name", "string(id) AS record_id"
    corpus = Corpus.of(spark.range(800).selectExpr(*id_exprs, "'lamp' AS record_text"))
    title_expr = "transform(sequence(1, 12), n -> md5(concat(id, ' ', n))) AS title"
    other_exprs = (
        "array('acme') AS manufacturer",
        "array('m1') AS model_numbers",
        "5D AS price",
    )
    attributes_df = spark.range(800).selectExpr(*id_exprs, title_expr, *other_exprs)
    gold_df = spark.sql("SELECT '0' shop_id, '400' feed_id")
    shuffle_conf = {BROADCAST_BYTES.key: 100_000, "spark.sql.shuffle.partitions": 200}
    with session_settings(spark, shuffle_conf), recorded_work(spark) as metrics:
        pattern_counts = (
            matcher.compare_candidates(corpus, attributes_df, gold_df)
            .groupBy("levels", "is_gold")
            .count()
            .collect()
        )
    levels = (13, 6, 1, 1, 2, 2, 6)
    assert sorted(pattern_counts) == [(levels, False, 400**2 - 1), (levels, True, 1)]
    assert metrics.shuffled_bytes < 50 * 400**2
