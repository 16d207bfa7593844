"""Test record matching, including skewed data where one token or text appears in a third of all records."""

import math
import random
from collections import Counter

import pytest

from tallyforge.operators import linkage
from tallyforge.operators.linkage import Corpus
from tallyforge.operators.similarity import MatchIndex, accumulate_cosines
from tallyforge.plans import products, products_sql
from tallyforge.runtime import create_df_from_rows
from tallyforge.settings import BROADCAST_BYTES, PAIRS_PER_TILE
from tallyforge.sources.readers import read_catalogs
from tallyforge.streaming import results_sql
from tallyforge.streaming.products import stream_product_matching
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    name_of,
    recorded_work,
    session_settings,
    collect_tuples,
    write_data_dir,
    write_text,
)

ONE_THIRD_ROW_COUNT = 20_000


@pytest.fixture(scope="module")
def skewed(spark) -> Corpus:
    """Build a corpus whose records cycle through a shared text, a hot token plus a model number, and a model number alone.

    This yields 800 million candidate pairs, so a test that materialized them would not finish.
    """
    text_expr = "CASE k % 3 WHEN 0 THEN 'same text' WHEN 1 THEN concat('hot m', k) ELSE concat('m', k) END AS record_text"
    ids_df = spark.range(3 * ONE_THIRD_ROW_COUNT).selectExpr(
        "id AS k", "explode(array('shop', 'feed')) AS catalog_name"
    )
    return Corpus.of(
        ids_df.selectExpr("catalog_name", "string(k) AS record_id", text_expr)
    )


@pytest.fixture(scope="module")
def wordy(spark) -> Corpus:
    """Build a corpus where record k of each catalog has the same model number and 40 common tokens weighted too low to decide a match."""
    tokens_expr = "transform(sequence(1, 40), n -> concat('w', n, '_', pmod(hash(catalog_name, k, n), 10)))"
    ids_df = spark.range(2000).selectExpr(
        "id AS k", "explode(array('shop', 'feed')) AS catalog_name"
    )
    text_expr = f"concat_ws(' ', concat('m', k), {tokens_expr}) AS record_text"
    return Corpus.of(
        ids_df.selectExpr("catalog_name", "string(k) AS record_id", text_expr)
    )


@pytest.fixture
def gold(spark):
    return create_df_from_rows(
        spark,
        [("0", "3"), ("1", "1"), ("1", "4"), ("1", "2")],
        "shop_id string, feed_id string",
    )


def test_histogram_counts_pairs_without_materializing_them(skewed, gold):
    identical_pairs = ONE_THIRD_ROW_COUNT**2 + 2 * ONE_THIRD_ROW_COUNT
    low_score_pairs = ONE_THIRD_ROW_COUNT**2 - ONE_THIRD_ROW_COUNT
    nonempty_bins_df = linkage.score_histogram(skewed, gold).filter("candidates > 0")
    assert_rows_equal(
        nonempty_bins_df,
        [
            (0, low_score_pairs, low_score_pairs - 1, 2),
            (100, identical_pairs, identical_pairs - 2, 2),
        ],
    )


def test_best_match_breaks_ties_between_duplicates_by_smallest_id(skewed):
    expected = [
        (str(k), str(k if k % 3 else 0), 1.0, k % 3 > 0 or k == 0)
        for k in range(3 * ONE_THIRD_ROW_COUNT)
    ]
    assert_rows_equal(linkage.find_mutual_best_matches(skewed), expected)


@pytest.mark.parametrize("common", ["acme", "acme steel widget"])
def test_candidate_count_scales_linearly_with_tied_records(spark, tmp_path, common):
    for size in (200, 400):
        # Every "g" feed record scores equally against all shop records, and no two records are duplicates.
        shop = [f"s{k},{common} m{k},,," for k in range(size)]
        feed = [f"f{k},m{k},,," for k in range(size)] + [
            f"g{k},{common}{f' x{k}' * (k + 1)},,," for k in range(size)
        ]
        data_dir = write_data_dir(tmp_path, shop_catalog=shop, feed_catalog=feed)
        records_df = read_catalogs(
            spark,
            f"{data_dir}/shop_catalog.parquet",
            f"{data_dir}/feed_catalog.parquet",
        )
        targets_df, probes_df = linkage.split_by_catalog(Corpus.of(records_df).vectors)
        assert MatchIndex.of(targets_df).contenders(probes_df).count() == 2 * size
    assert_matches_sql(
        products.best_match_per_record(spark, data_dir),
        data_dir,
        products_sql.BEST_MATCHES,
    )


def test_index_build_does_not_shuffle_target_terms(spark, wordy):
    with recorded_work(spark) as metrics:
        MatchIndex.of(linkage.split_by_catalog(wordy.vectors)[0])
    assert metrics.shuffled_bytes < 4 * 2000 * 41


def test_low_weight_probe_terms_are_pruned_before_shuffle(spark, wordy):
    targets_df, probes_df = linkage.split_by_catalog(wordy.vectors)
    index = MatchIndex.of(targets_df)
    with recorded_work(spark) as metrics:
        assert_rows_equal(
            index.contenders(probes_df), [(str(k), str(k)) for k in range(2000)]
        )
    assert metrics.shuffled_bytes < 15 * 2000 * 41


@pytest.mark.parametrize("broadcast_bytes", [0, BROADCAST_BYTES.default])
def test_best_match_does_not_require_rarest_token(spark, tmp_path, broadcast_bytes):
    shop = ["s1,rare a b c d e f,,,", "s2,red lamp,,,", "s3,red lamp shade,,,"]
    feed = ["f1,rare red lamp,,,", "f2,rare red red red red,,,"]
    data_dir = write_data_dir(tmp_path, shop_catalog=shop, feed_catalog=feed)
    with session_settings(spark, {BROADCAST_BYTES.key: broadcast_bytes}):
        matches_df = stream_product_matching(spark, data_dir)
    assert_rows_equal(
        matches_df.select("feed_id", "shop_id"), [("f1", "s2"), ("f2", "s2")]
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (products.best_match_per_record, products_sql.BEST_MATCHES),
        (stream_product_matching, results_sql.BEST_SHOP_MATCHES),
    ],
    ids=name_of,
)
def test_best_matches_with_long_empty_and_relisted_records(spark, tmp_path, query, sql):
    # All listings are synthetic, including the null and malformed lines.
    long_text = " ".join(f"w{k}" for k in range(1200))
    edge_cases = [
        None,
        "",
        '"broken',
        ",no id,,,",
        "empty,,,,",
        "both,sofa,,,",
        "both,red lamp,,,",
        "both,red lamp,,,",
    ]
    shop = [
        *edge_cases,
        *(f"s{k},{long_text} m{k},,," for k in range(3)),
        "short,w1 w2 red,,,",
    ]
    feed = [
        *edge_cases,
        f"long,{long_text},,,",
        *(f"f{k},m{k},,," for k in range(3)),
        "short,w1 w3,,,",
        "alone,rug,,,",
    ]
    data_dir = write_data_dir(tmp_path, shop_catalog=shop, feed_catalog=feed)
    assert_matches_sql(query(spark, data_dir), data_dir, sql)


def test_reworded_relisting_has_low_similarity(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path, shop_catalog=["p,walnut dining table acme,,,", "p,acme,,,"]
    )
    # Across the two texts, "acme" has an IDF of 1 and the other three tokens each have an IDF of 2.
    assert_rows_equal(
        products.relisting_similarity(spark, data_dir),
        [("shop", "p", 2, 1 / math.sqrt(1 + 3 * 2**2))],
    )


def test_index_entry_counts_and_named_pair_scores(spark, tmp_path):
    inputs = {
        "shop": ["s1,red red kettle,,,", "s2,the lamp,,,"],
        "feed": ["f1,lamp,,,"],
        "stop_words": ["the"],
    }
    paths = {
        name: write_text(tmp_path / name, lines) for name, lines in inputs.items()
    } | {"output": f"{tmp_path}/out"}
    assert_rows_equal(
        products.index_catalogs(spark, **paths)["index_entries"],
        [("shop", 3), ("feed", 1)],
    )
    pairs_path = write_text(tmp_path / "pairs", ["s1,f1", "s2,f1", "s9,f1"])
    scores_df = products.score_named_pairs(spark, **paths, pairs=pairs_path)[
        "pair_scores"
    ]
    assert_rows_equal(
        scores_df,
        [("s1", "f1", True, 0.0), ("s2", "f1", True, 1.0), ("s9", "f1", False, 0.0)],
    )


def test_mean_similarity_over_all_pairs(skewed, gold):
    low_score = 3**2 / (3**2 + (3 * ONE_THIRD_ROW_COUNT) ** 2)
    total_score = math.fsum(
        [
            ONE_THIRD_ROW_COUNT**2,
            2 * ONE_THIRD_ROW_COUNT,
            (ONE_THIRD_ROW_COUNT**2 - ONE_THIRD_ROW_COUNT) * low_score,
        ]
    )
    non_gold_count = 9 * ONE_THIRD_ROW_COUNT**2 - 4
    expected = [
        ("gold", 4, (2 + low_score) / 4),
        ("other", non_gold_count, (total_score - 2 - low_score) / non_gold_count),
    ]
    assert_rows_equal(linkage.score_stats(skewed, gold), expected)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (products.score_histogram, products_sql.SCORE_HISTOGRAM),
        (products.best_match_per_record, products_sql.BEST_MATCHES),
        (products.similarity_join, products_sql.ALL_SIMILARITIES),
    ],
    ids=name_of,
)
def test_small_vocabulary_with_many_ties(spark, tmp_path, query, sql):
    rng = random.Random(4)

    def make_catalog(prefix: str) -> list[str]:
        token_lists = (
            rng.choices(
                "abcdefgh", weights=[40, 20, 9, 5, 2, 1, 1, 1], k=rng.randrange(6)
            )
            for _ in range(150)
        )
        return [
            f"{prefix}{k},{' '.join(tokens)},,," for k, tokens in enumerate(token_lists)
        ]

    labels = [f"s{k},f{k}" for k in range(40)]
    data_dir = write_data_dir(
        tmp_path,
        shop_catalog=make_catalog("s"),
        feed_catalog=make_catalog("f"),
        gold_lines=labels,
    )
    with session_settings(spark, {PAIRS_PER_TILE.key: 900, BROADCAST_BYTES.key: 3000}):
        assert_matches_sql(query(spark, data_dir), data_dir, sql)


# Threshold 0 accepts even the gold pair with no shared tokens. With one false positive, its F-measure of 6/7 beats the
# 4/5 of a strict threshold; with two, it falls to 6/8.
@pytest.mark.parametrize(
    ("more_listings", "others"),
    [
        ([], [("s3", "f3", "true_pos"), ("s2", "f3", "false_pos")]),
        (["f4,blue rug,,,"], [("s3", "f3", "false_neg")]),
    ],
)
def test_links_contain_pairs_meeting_threshold_with_custom_gold_header(
    spark, tmp_path, more_listings, others
):
    inputs = {
        "shop": ["s1,red kettle,,,", "s2,blue lamp,,,", "s3,mat,,,"],
        "feed": [
            "f1,the red kettle,,,",
            "f2,blue lamp,,,",
            "f3,blue sofa,,,",
            *more_listings,
        ],
        "stop_words": ["the"],
        "gold": ['"left","right"', "s1,f1", "s2,f2", "s3,f3"],
    }
    paths = {name: write_text(tmp_path / name, lines) for name, lines in inputs.items()}
    tables = products.link_catalogs(
        spark, **paths, output=str(tmp_path / "out"), gold_header="left"
    )
    outcomes = [("s1", "f1", "true_pos"), ("s2", "f2", "true_pos"), *others]
    assert_rows_equal(
        tables["outcomes"].select("shop_id", "feed_id", "outcome"), outcomes
    )
    assert_rows_equal(
        tables["links"].select("shop_id", "feed_id"),
        [row[:2] for row in outcomes if row[2] != "false_neg"],
    )


def test_histogram_does_not_shuffle_vectors_with_pairs(spark, gold):
    text_expr = "array_join(transform(sequence(1, 25), n -> md5(string(pmod(hash(id, n), 2000)))), ' ') AS record_text"
    records_df = spark.range(1600).selectExpr(
        "IF(id % 2 = 0, 'shop', 'feed') catalog_name", "string(id) record_id", text_expr
    )
    corpus = Corpus.of(records_df)
    shuffle_conf = {BROADCAST_BYTES.key: 0, "spark.sql.shuffle.partitions": 100}
    with session_settings(spark, shuffle_conf), recorded_work(spark) as metrics:
        pair_count = sum(
            row.candidates for row in linkage.score_histogram(corpus, gold).collect()
        )
    assert pair_count > 100_000 and metrics.shuffled_bytes < 120 * pair_count


def test_shop_record_pairs_share_one_partition_unless_skewed(spark):
    shop = [
        ("plain", "lamp"),
        ("popular", "hot"),
        ("long", " ".join(f"m{k}" for k in range(600))),
        (None, "rug"),
    ]
    feed = [
        (str(k), f"hot hot hot hot m{k} {('lamp', 'rug')[k % 2]}") for k in range(600)
    ]
    records = [("shop", *row) for row in shop] + [
        ("feed", *row) for row in [*feed, ("blank", None)]
    ]
    corpus = Corpus.of(
        create_df_from_rows(
            spark, records, "catalog_name string, record_id string, record_text string"
        )
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        pairs_df = accumulate_cosines(
            *linkage.split_by_catalog(corpus.vectors), 0.01, {"hot"}
        )
        partition_assignments = collect_tuples(
            pairs_df.selectExpr("shop_id", "spark_partition_id()")
        )
    assert Counter(shop_id for shop_id, _ in partition_assignments) == {
        "plain": 300,
        None: 300,
        "popular": 600,
        "long": 600,
    }
    assert Counter(shop_id for shop_id, _ in set(partition_assignments)) == {
        "plain": 1,
        None: 1,
        "popular": 8,
        "long": 8,
    }


def test_histogram_counts_and_scores_pairs_in_single_join(spark, gold):
    text_expr = "concat('a', id % 7, ' b', id % 11) AS record_text"
    records_df = spark.range(90).selectExpr(
        "IF(id % 2 = 0, 'shop', 'feed') catalog_name", "string(id) record_id", text_expr
    )
    corpus = Corpus.of(records_df)
    with recorded_work(spark) as metrics:
        pair_count = sum(
            row.candidates for row in linkage.score_histogram(corpus, gold).collect()
        )
    assert pair_count == sum(
        s % 7 == f % 7 or s % 11 == f % 11
        for s in range(0, 90, 2)
        for f in range(1, 90, 2)
    )
    assert sum("SortMergeJoin" in plan for plan in metrics.plans) == 1


def test_vocabulary_too_large_to_broadcast_is_not_recomputed(spark):
    text_expr = "concat('hot hot m', id DIV 2) AS record_text"
    records_df = spark.range(200).selectExpr(
        "IF(id % 2 = 0, 'shop', 'feed') catalog_name", "string(id) record_id", text_expr
    )
    with session_settings(spark, {BROADCAST_BYTES.key: 0}), recorded_work(
        spark
    ) as metrics:
        vectors_df = Corpus.of(records_df).vectors
    term_exprs = "record_id", "inline(terms)"
    assert_rows_equal(
        vectors_df.selectExpr(*term_exprs),
        collect_tuples(Corpus.of(records_df).vectors.selectExpr(*term_exprs)),
    )
    assert sum("inline(" in plan for plan in metrics.plans) == 1
