"""Record linkage between the shop and feed catalogs, and its evaluation against hand-labelled gold pairs.

A *candidate* is a pair of records that share a token. A pair's *bin* is its similarity rounded down to a whole percent,
and the pair passes every threshold up to and including that bin.
"""

import math
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.operators import similarity, tfidf
from tallyforge.operators.candidates import (
    select_common_tokens,
    count_common_pairs,
    similarity_join,
)
from tallyforge.operators.copies import Copies
from tallyforge.operators.joins import lookup_join
from tallyforge.operators.similarity import PAIR_KEY, SIDES, MatchIndex
from tallyforge.runtime import materialize, run_concurrently, create_df_from_rows
from tallyforge.settings import PAIRS_PER_TILE
from tallyforge.sources.readers import FEED, SHOP

NUM_BINS = 101


@dataclass(frozen=True)
class Corpus:
    """Both catalogs prepared for matching: tokenized records, combined document frequencies and TF-IDF unit vectors."""

    tokenized: DataFrame
    frequencies: DataFrame
    vectors: DataFrame

    @classmethod
    def of(cls, records: DataFrame, stop_words: DataFrame | None = None) -> "Corpus":
        tokenized = materialize(tfidf.with_tokens(records, stop_words))
        frequencies = materialize(tfidf.document_frequencies(tokenized))
        vectors = materialize(
            tfidf.build_unit_vectors(tokenized, frequencies, own_frequencies=True)
        )
        return cls(tokenized, frequencies, vectors)

    @cached_property
    def copies(self) -> Copies:
        return Copies.among(self.vectors)


def split_by_catalog(df: DataFrame) -> list[DataFrame]:
    """Split ``df`` into its shop rows and its feed rows."""
    return [df.filter(F.col("catalog_name") == side) for side in SIDES]


def percent_bin(score_col: str = "similarity") -> Column:
    # Round before flooring so that 0.29, which is slightly smaller in floating point, does not fall into bin 28.
    return F.expr(f"int(floor(round(100 * {score_col}, 7)))").alias("bin")


def flag_known_ids(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """Add ``shop_known`` and ``feed_known``, which indicate whether each id of a pair exists in its catalog."""
    flagged = pairs
    for side, ids in zip(
        SIDES, split_by_catalog(materialize(records.select(*tfidf.RECORD_KEY)))
    ):
        known_ids = ids.selectExpr(f"record_id AS {side}_id", f"true AS {side}_known")
        flagged = lookup_join(flagged, known_ids, [f"{side}_id"], "left")
    return flagged.selectExpr(
        *pairs.columns, *(f"{side}_known IS NOT NULL AS {side}_known" for side in SIDES)
    )


def score_gold_pairs(corpus: Corpus, gold: DataFrame) -> DataFrame:
    """Return each gold pair with its ``similarity`` and ``both_known``, which is true if both records exist."""
    flagged = flag_known_ids(materialize(gold), corpus.tokenized)
    pairs = flagged.selectExpr(*PAIR_KEY, "shop_known AND feed_known AS both_known")
    return similarity.score_pairs(pairs, *split_by_catalog(corpus.vectors))


def score_stats(corpus: Corpus, gold: DataFrame) -> DataFrame:
    """Return the count and mean similarity of gold pairs with known ids and of all other pairs, including zeros."""
    spark = gold.sparkSession
    (gold_count, gold_total), total, catalog_sizes = run_concurrently(
        spark,
        lambda: score_gold_pairs(corpus, gold)
        .filter("both_known")
        .selectExpr("count(*)", "sum(similarity)")
        .collect()[0],
        lambda: similarity.total_similarity(*split_by_catalog(corpus.vectors)),
        lambda: dict(corpus.tokenized.groupBy("catalog_name").count().collect()),
    )
    other_count = catalog_sizes.get(SHOP, 0) * catalog_sizes.get(FEED, 0) - gold_count
    other_total = total - (gold_total or 0.0)
    # If only gold pairs share tokens, the difference between the two sums is floating-point error.
    if other_total <= 1e-13 * total:
        other_total = 0.0
    totals_by_kind = [
        ("gold", gold_count, gold_total),
        ("other", other_count, other_total),
    ]
    rows = [
        (kind, count, score_sum / count if count else None)
        for kind, count, score_sum in totals_by_kind
    ]
    return create_df_from_rows(
        spark, rows, "kind string, pairs bigint, mean_similarity double"
    )


def score_histogram(corpus: Corpus, gold: DataFrame) -> DataFrame:
    """Count the ``candidates``, ``not_gold`` candidates and ``gold`` pairs in each bin from 0 to 100.

    Gold pairs that are not candidates fall into bin 0. So do nearly all candidates, which are therefore counted without
    being scored.
    """
    spark, (shop, feed), common_tokens = (
        gold.sparkSession,
        split_by_catalog(corpus.copies.by_number()),
        select_common_tokens(corpus.frequencies),
    )

    def collect_scored_bins() -> list:
        pairs = similarity.accumulate_cosines(
            shop, feed, 0.01, common_tokens, weight="copies"
        )
        return (
            pairs.groupBy(percent_bin(), "rare_only")
            .agg(F.expr("sum(weight) AS n"))
            .collect()
        )

    def collect_gold_bins() -> list:
        scored = similarity.score_pairs(gold, *split_by_catalog(corpus.vectors))
        count_exprs = F.expr("count(*) AS gold"), F.expr(
            "count_if(similarity > 0) AS met"
        )
        return scored.groupBy(percent_bin()).agg(*count_exprs).collect()

    scored_bins, gold_bins, num_common_pairs = run_concurrently(
        spark,
        collect_scored_bins,
        collect_gold_bins,
        lambda: count_common_pairs(shop, feed, common_tokens),
    )
    candidate_counts = {
        b: sum(row.n for row in scored_bins if row.bin == b) for b in range(1, NUM_BINS)
    }
    candidate_counts[0] = (
        num_common_pairs
        + sum(row.n for row in scored_bins if row.rare_only)
        - sum(candidate_counts.values())
    )
    gold_counts, gold_candidate_counts = (
        {row.bin: row[name] for row in gold_bins} for name in ("gold", "met")
    )
    rows = [
        (
            b,
            candidate_counts[b],
            candidate_counts[b] - gold_candidate_counts.get(b, 0),
            gold_counts.get(b, 0),
        )
        for b in range(NUM_BINS)
    ]
    return create_df_from_rows(
        spark, rows, "bin int, candidates bigint, not_gold bigint, gold bigint"
    )


def threshold_report(histogram: DataFrame) -> DataFrame:
    """Compute true positives, false positives, false negatives, precision, recall and F-measure at thresholds 0-99%."""
    confusion = histogram.selectExpr(
        "bin AS threshold_pct",
        "sum(gold) OVER (ORDER BY bin DESC) AS true_pos",
        "sum(not_gold) OVER (ORDER BY bin DESC) AS false_pos",
        "sum(gold) OVER (ORDER BY bin) - gold AS false_neg",
    )
    return confusion.filter(F.col("threshold_pct") < NUM_BINS - 1).selectExpr(
        "*",
        "try_divide(true_pos, true_pos + false_pos) AS match_precision",
        "try_divide(true_pos, true_pos + false_neg) AS match_recall",
        "try_divide(2 * match_precision * match_recall, match_precision + match_recall) AS f_measure",
    )


def best_threshold(report: DataFrame) -> int:
    """Return the lowest threshold that maximizes the F-measure."""
    return (
        report.orderBy(
            F.expr("round(coalesce(f_measure, 0), 9)").desc(), "threshold_pct"
        )
        .first()
        .threshold_pct
    )


def find_similar_records(corpus: Corpus, threshold: float) -> DataFrame:
    """Return all candidates whose rounded cosine similarity is at least ``threshold``."""
    if threshold <= 0:
        # Nothing can be pruned here, and this join emits fully scored pairs without materializing them all first.
        return similarity_join(
            *split_by_catalog(corpus.vectors), select_common_tokens(corpus.frequencies)
        )
    if corpus.copies.largest_group() <= math.isqrt(
        PAIRS_PER_TILE.of(corpus.vectors.sparkSession)
    ):
        return similarity.find_similar_pairs(
            *split_by_catalog(corpus.vectors), threshold
        )
    group_pairs = similarity.find_similar_pairs(
        *split_by_catalog(corpus.copies.distinct), threshold, carry=["fingerprint"]
    )
    return reduce(corpus.copies.multiply_out, SIDES, group_pairs)


def label_links(corpus: Corpus, gold: DataFrame, threshold_pct: int) -> DataFrame:
    """Return all gold pairs and all candidates that pass the threshold, each labelled with its ``outcome``."""
    passes_threshold = percent_bin() >= threshold_pct
    scored_gold = similarity.score_pairs(gold, *split_by_catalog(corpus.vectors))
    gold_outcomes = scored_gold.withColumn(
        "outcome", F.when(passes_threshold, "true_pos").otherwise("false_neg")
    )
    predicted_links = find_similar_records(corpus, threshold_pct / 100).filter(
        passes_threshold
    )
    false_positives = predicted_links.join(gold, PAIR_KEY, "left_anti").withColumn(
        "outcome", F.lit("false_pos")
    )
    return gold_outcomes.union(false_positives).selectExpr(
        *PAIR_KEY, "similarity", f"{threshold_pct} AS threshold_pct", "outcome"
    )


def find_mutual_best_matches(corpus: Corpus) -> DataFrame:
    """Return the best shop match for each feed record, and whether the match is ``mutual``.

    Ties are broken by the smallest id, which is also the id that represents a group of duplicates during matching.
    """
    shop, feed = split_by_catalog(corpus.copies.distinct)
    feed_to_shop, shop_to_feed = run_concurrently(
        shop.sparkSession,
        lambda: materialize(MatchIndex.of(shop).best_matches(feed)),
        lambda: materialize(MatchIndex.of(feed).best_matches(shop)),
    )
    forward_matches = feed_to_shop.toDF("record_id", "shop_id", "similarity")
    reverse_matches = shop_to_feed.selectExpr(
        "probe_id AS shop_id", "target_id AS shops_choice"
    )
    matches = corpus.copies.for_every_member(
        lookup_join(forward_matches, reverse_matches, ["shop_id"]), FEED
    )
    all_feed_records = corpus.tokenized.filter(F.col("catalog_name") == FEED).join(
        matches, "record_id", "left"
    )
    return all_feed_records.selectExpr(
        "record_id AS feed_id",
        "shop_id",
        "nvl(similarity, 0) AS similarity",
        "shops_choice <=> record_id AS mutual",
    )
