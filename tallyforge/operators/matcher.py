"""A product matcher trained on gold pairs.

Each candidate pair is described by a few comparisons, each discretized into agreement levels (Fellegi and Sunter,
1969). Candidates with the same levels are indistinguishable to the model, so fitting needs only the count of each level
pattern. This aggregate covers every training candidate, and its size does not depend on their number. The model is a
logistic regression with one weight for each level of each comparison.
"""

from collections import Counter
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.functions import losses, text
from tallyforge.functions.arrays import sql_let, vector_literal
from tallyforge.operators import linkage, tfidf
from tallyforge.operators.candidates import select_common_tokens, similarity_join
from tallyforge.operators.joins import lookup_join
from tallyforge.operators.linkage import NUM_BINS, Corpus, percent_bin, split_by_catalog
from tallyforge.operators.similarity import SCORE_DECIMALS, PAIR_KEY, SIDES
from tallyforge.operators.splits import (
    SPLITS,
    TEST,
    TRAIN,
    VALIDATION,
    filter_split,
    split_dataset,
)
from tallyforge.operators.tfidf import RECORD_KEY
from tallyforge.runtime import materialize, run_concurrently, create_df_from_rows

MAX_NEWTON_STEPS = 100
# Matches the first amount in a free-text price, with or without commas as thousands separators.
PRICE_PATTERN = r"\d{1,3}(?:,\d{3})++(?:\.\d+)?|\d+(?:[.,]\d+)?"


@dataclass(frozen=True)
class Comparison:
    """A SQL expression that scores the agreement of two records, and the cut points that discretize it.

    The level is 0 if the score is null, and otherwise 1 plus the number of ``cuts`` that the score meets or exceeds.
    """

    name: str
    agreement: str
    cuts: tuple[float, ...]

    @property
    def levels(self) -> int:
        return len(self.cuts) + 2


def _overlap_sql(attribute: str, denominator_func: str = "least") -> str:
    shop_col = f"shop_details.{attribute}"
    feed_col = f"feed_details.{attribute}"
    return f"size(array_intersect({shop_col}, {feed_col})) / {denominator_func}(size({shop_col}), size({feed_col}))"


TEXT_COMPARISONS = (
    Comparison(
        "text",
        "similarity",
        (0.01, 0.03, 0.06, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.6, 0.75, 0.9),
    ),
    Comparison(
        "text_against_best", "try_divide(similarity, best)", (0.25, 0.5, 0.75, 0.9, 1.0)
    ),
)
ATTRIBUTE_COMPARISONS = (
    Comparison("shorter_title", _overlap_sql("title"), (0.2, 0.4, 0.6, 0.7, 0.8, 1.0)),
    Comparison("longer_title", _overlap_sql("title", "greatest"), (0.4, 0.6, 0.8)),
    Comparison("model_number", _overlap_sql("model_numbers"), (0.5,)),
    Comparison("manufacturer", _overlap_sql("manufacturer"), (0.5,)),
    Comparison(
        "price",
        "exp(-abs(ln(shop_details.price) - ln(feed_details.price)))",
        (0.4, 0.6, 0.7, 0.8, 0.9),
    ),
)
# The product of the level counts, about 250,000, bounds the number of patterns in a fit regardless of data size.
COMPARISONS = TEXT_COMPARISONS + ATTRIBUTE_COMPARISONS
LEVEL_BITS = max(comp.levels for comp in ATTRIBUTE_COMPARISONS).bit_length()


@dataclass(frozen=True)
class Matcher:
    """Per-level weights for each comparison, which sum to the log odds of a match.

    A matcher without weights had no usable training data, and falls back to the similarity as the probability.
    """

    weights: dict[str, np.ndarray]

    def probability(self) -> Column:
        if not self.weights:
            return F.least("similarity", F.lit(1.0))
        terms = (
            vector_literal(weights)[F.col("levels")[name]]
            for name, weights in self.weights.items()
        )
        return losses.probability(sum(terms))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per level with its weight and agreement lower bound (null for the missing-value level)."""
        rows = [
            (comp.name, level, lower_bound, float(weight))
            for comp in COMPARISONS
            for level, (lower_bound, weight) in enumerate(
                zip((None, 0.0, *comp.cuts), self.weights.get(comp.name, ()))
            )
        ]
        return create_df_from_rows(
            spark,
            rows,
            "comparison string, level int, agreement_from double, weight double",
        )


def extract_attributes(records: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Extract the ``title`` and ``manufacturer`` tokens, the title's ``model_numbers``, and the numeric ``price``.

    A model number is a token that contains a digit. Empty or unparseable attributes become null, as does a price of 0.
    """

    def tokenize_column(column: str) -> DataFrame:
        tokenized = records.select(
            *RECORD_KEY, F.array_distinct(text.tokenize(column)).alias("tokens")
        )
        return tfidf.remove_stop_words(tokenized, stop_words).selectExpr(
            *RECORD_KEY, f"nullif(tokens, array()) {column}"
        )

    amount_sql = rf"replace(regexp_replace(regexp_extract(price, r'{PRICE_PATTERN}', 0), r',(?=\d{{3}})', ''), ',', '.')"
    prices = records.selectExpr(
        *RECORD_KEY,
        f"nullif(double(try_cast({amount_sql} AS decimal(24, 6))), 0) AS price",
    )
    joined = prices.join(tokenize_column("title"), RECORD_KEY).join(
        tokenize_column("manufacturer"), RECORD_KEY
    )
    return joined.selectExpr(
        "*",
        "nullif(filter(title, token -> token RLIKE '[0-9]'), array()) AS model_numbers",
    )


def compare_candidates(
    corpus: Corpus, attributes: DataFrame, gold: DataFrame
) -> DataFrame:
    """Return every candidate with its ``similarity``, comparison ``levels``, ``split_name`` and ``is_gold`` label.

    ``attributes`` is the output of :func:`extract_attributes`. Pairs are split by feed id, so all candidates for one
    feed record are in the same split.
    """
    details = attributes.select(
        *RECORD_KEY, F.struct(*attributes.drop(*RECORD_KEY).columns).alias("details")
    )
    vectors = split_by_catalog(materialize(corpus.vectors.join(details, RECORD_KEY)))
    # Compare attributes inside the join, so that each pair carries only their levels, bit-packed into one integer.
    bit_offsets = {comp: LEVEL_BITS * i for i, comp in enumerate(ATTRIBUTE_COMPARISONS)}
    packed_levels = sum(
        F.shiftleft(_comparison_level(comp), offset)
        for comp, offset in bit_offsets.items()
    )
    pairs = materialize(
        similarity_join(
            *vectors, select_common_tokens(corpus.frequencies), packed_levels
        )
    )
    feed_stats = materialize(
        pairs.groupBy("feed_id").agg(
            F.max("similarity").alias("best"), F.count("*").alias("rivals")
        )
    )
    pairs = lookup_join(
        pairs, gold.withColumn("labels", F.lit(1)), PAIR_KEY, "left", uses="labels"
    )
    pairs = lookup_join(pairs, feed_stats, ["feed_id"], uses="rivals")

    levels = {comp: _comparison_level(comp) for comp in TEXT_COMPARISONS}
    levels |= {
        comp: F.shiftright("grade", offset) % 2**LEVEL_BITS
        for comp, offset in bit_offsets.items()
    }
    levels_struct = F.struct(
        *(level.cast("tinyint").alias(comp.name) for comp, level in levels.items())
    ).alias("levels")
    compared_pairs = pairs.select(
        *PAIR_KEY, "similarity", F.expr("labels IS NOT NULL AS is_gold"), levels_struct
    )
    return split_dataset(compared_pairs, key="feed_id")


def _comparison_level(comparison: Comparison) -> Column:
    cuts_met_sql = " + ".join(f"int(agreement >= {cut}D)" for cut in comparison.cuts)
    return F.expr(
        sql_let(
            "agreement",
            f"round({comparison.agreement}, {SCORE_DECIMALS})",
            f"nvl(1 + {cuts_met_sql}, 0)",
        )
    )


def fit_matcher(compared_pairs: DataFrame, l2: float = 1.0) -> Matcher:
    """Fit a matcher on the training candidates, or return one without weights if all or none of them are gold.

    ``l2`` penalizes the difference between adjacent levels, so a rare level gets a weight close to its neighbours'.
    """
    count_exprs = F.expr("count(*) AS pairs"), F.expr("count_if(is_gold) AS gold")
    patterns = filter_split(compared_pairs, TRAIN).select("levels.*", "is_gold")
    pattern_counts = (
        patterns.groupBy(*(comp.name for comp in COMPARISONS))
        .agg(*count_exprs)
        .toArrow()
    )
    pair_counts, gold_counts = (
        pattern_counts[name].to_numpy().astype(float) for name in ("pairs", "gold")
    )
    if not 0 < gold_counts.sum() < pair_counts.sum():
        return Matcher({})
    features = np.hstack(
        [
            pattern_counts[comp.name].to_numpy()[:, None] >= np.arange(comp.levels)
            for comp in COMPARISONS
        ]
    )
    increments = np.split(
        _fit_logistic_newton(features, pair_counts, gold_counts, l2),
        list(accumulate(comp.levels for comp in COMPARISONS)),
    )
    return Matcher(
        {
            comp.name: np.cumsum(comp_increments)
            for comp, comp_increments in zip(COMPARISONS, increments)
        }
    )


def _fit_logistic_newton(
    features: np.ndarray, pair_counts: np.ndarray, gold_counts: np.ndarray, l2: float
) -> np.ndarray:
    """Minimize the L2-regularized log loss with Newton's method, weighting rows of ``features`` by ``pair_counts``."""

    def loss(weights: np.ndarray) -> float:
        margins = features @ weights
        return (
            pair_counts @ np.logaddexp(0, margins)
            - gold_counts @ margins
            + l2 / 2 * weights @ weights
        )

    weights = np.zeros(features.shape[1])
    for _ in range(MAX_NEWTON_STEPS):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        hessian = features.T * (
            pair_counts * probs * (1 - probs)
        ) @ features + l2 * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, features.T @ (pair_counts * probs - gold_counts) + l2 * weights
        )
        current_loss = loss(weights)
        while loss(weights - step) > current_loss:
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-9:
            break
    return weights


def evaluate_matcher(scored_pairs: DataFrame, gold: DataFrame) -> tuple[int, DataFrame]:
    """Return the cutoff, in percent, with the best validation F-measure, and test metrics for the model and baseline.

    The baseline is a plain similarity threshold, tuned on all gold pairs as it is when used by itself for linkage. Gold
    pairs that are not candidates score 0 under both methods.
    """
    spark = scored_pairs.sparkSession
    score_cols = {"learned": "probability", "similarity": "similarity"}
    bin_cols = (
        percent_bin(score_col).alias(method) for method, score_col in score_cols.items()
    )
    bin_counts, gold_counts = run_concurrently(
        spark,
        scored_pairs.groupBy("split_name", "is_gold", *bin_cols)
        .agg(F.count("*").alias("pairs"))
        .collect,
        lambda: Counter(
            dict(
                split_dataset(gold, key="feed_id")
                .groupBy("split_name")
                .count()
                .collect()
            )
        ),
    )

    def build_report(method: str, *splits: str) -> DataFrame:
        pair_counts = Counter()
        for row in bin_counts:
            pair_counts[row[method], row.is_gold] += row.pairs * (
                row.split_name in splits
            )
        pair_counts[0, True] = sum(gold_counts[name] for name in splits) - sum(
            pair_counts[b, True] for b in range(1, NUM_BINS)
        )
        rows = [
            (b, pair_counts[b, False], pair_counts[b, True]) for b in range(NUM_BINS)
        ]
        return linkage.threshold_report(
            create_df_from_rows(spark, rows, "bin int, not_gold bigint, gold bigint")
        )

    def evaluate_on_test(method: str, threshold_pct: int) -> DataFrame:
        return (
            build_report(method, TEST)
            .filter(f"threshold_pct = {threshold_pct}")
            .selectExpr(f"'{method}' AS method", "*")
        )

    cutoff, threshold = map(
        linkage.best_threshold,
        (build_report("learned", VALIDATION), build_report("similarity", *SPLITS)),
    )
    return cutoff, evaluate_on_test("learned", cutoff).union(
        evaluate_on_test("similarity", threshold)
    )
