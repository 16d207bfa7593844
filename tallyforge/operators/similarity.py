"""Exact cosine similarity joins between shop and feed records, without generating every pair that shares a token.

Candidates are pruned by prefix filtering. If ``t`` is the rarest token that two records share, all their shared tokens
lie at or before ``t``. By Cauchy-Schwarz, their cosine is then at most the product of their prefix norms (``reach``) at
``t`` (Bayardo et al., 2007; Anastasiu and Karypis, 2014). Common tokens come first and have low weights, so their
prefix norms are rarely large enough for them to be used as join keys.

Inputs are ``(record_id, terms)`` rows from :func:`tallyforge.operators.tfidf.build_unit_vectors`, stored or
materialized.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.arrays import with_pushdown_barrier, sparse_dot
from tallyforge.functions.text import is_in_sql
from tallyforge.operators.joins import lookup_join, tiled_join
from tallyforge.runtime import ensure_min_partitions, materialize
from tallyforge.settings import PAIRS_PER_TILE
from tallyforge.sources.readers import FEED, SHOP

PAIR_KEY = ["shop_id", "feed_id"]
SIDES = (SHOP, FEED)
PREFIX_JOIN_KEY = ["token", "alone"]

# Similarities are rounded to this many decimals for comparison; the bounds include a tolerance for that rounding.
SCORE_DECIMALS = 9
SCORE_TOLERANCE = 2e-9

SMALL_VECTOR_MAX_TERMS = 1000


def _build_postings(vectors_df: DataFrame, side: str, *fields: str) -> DataFrame:
    terms_df = vectors_df.select("record_id", F.inline("terms"))
    return terms_df.selectExpr(
        "token",
        f"record_id AS {side}_id",
        *(f"{field} AS {side}_{field}" for field in fields),
    )


def _deduplicate_pairs(pairs_df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    return ensure_min_partitions(
        materialize(pairs_df.select(*id_cols).distinct()), id_cols
    )


def score_pairs(
    pairs_df: DataFrame,
    left_df: DataFrame,
    right_df: DataFrame,
    sides: Sequence[str] = SIDES,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Add the cosine ``similarity`` of the records in each row's ``<side>_id`` columns, or 0 if either has no vector.

    Vector columns listed in ``carry`` are passed through as ``<side>_<column>``.
    """
    for side, vectors_df in zip(sides, (left_df, right_df)):
        weight_maps_df = vectors_df.selectExpr(
            f"record_id AS {side}_id",
            f"map_from_arrays(terms.token, terms.unit) AS {side}_units",
            *(f"{column} AS {side}_{column}" for column in carry),
        )
        pairs_df = lookup_join(pairs_df, weight_maps_df, [f"{side}_id"], "left").select(
            *pairs_df.columns, *weight_maps_df.columns[1:]
        )
    vector_cols = [f"{side}_units" for side in sides]
    return pairs_df.withColumn(
        "similarity", with_pushdown_barrier(sparse_dot(*vector_cols))
    ).drop(*vector_cols)


def find_similar_pairs(
    shop_df: DataFrame, feed_df: DataFrame, threshold: float, carry: Sequence[str] = ()
) -> DataFrame:
    """Return all pairs that share a token and have a rounded cosine similarity of at least ``threshold``."""
    min_score = threshold - SCORE_TOLERANCE
    postings_dfs = (
        _build_postings(vectors_df, side, "reach").filter(
            F.col(f"{side}_reach") >= min_score
        )
        for vectors_df, side in zip((shop_df, feed_df), SIDES)
    )
    candidates_df = tiled_join(*postings_dfs, ["token"]).filter(
        F.col("shop_reach") * F.col("feed_reach") >= min_score
    )
    scored_df = score_pairs(
        _deduplicate_pairs(candidates_df, PAIR_KEY), shop_df, feed_df, carry=carry
    )
    return scored_df.filter(F.round("similarity", SCORE_DECIMALS) >= threshold)


def accumulate_cosines(
    shop_df: DataFrame,
    feed_df: DataFrame,
    threshold: float,
    common_tokens: set[str],
    weight: str = "1",
) -> DataFrame:
    """Compute the ``similarity`` of every pair that shares a token outside ``common_tokens`` or may meet ``threshold``.

    Use this for low thresholds, which leave too many candidates to look up both vectors for each. ``rare_only`` flags
    the pairs that share no common token, all of which are returned. A pair's ``weight`` is the product of its records'
    weights.

    A pair is joined on every rare token that it shares, and on common tokens only where the prefix norm bound meets the
    threshold. Records carry the normalized weights of their common tokens through the join, so each match shuffles only
    two partial scores: the contribution of its rare token and that of all common tokens.
    """
    min_score = threshold - SCORE_TOLERANCE
    tile_size = math.isqrt(PAIRS_PER_TILE.of(shop_df.sparkSession))

    def build_side_postings(vectors_df: DataFrame, side: str) -> DataFrame:
        with_common_df = vectors_df.selectExpr(
            "*",
            f"filter(terms, term -> {is_in_sql('term.token', common_tokens)}) AS head",
        )
        flagged_df = with_common_df.selectExpr(
            "*",
            f"size(terms) > {tile_size} OR exists(head, term -> term.reach >= {min_score}D) AS busy",
        )
        with_map_df = flagged_df.withColumn(
            "head", with_pushdown_barrier(F.map_from_arrays("head.token", "head.unit"))
        )
        terms_df = with_map_df.selectExpr(
            "record_id AS id", f"{weight} AS weight", "busy", "head", "inline(terms)"
        )
        filtered_df = terms_df.withColumn(
            "rare", ~F.expr(is_in_sql("token", common_tokens))
        ).filter(f"rare OR reach >= {min_score}D")
        postings_df = filtered_df.withColumn("reach", F.expr("IF(rare, NULL, reach)"))
        return postings_df.selectExpr(
            "token",
            *(f"{name} AS {side}_{name}" for name in postings_df.drop("token").columns),
        )

    joined_df = tiled_join(
        *map(build_side_postings, (shop_df, feed_df), SIDES), ["token"]
    )
    common_score = F.when(
        F.expr("least(size(shop_head), size(feed_head)) > 0"),
        sparse_dot("shop_head", "feed_head"),
    )
    partial_scores_df = joined_df.filter(
        f"shop_rare OR shop_reach * feed_reach >= {min_score}D"
    ).select(
        "shop_id",
        F.expr("IF(shop_busy, hash(feed_id), 0) AS spread_by"),
        F.expr("shop_weight * feed_weight AS weight"),
        common_score.otherwise(0.0).alias("common"),
        F.expr("IF(shop_rare, shop_unit * feed_unit, 0) AS rare"),
        "feed_id",
    )
    # A pair's partial scores are spread across tasks, so map-side aggregation would only cause spills.
    # A shop record's rows leave the join in runs, which compress better if kept together. Only a skewed
    # (``busy``) record, one that is long or joins on a common token, may overload a task and is salted by feed id.
    by_pair = partial_scores_df.repartition("shop_id", "spread_by").groupBy(
        *PAIR_KEY, "spread_by", "weight"
    )
    scores_df = by_pair.agg(
        F.expr("sum(rare) + max(common) AS similarity"),
        F.expr("max(common) = 0 AS rare_only"),
    )
    return scores_df.drop("spread_by")


@dataclass(frozen=True)
class MatchIndex:
    """A reusable inverted index of target vectors for finding the best match of each probe vector.

    A pair is found at its rarest shared token, in one of two cases. If that is the only shared token (``alone``), the
    cosine is the product of the two normalized weights. Otherwise it is at most the product of the two prefix norms,
    and both records have an earlier token. Targets with the same weight or prefix, respectively, would tie, so only the
    one with the smallest id is joined to the probes.

    ``postings`` has one row per target and token, and is deduplicated only after the probes have pruned most rows.
    ``peaks`` has each token's maximum ``strength`` (normalized weight or prefix norm) for both cases.
    """

    targets: DataFrame
    postings: DataFrame
    peaks: DataFrame

    @classmethod
    def of(cls, targets_df: DataFrame) -> "MatchIndex":
        postings_df = materialize(_terms_with_prefix_hash(targets_df))
        max_exprs = F.expr("max(unit) AS peak_unit"), F.expr(
            "max(IF(place > 0, reach, NULL)) AS peak_reach"
        )
        return cls(
            targets_df,
            postings_df,
            materialize(postings_df.groupBy("token").agg(*max_exprs)),
        )

    def contenders(self, probes_df: DataFrame) -> DataFrame:
        """Return candidate pairs, using each probe's best single-token score as a lower bound on its best match."""
        probe_terms_df = self._promising(probes_df)
        min_strength_expr = f"(max(IF(alone, strength * peak, 0)) OVER (PARTITION BY record_id) - {SCORE_TOLERANCE}) / strength AS need"
        thresholds_df = materialize(
            probe_terms_df.selectExpr(
                *PREFIX_JOIN_KEY, "record_id AS probe_id", "peak", min_strength_expr
            ).filter("need <= peak")
        )

        candidates_df = tiled_join(
            thresholds_df.drop("peak"), self._reaching(thresholds_df), PREFIX_JOIN_KEY
        ).filter("strength >= need")
        return _deduplicate_pairs(candidates_df, ["probe_id", "target_id"])

    def best_matches(self, probes_df: DataFrame) -> DataFrame:
        """Return ``(probe_id, target_id, similarity)`` for each probe's target with the highest rounded cosine.

        Ties are broken by the smallest target id. Probes that share no token with any target are omitted.
        """
        best_match = F.expr(
            f"min(struct(-round(similarity, {SCORE_DECIMALS}), target_id, similarity)) AS best"
        )
        scored_df = score_pairs(
            self.contenders(probes_df), probes_df, self.targets, ("probe", "target")
        )
        return (
            scored_df.groupBy("probe_id")
            .agg(best_match)
            .select("probe_id", "best.target_id", "best.similarity")
        )

    def _promising(self, probes_df: DataFrame) -> DataFrame:
        """Return the probe terms and cases whose upper bound meets an initial lower bound, each with its ``peak``.

        The lower bound comes from the probe's rarest token. It costs one lookup per probe and prunes most terms
        within the row.
        """
        rarest_terms_df = probes_df.selectExpr(
            "record_id", "terms", "inline(slice(terms, -1, 1))"
        )
        lower_bounds_df = lookup_join(
            rarest_terms_df, self.peaks.drop("peak_reach"), ["token"], "left"
        ).selectExpr(
            "record_id",
            "terms",
            f"nvl(unit * peak_unit, 0) - {SCORE_TOLERANCE} AS assured",
        )
        terms_df = materialize(
            _explode_terms_with_position(lower_bounds_df, "assured").filter(
                "reach >= assured"
            )
        )
        term_bounds_df = _stack_term_bounds(
            lookup_join(terms_df, self.peaks, ["token"])
        )
        return term_bounds_df.selectExpr(
            "*", "IF(alone, peak_unit, peak_reach) AS peak"
        ).filter("strength * peak >= assured")

    def _reaching(self, thresholds_df: DataFrame) -> DataFrame:
        """Return the postings whose ``strength`` meets any probe's threshold, deduplicating those that would tie."""
        min_thresholds_df = thresholds_df.groupBy("token").agg(
            F.expr("min(IF(alone, need, NULL)) AS lowest_unit"),
            F.expr("min(IF(alone, NULL, need)) AS lowest_reach"),
        )
        term_bounds_df = _stack_term_bounds(
            lookup_join(self.postings, materialize(min_thresholds_df), ["token"])
        )
        eligible_df = term_bounds_df.filter(
            "strength >= IF(alone, lowest_unit, lowest_reach)"
        )
        tie_groups = eligible_df.groupBy(
            *PREFIX_JOIN_KEY, "strength", F.expr("IF(alone, 0, so_far)")
        )
        return materialize(
            tie_groups.agg(F.min("record_id").alias("target_id")).select(
                *PREFIX_JOIN_KEY, "strength", "target_id"
            )
        )


def _explode_terms_with_position(vectors_df: DataFrame, *carry: str) -> DataFrame:
    exploded_df = vectors_df.selectExpr(
        "record_id", *carry, "posexplode(terms) AS (place, term)"
    )
    return exploded_df.select("record_id", *carry, "place", "term.*")


def _terms_with_prefix_hash(vectors_df: DataFrame) -> DataFrame:
    """Explode the terms with their position and a hash (``so_far``) of the tokens and weights up to that position."""
    # Hashing every prefix within the row needs no shuffle but is quadratic, so long vectors get a running hash.
    is_short = F.size("terms") <= SMALL_VECTOR_MAX_TERMS
    hashed_df = vectors_df.filter(is_short).selectExpr(
        "*", "transform(terms, term -> xxhash64(term.token, term.unit)) AS hashes"
    )
    short_terms_df = _explode_terms_with_position(hashed_df, "hashes").selectExpr(
        "*", "xxhash64(slice(hashes, 1, place + 1)) AS so_far"
    )
    running_hash_expr = "bit_xor(xxhash64(token, unit)) OVER (PARTITION BY record_id ORDER BY place) AS so_far"
    return short_terms_df.drop("hashes").union(
        _explode_terms_with_position(vectors_df.filter(~is_short)).selectExpr(
            "*", running_hash_expr
        )
    )


def _stack_term_bounds(terms_df: DataFrame) -> DataFrame:
    return terms_df.selectExpr(
        "*", "stack(2, true, unit, false, reach) AS (alone, strength)"
    ).filter("alone OR place > 0")


def total_similarity(shop_df: DataFrame, feed_df: DataFrame) -> float:
    """Return the sum of the cosines of all pairs, computed as the dot product of the two sides' summed vectors."""
    shop_sums_df, feed_sums_df = (
        _build_postings(vectors_df, side, "unit")
        .groupBy("token")
        .agg(F.sum(f"{side}_unit").alias(side))
        for vectors_df, side in zip((shop_df, feed_df), SIDES)
    )
    return (
        shop_sums_df.join(feed_sums_df, "token")
        .selectExpr("coalesce(sum(shop * feed), 0)")
        .collect()[0][0]
    )
