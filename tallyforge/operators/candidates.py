"""Token blocking: generate, score or count the candidate pairs of shop and feed records that share a token.

A few common tokens produce nearly all candidate pairs. Each record therefore carries its common tokens through the
join, and a pair that shares any is emitted only for the first one it shares. These pairs leave the join deduplicated
and complete, so they are never shuffled. Only pairs that share nothing but rare tokens are aggregated after the join.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.arrays import sparse_dot
from tallyforge.functions.text import keep_words
from tallyforge.operators.joins import tiled_join
from tallyforge.operators.similarity import PAIR_KEY, SIDES
from tallyforge.runtime import materialize
from tallyforge.settings import PAIRS_PER_TILE

MAX_COMMON_TOKENS = 1000


def select_common_tokens(frequencies: DataFrame) -> set[str]:
    """Select the high-frequency tokens to carry through the join. The choice affects performance, not results."""
    frequent = frequencies.filter(
        F.col("df") > math.isqrt(PAIRS_PER_TILE.of(frequencies.sparkSession))
    )
    return {
        row.token
        for row in frequent.orderBy(F.desc("df"), "token")
        .select("token")
        .take(MAX_COMMON_TOKENS)
    }


def find_shared_tokens(
    shop: DataFrame, feed: DataFrame, common_tokens: set[str]
) -> DataFrame:
    """Return each candidate pair with its sorted shared tokens. Inputs are ``(record_id, tokens)`` rows."""
    sides = [
        _with_common_tokens(
            df.withColumn("tokens", F.array_distinct("tokens")), common_tokens
        )
        for df in (shop, feed)
    ]
    joined = _join_on_first_shared_token(
        [_rare_postings(side) for side in sides], id="record_id"
    )
    pairs = joined.groupBy(*PAIR_KEY).agg(F.collect_list("token").alias("shared"))
    if common_tokens:
        joined = _join_on_first_shared_token(
            [_common_postings(side) for side in sides], id="record_id", tokens="tokens"
        )
        pairs = pairs.union(
            joined.select(*PAIR_KEY, F.array_intersect("shop_tokens", "feed_tokens"))
        )
    return pairs.selectExpr(
        *PAIR_KEY, "sort_array(shared) AS shared_tokens", "size(shared) AS shared_count"
    )


def similarity_join(
    shop: DataFrame,
    feed: DataFrame,
    common_tokens: set[str],
    grade: Column | None = None,
) -> DataFrame:
    """Return each candidate pair with its cosine similarity; all other pairs score 0. Inputs are unit vectors.

    If the inputs have a ``details`` column, a ``grade`` expression over ``shop_details`` and ``feed_details`` can be
    added to each pair. It is evaluated in the join stage, so the details are never shuffled with the pairs.
    """
    detail_columns, grade_columns = (
        ({}, {}) if grade is None else ({"details": "details"}, {"grade": grade})
    )
    columns = (
        "record_id",
        "terms.token AS tokens",
        "map_from_arrays(terms.token, terms.unit) AS units",
        *detail_columns,
    )
    sides = [
        _with_common_tokens(vectors.selectExpr(*columns), common_tokens)
        for vectors in (shop, feed)
    ]
    rare_postings = [
        _rare_postings(side, "explode(units) AS (token, unit)") for side in sides
    ]
    joined = _join_on_first_shared_token(
        rare_postings, id="record_id", unit="unit", **detail_columns
    ).withColumns(grade_columns)
    # Repartition first: a pair's rows are spread across tasks, so map-side partial aggregation would only spill.
    products = joined.selectExpr(
        *PAIR_KEY, *grade_columns, "shop_unit * feed_unit AS product"
    ).repartition(*PAIR_KEY)
    pairs = products.groupBy(*PAIR_KEY, *grade_columns).agg(
        F.expr("sum(product) AS similarity")
    )
    if not common_tokens:
        return pairs

    column_exprs = {
        "id": "record_id",
        "unit": "units[token]",
        "others": "array_remove(tokens, token)",
        "units": "units",
    }
    joined = _join_on_first_shared_token(
        [_common_postings(side) for side in sides], **column_exprs, **detail_columns
    ).withColumns(grade_columns)
    # Most pairs share only the join token, and checking for that is much cheaper than a dot product.
    cosine = F.when(
        F.arrays_overlap("shop_others", "feed_others"),
        sparse_dot("shop_units", "feed_units"),
    )
    return pairs.union(
        joined.select(
            *PAIR_KEY,
            *grade_columns,
            cosine.otherwise(F.col("shop_unit") * F.col("feed_unit")),
        )
    )


def count_common_pairs(
    shop: DataFrame, feed: DataFrame, common_tokens: set[str]
) -> int:
    """Count the pairs that share a common token. Inputs are unit vectors, each representing ``copies`` records.

    For a given common token, records with the same preceding common tokens join identically. They are grouped and the
    group sizes multiplied, so individual pairs are never generated.
    """
    if not common_tokens:
        return 0
    sides = [
        _with_common_tokens(
            vectors.selectExpr("*", "terms.token AS tokens"), common_tokens
        )
        for vectors in (shop, feed)
    ]
    group_counts = [
        _common_postings(side)
        .groupBy("token", "before")
        .agg(F.sum("copies").alias("n"))
        for side in sides
    ]
    joined = _join_on_first_shared_token(
        [materialize(side) for side in group_counts], copies="n"
    )
    return joined.selectExpr("coalesce(sum(shop_copies * feed_copies), 0)").collect()[
        0
    ][0]


def _with_common_tokens(records: DataFrame, common_tokens: set[str]) -> DataFrame:
    return records.withColumn(
        "common", F.sort_array(keep_words("tokens", common_tokens))
    )


def _common_postings(records: DataFrame) -> DataFrame:
    """Explode to one row per common ``token``, with the record's preceding common tokens in ``before``."""
    exploded = records.selectExpr("*", "posexplode(common) AS (position, token)")
    return exploded.selectExpr("*", "slice(common, 1, position) AS before")


def _rare_postings(
    records: DataFrame, explode_expr: str = "explode(tokens) AS token"
) -> DataFrame:
    """Explode to one row per rare ``token``, with all of the record's common tokens in ``before``."""
    return records.selectExpr("*", explode_expr, "common AS before").filter(
        "NOT array_contains(common, token)"
    )


def _join_on_first_shared_token(
    postings: list[DataFrame], **column_exprs: str
) -> DataFrame:
    """Join shop and feed postings on ``token``, dropping pairs that already share a token in ``before``.

    ``column_exprs`` maps names to SQL expressions, each selected from both sides as ``shop_<name>`` and
    ``feed_<name>``.
    """
    columns = column_exprs | {"before": "before"}
    shop, feed = (
        df.selectExpr(
            "token", *(f"{sql} AS {side}_{name}" for name, sql in columns.items())
        )
        for df, side in zip(postings, SIDES)
    )
    joined = tiled_join(shop, feed, ["token"]).filter(
        "NOT arrays_overlap(shop_before, feed_before)"
    )
    return joined.drop("shop_before", "feed_before")
