"""Ranking, running totals and keep-latest deduplication without sorting a whole table in a single partition."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyforge.runtime import materialize

SortOrder = Sequence[Column | str]


def top_k(df: DataFrame, order_by: SortOrder, k: int) -> DataFrame:
    """Return the top ``k`` rows with a 1-based rank in ``place``. Only each partition's top ``k`` rows are ranked."""
    top_rows = df.orderBy(*order_by).limit(k)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, k: int
) -> DataFrame:
    """Return the top ``k`` rows per group, ranked in ``place``. Spark also applies the limit before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= k)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_col: str = "line_id"
) -> DataFrame:
    """Keep the row with the highest ``order_col`` per key. Partial aggregation shrinks hot keys before the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), order_col).alias("_latest")
    )
    return latest.select(
        *(name if name in keys else f"_latest.{name}" for name in df.columns)
    )


def add_global_row_numbers(
    df: DataFrame,
    order_by: SortOrder,
    output_col: str,
    first: int = 0,
    totals: Sequence[str] = (),
) -> DataFrame:
    """Add consecutive row numbers, and a ``running_<column>`` total for each integer column in ``totals``.

    ``order_by`` must define a total order. The rows are range-partitioned and sorted, and each partition is numbered and
    summed independently, then offset by the totals of the preceding partitions. Only one row per partition is collected.
    """
    position_exprs = (
        "spark_partition_id() AS _range",
        "monotonically_increasing_id() AS _id",
    )
    sorted_df = materialize(df.orderBy(*order_by).selectExpr("*", *position_exprs))
    partition_stats = (
        sorted_df.groupBy("_range")
        .agg(F.expr("min(_id)"), F.expr("count(*)"), *map(F.sum, totals))
        .collect()
    )

    offsets, prefix_sums = {}, [first] + [0] * len(totals)
    for partition_id, min_id, *subtotals in sorted(partition_stats):
        offsets[partition_id] = [prefix_sums[0] - min_id, *prefix_sums[1:]]
        prefix_sums = [acc + subtotal for acc, subtotal in zip(prefix_sums, subtotals)]
    offsets_json = json.dumps(
        [
            offsets.get(partition_id, [])
            for partition_id in range(max(offsets, default=0) + 1)
        ]
    )

    window_sql = "OVER (PARTITION BY _range ORDER BY _id ROWS UNBOUNDED PRECEDING)"
    return sorted_df.selectExpr(
        "*", f"from_json('{offsets_json}', 'array<array<bigint>>')[_range] AS _shift"
    ).selectExpr(
        *df.columns,
        f"_id + _shift[0] AS {output_col}",
        *(
            f"_shift[{i}] + sum({column}) {window_sql} AS running_{column}"
            for i, column in enumerate(totals, start=1)
        ),
    )
