"""Bounded-size sketches for approximate counting, for when exact counts would shuffle too many distinct values."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.runtime import materialize

# A sketch of 2^14 registers takes 16 KB and has a standard error of 0.8%.
REGISTER_BITS = 14


def build_hll_sketches(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's exact row count (``rows``) and a HyperLogLog ``sketch`` of its distinct values.

    Values are hashed first, because Spark's sketch skips the empty string.
    """
    sketch = F.hll_sketch_agg(F.xxhash64(value_col), REGISTER_BITS)
    return df.groupBy(*group_cols).agg(
        F.count("*").alias("rows"), sketch.alias("sketch")
    )


def merge_sketches(sketches_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Merge sketches into coarser groups. A value present in several sketches is counted once."""
    merged_sketch = F.hll_union_agg("sketch")
    return sketches_df.groupBy(*group_cols).agg(
        F.expr("coalesce(sum(rows), 0) AS rows"), merged_sketch.alias("sketch")
    )


def find_heavy_hitters(
    df: DataFrame, column: str, min_support: float = 0.01, error: float = 0.001
) -> DataFrame:
    """Return the frequent values of a string ``column``, with a count ``estimate`` and the exact non-null ``total``.

    Every value with a relative frequency of at least ``min_support`` is returned, and none below
    ``min_support - error``. An estimate undercounts by less than ``error`` times the total. Each task keeps a
    Misra-Gries summary of ``1 / error`` counters, and only those are shuffled and summed.
    """
    if not 0 < error < min_support <= 1:
        raise ValueError(
            f"Expected 0 < error < share <= 1, got error {error} and share {min_support}."
        )
    capacity = math.ceil(1 / error)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counters, row_count = None, 0
        for batch in batches:
            values = batch.column(0).drop_null()
            row_count += len(values)
            batch_counts = pa.Table.from_struct_array(values.value_counts())
            counters = _merge_counters(
                [batch_counts] if counters is None else [counters, batch_counts],
                capacity,
            )
        if counters is not None:
            yield from counters.to_batches()
            yield pa.record_batch([[None], [row_count]], schema=counters.schema)

    # A sentinel row with a null value holds each task's count of non-null rows.
    summaries_df = materialize(
        df.select(column).mapInArrow(
            summarize_partition, "value string, estimate bigint"
        )
    )
    total = summaries_df.filter("value IS NULL").agg(F.sum("estimate")).scalar()
    estimates_df = (
        summaries_df.dropna()
        .groupBy(F.col("value").alias(column))
        .agg(F.sum("estimate").alias("estimate"))
    )
    return estimates_df.withColumn("total", total).filter(
        F.col("estimate") > (min_support - error) * F.col("total")
    )


def _merge_counters(counter_tables: list[pa.Table], capacity: int) -> pa.Table:
    """Sum the counters by value, then decrement them all equally so that at most ``capacity`` remain positive."""
    merged = (
        pa.concat_tables(counter_tables)
        .group_by("values", use_threads=False)
        .aggregate([("counts", "sum")])
    )
    counts = merged["counts_sum"].to_numpy()
    if len(counts) > capacity:
        counts = counts - np.partition(counts, -capacity - 1)[-capacity - 1]
    return pa.table({"values": merged["values"], "counts": counts}).filter(counts > 0)
