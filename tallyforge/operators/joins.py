"""Skew-resistant equi-joins that stay balanced when one key holds a large share of the rows."""

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    IntegralType,
    MapType,
    StringType,
    StructType,
)

from tallyforge.runtime import materialize
from tallyforge.settings import BROADCAST_BYTES, PAIRS_PER_TILE

SHARES_PER_PARTITION, MAX_SHARES = 8, 200_000
PAIRS_PER_TASK = 5_000_000


def _size_sql(expr: str, data_type: DataType, depth: int = 0) -> str:
    """Return a SQL expression that estimates the size of ``expr`` in a Spark row, in bytes."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"16 + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            _size_sql(f"{expr}.`{field.name}`", field.dataType, depth)
            for field in data_type
        )
    if isinstance(data_type, MapType):
        keys_size = _size_sql(f"map_keys({expr})", ArrayType(data_type.keyType), depth)
        return f"{keys_size} + {_size_sql(f'map_values({expr})', ArrayType(data_type.valueType), depth)}"
    if isinstance(data_type, ArrayType):
        item_size = _size_sql(f"item{depth}", data_type.elementType, depth + 1)
        return f"16 + coalesce(aggregate({expr}, 0L, (bytes{depth}, item{depth}) -> bytes{depth} + {item_size}), 0)"
    return "8"


def measure_table_bytes(df: DataFrame) -> tuple[int, int]:
    """Return the uncompressed size of a table and of its largest row, measured from the rows rather than file sizes."""
    row_size_sql = " + ".join(
        ["8", *(_size_sql(f"`{field.name}`", field.dataType) for field in df.schema)]
    )
    row_sizes = df.selectExpr(f"{row_size_sql} AS bytes")
    return tuple(
        row_sizes.selectExpr(
            "coalesce(sum(bytes), 0)", "coalesce(max(bytes), 0)"
        ).collect()[0]
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    uses: str | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row per key; ``how`` is inner, left or left_anti.

    The lookup table is scanned to measure its size, so it should be stored or materialized. A small table is broadcast,
    and a large one is joined with :func:`salted_lookup_join`. In both cases the resulting plan reads ``df`` once.
    """
    if measure_table_bytes(lookup_df)[0] <= BROADCAST_BYTES.of(df.sparkSession):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return salted_lookup_join(df, lookup_df, keys, how, uses)


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    uses: str | None = None,
) -> DataFrame:
    """Shuffle-join ``df`` to a lookup table, giving each hot key enough salts to keep its buckets small.

    Hot keys are detected with an extra pass that counts the keys of ``df``. To skip it, set ``uses`` to a column of
    ``lookup_df`` that holds the number of rows per key in this same ``df``.
    """
    spark, keys = df.sparkSession, list(keys)
    key_counts = (
        lookup_df.select(*keys, uses) if uses else df.groupBy(*keys).count()
    ).toDF(*keys, "_uses")
    # Fewer than n keys can each hold more than 1/n of the rows, which bounds the broadcast size and the replication.
    num_buckets = min(
        SHARES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions")),
        MAX_SHARES,
    )
    num_salts = F.ceil(
        F.try_divide("_uses", key_counts.agg(F.sum("_uses") / num_buckets).scalar())
    ).alias("_salts")
    hot_keys = F.broadcast(
        materialize(
            key_counts.select(F.struct(*keys).alias("_key"), num_salts).filter(
                "_salts > 1"
            )
        )
    )

    def with_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        # Struct equality treats null fields as equal, so rows with null keys are salted too.
        return (
            side_df.join(hot_keys, F.struct(*keys) == F.col("_key"), "left")
            .withColumn("_salt", salt)
            .drop("_key", "_salts")
        )

    row_salt = F.when(
        F.col("_salts") > 1, F.pmod(_deterministic_row_hash(df), "_salts")
    ).otherwise(0)
    replicated_lookup = with_salt(
        lookup_df, F.expr("explode(sequence(0L, coalesce(_salts, 1) - 1))")
    )
    return (
        with_salt(df, row_salt)
        .join(replicated_lookup.hint("merge"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def tiled_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform a skew-resistant many-to-many inner join.

    The output of a hot key is split into tiles of bounded size, each with its own join key. The number of tasks scales
    with the output size rather than the input size. Both sides are read more than once.
    """
    spark, keys = left.sparkSession, list(keys)
    tile_size = math.isqrt(PAIRS_PER_TILE.of(spark))
    tagged_keys = left.selectExpr(*keys, "true AS _is_left").union(
        right.selectExpr(*keys, "false")
    )
    # A key missing from one side produces no pairs, but its rows on the other side are still shuffled.
    key_counts = tagged_keys.groupBy(*keys).agg(
        F.expr("greatest(count_if(_is_left), 1) AS _left"),
        F.expr("greatest(count_if(NOT _is_left), 1) AS _right"),
    )
    is_hot = f"double(_left) * _right > {tile_size * tile_size}"
    num_pairs, num_hot_keys = key_counts.selectExpr(
        "nvl(sum(double(_left) * _right), 0)", f"count_if({is_hot})"
    ).collect()[0]

    if num_hot_keys:
        grid_shape = [
            f"ceil(_left / {tile_size}) AS _rows",
            f"ceil(_right / {tile_size}) AS _columns",
        ]
        grid = materialize(
            key_counts.filter(is_hot).selectExpr(
                *keys, *grid_shape, "_left + _right AS _uses"
            )
        )
        left = _replicate_to_tiles(left, grid, keys, own="_row", across="_column")
        right = _replicate_to_tiles(right, grid, keys, own="_column", across="_row")
        keys += ["_row", "_column"]

    num_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(num_pairs / PAIRS_PER_TASK)
    )
    joined = left.repartition(num_partitions, *keys).join(
        right.repartition(num_partitions, *keys).hint("merge"), keys
    )
    return joined.drop("_row", "_column")


def _replicate_to_tiles(
    df: DataFrame, grid: DataFrame, keys: list[str], own: str, across: str
) -> DataFrame:
    """Hash each row to one index on the ``own`` axis of its key's grid, and replicate it along the ``across`` axis."""
    return lookup_join(df, grid, keys, "left").select(
        *df.columns,
        F.pmod(_deterministic_row_hash(df), F.coalesce(f"{own}s", F.lit(1))).alias(own),
        F.expr(f"explode(sequence(0L, coalesce({across}s, 1) - 1)) AS {across}"),
    )


def _deterministic_row_hash(df: DataFrame) -> Column:
    """Hash the integer and string fields of each row, so that the result is stable across task retries.

    Floats are excluded because floating-point sums can change when they are recomputed.
    """
    return F.xxhash64(F.lit(0), *_deterministic_field_names(df.schema))


def _deterministic_field_names(schema: StructType, prefix: str = "") -> Iterator[str]:
    for field in schema:
        name = f"{prefix}`{field.name.replace('`', '``')}`"
        data_type = field.dataType
        if isinstance(data_type, StructType):
            yield from _deterministic_field_names(data_type, f"{name}.")
        elif _is_deterministic_type(data_type):
            yield name


def _is_deterministic_type(data_type: DataType) -> bool:
    return (
        _is_deterministic_type(data_type.elementType)
        if isinstance(data_type, ArrayType)
        else isinstance(data_type, (IntegralType, StringType))
    )
