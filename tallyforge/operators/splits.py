"""Deterministic train, validation and test splits."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRAIN, VALIDATION, TEST = SPLITS = ("train", "validation", "test")
SPLIT_WEIGHTS, SPLIT_SEED = (0.8, 0.1, 0.1), 42


def split_dataset(
    df: DataFrame,
    weights: Sequence[float] = SPLIT_WEIGHTS,
    seed: int = SPLIT_SEED,
    key: str = "line_id",
) -> DataFrame:
    """Add a ``split_name`` column that assigns rows to splits in proportion to ``weights``.

    The assignment uses the first 32 bits of the MD5 hash of ``<seed>:<key>``. Unlike ``randomSplit``, it is independent
    of partitioning and stable across task retries.
    """
    if len(weights) != len(SPLITS) or min(weights) < 0 or sum(weights) <= 0:
        raise ValueError(
            f"Expected three weights that are not negative and not all zero, got {weights}."
        )
    cutoffs = [
        math.ceil(2**32 * (cumulative_weight / sum(weights)))
        for cumulative_weight in accumulate(weights[:-1])
    ]
    # Hex digests sort lexicographically in numeric order, and every digest sorts before "g".
    train_end, validation_end = (
        f"{cutoff:08x}" if cutoff < 2**32 else "g" for cutoff in cutoffs
    )
    hash_expr = f"md5(concat('{seed:d}:', `{key}`))"
    split_expr = f"IF({hash_expr} < '{train_end}', '{TRAIN}', IF({hash_expr} < '{validation_end}', '{VALIDATION}', '{TEST}'))"
    return df.withColumn("split_name", F.expr(split_expr))


def filter_split(df: DataFrame, split_name: str) -> DataFrame:
    return df.filter(F.col("split_name") == split_name)


def split_sizes(df: DataFrame) -> DataFrame:
    return df.groupBy("split_name").agg(F.count("*").alias("size"))
