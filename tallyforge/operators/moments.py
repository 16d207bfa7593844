"""Single-pass means and covariances of a vector column.

These moments are sufficient statistics for least squares and PCA, so fitting either needs no other pass over the data.
The result has ``d * d`` values, which is suitable for vectors of up to a few thousand dimensions.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.functions import arrays
from tallyforge.functions.arrays import arrow_to_matrix
from tallyforge.runtime import map_partition_batches, tree_reduce

# Count, mean, scatter matrix (sum of centred outer products), and minimum.
PartialMoments = tuple[int, np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Moments:
    """Summary statistics of a vector column. ``covariance`` is the population covariance (divided by ``count``)."""

    count: int
    mean: np.ndarray
    covariance: np.ndarray
    minimum: np.ndarray


def compute_moments_by_group(
    df: DataFrame, vector_col: Column | str, group_col: Column | str
) -> dict[object, Moments]:
    """Compute the moments of equal-length vectors for each value of ``group_col``, which must have low cardinality."""
    partials = map_partition_batches(
        df.select(group_col, vector_col), _aggregate_partition
    )
    return {
        key: Moments(count, mean, scatter / count, minimum)
        for key, (count, mean, scatter, minimum) in tree_reduce(
            partials, {}, _merge_groups
        ).items()
    }


def compute_moments(df: DataFrame, vector_col: Column | str) -> Moments | None:
    """Compute the moments over all rows, or return None if ``df`` is empty."""
    return compute_moments_by_group(df, vector_col, F.lit(0)).get(0)


def centre_vectors(
    df: DataFrame, vector_col: str, output_col: str = "centred"
) -> DataFrame:
    """Add a column of mean-centred vectors."""
    means = df.select(F.posexplode(vector_col)).groupBy("pos").avg("col").collect()
    if not means:
        return df.withColumn(output_col, F.col(vector_col))
    return df.withColumn(
        output_col,
        arrays.subtract(
            vector_col, arrays.vector_literal([mean for _, mean in sorted(means)])
        ),
    )


def _aggregate_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[dict[object, PartialMoments]]:
    partition_moments: dict[object, PartialMoments] = {}
    for batch in batches:
        keys, vectors = batch.column(0).dictionary_encode(
            null_encoding="encode"
        ), batch.column(1)
        matrix, codes = (
            arrow_to_matrix(vectors, len(vectors[0])),
            keys.indices.to_numpy(),
        )
        batch_moments = {
            key: _compute_partial_moments(matrix[codes == code])
            for code, key in enumerate(keys.dictionary.to_pylist())
        }
        partition_moments = _merge_groups(partition_moments, batch_moments)
    yield partition_moments


def _compute_partial_moments(matrix: np.ndarray) -> PartialMoments:
    # Shift by the first row so that the scatter of identical rows is exactly zero.
    with np.errstate(all="ignore"):
        offsets = matrix - matrix[0]
        mean_offset = offsets.mean(axis=0)
        offsets -= mean_offset
        return (
            len(matrix),
            matrix[0] + mean_offset,
            offsets.T @ offsets,
            matrix.min(axis=0),
        )


def _merge(left: PartialMoments, right: PartialMoments) -> PartialMoments:
    """Merge partial moments with the Chan-Golub-LeVeque pairwise update, which is numerically stable for large means."""
    (n_a, mean_a, scatter_a, minimum_a), (n_b, mean_b, scatter_b, minimum_b) = (
        left,
        right,
    )
    with np.errstate(all="ignore"):
        delta = mean_b - mean_a
        scatter = (
            scatter_a + scatter_b + np.outer(delta, delta) * (n_a * n_b / (n_a + n_b))
        )
        return (
            n_a + n_b,
            mean_a + delta * (n_b / (n_a + n_b)),
            scatter,
            np.minimum(minimum_a, minimum_b),
        )


def _merge_groups(
    left: dict[object, PartialMoments], right: dict[object, PartialMoments]
) -> dict[object, PartialMoments]:
    return (
        left
        | right
        | {key: _merge(left[key], right[key]) for key in left.keys() & right.keys()}
    )
