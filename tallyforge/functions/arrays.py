"""Expressions over array columns."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SMALL_MAP_MAX_SIZE = 200


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a generator so that downstream filters reference it instead of recomputing it.

    Catalyst pushes a filter below a projection by inlining the projection's expression into it. That doubles the
    cost of a regular expression or an expensive parse, or runs it before the rows are repartitioned across cores.
    Catalyst does not push such filters below a generator.
    """
    return F.explode(F.array(value))


def vector_literal(values: Sequence[float]) -> Column:
    """A constant ``array<double>``, passed to the JVM in one piece."""
    return F.split(F.lit(",".join(repr(float(value)) for value in values)), ",").cast(
        "array<double>"
    )


def total(values: Column | str) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def mean(values: Column | str) -> Column:
    return F.try_divide(total(values), F.size(values))


def array_stddev_pop(values: Column | str, mean_value: Column) -> Column:
    """Return the population standard deviation of an array, given its precomputed mean."""
    sum_of_squares = F.aggregate(
        values, F.lit(0.0), lambda acc, x: acc + (x - mean_value) * (x - mean_value)
    )
    return F.sqrt(F.try_divide(sum_of_squares, F.size(values)))


def dot(left: Column | str, right: Column | str) -> Column:
    return total(F.zip_with(left, right, lambda a, b: a * b))


def subtract(left: Column | str, right: Column | str) -> Column:
    return F.zip_with(left, right, lambda a, b: a - b)


def squared_distance(left: Column | str, right: Column | str) -> Column:
    return total(F.zip_with(left, right, lambda a, b: (a - b) * (a - b)))


def sparse_dot(left: str, right: str) -> Column:
    """Return the dot product of two key-to-weight map columns, or 0 if either is null."""
    a, b = f"`{left}`", f"`{right}`"
    # Spark map lookups are linear scans: faster than zipping for small maps, but quadratic for two large ones.
    lookup_sql = f"aggregate(array_intersect(map_keys({a}), map_keys({b})), 0D, (sum, key) -> sum + {a}[key] * {b}[key])"
    zip_sql = f"aggregate(map_values(map_zip_with({a}, {b}, (key, x, y) -> nvl(x * y, 0D))), 0D, (sum, xy) -> sum + xy)"
    return F.expr(
        f"coalesce(IF(least(size({a}), size({b})) <= {SMALL_MAP_MAX_SIZE}, {lookup_sql}, {zip_sql}), 0D)"
    )


def polynomial_expansion(values: Column | str) -> Column:
    """Append all ordered pairwise products to the values: ``[2, 3]`` becomes ``[2, 3, 4, 6, 6, 9]``."""
    return F.concat(
        values,
        F.flatten(F.transform(values, lambda a: F.transform(values, lambda b: a * b))),
    )


def value_counts(values: str) -> Column:
    """Count the distinct values of an array column, returning ``array<struct<value, count>>`` sorted by value."""
    ends = "array_compact(transform(ordered, (value, i) -> IF(value <=> get(ordered, i + 1), NULL, i)))"
    runs = "transform(ends, (last, k) -> struct(ordered[last] AS value, last - nvl(get(ends, k - 1), -1) AS count))"
    return F.expr(
        sql_let("ordered", f"sort_array(`{values}`)", sql_let("ends", ends, runs))
    )


def sql_let(name: str, value: str, body: str) -> str:
    """Build SQL that binds ``name`` to ``value`` within ``body``, so that ``value`` is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def arrow_to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Convert a batch of equal-length Arrow lists to a matrix with one row per list."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), width)


def matrix_to_arrow(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def matrix_product(
    matrix: np.ndarray, vector: Column | str, offset: np.ndarray | float = 0.0
) -> Column:
    """Multiply a constant matrix by each row's vector and add ``offset``, using one BLAS call per Arrow batch."""

    @F.arrow_udf("array<double>")
    def multiply(vectors: pa.Array) -> pa.Array:
        return matrix_to_arrow(
            arrow_to_matrix(vectors, matrix.shape[1]) @ matrix.T + offset
        )

    return multiply(vector)
