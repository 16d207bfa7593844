"""Compare PCA scores with NumPy for vectors of any dimension."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyforge import cli
from tallyforge.plans.vectors import reduce_vectors, vector_reduction
from tallyforge.sources.tables import read_table
from tests.support import assert_rows_equal, collect_tuples


def compute_principal_axes(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    _, singular_values, axes = np.linalg.svd(
        matrix - matrix.mean(axis=0), full_matrices=False
    )
    return singular_values**2 / len(matrix), np.array(
        [axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes]
    )


def write_vectors(
    directory, vectors: list, column_names=("vec_id", "embedding")
) -> str:
    columns = [
        pa.array(range(len(vectors)), pa.int64()),
        pa.array(vectors, pa.list_(pa.float64())),
    ]
    pq.write_table(pa.table(columns, names=column_names), directory / "vectors.parquet")
    return str(directory / "vectors.parquet")


def test_sample_embedding_scores_match_numpy(spark, sample_data):
    table = pq.read_table(f"{sample_data}/embeddings.parquet")
    matrix = np.array(table["embedding"].to_pylist())
    expected = zip(
        table["vec_id"].to_pylist(),
        (matrix @ compute_principal_axes(matrix)[1][:2].T).tolist(),
    )
    assert_rows_equal(vector_reduction(spark, sample_data), expected, tolerance=1e-9)


def test_invalid_vectors_are_counted_and_excluded(spark, tmp_path):
    matrix = np.vstack(
        [np.random.default_rng(2).normal(5, range(1, 6), (30, 5))] * 2 + [np.zeros(5)]
    )
    invalid_vectors = [
        None,
        [],
        *(
            [1.0] * 4 + [invalid_value]
            for invalid_value in (None, math.nan, math.inf, -math.inf)
        ),
    ]
    path = write_vectors(
        tmp_path, [*matrix.tolist(), *invalid_vectors, [1.0], [1.0] * 9], ("width", "v")
    )
    output_dir = str(tmp_path / "out")
    options = ["--k", "3", "--id-column", "width", "--vector-column", "v"]
    cli.main(["reduce-vectors", "--vectors", path, "--output", output_dir, *options])

    variances, axes = compute_principal_axes(matrix)
    assert_rows_equal(
        read_table(spark, output_dir, "scores"),
        enumerate((matrix @ axes[:3].T).tolist()),
        1e-9,
    )
    assert_rows_equal(
        read_table(spark, output_dir, "components"),
        enumerate(axes[:3].tolist(), 1),
        1e-9,
    )
    cumulative_variance_ratios = np.cumsum(variances) / variances.sum()
    assert_rows_equal(
        read_table(spark, output_dir, "eigenvalues"),
        zip(range(1, 6), variances, cumulative_variance_ratios),
        1e-9,
    )
    assert collect_tuples(read_table(spark, output_dir, "row_counts")) == [
        (5, 61, 2, 6)
    ]
    assert (
        read_table(spark, output_dir, "scores").select("scores").distinct().count()
        == 31
    )


def test_tie_selects_smaller_dimension_and_caps_component_count(spark, tmp_path):
    tables = reduce_vectors(
        spark,
        write_vectors(tmp_path, [[1.0, 2.0], [3.0], [-4.0], [0.0, 1.0]]),
        str(tmp_path / "out"),
    )
    assert_rows_equal(tables["scores"], [(1, [3.0]), (2, [-4.0])])


@pytest.mark.parametrize("vectors", [[], [None, []]])
def test_scores_are_empty_without_valid_vectors(spark, tmp_path, vectors):
    tables = reduce_vectors(
        spark, write_vectors(tmp_path, vectors), str(tmp_path / "out")
    )
    assert tables["scores"].dtypes == [
        ("vec_id", "bigint"),
        ("scores", "array<double>"),
    ]
    assert tables["scores"].isEmpty() and collect_tuples(tables["row_counts"]) == [
        (0, 0, 0, len(vectors))
    ]
