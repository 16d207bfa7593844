"""Test moments, principal components and activity maps against a NumPy reference computed on the full matrix."""

import colorsys
import math

import numpy as np
import pytest

from tallyforge.operators import pca, recordings
from tallyforge.operators.moments import compute_moments_by_group
from tallyforge.plans import imaging, ingest_sql
from tallyforge.runtime import create_df_from_rows
from tests.samples import make_pixel_line
from tests.support import (
    assert_rows_equal,
    name_of,
    run_sql,
    session_settings,
    read_table_lines,
    collect_tuples,
    write_data_dir,
    write_text,
)


class Recording:
    def __init__(self, data_dir: str):
        rows = [
            row
            for row in sorted(
                collect_tuples(run_sql(data_dir, ingest_sql.TYPED_SERIES))
            )
            if sum(row[3])
        ]
        self.pixels = [row[:3] for row in rows]
        raw = np.array([row[3] for row in rows])
        normalized = raw / raw.mean(axis=1, keepdims=True) - 1
        cube = normalized.reshape(-1, 12, 20)
        self.views = {
            "full": normalized,
            "phase": cube.sum(axis=1),
            "direction": cube.sum(axis=2),
        }

    def decompose(self, view: str) -> tuple[np.ndarray, np.ndarray]:
        """Return all eigenvalues and the top three principal components, using the SVD of the centred matrix."""
        x = self.views[view]
        _, singular_values, axes = np.linalg.svd(
            x - x.mean(axis=0), full_matrices=False
        )
        components = np.array([axis * np.sign(max(axis, key=abs)) for axis in axes[:3]])
        return (
            np.pad(singular_values**2 / len(x), (0, x.shape[1] - len(singular_values))),
            components,
        )

    def scores(self, view: str) -> np.ndarray:
        return self.views[view] @ self.decompose(view)[1].T


@pytest.fixture
def known(some_data) -> Recording:
    return Recording(some_data)


def vectors(spark, matrix):
    return create_df_from_rows(
        spark, [(row,) for row in np.asarray(matrix, float).tolist()], "v array<double>"
    )


def test_components_and_explained_variance(spark, some_data, known):
    loadings, explained_variance = [], []
    for view in known.views:
        eigenvalues, components = known.decompose(view)
        loadings += [
            (view, k + 1, i, loading, eigenvalues[k])
            for (k, i), loading in np.ndenumerate(components)
        ]
        explained_variance += [
            (view, k + 1, value, eigenvalues[: k + 1].sum() / eigenvalues.sum())
            for k, value in enumerate(eigenvalues)
        ]
    assert_rows_equal(imaging.pca_components(spark, some_data), loadings, 1e-10)
    assert_rows_equal(
        imaging.variance_explained(spark, some_data), explained_variance, 1e-11
    )


def test_pca_maps_and_polar_scores(spark, some_data, known):
    expected_maps, expected_polar = [], []
    for view, scale in (("full", 2), ("phase", 3), ("direction", 2)):
        for pixel, (pc1, pc2, pc3) in zip(known.pixels, known.scores(view)):
            hue = (math.atan2(-pc1, -pc2) + math.pi / 2) % math.tau / math.tau
            rgb = [
                min(channel * scale**2 * math.hypot(pc1, pc2), 1)
                for channel in colorsys.hsv_to_rgb(hue, 1, 1)
            ]
            expected_maps.append((view, *pixel, pc1, pc2, pc3, *rgb))
            expected_polar += (
                [(view, *pixel, hue, math.hypot(pc1, pc2), *rgb)] if pc1 or pc2 else []
            )
    assert_rows_equal(imaging.imaging_pca_maps(spark, some_data), expected_maps, 1e-9)
    assert_rows_equal(
        imaging.polar_scores(spark, some_data).filter("magnitude > 0"),
        expected_polar,
        1e-9,
    )


def test_scores_and_image_rows(spark, some_data, known):
    scores = known.scores("full")
    assert_rows_equal(
        imaging.pca_scores(spark, some_data),
        [(*p, s) for p, s in zip(known.pixels, scores.tolist())],
        1e-10,
    )
    scores_by_pixel = {(x, y): score for (_, x, y), score in zip(known.pixels, scores)}
    xs_by_row = {
        y: sorted(x for x, pixel_y in scores_by_pixel if pixel_y == y)
        for _, y in scores_by_pixel
    }
    expected = [
        (k + 1, y, xs, [scores_by_pixel[x, y][k] for x in xs])
        for k in (0, 1)
        for y, xs in xs_by_row.items()
    ]
    assert_rows_equal(imaging.score_image_rows(spark, some_data), expected, 1e-10)


def test_reconstruction_error_equals_sum_of_discarded_eigenvalues(
    spark, some_data, known
):
    x, (eigenvalues, components) = known.views["full"], known.decompose("full")
    reconstructed = x.mean(axis=0) + np.outer(
        (x - x.mean(axis=0)) @ components[0], components[0]
    )
    errors = ((x - reconstructed) ** 2).sum(axis=1)
    assert errors.mean() == pytest.approx(eigenvalues[1:].sum())
    expected = [
        (*pixel, row, error)
        for pixel, row, error in zip(known.pixels, reconstructed.tolist(), errors)
    ]
    assert_rows_equal(imaging.pca_reconstruct(spark, some_data), expected, 1e-10)


def test_job_counts_rejected_lines_and_dead_series(spark, odd_data, tmp_path):
    path = write_text(
        tmp_path / "pixels.txt", read_table_lines(odd_data, "pixel_lines")
    )
    tables = imaging.map_activity(spark, path, str(tmp_path / "out"))
    assert collect_tuples(tables["dead_series"]) == [(2,)]
    assert tables["audit"].first().rejected_lines == 6
    assert [
        tables[name].count() for name in ("components", "eigenvalues", "value_ranges")
    ] == [816, 272, 2]


def test_moments_merge_across_batches_and_partitions_with_large_mean(spark):
    matrix = np.random.default_rng(0).normal(1e8, [1, 2, 3], (500, 3))
    df = create_df_from_rows(
        spark,
        [(k % 3, row) for k, row in enumerate(matrix.tolist())],
        "g int, v array<double>",
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 5}):
        moments_by_group = compute_moments_by_group(df.repartition(40), "v", "g")
    for group, moments in moments_by_group.items():
        group_rows = matrix[group::3]
        assert (
            moments.count == len(group_rows)
            and moments.minimum.tolist() == group_rows.min(axis=0).tolist()
        )
        np.testing.assert_allclose(moments.mean, group_rows.mean(axis=0), rtol=1e-14)
        np.testing.assert_allclose(
            moments.covariance, np.cov(group_rows.T, bias=True), atol=1e-6
        )


def test_collinear_points_have_one_component(spark):
    df = vectors(spark, np.arange(20).reshape(5, 4))
    model = pca.fit_pca(df, "v")
    np.testing.assert_allclose(model.eigenvalues, [128, 0, 0, 0], atol=1e-9)
    np.testing.assert_allclose(model.components[0], [0.5] * 4)
    assert_rows_equal(
        df.select(model.scores("v", 1)), [([3.0 + 8 * k],) for k in range(5)]
    )


def test_correlated_gaussian(spark):
    sample = np.random.RandomState(142).multivariate_normal(
        [50, 50], [[1, 0.9], [0.9, 1]], 100
    )
    model = pca.fit_pca(vectors(spark, sample), "v")
    assert model.eigenvalues == pytest.approx([1.9434540, 0.1382048], abs=1e-6)
    assert model.explained() == pytest.approx([0.933608, 1], abs=1e-6)


def test_linear_aggregate_with_multiple_row_blocks(spark):
    rng = np.random.default_rng(1)
    samples = rng.normal(size=(3, 4))
    matrix = rng.normal(size=(2500, 4))
    rows = [(k, 0, 0, row) for k, row in enumerate(samples.tolist())]
    series_df = create_df_from_rows(
        spark, rows, "line_id bigint, x bigint, y bigint, samples array<double>"
    )
    matrix_entries = [(*index, weight) for index, weight in np.ndenumerate(matrix)]
    weights_df = create_df_from_rows(
        spark, matrix_entries, "out_index int, sample_index int, weight double"
    )
    expected = [
        (k, 0, 0, out_index, value)
        for (k, out_index), value in np.ndenumerate(samples @ matrix.T)
    ]
    assert_rows_equal(
        recordings.linear_aggregate(series_df, weights_df, samples=4), expected
    )


def test_identical_series_have_zero_variance(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path,
        pixel_lines=[make_pixel_line(x, 0, [0.1, 0.7, 3.3] * 80) for x in range(7)],
    )
    assert {
        row[2:] for row in collect_tuples(imaging.variance_explained(spark, data_dir))
    } == {(0.0, None)}


@pytest.mark.parametrize(
    "query",
    [
        imaging.imaging_pca_maps,
        imaging.pca_components,
        imaging.pca_reconstruct,
        imaging.score_image_rows,
    ],
    ids=name_of,
)
def test_empty_input_returns_no_rows(spark, no_data, query):
    assert query(spark, no_data).count() == 0
