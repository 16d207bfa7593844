"""Operators for recordings: one time series of brightness ``samples`` per pixel ``(x, y)`` over successive stimuli."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.functions import arrays, colour
from tallyforge.functions.series import sum_by_block, sum_by_phase, fractional_change
from tallyforge.operators.joins import lookup_join
from tallyforge.operators.moments import compute_moments
from tallyforge.operators.ordering import latest_per_key
from tallyforge.operators.pca import PrincipalComponents
from tallyforge.runtime import materialize
from tallyforge.settings import BROADCAST_BYTES

PIXEL_COLUMNS = ["line_id", "x", "y"]
STIMULUS_SECONDS = 20
MIN_VARIANCE = 1e-18
OUTPUTS_PER_BAND = 1000


def with_fractional_changes(series_df: DataFrame) -> DataFrame:
    """Add each series' ``mean_level`` and its fractional ``changes`` from that mean (null when the mean is 0)."""
    with_mean_df = series_df.withColumn(
        "mean_level", arrays.with_pushdown_barrier(arrays.mean("samples"))
    )
    return with_mean_df.withColumn(
        "changes", fractional_change("samples", F.col("mean_level"))
    )


def rescale(series_df: DataFrame) -> DataFrame:
    """Apply :func:`with_fractional_changes` and drop series with a mean of 0."""
    return with_fractional_changes(series_df).filter("mean_level != 0")


def value_ranges(series_df: DataFrame) -> DataFrame:
    """Return the series count and the minimum and maximum value, in ``raw`` and ``rescaled`` units."""
    # Rescaling is monotonic, so only the minimum and maximum of each series need to be rescaled.
    extremes_df = with_fractional_changes(series_df).selectExpr(
        "array(array_min(samples), array_max(samples)) AS raw", "mean_level"
    )
    ranges_df = extremes_df.withColumn(
        "rescaled", fractional_change("raw", F.col("mean_level"))
    )
    range_exprs = (
        f"struct('{units}' AS units, count({units}) AS series_count, min(array_min({units})) AS min_value,"
        f" max(array_max({units})) AS max_value)"
        for units in ("raw", "rescaled")
    )
    return ranges_df.selectExpr(f"array({', '.join(range_exprs)}) AS ranges").select(
        F.inline("ranges")
    )


def filter_volatile_series(
    series_df: DataFrame, raw_threshold: float = 100.0, rescaled_threshold: float = 0.1
) -> DataFrame:
    """Return series whose population standard deviation (``raw_std`` or ``rescaled_std``) exceeds its threshold."""
    stddev = arrays.with_pushdown_barrier(
        arrays.array_stddev_pop("samples", F.col("mean_level"))
    )
    stats_df = with_fractional_changes(series_df).withColumn("raw_std", stddev)
    stats_df = stats_df.selectExpr(
        *PIXEL_COLUMNS,
        "raw_std",
        "try_divide(raw_std, abs(mean_level)) AS rescaled_std",
    )
    return stats_df.filter(
        (F.round("raw_std", 9) > raw_threshold)
        | (F.round("rescaled_std", 9) > rescaled_threshold)
    )


def with_phase_and_direction_sums(
    rescaled_df: DataFrame, period: int = STIMULUS_SECONDS
) -> DataFrame:
    """Add the changes summed per second within a stimulus (``by_phase``) and per stimulus (``by_direction``)."""
    sums = {
        "by_phase": sum_by_phase("changes", period),
        "by_direction": sum_by_block("changes", period),
    }
    return rescaled_df.withColumns(sums)


def linear_aggregate(
    series_df: DataFrame, weights_df: DataFrame, samples: int
) -> DataFrame:
    """Multiply each series by a sparse ``(out_index, sample_index, weight)`` matrix, giving one ``amount`` per output.

    Missing entries are treated as 0, and entries with an out-of-range ``sample_index`` are ignored.
    """
    max_outputs = min(
        OUTPUTS_PER_BAND, BROADCAST_BYTES.of(series_df.sparkSession) // (8 * samples)
    )
    in_range_entry = f"IF(sample_index BETWEEN 0 AND {samples - 1}, struct(sample_index, weight), NULL)"
    outputs_df = weights_df.groupBy("out_index").agg(
        F.expr(f"collect_list({in_range_entry}) AS cells")
    )
    rows = outputs_df.limit(max_outputs + 1).collect()
    if not 0 < len(rows) <= max_outputs:
        return _aggregate_in_bands(series_df, outputs_df)

    matrix = np.zeros((len(rows), samples))
    for matrix_row, output in zip(matrix, rows):
        for sample_index, weight in output.cells:
            matrix_row[sample_index] += weight
    out_indices = arrays.vector_literal([output.out_index for output in rows]).cast(
        "array<int>"
    )
    amounts_df = series_df.select(
        *PIXEL_COLUMNS,
        F.posexplode(arrays.matrix_product(matrix, "samples")).alias("row", "amount"),
    )
    return amounts_df.select(
        *PIXEL_COLUMNS, F.get(out_indices, "row").alias("out_index"), "amount"
    )


def _aggregate_in_bands(series_df: DataFrame, outputs_df: DataFrame) -> DataFrame:
    """Multiply by a matrix with too many rows to apply at once by joining each series to hashed bands of its rows."""
    num_bands = max(math.ceil(outputs_df.count() / OUTPUTS_PER_BAND), 1)
    by_band = outputs_df.groupBy(F.expr(f"pmod(hash(out_index), {num_bands}) AS band"))
    bands_df = materialize(
        by_band.agg(F.expr("collect_list(struct(out_index, cells)) AS outputs"))
    )
    joined_df = lookup_join(
        series_df.selectExpr("*", f"explode(sequence(0, {num_bands - 1})) AS band"),
        bands_df,
        ["band"],
    )
    amount_expr = "aggregate(output.cells, 0D, (total, cell) -> total + cell.weight * samples[cell.sample_index])"
    return joined_df.selectExpr(
        *PIXEL_COLUMNS,
        f"inline(transform(outputs, output -> struct(output.out_index AS out_index, {amount_expr} AS amount)))",
    )


@dataclass(frozen=True)
class PcaView:
    """A matrix (``fold``) that aggregates the changes, and the principal components of the aggregated series."""

    fold: np.ndarray
    pca: PrincipalComponents


def fit_pca_views(
    rescaled_df: DataFrame, period: int = STIMULUS_SECONDS
) -> dict[str, PcaView]:
    """Fit PCA on the full series, the phase sums and the direction sums. Return an empty dict for empty input.

    The aggregations are linear, so their covariances derive from that of the full series and one pass fits all three.
    """
    moments = compute_moments(rescaled_df, "changes")
    if moments is None:
        return {}
    seconds = np.arange(len(moments.mean))
    group_indices = {
        "full": seconds,
        "phase": seconds % period,
        "direction": seconds // period,
    }
    matrices = {
        name: np.eye(indices.max() + 1)[indices].T
        for name, indices in group_indices.items()
    }
    return {
        name: PcaView(
            matrix,
            PrincipalComponents.of(
                matrix @ moments.mean, matrix @ moments.covariance @ matrix.T
            ),
        )
        for name, matrix in matrices.items()
    }


def compute_view_scores(
    rescaled_df: DataFrame, views: Mapping[str, PcaView], k: int
) -> DataFrame:
    """Return one row per series and ``view_name`` with its ``scores`` on the view's first ``k`` components."""
    if not views:
        return rescaled_df.selectExpr(
            "'' AS view_name", *PIXEL_COLUMNS, "changes AS scores"
        ).filter("false")
    projection = np.vstack(
        [view.pca.components[:k] @ view.fold for view in views.values()]
    )
    scored_df = rescaled_df.select(
        *PIXEL_COLUMNS, arrays.matrix_product(projection, "changes").alias("stacked")
    )
    stack_args = ", ".join(
        f"'{name}', slice(stacked, {index * k + 1}, {k})"
        for index, name in enumerate(views)
    )
    unpivoted_df = scored_df.selectExpr(
        *PIXEL_COLUMNS, f"stack({len(views)}, {stack_args}) AS (view_name, scores)"
    )
    return unpivoted_df.select("view_name", *PIXEL_COLUMNS, "scores")


def polar_encode(
    df: DataFrame, first_col: str, second_col: str, scale_col: str
) -> DataFrame:
    """Encode two scores as ``hue``, ``magnitude`` and an RGB colour. Brightness grows with ``scale_col`` squared."""
    polar_df = df.withColumns(
        {
            "hue": colour.polar_to_hue(F.col(first_col), F.col(second_col)),
            "magnitude": F.hypot(first_col, second_col),
        }
    )
    return polar_df.withColumns(
        colour.hue_to_rgb(
            F.col("hue"), F.col("magnitude") * F.col(scale_col) * F.col(scale_col)
        )
    )


def build_image_rows(scored_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return one image row per ``component`` and ``y``, with the ascending ``xs`` and their ``scores``.

    If several series share a pixel, the latest is kept. Missing pixels are omitted.
    """
    pixels_df = latest_per_key(scored_df, [*group_cols, "x", "y"]).select(
        *group_cols, "x", "y", F.posexplode("scores").alias("k", "score")
    )
    by_image_row = pixels_df.groupBy(*group_cols, F.expr("k + 1 AS component"), "y")
    image_rows_df = by_image_row.agg(
        F.expr("sort_array(collect_list(struct(x, score))) AS cells")
    )
    return image_rows_df.selectExpr(
        "* EXCEPT (cells)", "cells.x AS xs", "cells.score AS scores"
    )


def direction_coupling(
    rescaled_df: DataFrame, period: int = STIMULUS_SECONDS
) -> DataFrame:
    """Group series by preferred (strongest) direction and regress each group's mean response on every other group's.

    Only the first aggregation scans the full input. The self-join runs on its result, one row per direction and second.
    """
    strengths = F.transform(
        sum_by_block("samples", period), lambda strength: F.round(strength, 6)
    )
    preferred_df = rescaled_df.withColumn("strengths", strengths).selectExpr(
        "int(array_position(strengths, array_max(strengths))) - 1 AS direction",
        "changes",
    )
    responses_df = materialize(
        preferred_df.select(
            "direction", F.posexplode_outer("changes").alias("second", "change")
        )
        .groupBy("direction", "second")
        .agg(F.count("*").alias("series"), F.avg("change").alias("response"))
    )
    source_df, target_df = (
        responses_df.selectExpr(
            "second",
            f"direction AS {side}_direction",
            f"series AS {side}_series",
            f"response AS {side}",
        )
        for side in ("source", "target")
    )
    pairs_df = source_df.join(target_df, "second").filter(
        "source_direction != target_direction"
    )
    group_cols = [
        "source_direction",
        "target_direction",
        "source_series",
        "target_series",
    ]
    stats_df = pairs_df.groupBy(*group_cols).agg(
        F.var_pop("source").alias("sxx"),
        F.var_pop("target").alias("syy"),
        F.covar_pop("source", "target").alias("sxy"),
    )
    has_variance = f"least(sxx, syy) >= {MIN_VARIANCE}"
    return stats_df.selectExpr(
        *group_cols,
        f"IF({has_variance}, sxy / sxx, NULL) AS slope",
        f"IF({has_variance}, sxy * sxy / sxx / syy, NULL) AS r_squared",
    )
