"""PCA of neural activity in a brain imaging recording.

Each pixel has a 240-second brightness time series, during which 12 stimulus directions are shown for 20 seconds each.
Series are normalised to fractional change from their own mean, so bright and dim pixels carry equal weight.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.operators import pca, recordings
from tallyforge.operators.audit import audit_lines
from tallyforge.operators.moments import centre_vectors
from tallyforge.operators.recordings import PIXEL_COLUMNS, STIMULUS_SECONDS, PcaView
from tallyforge.runtime import (
    materialize,
    run_concurrently,
    make_scratch_path,
    create_df_from_rows,
)
from tallyforge.sources.files import get_table_path
from tallyforge.sources.formats import (
    NUM_SERIES_SAMPLES,
    get_valid_rows,
    parse_series,
    nullify_valid_raw_lines,
)
from tallyforge.sources.lines import read_lines
from tallyforge.sources.readers import read_series
from tallyforge.sources.tables import write_tables

NUM_COMPONENTS = 3
# Scale factor applied to each view's scores when mapping them to colours.
COLOUR_SCALES = {"full": 2.0, "phase": 3.0, "direction": 2.0}


def map_activity(
    spark: SparkSession,
    pixels: str,
    output: str,
    samples: int = NUM_SERIES_SAMPLES,
    period: int = STIMULUS_SECONDS,
    components: int = NUM_COMPONENTS,
) -> dict[str, DataFrame]:
    """Write three activity maps for a recording, along with their principal components and eigenvalues.

    ``samples`` is the length of each series, and ``period`` is the number of samples per stimulus.
    """
    if not 2 <= components <= min(period, samples // period):
        raise ValueError(
            "A map needs two components, and has no more than there are phases or stimuli."
        )
    parsed_df = materialize(
        nullify_valid_raw_lines(parse_series(read_lines(spark, pixels), samples))
    )
    rescaled_df = recordings.rescale(get_valid_rows(parsed_df))
    views, audit, ranges_df = run_concurrently(
        spark,
        lambda: recordings.fit_pca_views(rescaled_df, period),
        lambda: audit_lines({"pixel_lines": parsed_df}),
        lambda: materialize(recordings.value_ranges(get_valid_rows(parsed_df))),
    )
    return write_tables(
        output,
        {
            "maps": _build_polar_maps(rescaled_df, views, components).drop(
                "hue", "magnitude"
            ),
            "components": _build_components_df(spark, views, components),
            "eigenvalues": _build_eigenvalues_df(spark, views),
            "value_ranges": ranges_df,
            "dead_series": ranges_df.selectExpr(
                "sum(IF(units = 'raw', series_count, -series_count)) AS series_count"
            ),
            **audit.tables(),
        },
    )


def _build_polar_maps(
    rescaled_df: DataFrame,
    views: Mapping[str, PcaView],
    components: int = NUM_COMPONENTS,
) -> DataFrame:
    scale_entries = ", ".join(
        f"'{name}', {scale}D" for name, scale in COLOUR_SCALES.items()
    )
    scores_df = recordings.compute_view_scores(
        rescaled_df, views, components
    ).selectExpr(
        "* EXCEPT (scores)",
        *(f"scores[{k}] AS score{k + 1}" for k in range(components)),
    )
    with_scale_df = scores_df.withColumn(
        "scale", F.expr(f"map({scale_entries})[view_name]")
    )
    return recordings.polar_encode(with_scale_df, "score1", "score2", "scale").drop(
        "scale"
    )


def _build_components_df(
    spark: SparkSession, views: Mapping[str, PcaView], components: int = NUM_COMPONENTS
) -> DataFrame:
    rows = [
        (name, k + 1, index, loading, view.pca.eigenvalues[k])
        for name, view in views.items()
        for k in range(components)
        for index, loading in enumerate(view.pca.components[k])
    ]
    schema = "view_name string, component int, entry_index int, loading double, eigenvalue double"
    return create_df_from_rows(spark, rows, schema)


def _build_eigenvalues_df(
    spark: SparkSession, views: Mapping[str, PcaView]
) -> DataFrame:
    rows = [
        (name, k, *values)
        for name, view in views.items()
        for k, values in enumerate(
            zip(view.pca.eigenvalues, view.pca.explained()), start=1
        )
    ]
    return create_df_from_rows(
        spark, rows, "view_name string, k int, eigenvalue double, explained double"
    )


def _load_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_series(spark, get_table_path(data_dir, "pixel_lines"))


def _load_rescaled_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return recordings.rescale(_load_series(spark, data_dir))


def _materialize_rescaled_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the rescaled series, since rereading them is several times cheaper than reparsing the text."""
    return materialize(
        _load_rescaled_series(spark, data_dir).select(*PIXEL_COLUMNS, "changes")
    )


def imaging_pca_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three component scores and a colour for each pixel in the full, phase and direction views."""
    return map_activity(
        spark, get_table_path(data_dir, "pixel_lines"), make_scratch_path(spark)
    )["maps"]


def series_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min and max brightness, both as raw values and as fractional change."""
    return recordings.value_ranges(_load_series(spark, data_dir))


def volatile_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pixels whose brightness has a standard deviation above 100 or above 10% of their mean."""
    return recordings.filter_volatile_series(_load_series(spark, data_dir))


def fractional_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pixel's mean brightness and its fractional changes from that mean."""
    return recordings.with_fractional_changes(_load_series(spark, data_dir)).drop(
        "samples"
    )


def centred_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-centre each pixel's fractional changes by subtracting the mean across all pixels at each time step."""
    return centre_vectors(
        _materialize_rescaled_series(spark, data_dir), "changes"
    ).drop("changes")


def linear_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each pixel's series into weighted sums using a user-supplied weight matrix."""
    reader = spark.read.schema("out_index int, sample_index int, weight double")
    weights_df = reader.parquet(get_table_path(data_dir, "aggregation_weights"))
    aggregated_df = recordings.linear_aggregate(
        _load_series(spark, data_dir), weights_df, NUM_SERIES_SAMPLES
    )
    return aggregated_df.select("line_id", "out_index", "x", "y", "amount")


def series_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each pixel's fractional changes by phase (second within a stimulus) and by stimulus direction."""
    return recordings.with_phase_and_direction_sums(
        _load_rescaled_series(spark, data_dir)
    ).select(*PIXEL_COLUMNS, "by_phase", "by_direction")


def series_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the covariance between each pair of time steps, treating pixels as observations."""
    return pca.covariance(_load_rescaled_series(spark, data_dir), "changes")


def pca_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three principal components of each view."""
    return _build_components_df(
        spark, recordings.fit_pca_views(_load_rescaled_series(spark, data_dir))
    )


def variance_explained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative explained variance ratio of each view's first k components, for every k."""
    return _build_eigenvalues_df(
        spark, recordings.fit_pca_views(_load_rescaled_series(spark, data_dir))
    )


def pca_scores(
    spark: SparkSession, data_dir: str, k: int = NUM_COMPONENTS
) -> DataFrame:
    """Return each pixel's scores on the top ``k`` principal components of the full time series."""
    rescaled_df = _materialize_rescaled_series(spark, data_dir)
    model = pca.fit_pca(rescaled_df, "changes")
    return rescaled_df.select(
        *PIXEL_COLUMNS,
        (model.scores("changes", k) if model else F.col("changes")).alias("scores"),
    )


def polar_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each pixel's first two scores in each view as an angle, a magnitude and a colour."""
    rescaled_df = _materialize_rescaled_series(spark, data_dir)
    return _build_polar_maps(rescaled_df, recordings.fit_pca_views(rescaled_df)).drop(
        "score1", "score2", "score3"
    )


def pca_reconstruct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pixel's fractional changes reconstructed from the top component, with the squared error."""
    return pca.reconstruct(
        _materialize_rescaled_series(spark, data_dir), "changes"
    ).drop("changes")


def score_image_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrange the scores on the top two components as an image, with rows indexed by y and columns by x."""
    return recordings.build_image_rows(pca_scores(spark, data_dir, k=2))


def direction_group_coupling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pixels by preferred direction and regress each group's mean response on that of every other group."""
    return recordings.direction_coupling(_load_rescaled_series(spark, data_dir))
