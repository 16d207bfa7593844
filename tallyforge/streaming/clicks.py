"""Streaming click prediction for ad records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyforge.operators.click_models import score_onehot
from tallyforge.plans.clicks import store_onehot_model
from tallyforge.runtime import make_scratch_path
from tallyforge.sources.files import get_table_path
from tallyforge.sources.formats import get_valid_rows, parse_ads
from tallyforge.sources.tables import Table, read_table
from tallyforge.streaming.source import start, stream_lines, assign_batch_line_ids


def get_click_scores_table(spark: SparkSession, output: str) -> Table:
    """Return the click scores table, with one row per valid line. ``unseen`` counts features unknown to the model."""
    return Table(
        spark,
        f"{output}/click_scores",
        "line_id bigint, probability double, unseen int",
    )


def follow_click_scores(
    spark: SparkSession,
    ads: str,
    model_folder: str,
    output: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start a stream that appends each record's click probability, using the one-hot model in ``model_folder``."""
    model = read_table(spark, model_folder, "onehot_weights")
    table = get_click_scores_table(spark, output)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        records_df = get_valid_rows(
            parse_ads(assign_batch_line_ids(batch_df, batch_id))
        ).select("line_id", "fields")
        table.append(score_onehot(records_df, model), f"batch-{batch_id}")

    lines = stream_lines(spark, ads, files_per_batch=files_per_batch)
    return start(lines, append_batch, f"{output}/_checkpoints/click_scores", every)


def stream_click_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store a model, score all ad records with it in a stream, and return the scores."""
    ads_path = get_table_path(data_dir, "ad_lines")
    output = make_scratch_path(spark)
    store_onehot_model(spark, ads_path, output)
    follow_click_scores(spark, ads_path, output, output).awaitTermination()
    return get_click_scores_table(spark, output).read()
