"""Streaming file source for input lines, and helpers for running ``foreachBatch`` queries."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyforge.runtime import to_struct_type
from tallyforge.sources import files
from tallyforge.sources.lines import (
    LINES_SCHEMA,
    TEXT,
    should_repartition,
    assign_line_ids,
    detect_source_format,
    repartition_lines,
    add_file_metadata,
)

LINE_IDS_PER_BATCH = 2**40
STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def stream_lines(
    spark: SparkSession,
    path: str,
    schema: str = LINES_SCHEMA,
    files_per_batch: int | None = None,
    keep_neighbours: bool = False,
) -> DataFrame:
    """Stream new files at ``path``, either as Parquet with the given ``schema`` or as text lines with file metadata.

    To stream Parquet from a directory that is still empty, use a ``*.parquet`` path or set the input format.
    """
    reader = (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else spark.readStream
    )
    stream_path = path
    if files.is_file(spark, path):
        # The file source only accepts directories and globs, so convert a single file to a glob that matches only it.
        directory, separator, file_name = path.rpartition("/")
        stream_path = f"{directory}{separator}{{{file_name}}}"
    source_format, options = detect_source_format(spark, path)
    if source_format == TEXT:
        return add_file_metadata(reader.options(**options).text(stream_path))
    lines_df = reader.load(stream_path, source_format, schema, **options).select(
        to_struct_type(schema).names
    )
    needs_repartition = files.exists(spark, path) and should_repartition(
        spark.read.load(path, source_format, schema, **options)
    )
    return (
        repartition_lines(lines_df, keep_neighbours) if needs_repartition else lines_df
    )


def assign_batch_line_ids(batch_df: DataFrame, batch_id: int) -> DataFrame:
    """Add ``line_id`` to a micro-batch if it is missing. IDs increase in arrival order and are stable across replays."""
    return (
        batch_df
        if "line_id" in batch_df.columns
        else assign_line_ids(batch_df, first=batch_id * LINE_IDS_PER_BATCH + 1)
    )


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB instead of on-heap state for queries started in this context, unless a provider is already set."""
    if spark.conf.get(STATE_STORE_PROVIDER_KEY, None):
        yield
        return
    spark.conf.set(STATE_STORE_PROVIDER_KEY, ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(STATE_STORE_PROVIDER_KEY)


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated rows to ``process_batch``, which must be idempotent.

    With a ``trigger_interval`` such as ``"1 minute"`` the query runs indefinitely; otherwise it stops once all available
    data is processed.
    """
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint_dir)
    )
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    ).start()
