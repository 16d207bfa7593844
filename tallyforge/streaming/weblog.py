"""Streaming ingestion and aggregation of web server logs.

Lines can arrive days late and must not be dropped, so the aggregations have no watermark. Their state grows with the
number of hours and of (date, host) pairs; the latter are stored in RocksDB.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyforge.runtime import make_scratch_path, create_df_from_rows
from tallyforge.sources.files import get_table_path
from tallyforge.sources.formats import (
    REJECTED,
    VALID,
    get_valid_rows,
    parse_requests,
    nullify_valid_raw_lines,
)
from tallyforge.sources.tables import Table
from tallyforge.streaming.source import (
    start,
    state_on_disk,
    stream_lines,
    assign_batch_line_ids,
)

LOG_LINES_SCHEMA = "line_id bigint, server string, line string"


def _parse_log_lines(lines_df: DataFrame) -> DataFrame:
    return nullify_valid_raw_lines(parse_requests(lines_df)).withColumn(
        "log_date", F.to_date("date_time")
    )


def get_requests_table(spark: SparkSession, output: str) -> Table:
    """Return the requests table, partitioned by status (``valid``, or ``rejected`` for quarantined lines) and date."""
    schema = _parse_log_lines(create_df_from_rows(spark, [], LOG_LINES_SCHEMA)).schema
    return Table(
        spark, f"{output}/requests", schema, partition_by=["status", "log_date"]
    )


def daily_hosts_table(spark: SparkSession, output: str) -> Table:
    """Return the daily hosts table, keyed by date. ``last_batch`` prevents double counting when a batch is replayed."""
    schema = "log_date date, requests bigint, hosts bigint, last_batch bigint"
    return Table(spark, f"{output}/daily_hosts", schema, keys=["log_date"])


def hourly_404_table(spark: SparkSession, output: str) -> Table:
    """Return the hourly 404 table, which has one row for each hour with at least one request."""
    schema = "hour_start timestamp_ntz, requests bigint, not_found bigint, not_found_share double"
    return Table(spark, f"{output}/hourly_404", schema, keys=["hour_start"])


def follow_requests(
    spark: SparkSession,
    log: str,
    output: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start a query that appends each log line exactly once to the requests table, quarantining invalid lines.

    For text files, ``server`` is the name of the parent directory.
    """
    table = get_requests_table(spark, output)
    lines_df = stream_lines(
        spark, log, LOG_LINES_SCHEMA, files_per_batch, keep_neighbours=True
    )
    if "server" not in lines_df.columns:
        lines_df = lines_df.withColumn(
            "server", F.regexp_extract("file", "([^/]*)/[^/]*$", 1)
        )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(
            _parse_log_lines(assign_batch_line_ids(batch_df, batch_id)),
            f"batch-{batch_id}",
        )

    return start(lines_df, append_batch, f"{output}/_checkpoints/requests", every)


def follow_daily_hosts(
    spark: SparkSession,
    log: str,
    output: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start a query that maintains exact request and distinct host counts per date.

    The state holds one row per date and one per (date, host). A host is new for a date if all of its requests on that
    date arrived in the same batch. Each batch adds its new hosts to the stored count, so its cost does not grow with
    the history. Unlike ``dropDuplicates``, an aggregation combines the rows of a hot host before the shuffle.
    """
    requests_df = get_valid_rows(
        parse_requests(stream_lines(spark, log, files_per_batch=files_per_batch))
    )
    # In a streaming query, current_timestamp() is the batch timestamp, which is stable across replays.
    timestamped_df = requests_df.selectExpr(
        "to_date(date_time) AS log_date", "host", "current_timestamp() AS batch_time"
    )
    counts_df = timestamped_df.groupingSets(
        [["log_date", "host"], ["log_date"]], "log_date", "host"
    ).agg(
        F.expr("count(*) AS requests"),
        F.expr("min(batch_time) = max(batch_time) AS is_new"),
    )
    table = daily_hosts_table(spark, output)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        daily_df = batch_df.groupBy("log_date").agg(
            F.expr("max(requests) FILTER (WHERE host IS NULL) AS requests"),
            F.expr("count_if(is_new AND host IS NOT NULL) AS new_hosts"),
        )
        hosts_expr = f"IF(last_batch = {batch_id}, hosts, coalesce(hosts, 0) + new_hosts) AS hosts"
        joined_df = daily_df.join(table.read().drop("requests"), "log_date", "left")
        table.upsert(
            joined_df.selectExpr(
                "log_date", "requests", hosts_expr, f"{batch_id}L AS last_batch"
            )
        )

    with state_on_disk(spark):
        return start(
            counts_df, upsert_batch, f"{output}/_checkpoints/daily_hosts", every
        )


def follow_hourly_404(
    spark: SparkSession,
    log: str,
    output: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start a query that maintains request and 404 counts per hour. Late lines update the hour they belong to."""
    requests_df = get_valid_rows(
        parse_requests(stream_lines(spark, log, files_per_batch=files_per_batch))
    )
    # Avoid date_trunc: it converts through the session time zone and would shift the hour skipped by daylight saving.
    hour_start = F.expr(
        "CAST(to_date(date_time) AS timestamp_ntz) + make_dt_interval(0, hour(date_time))"
    )
    counts_df = requests_df.groupBy(hour_start.alias("hour_start")).agg(
        F.expr("count(*) AS requests"),
        F.expr("count_if(response_code = 404) AS not_found"),
    )
    hourly_df = counts_df.selectExpr("*", "not_found / requests AS not_found_share")
    table = hourly_404_table(spark, output)
    return start(
        hourly_df,
        lambda batch_df, _: table.upsert(batch_df),
        f"{output}/_checkpoints/hourly_404",
        every,
    )


def stream_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the access log to completion and return requests, rejected lines and exact bytes served per server."""
    output = make_scratch_path(spark)
    follow_requests(
        spark, get_table_path(data_dir, "access_log"), output
    ).awaitTermination()
    ingested_df = get_requests_table(spark, output).read()
    return ingested_df.groupBy("server").agg(
        F.expr(f"count_if(status = '{VALID}') AS requests"),
        F.expr(f"count_if(status = '{REJECTED}') AS rejected"),
        F.expr(
            f"sum(CAST(IF(status = '{VALID}', content_size, 0) AS decimal(38, 0))) AS total_bytes"
        ),
    )


def stream_daily_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the access log to completion and return request and distinct host counts per date."""
    output = make_scratch_path(spark)
    follow_daily_hosts(
        spark, get_table_path(data_dir, "access_log"), output
    ).awaitTermination()
    return daily_hosts_table(spark, output).read().drop("last_batch")


def stream_hourly_404(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the access log to completion and return request and 404 counts per hour."""
    output = make_scratch_path(spark)
    follow_hourly_404(
        spark, get_table_path(data_dir, "access_log"), output
    ).awaitTermination()
    return hourly_404_table(spark, output).read()
