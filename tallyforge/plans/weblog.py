"""Traffic and error reports for web server access logs."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.operators import sketches, traffic
from tallyforge.operators.audit import build_audit_from_counts
from tallyforge.operators.traffic import (
    get_top_k_by_requests,
    count_requests_by,
    filter_by_response_code,
    exclude_response_code,
)
from tallyforge.runtime import materialize, run_concurrently, make_scratch_path
from tallyforge.sources.files import get_table_path
from tallyforge.sources.formats import parse_requests
from tallyforge.sources.lines import read_lines
from tallyforge.sources.readers import read_requests
from tallyforge.sources.tables import write_tables

MAX_REJECTS_LOGGED = 20

# Maps each report to the SQL expressions for its item and amount columns in the combined table.
REPORT_ITEMS = {
    "status": ("format_string('%03d', response_code)", "requests"),
    "daily_hosts": ("log_date", "hosts"),
    "daily_requests_per_host": ("log_date", "floored_per_host"),
    "daily_404": ("log_date", "requests"),
    "hourly_404": ("format_string('%02d', hour)", "requests"),
    "top_endpoints": ("endpoint", "requests"),
    "top_non200_endpoints": ("endpoint", "requests"),
    "top_404_endpoints": ("endpoint", "requests"),
    "top_404_hosts": ("host", "requests"),
    "top_404_days": ("log_date", "requests"),
}


def report_traffic(spark: SparkSession, log: str, output: str) -> dict[str, DataFrame]:
    """Write all traffic and 404 reports from a single scan of an access log.

    Each report is written to its own table, and ``report`` combines them as ``(report, item, amount, place)``.
    """
    parsed_df = parse_requests(read_lines(spark, log))
    rollup = traffic.build_traffic_rollup(parsed_df)
    line_counts_df = rollup.line_counts.withColumn("table_name", F.lit("access_log"))
    audit, daily_traffic_df = run_concurrently(
        spark,
        lambda: build_audit_from_counts(
            line_counts_df,
            {"access_log": parsed_df},
            {"access_log": MAX_REJECTS_LOGGED},
        ),
        lambda: materialize(traffic.compute_daily_host_traffic(rollup.by_host)),
    )
    tables = write_tables(
        output,
        {
            **audit.tables(),
            "sizes": traffic.compute_size_stats(rollup.by_hour),
            "status": traffic.compute_status_share(rollup.by_hour),
            "unique_hosts": traffic.count_unique_hosts(rollup.by_host),
            "daily_hosts": daily_traffic_df.select("log_date", "hosts"),
            "daily_requests_per_host": daily_traffic_df.drop("hosts"),
            "daily_404": count_requests_by(
                filter_by_response_code(rollup.by_hour), "log_date"
            ),
            "hourly_404": count_requests_by(
                filter_by_response_code(rollup.by_hour), "hour"
            ),
            "top_endpoints": get_top_k_by_requests(rollup.by_endpoint, "endpoint", 10),
            "top_non200_endpoints": get_top_k_by_requests(
                exclude_response_code(rollup.by_endpoint), "endpoint", 10
            ),
            "top_404_endpoints": get_top_k_by_requests(
                filter_by_response_code(rollup.by_endpoint), "endpoint", 20
            ),
            "top_404_hosts": get_top_k_by_requests(
                filter_by_response_code(rollup.by_host), "host", 25
            ),
            "top_404_days": get_top_k_by_requests(
                filter_by_response_code(rollup.by_hour), "log_date", 5
            ),
            "frequent_host_examples": traffic.get_frequent_hosts(rollup.by_host)
            .orderBy("host")
            .limit(20),
            "not_found_examples": traffic.get_smallest_distinct_values(
                filter_by_response_code(rollup.by_endpoint), "endpoint", 40
            ),
        },
    )
    return tables | write_tables(output, {"report": _union_reports(tables)})


def _union_reports(tables: dict[str, DataFrame]) -> DataFrame:
    """Union the written reports into a single long-format table."""
    summary_dfs = [
        tables["audit"].selectExpr(
            "stack(2, 'lines', lines_read, 'rejected', rejected_lines)"
        ),
        tables["sizes"].selectExpr("'requests'", "requests"),
        tables["sizes"].selectExpr(
            "stack(3, 'min_size', min_size, 'max_size', max_size, 'mean_size', floored_mean)"
        ),
        tables["unique_hosts"].selectExpr("'hosts'", "hosts"),
        count_requests_by(filter_by_response_code(tables["status"])).selectExpr(
            "'not_found'", "requests"
        ),
    ]
    source_tables = tables | {
        "summary": reduce(DataFrame.union, summary_dfs).toDF("item", "amount")
    }
    report_dfs = (
        source_tables[name].selectExpr(
            f"'{name}' AS report",
            f"string({item_expr}) AS item",
            f"{amount_expr} AS amount",
            "place" if "place" in source_tables[name].columns else "int(NULL) AS place",
        )
        for name, (item_expr, amount_expr) in {
            "summary": ("item", "amount"),
            **REPORT_ITEMS,
        }.items()
    )
    return reduce(DataFrame.union, report_dfs)


def sketch_hosts(spark: SparkSession, log: str, output: str) -> dict[str, DataFrame]:
    """Write a HyperLogLog sketch of each day's hosts.

    The sketches can be merged to estimate distinct hosts over any date range without rereading the log.
    """
    request_counts_df = traffic.to_request_counts(read_requests(spark, log))
    return write_tables(
        output,
        {
            "host_sketches": sketches.build_hll_sketches(
                request_counts_df, ["log_date"], "host"
            )
        },
    )


def _load_request_counts(
    spark: SparkSession, data_dir: str, response_code: int | None = None
) -> DataFrame:
    return traffic.to_request_counts(
        read_requests(spark, get_table_path(data_dir, "access_log"), response_code)
    )


def web_log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all traffic and 404 reports as ``(report, item, amount, place)``."""
    return report_traffic(
        spark, get_table_path(data_dir, "access_log"), make_scratch_path(spark)
    )["report"]


def content_size_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum, maximum and mean response size."""
    return traffic.compute_size_stats(_load_request_counts(spark, data_dir))


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per response code."""
    return count_requests_by(_load_request_counts(spark, data_dir), "response_code")


def status_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the request count and share of total traffic for each response code."""
    return traffic.compute_status_share(_load_request_counts(spark, data_dir))


def frequent_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hosts that made more than 10 requests."""
    return traffic.get_frequent_hosts(_load_request_counts(spark, data_dir))


def endpoint_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, non-200 and 404 requests per endpoint to identify popular pages and broken links."""
    return traffic.count_endpoint_hits(_load_request_counts(spark, data_dir))


def top_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most requested endpoints."""
    return get_top_k_by_requests(_load_request_counts(spark, data_dir), "endpoint", 10)


def top_non200_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 endpoints with the most non-200 responses, including redirects."""
    return get_top_k_by_requests(
        exclude_response_code(_load_request_counts(spark, data_dir)),
        "endpoint",
        10,
        name="non200",
    )


def unique_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of distinct hosts."""
    return traffic.count_unique_hosts(_load_request_counts(spark, data_dir))


def daily_host_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute requests, distinct hosts and requests per host for each calendar date."""
    return traffic.compute_daily_host_traffic(_load_request_counts(spark, data_dir))


def not_found_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests that returned 404."""
    return count_requests_by(
        _load_request_counts(spark, data_dir, 404), name="not_found"
    )


def not_found_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 40 distinct endpoints with a 404 response, in code-point order."""
    return traffic.get_smallest_distinct_values(
        _load_request_counts(spark, data_dir, 404), "endpoint", 40
    )


def top_404_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 endpoints with the most 404s."""
    return get_top_k_by_requests(
        _load_request_counts(spark, data_dir, 404), "endpoint", 20, name="not_found"
    )


def top_404_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 hosts that received the most 404s."""
    return get_top_k_by_requests(
        _load_request_counts(spark, data_dir, 404), "host", 25, name="not_found"
    )


def daily_404(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count 404s per calendar date. Dates with no 404s are omitted."""
    return count_requests_by(
        _load_request_counts(spark, data_dir, 404), "log_date", name="not_found"
    )


def top_404_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5 dates with the most 404s."""
    return get_top_k_by_requests(
        _load_request_counts(spark, data_dir, 404), "log_date", 5, name="not_found"
    )


def hourly_404(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count 404s per hour of the day across all dates."""
    return count_requests_by(
        _load_request_counts(spark, data_dir, 404), "hour", name="not_found"
    )


def approx_daily_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct hosts per date and for the whole log (period ``all``) from stored daily sketches."""
    daily_sketches_df = sketch_hosts(
        spark, get_table_path(data_dir, "access_log"), make_scratch_path(spark)
    )["host_sketches"]
    merged_sketch_df = sketches.merge_sketches(daily_sketches_df).selectExpr(
        "'all'", "rows", "sketch"
    )
    period_sketches_df = daily_sketches_df.selectExpr(
        "string(log_date) AS period", "rows", "sketch"
    ).union(merged_sketch_df)
    return period_sketches_df.selectExpr(
        "period", "rows AS requests", "hll_sketch_estimate(sketch) AS approx_hosts"
    )


def approx_heavy_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find endpoints with at least 1% of requests in bounded memory. Counts are within 0.1% of total requests."""
    heavy_hitters_df = sketches.find_heavy_hitters(
        _load_request_counts(spark, data_dir), "endpoint"
    )
    return heavy_hitters_df.toDF("endpoint", "approx_requests", "total_requests")
