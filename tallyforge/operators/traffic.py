"""Traffic and error reports over web requests.

The reports read *request counts*: rows that each represent one or more requests. :func:`to_request_counts` produces
one row per request, and :func:`build_traffic_rollup` pre-aggregates a log into three small grouping sets that serve
all reports from a single scan.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.operators.audit import reject_range_aggregates, with_reject_slot
from tallyforge.operators.ordering import top_k
from tallyforge.runtime import materialize
from tallyforge.sources.formats import VALID


def to_request_counts(requests: DataFrame) -> DataFrame:
    """Convert each request to a row with a count of one, adding its date, hour and size metrics."""
    return requests.selectExpr(
        "*",
        "to_date(date_time) AS log_date",
        "hour(date_time) AS hour",
        "1L AS requests",
        "CAST(content_size AS decimal(38, 0)) AS total_size",
        "content_size AS min_size",
        "content_size AS max_size",
    )


@dataclass(frozen=True)
class TrafficRollup:
    """Request counts by date and host, by endpoint, and by date and hour, each also grouped by response code.

    ``line_counts`` is the input to the ingest audit.
    """

    by_host: DataFrame
    by_endpoint: DataFrame
    by_hour: DataFrame
    line_counts: DataFrame


def build_traffic_rollup(parsed_df: DataFrame) -> TrafficRollup:
    """Pre-aggregate parsed log lines with one scan and one shuffle."""
    common_keys = ["status", "response_code"]
    grouping_sets = [["log_date", "host"], ["endpoint"], ["log_date", "hour", "slot"]]
    group_columns = dict.fromkeys(
        name for names in [common_keys, *grouping_sets] for name in names
    )
    # Null out the keys of invalid lines, or their fragments would be shuffled as if they were hosts and endpoints.
    key_columns = ("host", "endpoint", "date_time", "response_code")
    masked_keys = {
        name: F.when(F.col("status") == VALID, F.col(name)) for name in key_columns
    }
    rollup_df = materialize(
        to_request_counts(with_reject_slot(parsed_df).withColumns(masked_keys))
        .groupingSets([common_keys + names for names in grouping_sets], *group_columns)
        .agg(
            F.expr(
                "IF(grouping(host) = 0, 'host', IF(grouping(hour) = 0, 'hour', 'endpoint')) AS tally_of"
            ),
            F.expr("sum(requests) AS requests"),
            F.expr("sum(total_size) AS total_size"),
            F.expr("min(min_size) AS min_size"),
            F.expr("max(max_size) AS max_size"),
            *reject_range_aggregates(),
        )
    )
    grouped_by_slot = rollup_df.filter("tally_of = 'hour'").groupBy("status", "slot")
    audit_exprs = [
        "sum(requests) AS count",
        "min(first_reject) AS first_reject",
        "max(last_reject) AS last_reject",
    ]
    valid_df = rollup_df.filter(F.col("status") == VALID)
    return TrafficRollup(
        by_host=valid_df.filter("tally_of = 'host'"),
        by_endpoint=valid_df.filter("tally_of = 'endpoint'"),
        by_hour=valid_df.filter("tally_of = 'hour'"),
        line_counts=grouped_by_slot.agg(*map(F.expr, audit_exprs)),
    )


def filter_by_response_code(counts_df: DataFrame, code: int = 404) -> DataFrame:
    return counts_df.filter(F.col("response_code") == code)


def exclude_response_code(counts_df: DataFrame, code: int = 200) -> DataFrame:
    return counts_df.filter(F.col("response_code") != code)


def count_requests_by(
    counts_df: DataFrame, *keys: str, name: str = "requests"
) -> DataFrame:
    """Count requests grouped by ``keys``. With no keys, return the total as a single row."""
    return counts_df.groupBy(*keys).agg(
        F.expr("coalesce(sum(requests), 0)").alias(name)
    )


def get_top_k_by_requests(
    counts_df: DataFrame, key: str, k: int, name: str = "requests"
) -> DataFrame:
    """Return the ``k`` values of ``key`` with the most requests, breaking ties by ascending value."""
    return top_k(count_requests_by(counts_df, key, name=name), [F.desc(name), key], k)


def get_smallest_distinct_values(counts_df: DataFrame, key: str, k: int) -> DataFrame:
    """Return the ``k`` smallest distinct values of ``key`` as a deterministic sample."""
    return counts_df.select(key).distinct().orderBy(key).limit(k)


def compute_size_stats(counts_df: DataFrame) -> DataFrame:
    """Return one row with the min, max and mean response size. Sizes are summed as decimals to avoid overflow."""
    return counts_df.selectExpr(
        "coalesce(sum(requests), 0) AS requests",
        "min(min_size) AS min_size",
        "max(max_size) AS max_size",
        "sum(total_size) div sum(requests) AS floored_mean",
        "double(sum(total_size)) / sum(requests) AS mean_size",
    )


def compute_status_share(counts_df: DataFrame) -> DataFrame:
    """Compute the request count and share of the total for each response code.

    The unpartitioned window is safe because there are at most 1,000 three-digit codes.
    """
    return count_requests_by(counts_df, "response_code").selectExpr(
        "*", "requests / sum(requests) OVER () AS share"
    )


def get_frequent_hosts(counts_df: DataFrame, threshold: int = 10) -> DataFrame:
    """Return the hosts with more than ``threshold`` requests, along with their counts."""
    return count_requests_by(counts_df, "host").filter(F.col("requests") > threshold)


def count_endpoint_hits(counts_df: DataFrame) -> DataFrame:
    """Count the total, non-200 and 404 requests for each endpoint."""
    return counts_df.groupBy("endpoint").agg(
        F.expr("sum(requests) AS requests"),
        F.expr("sum(IF(response_code != 200, requests, 0)) AS non200"),
        F.expr("sum(IF(response_code = 404, requests, 0)) AS not_found"),
    )


def count_unique_hosts(counts_df: DataFrame) -> DataFrame:
    """Return one row with the exact distinct host count in the ``hosts`` column."""
    return counts_df.selectExpr("count(DISTINCT host) AS hosts")


def compute_daily_host_traffic(
    counts_df: DataFrame, by_day_of_month: bool = False
) -> DataFrame:
    """Compute requests, distinct hosts and requests per host, grouped by calendar date or by day of the month."""
    day = (
        F.dayofmonth("log_date").alias("day_of_month")
        if by_day_of_month
        else "log_date"
    )
    daily_df = counts_df.groupBy(day).agg(
        F.expr("sum(requests) AS requests"), F.expr("count(DISTINCT host) AS hosts")
    )
    return daily_df.selectExpr(
        "*",
        "requests div hosts AS floored_per_host",
        "requests / hosts AS mean_per_host",
    )
