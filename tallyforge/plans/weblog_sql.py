"""DuckDB SQL for the web log reports."""

from tallyforge.plans.ingest_sql import REQUESTS_CTE

_BASE_CTES = f"""
WITH {REQUESTS_CTE},
dated AS (SELECT *, date_time::DATE AS log_date, hour(date_time)::INT AS hour FROM requests),
missing AS (FROM dated WHERE response_code = 404),
not_ok AS (FROM dated WHERE response_code != 200)"""


def _build_top_k_sql(
    source_table: str, group_key: str, k: int, count_alias: str
) -> str:
    return f"""
    SELECT row_number() OVER (ORDER BY count(*) DESC, {group_key})::INT AS place, {group_key}, count(*) AS {count_alias}
    FROM {source_table} GROUP BY {group_key} QUALIFY place <= {k}"""


def _build_top_k_report_sql(
    report_name: str, source_table: str, group_key: str, k: int
) -> str:
    return f"SELECT '{report_name}', {group_key}::VARCHAR, n, place FROM ({_build_top_k_sql(source_table, group_key, k, 'n')})"


CONTENT_SIZE_STATS = f"""{_BASE_CTES}
SELECT count(*) AS requests, min(content_size) AS min_size, max(content_size) AS max_size,
       (sum(content_size) // count(*))::BIGINT AS floored_mean, avg(content_size) AS mean_size
FROM requests"""

STATUS_COUNTS = (
    f"{_BASE_CTES} SELECT response_code, count(*) AS requests FROM requests GROUP BY 1"
)

STATUS_SHARE = f"""{_BASE_CTES}
SELECT response_code, count(*) AS requests, count(*) / sum(count(*)) OVER () AS share FROM requests GROUP BY 1"""

FREQUENT_HOSTS = f"{_BASE_CTES} SELECT host, count(*) AS requests FROM requests GROUP BY 1 HAVING count(*) > 10"

ENDPOINT_HITS = f"""{_BASE_CTES}
SELECT endpoint, count(*) AS requests, count(*) FILTER (response_code != 200) AS non200,
       count(*) FILTER (response_code = 404) AS not_found
FROM requests GROUP BY 1"""

DAILY_HOST_TRAFFIC = f"""{_BASE_CTES}
SELECT log_date, count(*) AS requests, count(DISTINCT host) AS hosts,
       count(*) // count(DISTINCT host) AS floored_per_host, count(*) / count(DISTINCT host) AS mean_per_host
FROM dated GROUP BY 1"""

UNIQUE_HOSTS = f"{_BASE_CTES} SELECT count(DISTINCT host) AS hosts FROM requests"
NOT_FOUND_COUNT = f"{_BASE_CTES} SELECT count(*) AS not_found FROM missing"
NOT_FOUND_ENDPOINTS = (
    f"{_BASE_CTES} SELECT DISTINCT endpoint FROM missing ORDER BY 1 LIMIT 40"
)
DAILY_404 = (
    f"{_BASE_CTES} SELECT log_date, count(*) AS not_found FROM missing GROUP BY 1"
)
HOURLY_404 = f"{_BASE_CTES} SELECT hour, count(*) AS not_found FROM missing GROUP BY 1"
TOP_ENDPOINTS = _BASE_CTES + _build_top_k_sql("requests", "endpoint", 10, "requests")
TOP_NON200_ENDPOINTS = _BASE_CTES + _build_top_k_sql("not_ok", "endpoint", 10, "non200")
TOP_404_ENDPOINTS = _BASE_CTES + _build_top_k_sql(
    "missing", "endpoint", 20, "not_found"
)
TOP_404_HOSTS = _BASE_CTES + _build_top_k_sql("missing", "host", 25, "not_found")
TOP_404_DAYS = _BASE_CTES + _build_top_k_sql("missing", "log_date", 5, "not_found")

ALL_REPORTS = f"""{_BASE_CTES},
summary AS (
    SELECT (SELECT count(*) FROM access_log) AS lines,
           (SELECT count(*) FROM access_log) - count(*) AS rejected, count(*) AS requests,
           count(DISTINCT host) AS hosts, count(*) FILTER (response_code = 404) AS not_found,
           min(content_size) AS min_size, max(content_size) AS max_size,
           (sum(content_size) // count(*))::BIGINT AS mean_size
    FROM dated)
SELECT 'summary' AS report, item, amount, NULL::INT AS place
FROM summary UNPIVOT INCLUDE NULLS (amount FOR item IN (COLUMNS(*)))
UNION ALL SELECT 'status', printf('%03d', response_code), count(*), NULL FROM dated GROUP BY 2
UNION ALL SELECT 'daily_hosts', log_date::VARCHAR, count(DISTINCT host), NULL FROM dated GROUP BY 2
UNION ALL SELECT 'daily_requests_per_host', log_date::VARCHAR, count(*) // count(DISTINCT host), NULL
          FROM dated GROUP BY 2
UNION ALL SELECT 'daily_404', log_date::VARCHAR, count(*), NULL FROM missing GROUP BY 2
UNION ALL SELECT 'hourly_404', printf('%02d', hour), count(*), NULL FROM missing GROUP BY 2
UNION ALL {_build_top_k_report_sql("top_endpoints", "dated", "endpoint", 10)}
UNION ALL {_build_top_k_report_sql("top_non200_endpoints", "not_ok", "endpoint", 10)}
UNION ALL {_build_top_k_report_sql("top_404_endpoints", "missing", "endpoint", 20)}
UNION ALL {_build_top_k_report_sql("top_404_hosts", "missing", "host", 25)}
UNION ALL {_build_top_k_report_sql("top_404_days", "missing", "log_date", 5)}"""
