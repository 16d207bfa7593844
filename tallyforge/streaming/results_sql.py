"""DuckDB reference queries for the expected contents of the streaming tables after all input is processed."""

from tallyforge.plans.ingest_sql import REQUESTS_CTE
from tallyforge.plans.movies_sql import RATINGS_BASE_CTES
from tallyforge.plans.products_sql import TOKENS_BASE_CTES

LINES_PER_SERVER = f"""WITH {REQUESTS_CTE}
SELECT server, count(host) AS requests, count(*) - count(host) AS rejected,
       coalesce(sum(content_size), 0)::DECIMAL(38, 0) AS total_bytes
FROM access_log LEFT JOIN requests USING (line_id) GROUP BY 1"""

DAILY_HOSTS = f"""WITH {REQUESTS_CTE}
SELECT date_time::DATE AS log_date, count(*) AS requests, count(DISTINCT host) AS hosts FROM requests GROUP BY 1"""

CLOCK_HOUR_404 = f"""WITH {REQUESTS_CTE}
SELECT date_trunc('hour', date_time) AS hour_start, count(*) AS requests,
       count(*) FILTER (response_code = 404) AS not_found, not_found / count(*) AS not_found_share
FROM requests GROUP BY 1"""

RATED_MOVIES = f"""{RATINGS_BASE_CTES}
SELECT movie_id, title, ratings, mean_rating FROM stats LEFT JOIN movies USING (movie_id)"""

BEST_SHOP_MATCHES = f"""{TOKENS_BASE_CTES},
shop_df AS (SELECT token, count(*) AS df FROM frequencies WHERE catalog_name = 'shop' GROUP BY 1),
units AS (
    SELECT catalog_name, record_id, token,
           tf / df / sqrt(sum(pow(tf / df, 2)) OVER (PARTITION BY catalog_name, record_id)) AS unit
    FROM frequencies JOIN shop_df USING (token)),
best AS (
    SELECT f.record_id AS feed_id, s.record_id AS shop_id, sum(s.unit * f.unit) AS similarity
    FROM units s JOIN units f USING (token) WHERE s.catalog_name = 'shop' AND f.catalog_name = 'feed' GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY feed_id ORDER BY round(similarity, 9) DESC, shop_id) = 1)
SELECT record_id AS feed_id, line_id, shop_id, coalesce(similarity, 0) AS similarity
FROM records LEFT JOIN best ON record_id = feed_id WHERE catalog_name = 'feed'"""
