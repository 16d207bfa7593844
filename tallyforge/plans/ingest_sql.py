"""DuckDB SQL for parsing, validating and auditing the raw input lines.

The ``*_CTE`` constants are common table expressions reused by the other SQL modules.
"""

INTEGER_PATTERN = "[0-9]{1,18}"
NUMBER_PATTERN = r"-?[0-9]{1,18}(\.[0-9]+)?([eE][-+]?[0-9]{1,2})?"
CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^,"]*)'

# Patterns for a Common Log Format line and its timestamp.
LOG_LINE_PATTERN = r'^(\S+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "(\S+) (\S+)\s*(\S*)\s*" (\d{3}) (\S+)'
LOG_TIME_PATTERN = r"\d\d/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/\d{4}:([01]\d|2[0-3]):[0-5]\d:[0-5]\d\s.{5}"


def build_split_sql(seed: int, train_cutoff: float, validation_cutoff: float) -> str:
    hash_fraction = f"('0x' || md5('{seed}:' || line_id)[:8])::BIGINT / 4294967296"
    return f"""CASE WHEN {hash_fraction} < {train_cutoff} THEN 'train'
                    WHEN {hash_fraction} < {validation_cutoff} THEN 'validation' ELSE 'test' END"""


def _build_csv_fields_sql(num_fields: int) -> str:
    pattern = "^" + ",".join([CSV_FIELD_PATTERN] * num_fields) + "$"
    fields = f"list_transform(range(1, {num_fields + 1}), lambda k: regexp_extract_all(line, '{pattern}', k::INT)[1])"
    return f"""list_transform({fields}, lambda f: IF(f LIKE '"%', replace(f[2:-2], '""', '"'), f))"""


REQUESTS_CTE = f"""
log_lines AS (
    SELECT *, IF(regexp_full_match(g.stamp, '{LOG_TIME_PATTERN}') AND g.stamp NOT LIKE '%/0000:%'
                 AND regexp_full_match(g.size, '{INTEGER_PATTERN}|-'),
                 try_strptime(g.stamp[:20], '%d/%b/%Y:%H:%M:%S'), NULL) AS date_time,
           IF(date_time IS NULL, 'rejected', 'valid') AS status
    FROM (SELECT *, regexp_extract(line, '{LOG_LINE_PATTERN}',
              ['host', 'ident', 'who', 'stamp', 'method', 'endpoint', 'protocol', 'code', 'size']) AS g
          FROM access_log)),
requests AS (
    SELECT line_id, g.host AS host, g.ident AS client_identd, g.who AS user_id, date_time, g.method AS method,
           g.endpoint AS endpoint, g.protocol AS protocol, try_cast(g.code AS INT) AS response_code,
           IF(g.size = '-', 0, try_cast(g.size AS BIGINT)) AS content_size
    FROM log_lines WHERE status = 'valid')"""

SONGS_CTE = f"""
song_items AS (
    SELECT line_id, string_split(line, ',') AS items,
           IF(regexp_full_match(line, '{NUMBER_PATTERN}(,{NUMBER_PATTERN}){{12}}'), 'valid', 'rejected') AS status
    FROM song_lines),
songs AS (
    SELECT line_id, try_cast(items[1] AS DOUBLE) AS release_year, try_cast(items[2:] AS DOUBLE[]) AS features
    FROM song_items WHERE status = 'valid')"""

ADS_CTE = r"""
ad_items AS (
    SELECT line_id, string_split(replace(line, chr(9), ','), ',') AS items,
           IF(len(items) > 1 AND items[1] IN ('0', '1'), 'valid', 'rejected') AS status
    FROM ad_lines),
ads AS (SELECT line_id, try_cast(items[1] AS INT) AS label, items[2:] AS fields FROM ad_items WHERE status = 'valid')"""


def _build_ratings_cte(prefix: str) -> str:
    return f"""
{prefix}rating_items AS (
    SELECT line_id, string_split(line, '::') AS items,
           IF(regexp_full_match(items[1], '{INTEGER_PATTERN}') AND regexp_full_match(items[2], '{INTEGER_PATTERN}')
              AND regexp_full_match(items[3], '{NUMBER_PATTERN}'), 'valid', 'rejected') AS status
    FROM {prefix}rating_lines),
{prefix}ratings AS (
    SELECT line_id, try_cast(items[1] AS BIGINT) AS user_id, try_cast(items[2] AS BIGINT) AS movie_id,
           try_cast(items[3] AS DOUBLE) AS rating
    FROM {prefix}rating_items WHERE status = 'valid')"""


RATINGS_CTE = _build_ratings_cte("")
NEW_RATINGS_CTE = _build_ratings_cte("new_")

MOVIES_CTE = f"""
movie_items AS (
    SELECT line_id, string_split(line, '::') AS items,
           IF(len(items) > 1 AND regexp_full_match(items[1], '{INTEGER_PATTERN}'), 'valid', 'rejected') AS status
    FROM movie_lines),
movies AS (
    SELECT try_cast(items[1] AS BIGINT) AS movie_id, arg_max(items[2], line_id) AS title
    FROM movie_items WHERE status = 'valid' GROUP BY 1)"""

RECORDS_CTE = f"""
listing_cells AS (
    SELECT catalog_name, line_id, {_build_csv_fields_sql(5)} AS cells,
           CASE WHEN coalesce(cells[1], '') = '' THEN 'rejected' WHEN cells[1] = 'id' THEN 'header' ELSE 'valid' END
               AS status
    FROM (SELECT 'shop' AS catalog_name, * FROM shop_catalog UNION ALL SELECT 'feed', * FROM feed_catalog)),
listings AS (
    SELECT catalog_name, cells[1] AS record_id, line_id, cells[2] || ' ' || cells[3] || ' ' || cells[4] AS record_text
    FROM listing_cells WHERE status = 'valid'),
records AS (FROM listings QUALIFY line_id = max(line_id) OVER (PARTITION BY catalog_name, record_id))"""

GOLD_CTE = f"""
gold_cells AS (
    SELECT line_id, {_build_csv_fields_sql(2)} AS cells,
           CASE WHEN coalesce(cells[1], '') = '' OR cells[2] = '' THEN 'rejected'
                WHEN cells[1] = 'shop_id' THEN 'header' ELSE 'valid' END AS status
    FROM gold_lines),
gold AS (SELECT DISTINCT cells[1] AS shop_id, cells[2] AS feed_id FROM gold_cells WHERE status = 'valid')"""

SERIES_CTE = rf"""
pixel_items AS (
    SELECT line_id, regexp_extract_all(line, '[^ \t]+') AS items,
           IF(len(items) = 242 AND regexp_full_match(items[1], '{INTEGER_PATTERN}') AND regexp_full_match(items[2], '{INTEGER_PATTERN}')
              AND list_bool_and(list_transform(items, lambda v: regexp_full_match(v, '{NUMBER_PATTERN}'))),
              'valid', 'rejected') AS status
    FROM pixel_lines),
series AS (
    SELECT line_id, try_cast(items[1] AS BIGINT) AS x, try_cast(items[2] AS BIGINT) AS y,
           try_cast(items[3:] AS DOUBLE[]) AS samples
    FROM pixel_items WHERE status = 'valid')"""

TYPED_REQUESTS = f"WITH {REQUESTS_CTE} SELECT * FROM requests"
TYPED_SONGS = f"WITH {SONGS_CTE} SELECT * FROM songs"
TYPED_ADS = f"WITH {ADS_CTE} SELECT * FROM ads"
TYPED_RATINGS = f"WITH {RATINGS_CTE} SELECT * FROM ratings"
TYPED_SERIES = f"WITH {SERIES_CTE} SELECT * FROM series"
CURRENT_MOVIES = f"WITH {MOVIES_CTE} SELECT * FROM movies"
CURRENT_RECORDS = f"WITH {RECORDS_CTE} SELECT * FROM records"
DISTINCT_STOP_WORDS = "SELECT DISTINCT word FROM stop_words WHERE word IS NOT NULL"

CHECKED_GOLD_PAIRS = f"""
WITH {RECORDS_CTE}, {GOLD_CTE}
SELECT *, shop_id IN (SELECT record_id FROM records WHERE catalog_name = 'shop') AS shop_known,
          feed_id IN (SELECT record_id FROM records WHERE catalog_name = 'feed') AS feed_known
FROM gold"""

LINE_AUDIT = f"""
WITH {REQUESTS_CTE}, {SONGS_CTE}, {ADS_CTE}, {RATINGS_CTE}, {NEW_RATINGS_CTE}, {MOVIES_CTE}, {RECORDS_CTE},
     {GOLD_CTE}, {SERIES_CTE},
all_lines AS (
    SELECT 'access_log' AS table_name, line_id, status FROM log_lines
    UNION ALL SELECT 'song_lines', line_id, status FROM song_items
    UNION ALL SELECT 'ad_lines', line_id, status FROM ad_items
    UNION ALL SELECT 'rating_lines', line_id, status FROM rating_items
    UNION ALL SELECT 'new_rating_lines', line_id, status FROM new_rating_items
    UNION ALL SELECT 'movie_lines', line_id, status FROM movie_items
    UNION ALL SELECT catalog_name || '_catalog', line_id, status FROM listing_cells
    UNION ALL SELECT 'gold_lines', line_id, status FROM gold_cells
    UNION ALL SELECT 'pixel_lines', line_id, status FROM pixel_items),
inputs AS (
    SELECT unnest(['access_log', 'song_lines', 'ad_lines', 'rating_lines', 'new_rating_lines', 'movie_lines',
                   'shop_catalog', 'feed_catalog', 'gold_lines', 'pixel_lines']) AS table_name)
SELECT table_name, count(line_id) AS lines_read, count(*) FILTER (status = 'valid') AS valid_lines,
       count(*) FILTER (status = 'header') AS header_lines, count(*) FILTER (status = 'rejected') AS rejected_lines,
       coalesce(list(line_id ORDER BY line_id) FILTER (status = 'rejected'), [])[:IF(table_name = 'access_log', 20, 10)]
           AS first_rejects
FROM inputs LEFT JOIN all_lines USING (table_name) GROUP BY table_name"""

TRAINING_AND_NEW_RATINGS = f"""
WITH {RATINGS_CTE}, {NEW_RATINGS_CTE}
SELECT 'train' AS origin, * FROM ratings WHERE {build_split_sql(0, 0.6, 0.8)} = 'train'
UNION ALL SELECT 'new', * FROM new_ratings"""
