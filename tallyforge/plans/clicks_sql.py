"""DuckDB reference SQL for the click prediction queries that need no iterative training."""

from tallyforge.plans.ingest_sql import ADS_CTE, build_split_sql

_BASE_CTES = f"""
WITH {ADS_CTE},
split_ads AS (SELECT *, {build_split_sql(42, 0.8, 0.9)} AS split_name FROM ads),
cells AS (
    SELECT line_id, split_name, label, unnest(range(len(fields)))::INT AS field, unnest(fields) AS field_value
    FROM split_ads),
dictionary AS (
    SELECT field, field_value, row_number() OVER (ORDER BY field, field_value) - 1 AS feature_index, count(*) AS records
    FROM cells WHERE split_name = 'train' GROUP BY 1, 2),
hashed AS (
    SELECT line_id, split_name, label, ('0x' || md5(field_value || field)[29:])::INT % 32768 AS bucket,
           count(DISTINCT field_value || field)::INT AS n
    FROM cells GROUP BY ALL)"""

FEATURE_COUNTS = f"{_BASE_CTES} SELECT field, field_value, records FROM dictionary"
FIELD_CARDINALITY = (
    f"{_BASE_CTES} SELECT field, count(*) AS distinct_values FROM dictionary GROUP BY 1"
)
ONEHOT_DICTIONARY = f"{_BASE_CTES} SELECT * FROM dictionary"

ONEHOT_VECTORS = f"""{_BASE_CTES}
SELECT line_id, split_name, label,
       coalesce(list(feature_index ORDER BY feature_index) FILTER (feature_index IS NOT NULL), []) AS indices,
       (count(*) - count(feature_index))::INT AS unseen
FROM cells LEFT JOIN dictionary USING (field, field_value) GROUP BY 1, 2, 3"""

FEATURE_COUNT_BUCKETS = f"""{_BASE_CTES}
SELECT bucket, count(*) AS features, ln(bucket) AS log_bucket, ln(count(*)) AS log_features
FROM (SELECT list_filter([1, 2, 4, 8, 16, 32, 64, 128, 256, 512, 1024], lambda b: b >= records)[1] AS bucket
      FROM dictionary)
WHERE bucket IS NOT NULL GROUP BY 1"""

HASHED_VECTORS = f"""{_BASE_CTES}
SELECT line_id, label, list(bucket ORDER BY bucket) AS buckets, list(n ORDER BY bucket) AS counts
FROM hashed GROUP BY 1, 2"""

FEATURE_SPARSITY = f"""{_BASE_CTES}
SELECT *, mean_nonzeros / dimensions AS sparsity FROM (
    SELECT 'onehot' AS encoding, (SELECT count(*) FROM dictionary) AS dimensions,
           count(*) / count(DISTINCT line_id) AS mean_nonzeros
    FROM cells WHERE split_name = 'train' HAVING count(*) > 0
    UNION ALL
    SELECT 'hashed', 32768, count(*) / count(DISTINCT line_id)
    FROM hashed WHERE split_name = 'train' HAVING count(*) > 0)"""

BASELINE_LOG_LOSS = f"""{_BASE_CTES},
rated AS (
    SELECT split_name, label, avg(label) FILTER (split_name = 'train') OVER () AS click_rate,
           CASE click_rate WHEN 0 THEN 1e-11 WHEN 1 THEN 1 - 1e-11 ELSE click_rate END AS p
    FROM split_ads)
SELECT split_name, count(*) AS records, click_rate, avg(-ln(IF(label = 1, p, 1 - p))) AS log_loss
FROM rated GROUP BY split_name, click_rate"""
