"""DuckDB reference SQL for the imaging queries that need no eigendecomposition."""

from tallyforge.plans.ingest_sql import SERIES_CTE

_BASE_CTES = f"""
WITH {SERIES_CTE},
changed AS MATERIALIZED (
    SELECT *, IF(mean_level != 0, list_transform(samples, lambda v: (v - mean_level) / mean_level), NULL) AS changes
    FROM (SELECT *, list_avg(samples) AS mean_level FROM series)),
rescaled AS (FROM changed WHERE changes IS NOT NULL),
centred AS (
    SELECT line_id, x, y, t, v - avg(v) OVER (PARTITION BY t) AS v
    FROM (SELECT line_id, x, y, unnest(range(240))::INT AS t, unnest(changes) AS v FROM rescaled))"""

FRACTIONAL_CHANGE = (
    f"{_BASE_CTES} SELECT line_id, x, y, mean_level, changes FROM changed"
)
CENTRED_CHANGES = f"{_BASE_CTES} SELECT line_id, x, y, list(v ORDER BY t) AS centred FROM centred GROUP BY 1, 2, 3"

SERIES_RANGE = f"""{_BASE_CTES}
SELECT 'raw' AS units, count(*) AS series_count, min(list_min(samples)) AS min_value,
       max(list_max(samples)) AS max_value
FROM changed
UNION ALL SELECT 'rescaled', count(*), min(list_min(changes)), max(list_max(changes)) FROM rescaled"""

VOLATILE_PIXELS = f"""{_BASE_CTES}
SELECT line_id, x, y, list_stddev_pop(samples) AS raw_std, list_stddev_pop(changes) AS rescaled_std
FROM changed WHERE round(raw_std, 9) > 100 OR round(rescaled_std, 9) > 0.1"""

LINEAR_AGGREGATE = f"""{_BASE_CTES},
cells AS (SELECT line_id, x, y, unnest(range(240)) AS t, unnest(samples) AS v FROM series),
matrix AS (
    SELECT out_index, least(greatest(sample_index, 0), 239) AS t, IF(t = sample_index, weight, 0) AS weight
    FROM aggregation_weights)
SELECT line_id, out_index, x, y, sum(weight * v) AS amount FROM cells JOIN matrix USING (t) GROUP BY 1, 2, 3, 4"""

SERIES_FOLDS = f"""{_BASE_CTES}
SELECT line_id, x, y,
       list_transform(range(20), lambda p: list_sum(changes[p + 1:240:20])) AS by_phase,
       list_transform(range(12), lambda d: list_sum(changes[20 * d + 1:20 * d + 20])) AS by_direction
FROM rescaled"""

SERIES_COVARIANCE = f"""{_BASE_CTES}
SELECT a.t AS i, b.t AS j, avg(a.v * b.v) AS covariance FROM centred a JOIN centred b USING (line_id) GROUP BY 1, 2"""

DIRECTION_COUPLING = f"""{_BASE_CTES},
strengths AS (
    SELECT changes, list_transform(range(12), lambda d: round(list_sum(samples[20 * d + 1:20 * d + 20]), 6)) AS sums
    FROM rescaled),
responses AS (
    SELECT direction, t, count(*) AS n, avg(v) AS v
    FROM (SELECT list_position(sums, list_max(sums)) - 1 AS direction, unnest(range(240)) AS t, unnest(changes) AS v
          FROM strengths)
    GROUP BY 1, 2)
SELECT a.direction AS source_direction, b.direction AS target_direction, a.n AS source_series, b.n AS target_series,
       IF(least(var_pop(a.v), var_pop(b.v)) < 1e-18, NULL, regr_slope(b.v, a.v)) AS slope,
       IF(least(var_pop(a.v), var_pop(b.v)) < 1e-18, NULL, regr_r2(b.v, a.v)) AS r_squared
FROM responses a JOIN responses b USING (t) WHERE a.direction != b.direction GROUP BY 1, 2, 3, 4"""
