"""DuckDB SQL for the non-iterative song queries."""

from tallyforge.plans.ingest_sql import SONGS_CTE, build_split_sql

_BASE_CTES = f"""
WITH {SONGS_CTE},
labelled AS (
    SELECT *, release_year - min(release_year) OVER () AS label, {build_split_sql(42, 0.8, 0.9)} AS split_name FROM songs),
baseline AS (
    SELECT *, avg(label) FILTER (split_name = 'train') OVER () AS prediction
    FROM labelled QUALIFY prediction IS NOT NULL)"""

SONG_SPLIT = f"{_BASE_CTES} SELECT line_id, split_name, label, features FROM labelled"
SPLIT_SIZES = (
    f"{_BASE_CTES} SELECT split_name, count(*) AS size FROM labelled GROUP BY 1"
)
YEAR_HISTOGRAM = f"{_BASE_CTES} SELECT release_year, label, count(*) AS songs FROM labelled GROUP BY 1, 2"

SONG_PROFILE = f"""{_BASE_CTES},
cells AS (
    SELECT 'year' AS column_name, release_year AS v FROM songs
    UNION ALL SELECT 'f' || unnest(range(12)), unnest(features) FROM songs)
SELECT column_name, count(*) AS songs, min(v) AS min_value, max(v) AS max_value, sum(v) AS total
FROM cells GROUP BY 1"""

FEATURE_SUBSET = f"""{_BASE_CTES}
SELECT line_id, label, features[:3] AS features FROM labelled WHERE split_name = 'train' ORDER BY line_id LIMIT 10"""

TWO_WAY_INTERACTIONS = f"""{_BASE_CTES}
SELECT line_id, label,
       features || list_transform(range(144), lambda k: features[k // 12 + 1] * features[k % 12 + 1]) AS features
FROM labelled"""

MEAN_BASELINE = f"""{_BASE_CTES}
SELECT split_name, count(*) AS songs, prediction, sqrt(avg(pow(label - prediction, 2))) AS rmse
FROM baseline GROUP BY split_name, prediction"""

BASELINE_GRADIENT = f"""{_BASE_CTES}
SELECT feature::INT AS feature, sum((prediction - label) * v) AS gradient
FROM (SELECT label, prediction, unnest(range(12)) AS feature, unnest(features) AS v
      FROM baseline WHERE split_name = 'train')
GROUP BY 1"""
