"""DuckDB SQL for the rating queries that do not depend on an ALS model."""

from tallyforge.plans.ingest_sql import (
    MOVIES_CTE,
    NEW_RATINGS_CTE,
    RATINGS_CTE,
    build_split_sql,
)

RATINGS_BASE_CTES = f"""
WITH {RATINGS_CTE}, {MOVIES_CTE},
split_ratings AS (SELECT *, {build_split_sql(0, 0.6, 0.8)} AS split_name FROM ratings),
stats AS (SELECT movie_id, count(*) AS ratings, avg(rating) AS mean_rating FROM ratings GROUP BY 1),
titled AS (SELECT movie_id, title, ratings, mean_rating FROM stats JOIN movies USING (movie_id))"""

RATING_STATS = f"{RATINGS_BASE_CTES} SELECT * FROM stats"
TITLED_RATING_STATS = f"{RATINGS_BASE_CTES} SELECT * FROM titled"

TOP_RATED_MOVIES = f"""{RATINGS_BASE_CTES}
SELECT row_number() OVER (ORDER BY round(mean_rating, 3) DESC, title DESC, movie_id)::INT AS place, *
FROM titled WHERE ratings > 500 QUALIFY place <= 20"""

WEIGHTED_TOP_MOVIES = f"""{RATINGS_BASE_CTES},
weighted AS (
    SELECT *, (ratings * mean_rating + 75 * (SELECT avg(rating) FROM split_ratings)) / (ratings + 75) AS weighted_rating
    FROM titled)
SELECT row_number() OVER (ORDER BY round(weighted_rating, 9) DESC, movie_id)::INT AS place, *
FROM weighted QUALIFY place <= 20"""

RATING_BASELINES = f"""{RATINGS_BASE_CTES},
predicted AS (
    SELECT 'global_mean' AS predictor, *, avg(rating) FILTER (split_name = 'train') OVER () AS prediction
    FROM split_ratings
    UNION ALL
    SELECT 'movie_mean', *, avg(rating) FILTER (split_name = 'train') OVER (PARTITION BY movie_id) FROM split_ratings)
SELECT predictor, split_name, count(*) AS ratings, count(prediction) AS scored,
       sqrt(avg(pow(rating - prediction, 2))) AS rmse
FROM predicted GROUP BY 1, 2 HAVING scored > 0"""

REPEAT_RATING_ERROR = f"""{RATINGS_BASE_CTES}
SELECT count(*) AS scored, sqrt(avg(pow(a.rating - b.rating, 2))) AS rmse
FROM split_ratings a JOIN split_ratings b USING (user_id, movie_id)
WHERE a.split_name = 'train' AND b.split_name != 'train'"""

UNRATED_MOVIES = f"""{RATINGS_BASE_CTES}, {NEW_RATINGS_CTE}
SELECT user_id, unnest((SELECT list(movie_id) FROM movies)) AS movie_id FROM (SELECT DISTINCT user_id FROM new_ratings)
EXCEPT SELECT user_id, movie_id FROM (FROM ratings UNION ALL FROM new_ratings)"""
