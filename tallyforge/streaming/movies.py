"""Streaming aggregation of movie ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyforge.operators.ratings import movie_stats, with_titles
from tallyforge.runtime import materialize, make_scratch_path
from tallyforge.sources.files import get_table_path
from tallyforge.sources.formats import get_valid_rows, parse_ratings
from tallyforge.sources.readers import read_movies
from tallyforge.sources.tables import Table
from tallyforge.streaming.source import start, stream_lines


def get_movie_stats_table(spark: SparkSession, output: str) -> Table:
    """Return the movie stats table, with one row per rated movie."""
    schema = "movie_id bigint, title string, ratings bigint, mean_rating double"
    return Table(spark, f"{output}/movie_stats", schema, keys=["movie_id"])


def follow_movie_stats(
    spark: SparkSession,
    ratings: str,
    movies: str,
    output: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start a stream that upserts each movie's rating count and mean rating.

    The streaming state holds one row per movie. Movies missing from ``movies`` get a null title.
    """
    stats_df = movie_stats(
        get_valid_rows(
            parse_ratings(stream_lines(spark, ratings, files_per_batch=files_per_batch))
        )
    )
    titles_df = materialize(read_movies(spark, movies))
    table = get_movie_stats_table(spark, output)

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.upsert(with_titles(batch_df, titles_df, "left"))

    return start(stats_df, upsert_batch, f"{output}/_checkpoints/movie_stats", every)


def stream_movie_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available ratings and return the title, rating count and mean rating of each rated movie."""
    output = make_scratch_path(spark)
    paths = (get_table_path(data_dir, name) for name in ("rating_lines", "movie_lines"))
    follow_movie_stats(spark, *paths, output).awaitTermination()
    return get_movie_stats_table(spark, output).read()
