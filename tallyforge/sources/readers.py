"""Readers that parse the lines at a path into typed rows, dropping headers and rejected lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.operators.ordering import latest_per_key
from tallyforge.sources import formats
from tallyforge.sources.formats import get_valid_rows
from tallyforge.sources.lines import read_lines

SHOP, FEED = "shop", "feed"


def read_requests(
    spark: SparkSession, path: str, response_code: int | None = None
) -> DataFrame:
    """Read requests without line ids. Filtering by ``response_code`` avoids parsing most lines."""
    lines = read_lines(spark, path, with_ids=False)
    if response_code is None:
        return get_valid_rows(formats.parse_requests(lines))
    requests_df = get_valid_rows(
        formats.parse_requests(formats.prefilter_by_response_code(lines, response_code))
    )
    return requests_df.filter(F.col("response_code") == response_code)


def read_songs(
    spark: SparkSession, path: str, num_features: int = formats.NUM_SONG_FEATURES
) -> DataFrame:
    """Read songs as ``(line_id, release_year, features)``."""
    return get_valid_rows(formats.parse_songs(read_lines(spark, path), num_features))


def read_ads(spark: SparkSession, path: str) -> DataFrame:
    """Read ads as ``(line_id, label, fields)``."""
    return get_valid_rows(formats.parse_ads(read_lines(spark, path)))


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Read ratings as ``(line_id, user_id, movie_id, rating)``."""
    return get_valid_rows(formats.parse_ratings(read_lines(spark, path)))


def read_series(
    spark: SparkSession, path: str, num_samples: int = formats.NUM_SERIES_SAMPLES
) -> DataFrame:
    """Read pixel time series as ``(line_id, x, y, samples)``."""
    return get_valid_rows(formats.parse_series(read_lines(spark, path), num_samples))


def get_latest_movies(parsed_df: DataFrame) -> DataFrame:
    """Return the ``title`` from the latest valid line for each ``movie_id``."""
    return latest_per_key(get_valid_rows(parsed_df), ["movie_id"]).select(
        "movie_id", "title"
    )


def read_movies(spark: SparkSession, path: str) -> DataFrame:
    """Read movies as ``(movie_id, title)``, one row per movie."""
    return get_latest_movies(formats.parse_movies(read_lines(spark, path)))


def parse_catalog(lines: DataFrame, catalog_name: str) -> DataFrame:
    return formats.parse_listings(lines.withColumn("catalog_name", F.lit(catalog_name)))


def parse_catalogs(
    spark: SparkSession, shop_path: str, feed_path: str, detailed: bool = False
) -> DataFrame:
    """Parse the union of both catalogs, tagging each row with its ``catalog_name``."""
    shop_df = read_lines(spark, shop_path).withColumn("catalog_name", F.lit(SHOP))
    feed_df = read_lines(spark, feed_path).withColumn("catalog_name", F.lit(FEED))
    return formats.parse_listings(shop_df.unionByName(feed_df), detailed)


def get_latest_records(parsed_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the latest valid record for each catalog and id, with its text and any ``extra_columns``."""
    latest_df = latest_per_key(get_valid_rows(parsed_df), ["catalog_name", "record_id"])
    return latest_df.select(
        "catalog_name", "record_id", "line_id", "record_text", *extra_columns
    )


def read_catalogs(spark: SparkSession, shop_path: str, feed_path: str) -> DataFrame:
    """Read both catalogs as ``(catalog_name, record_id, line_id, record_text)``, one row per catalog and id."""
    return get_latest_records(parse_catalogs(spark, shop_path, feed_path))


def deduplicate_gold_pairs(parsed_df: DataFrame) -> DataFrame:
    return get_valid_rows(parsed_df).select("shop_id", "feed_id").distinct()


def read_gold_pairs(
    spark: SparkSession, path: str, header: str = formats.GOLD_HEADER
) -> DataFrame:
    """Read the distinct ``(shop_id, feed_id)`` pairs that are labelled as the same product."""
    return deduplicate_gold_pairs(
        formats.parse_gold_pairs(read_lines(spark, path), header)
    )
