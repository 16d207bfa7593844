"""Ingestion of raw lines into typed tables, with a quarantine table for malformed lines.

A load parses each line once and writes all lines in a single commit, partitioned by ``status``. The ``valid``
partition is the typed table and the ``rejected`` partition is copied to the ``quarantine`` table, so the two reconcile
with the input. Rerunning a load overwrites both.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.operators.audit import audit_lines, require_no_rejects
from tallyforge.operators.linkage import flag_known_ids
from tallyforge.operators.ratings import split_ratings
from tallyforge.operators.splits import TRAIN, filter_split
from tallyforge.plans.weblog import MAX_REJECTS_LOGGED
from tallyforge.runtime import make_scratch_path
from tallyforge.sources import formats, readers
from tallyforge.sources.files import get_table_path
from tallyforge.sources.formats import get_valid_rows, get_rejected_rows
from tallyforge.sources.lines import read_lines, read_words
from tallyforge.sources.tables import Table, write_tables

PARSERS = {
    "access_log": formats.parse_requests,
    "song_lines": formats.parse_songs,
    "ad_lines": formats.parse_ads,
    "rating_lines": formats.parse_ratings,
    "new_rating_lines": formats.parse_ratings,
    "movie_lines": formats.parse_movies,
    "shop_catalog": formats.parse_listings,
    "feed_catalog": formats.parse_listings,
    "gold_lines": formats.parse_gold_pairs,
    "pixel_lines": formats.parse_series,
}


def _write_parsed_lines(
    parsed_df: DataFrame,
    output: str,
    table_name: str,
    partition_by: Sequence[str] = (),
    source: Sequence[str] = (),
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Write parsed lines and return all stored rows, along with the ``table_name`` and ``quarantine`` tables."""
    table = Table(
        parsed_df.sparkSession,
        f"{output}/{table_name}",
        partition_by=["status", *partition_by],
        shown_if=f"status = '{formats.VALID}'",
        hidden=["status", "line"],
    )
    valid_df = table.replace(formats.nullify_valid_raw_lines(parsed_df))
    all_rows_df = table.read(everything=True)
    quarantine_df = get_rejected_rows(all_rows_df).select(*source, "line_id", "line")
    return all_rows_df, {table_name: valid_df} | write_tables(
        output, {"quarantine": quarantine_df}
    )


def load_requests(spark: SparkSession, log: str, output: str) -> dict[str, DataFrame]:
    """Load an access log into a requests table partitioned by date."""
    parsed_df = formats.parse_requests(read_lines(spark, log, keep_neighbours=True))
    return _write_parsed_lines(
        parsed_df.withColumn("log_date", F.to_date("date_time")),
        output,
        "requests",
        ["log_date"],
    )[1]


def load_songs(
    spark: SparkSession,
    songs: str,
    output: str,
    features: int = formats.NUM_SONG_FEATURES,
) -> dict[str, DataFrame]:
    """Load song lines into a table of release year and audio features."""
    return _write_parsed_lines(
        formats.parse_songs(read_lines(spark, songs), features), output, "songs"
    )[1]


def load_ads(spark: SparkSession, ads: str, output: str) -> dict[str, DataFrame]:
    """Load ad lines into a table of click label and categorical fields."""
    return _write_parsed_lines(
        formats.parse_ads(read_lines(spark, ads)), output, "ads"
    )[1]


def load_ratings(
    spark: SparkSession, ratings: str, output: str
) -> dict[str, DataFrame]:
    """Load rating lines into a table of user, movie and rating."""
    return _write_parsed_lines(
        formats.parse_ratings(read_lines(spark, ratings)), output, "ratings"
    )[1]


def load_series(
    spark: SparkSession,
    pixels: str,
    output: str,
    samples: int = formats.NUM_SERIES_SAMPLES,
) -> dict[str, DataFrame]:
    """Load pixel lines into a table of coordinates and brightness series."""
    return _write_parsed_lines(
        formats.parse_series(read_lines(spark, pixels), samples), output, "series"
    )[1]


def load_movies(spark: SparkSession, movies: str, output: str) -> dict[str, DataFrame]:
    """Load movie lines into a table with the latest title for each movie."""
    all_rows_df, tables = _write_parsed_lines(
        formats.parse_movies(read_lines(spark, movies)), output, "movie_lines"
    )
    return tables | write_tables(
        output, {"movies": readers.get_latest_movies(all_rows_df)}
    )


def load_catalogs(
    spark: SparkSession, shop: str, feed: str, output: str, strict: bool = False
) -> dict[str, DataFrame]:
    """Load two product catalogs into one table, keeping the latest listing for each record.

    With ``strict``, any rejected line fails the load after the quarantine is written but before the records are.
    """
    all_rows_df, tables = _write_parsed_lines(
        readers.parse_catalogs(spark, shop, feed),
        output,
        "catalog_lines",
        source=["catalog_name"],
    )
    if strict:
        require_no_rejects(all_rows_df)
    return tables | write_tables(
        output, {"records": readers.get_latest_records(all_rows_df)}
    )


def load_gold_pairs(
    spark: SparkSession, gold: str, shop: str, feed: str, output: str
) -> dict[str, DataFrame]:
    """Load hand-labelled matches into a table, flagging whether each id exists in its catalog."""
    all_rows_df, tables = _write_parsed_lines(
        formats.parse_gold_pairs(read_lines(spark, gold)), output, "gold_lines"
    )
    pairs_df = flag_known_ids(
        readers.deduplicate_gold_pairs(all_rows_df),
        readers.read_catalogs(spark, shop, feed),
    )
    return tables | write_tables(output, {"gold_pairs": pairs_df})


def get_training_ratings_table(spark: SparkSession, output: str) -> Table:
    """Return the training ratings table. ``origin`` distinguishes the initial training split from later batches."""
    schema = (
        "origin string, line_id bigint, user_id bigint, movie_id bigint, rating double"
    )
    return Table(spark, f"{output}/training_ratings", schema)


def store_training_ratings(
    spark: SparkSession, ratings: str, output: str
) -> dict[str, DataFrame]:
    """Initialise the training ratings table from the training split of the rating lines."""
    train_df = filter_split(
        split_ratings(readers.read_ratings(spark, ratings)), TRAIN
    ).drop("split_name")
    stored_df = get_training_ratings_table(spark, output).replace(
        train_df.selectExpr("'train' AS origin", "*")
    )
    return {"training_ratings": stored_df}


def append_ratings(
    spark: SparkSession, ratings: str, output: str, delivery: str
) -> dict[str, DataFrame]:
    """Idempotently append a batch's valid lines to the training ratings, using ``delivery`` as the batch id.

    The ``last_delivery`` table reports the batch's line counts and the number of ratings ``added`` by this run.
    """
    table = get_training_ratings_table(spark, output)
    parsed_df = formats.parse_ratings(read_lines(spark, ratings))
    is_new = table.append(
        get_valid_rows(parsed_df).selectExpr("'new' AS origin", "*"), delivery
    )
    counts_df = audit_lines({delivery: parsed_df}).counts.withColumnRenamed(
        "table_name", "delivery"
    )
    report_df = counts_df.withColumn("added", F.col("valid_lines") * int(is_new))
    return {"training_ratings": table.read()} | write_tables(
        output, {"last_delivery": report_df}
    )


def access_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the access log and return the typed requests, read back from the output table."""
    return load_requests(
        spark, get_table_path(data_dir, "access_log"), make_scratch_path(spark)
    )["requests"].drop("log_date")


def song_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and return the songs, each with its release year and 12 audio features."""
    return load_songs(
        spark, get_table_path(data_dir, "song_lines"), make_scratch_path(spark)
    )["songs"]


def ad_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and return the ad records, each with its click label and raw field values."""
    return load_ads(
        spark, get_table_path(data_dir, "ad_lines"), make_scratch_path(spark)
    )["ads"]


def rating_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and return the ratings, including duplicates."""
    return load_ratings(
        spark, get_table_path(data_dir, "rating_lines"), make_scratch_path(spark)
    )["ratings"]


def pixel_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and return the brightness series with their pixel coordinates."""
    return load_series(
        spark, get_table_path(data_dir, "pixel_lines"), make_scratch_path(spark)
    )["series"]


def movie_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and return the movies, each with its latest title."""
    return load_movies(
        spark, get_table_path(data_dir, "movie_lines"), make_scratch_path(spark)
    )["movies"]


def catalog_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both product catalogs and return their latest records."""
    paths = (
        get_table_path(data_dir, name) for name in ("shop_catalog", "feed_catalog")
    )
    return load_catalogs(spark, *paths, make_scratch_path(spark))["records"]


def gold_pair_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and return the hand-labelled matches, flagging whether each id exists in its catalog."""
    paths = (
        get_table_path(data_dir, name)
        for name in ("gold_lines", "shop_catalog", "feed_catalog")
    )
    return load_gold_pairs(spark, *paths, make_scratch_path(spark))["gold_pairs"]


def stop_word_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct stop words, without normalisation."""
    return read_words(spark, get_table_path(data_dir, "stop_words")).distinct()


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid, header and rejected lines in each text input, and list the ids of its first rejected lines."""
    parsed_dfs = {
        name: parse(read_lines(spark, get_table_path(data_dir, name)))
        for name, parse in PARSERS.items()
    }
    return audit_lines(parsed_dfs, {"access_log": MAX_REJECTS_LOGGED}).counts


def append_new_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training ratings, append the new users' ratings and return the resulting table."""
    output = make_scratch_path(spark)
    store_training_ratings(spark, get_table_path(data_dir, "rating_lines"), output)
    return append_ratings(
        spark, get_table_path(data_dir, "new_rating_lines"), output, "newcomers"
    )["training_ratings"]
