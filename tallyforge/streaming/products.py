"""Streaming matching of feed listings against a static shop catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyforge.operators import tfidf
from tallyforge.operators.copies import Copies
from tallyforge.operators.similarity import MatchIndex
from tallyforge.runtime import materialize, make_scratch_path
from tallyforge.sources.files import get_table_path
from tallyforge.sources.lines import read_lines, read_words
from tallyforge.sources.readers import FEED, SHOP, get_latest_records, parse_catalog
from tallyforge.sources.tables import Table
from tallyforge.streaming.source import start, stream_lines, assign_batch_line_ids


def get_matches_table(spark: SparkSession, output: str) -> Table:
    """Return the matches table, with one row per feed id.

    The row with the highest ``line_id`` is kept, so a late-arriving older line never overwrites a newer one.
    """
    schema = "feed_id string, line_id bigint, shop_id string, similarity double"
    return Table(
        spark, f"{output}/matches", schema, keys=["feed_id"], newest_by="line_id"
    )


def follow_matches(
    spark: SparkSession,
    shop: str,
    feed: str,
    stop_words: str,
    output: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start a stream that upserts the best-matching shop record for each feed listing.

    Document frequencies come from the shop catalog only, so a listing's match does not depend on other feed listings.
    """
    stop_words_df = read_words(spark, stop_words)

    def tokenize(lines: DataFrame, catalog_name: str) -> DataFrame:
        return materialize(
            tfidf.with_tokens(
                get_latest_records(parse_catalog(lines, catalog_name)), stop_words_df
            )
        )

    shop_df = tokenize(read_lines(spark, shop), SHOP)
    frequencies_df = materialize(
        tfidf.document_frequencies(shop_df).withColumn("shared", F.lit(True))
    )
    index = MatchIndex.of(
        Copies.among(
            materialize(tfidf.build_unit_vectors(shop_df, frequencies_df))
        ).distinct
    )
    table = get_matches_table(spark, output)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        feed_df = tokenize(assign_batch_line_ids(batch_df, batch_id), FEED)
        duplicate_groups = Copies.among(
            materialize(tfidf.build_unit_vectors(feed_df, frequencies_df))
        )
        best_matches_df = index.best_matches(duplicate_groups.distinct).toDF(
            "record_id", "shop_id", "similarity"
        )
        matched_df = feed_df.join(
            duplicate_groups.for_every_member(best_matches_df, FEED),
            "record_id",
            "left",
        ).fillna(0.0, "similarity")
        table.upsert(
            matched_df.selectExpr(
                "record_id AS feed_id", "line_id", "shop_id", "similarity"
            )
        )

    lines = stream_lines(spark, feed, files_per_batch=files_per_batch)
    return start(lines, upsert_batch, f"{output}/_checkpoints/matches", every)


def stream_product_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available feed listings and return the best-matching shop record for each feed id."""
    output = make_scratch_path(spark)
    paths = (
        get_table_path(data_dir, name)
        for name in ("shop_catalog", "feed_catalog", "stop_words")
    )
    follow_matches(spark, *paths, output).awaitTermination()
    return get_matches_table(spark, output).read()
