"""Read raw input as ``(line_id, line)`` rows from Parquet tables or from plain or compressed text files."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.operators.joins import lookup_join
from tallyforge.operators.ordering import add_global_row_numbers
from tallyforge.runtime import materialize, set_conf_if_missing
from tallyforge.settings import INPUT_FORMAT_KEY
from tallyforge.sources import files

LINES_SCHEMA = "line_id bigint, line string"
PARQUET, TEXT = "parquet", "text"
# Parquet's magic number, followed by the first byte of a page header or of a footer.
PARQUET_MAGIC_BYTES = b"PAR1\x15"
MIN_PARTITION_NUM_KEY = "spark.sql.files.minPartitionNum"

# Below this size, shuffling the lines costs more than parsing them in their existing partitions.
MIN_REPARTITION_BYTES = 2**19
# Bounds on the input size of a scan task: at least Spark's smallest split, and at most a typical row group.
SMALLEST_SPLIT_BYTES = 4 * 2**20
ROW_GROUP_BYTES = 128 * 2**20


def detect_source_format(spark: SparkSession, path: str) -> tuple[str, dict[str, str]]:
    """Return the format of the files at ``path`` and the reader options needed to discover all of them.

    The format is detected from the first data file's magic bytes, unless the ``INPUT_FORMAT_KEY`` config overrides
    it. If there are no data files yet, detection falls back to whether the path ends in ``.parquet``.
    """
    first_file = files.find_first_data_file(spark, path)
    is_parquet = (
        files.read_first_bytes(spark, first_file, 5) == PARQUET_MAGIC_BYTES
        if first_file
        else path.rstrip("/").endswith(".parquet")
    )
    source_format = spark.conf.get(INPUT_FORMAT_KEY, PARQUET if is_parquet else TEXT)
    if source_format not in (PARQUET, TEXT):
        raise ValueError(
            f"{INPUT_FORMAT_KEY} is {PARQUET} or {TEXT}, not {source_format!r}."
        )
    if partition_match := re.fullmatch(r"(.*?)(/[^/]+=[^/]*)+/[^/]+", first_file or ""):
        return source_format, {"basePath": partition_match[1]}
    return source_format, {"recursiveFileLookup": "true"} if first_file else {}


def read_lines(
    spark: SparkSession, path: str, keep_neighbours: bool = False, with_ids: bool = True
) -> DataFrame:
    """Read the lines at ``path``. Parquet provides its own ``line_id``; text is numbered from 1 in file name order.

    Numbering text takes an extra pass to count lines, which ``with_ids=False`` skips. The input is repartitioned only
    if it has too few partitions to keep the cores busy, as with a single gzip file.
    """
    source_format, options = detect_source_format(spark, path)
    reader = spark.read.options(**options)
    if source_format == PARQUET:
        parquet_df = reader.schema(LINES_SCHEMA).parquet(path)
        lines = parquet_df.select("line_id", "line")
        needs_repartition = should_repartition(parquet_df)
    else:
        text_df = reader.text(path)
        num_cores = spark.sparkContext.defaultParallelism
        lines = (
            assign_line_ids(add_file_metadata(text_df))
            if with_ids
            else add_file_metadata(text_df)
        )
        needs_repartition = (
            files.get_scan_size_bytes(text_df) >= MIN_REPARTITION_BYTES
            and text_df.rdd.getNumPartitions() <= num_cores // 2
        )
    lines = lines if with_ids else lines.select("line")
    return repartition_lines(lines, keep_neighbours) if needs_repartition else lines


def should_repartition(df: DataFrame) -> bool:
    """Return whether a Parquet scan is large enough to repartition and would use at most half of the cores."""
    size_bytes = files.get_scan_size_bytes(df)
    half_cores = df.sparkSession.sparkContext.defaultParallelism // 2
    if not MIN_REPARTITION_BYTES <= size_bytes <= half_cores * ROW_GROUP_BYTES:
        return False
    # Counting the non-empty partitions reads only the Parquet footers.
    return (
        size_bytes <= half_cores * SMALLEST_SPLIT_BYTES
        or len(df.select(F.spark_partition_id()).distinct().collect()) <= half_cores
    )


def repartition_lines(lines: DataFrame, keep_neighbours: bool = False) -> DataFrame:
    """Repartition lines across all cores.

    ``keep_neighbours`` range-partitions by ``line_id`` to keep consecutive lines together. This costs a sampling pass,
    but each task of a time-partitioned write then opens only a few files.
    """
    num_cores = lines.sparkSession.sparkContext.defaultParallelism
    return (
        lines.repartitionByRange(num_cores, "line_id")
        if keep_neighbours
        else lines.repartition(num_cores, lines[0])
    )


def add_file_metadata(text_df: DataFrame) -> DataFrame:
    """Return each row of a text source as ``line``, with its source ``file`` and the byte offset of its ``block``."""
    error_message_sql = (
        "concat(_metadata.file_path, ' is a Parquet file among lines of text.')"
    )
    line_sql = f"IF(startswith(value, string(X'{PARQUET_MAGIC_BYTES.hex()}')), raise_error({error_message_sql}), value) AS line"
    return text_df.selectExpr(
        line_sql, "_metadata.file_path AS file", "_metadata.file_block_start AS block"
    )


def assign_line_ids(text_df: DataFrame, first: int = 1) -> DataFrame:
    """Replace ``file`` and ``block`` with a sequential ``line_id`` that does not depend on how the files were split."""
    positioned_df = text_df.withColumn("position", F.monotonically_increasing_id())
    # Lines are counted in one scan and numbered in another, so both must use the same file splits. By default the
    # splits depend on the number of executors, which may change, so pin the current parallelism for this session.
    set_conf_if_missing(
        text_df.sparkSession,
        MIN_PARTITION_NUM_KEY,
        text_df.sparkSession.sparkContext.defaultParallelism,
    )
    blocks_df = positioned_df.groupBy("file", "block").agg(
        F.expr("count(*) AS lines"), F.expr("min(position) AS start")
    )
    blocks_df = add_global_row_numbers(
        blocks_df, ["file", "block"], "block_number", totals=["lines"]
    )
    offsets_df = blocks_df.selectExpr(
        "file", "block", "lines", f"running_lines - lines - start + {first} AS shift"
    )
    joined_df = lookup_join(
        positioned_df, materialize(offsets_df), ["file", "block"], uses="lines"
    )
    return joined_df.selectExpr(
        "position + shift AS line_id", *text_df.drop("file", "block").columns
    )


def read_words(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``word`` column of a Parquet table, or a text file with one word per line.

    Nulls are dropped. Words are neither normalized nor deduplicated.
    """
    source_format, options = detect_source_format(spark, path)
    return (
        spark.read.load(path, source_format, "word string", **options)
        .select("word")
        .dropna()
    )
