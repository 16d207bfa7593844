"""Dictionary encoding and feature hashing for records with categorical ``fields``.

A *feature* is a ``(field, field_value)`` pair. The dictionary grows with the data, so it is always kept as a DataFrame
and applied with a join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.arrays import value_counts
from tallyforge.functions.hashing import field_buckets, field_strings, md5_bucket
from tallyforge.operators.joins import lookup_join
from tallyforge.operators.ordering import add_global_row_numbers

FEATURE_KEY = ["field", "field_value"]
HASH_BUCKETS = 2**15


def explode_features(records: DataFrame) -> DataFrame:
    """Explode the ``fields`` array into one row per record and field."""
    # Every record has at least one field. The outer variant avoids the non-empty check, which would split each line twice.
    return records.select(
        *records.drop("fields").columns,
        F.posexplode_outer("fields").alias(*FEATURE_KEY),
    )


def feature_counts(records: DataFrame) -> DataFrame:
    """Count the ``records`` that contain each distinct feature."""
    return (
        explode_features(records)
        .groupBy(*FEATURE_KEY)
        .agg(F.count("*").alias("records"))
    )


def field_cardinality(records: DataFrame) -> DataFrame:
    """Return the exact number of ``distinct_values`` per field, including the empty value."""
    return (
        explode_features(records)
        .groupBy("field")
        .agg(F.count_distinct("field_value").alias("distinct_values"))
    )


def build_feature_dictionary(records: DataFrame) -> DataFrame:
    """Return the feature counts with a zero-based ``feature_index``, assigned in order of field and value."""
    return add_global_row_numbers(
        feature_counts(records), FEATURE_KEY, "feature_index"
    ).select(*FEATURE_KEY, "feature_index", "records")


def look_up_features(records: DataFrame, lookup_table: DataFrame) -> DataFrame:
    """Left-join the exploded features to ``lookup_table``, whose ``records`` column is null for unmatched features."""
    return lookup_join(explode_features(records), lookup_table, FEATURE_KEY, "left")


def encode(
    records: DataFrame, dictionary: DataFrame, strict: bool = False
) -> DataFrame:
    """Replace ``fields`` with the sorted ``indices`` of the features found in the dictionary.

    Unknown features are counted in ``unseen``, or fail the job if ``strict`` is set. The remaining columns must
    uniquely identify a record, for example through a ``line_id``.
    """
    joined = look_up_features(records, dictionary)
    if strict:
        error_message = "format_string('Field %d has a value that is not in the dictionary: %s', field, field_value)"
        joined = joined.filter(
            f"IF(feature_index IS NULL, raise_error({error_message}), true)"
        )
    return joined.groupBy(*records.drop("fields").columns).agg(
        F.expr("sort_array(collect_list(feature_index)) AS indices"),
        F.expr("int(count_if(feature_index IS NULL)) AS unseen"),
    )


def feature_count_histogram(counts: DataFrame, max_count: int = 1024) -> DataFrame:
    """Build a histogram of feature counts up to ``max_count``, with the natural logarithm of both axes.

    Each count is rounded up to a power of two to get its bucket.
    """
    bucket = F.expr(
        "IF(records = 1, 1, shiftleft(1, length(bin(records - 1)))) AS bucket"
    )
    buckets = (
        counts.filter(F.col("records") <= max_count)
        .groupBy(bucket)
        .agg(F.count("*").alias("features"))
    )
    return buckets.selectExpr(
        "*", "ln(bucket) AS log_bucket", "ln(features) AS log_features"
    )


def hash_indices(records: DataFrame, buckets: int = HASH_BUCKETS) -> DataFrame:
    """Replace ``fields`` with their hash bucket ``indices``, one per feature, so collisions appear as duplicates."""
    return records.withColumn("indices", field_buckets("fields", buckets)).drop(
        "fields"
    )


def hash_features(records: DataFrame, buckets: int = HASH_BUCKETS) -> DataFrame:
    """Replace ``fields`` with a sparse vector of sorted, distinct ``buckets`` and their ``counts``."""
    bucket_counts = hash_indices(records, buckets).withColumn(
        "indices", value_counts("indices")
    )
    return bucket_counts.selectExpr(
        "* EXCEPT (indices)", "indices.value AS buckets", "indices.count AS counts"
    )


def count_hash_collisions(records: DataFrame, hash_sizes: Sequence[int]) -> DataFrame:
    """Count the distinct ``features``, ``used_buckets`` and ``collided_features`` for each number of buckets.

    The records are scanned once for all ``hash_sizes``, and feature strings are deduplicated before hashing. Empty
    input returns no rows.
    """
    feature_strings = records.select(
        F.explode(field_strings("fields")).alias("text")
    ).distinct()
    bucket_structs = (
        F.struct(
            F.lit(n).alias("num_buckets"), md5_bucket(F.col("text"), n).alias("bucket")
        )
        for n in hash_sizes
    )
    bucket_counts = (
        feature_strings.select(F.inline(F.array(*bucket_structs)))
        .groupBy("num_buckets", "bucket")
        .count()
    )
    return bucket_counts.groupBy("num_buckets").agg(
        F.expr("sum(count) AS features"),
        F.expr("count(*) AS used_buckets"),
        F.expr("sum(IF(count > 1, count, 0)) AS collided_features"),
    )


def compute_sparsity(nonzero_counts: DataFrame, dimensions: int) -> DataFrame:
    """Return the mean of the ``nonzeros`` column and its ratio to ``dimensions``. Empty input returns no rows."""
    mean_nonzeros = nonzero_counts.agg(
        F.avg("nonzeros").alias("mean_nonzeros")
    ).dropna()
    nonzero_ratio = F.try_divide("mean_nonzeros", F.lit(dimensions))
    return mean_nonzeros.select(
        F.lit(dimensions).cast("bigint").alias("dimensions"),
        "mean_nonzeros",
        nonzero_ratio.alias("sparsity"),
    )
