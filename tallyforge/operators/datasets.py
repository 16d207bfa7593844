"""Profiling and preprocessing for datasets with a numeric label and a ``features`` array."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.arrays import polynomial_expansion


def shift_labels(df: DataFrame, source_col: str) -> DataFrame:
    """Add a ``label`` column equal to ``source_col`` minus its minimum."""
    return df.withColumn(
        "label", F.col(source_col) - df.agg(F.min(source_col)).scalar()
    )


def profile_dataset(
    df: DataFrame, label_col: str, label_name: str = "label"
) -> DataFrame:
    """Compute the count, min, max and sum of the label and of each feature. Features are named ``f0``, ``f1``, etc."""
    values = df.select(
        F.posexplode(F.concat(F.array(label_col), "features")).alias(
            "position", "value"
        )
    )
    column_stats = values.groupBy("position").agg(
        F.count("*").alias("rows"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.sum("value").alias("total"),
    )
    column_name = F.when(F.col("position") == 0, label_name).otherwise(
        F.expr("concat('f', position - 1)")
    )
    return column_stats.select(
        column_name.alias("column_name"), "rows", "min_value", "max_value", "total"
    )


def label_histogram(df: DataFrame, label_col: str) -> DataFrame:
    return df.groupBy(label_col).agg(F.count("*").alias("rows"))


def feature_subset(
    df: DataFrame, num_rows: int, num_features: int, order_by: str = "line_id"
) -> DataFrame:
    """Return the first ``num_rows`` rows and ``num_features`` features as a small, reproducible subset."""
    return (
        df.orderBy(order_by)
        .limit(num_rows)
        .withColumn("features", F.slice("features", 1, num_features))
    )


def add_two_way_interactions(df: DataFrame) -> DataFrame:
    """Append the products of all ordered feature pairs, including squares, to ``features``: 12 features become 156."""
    return df.withColumn("features", polynomial_expansion("features"))
