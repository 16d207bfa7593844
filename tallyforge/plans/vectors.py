"""PCA dimensionality reduction for a table of vectors of any dimension."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.functions import arrays
from tallyforge.operators.pca import fit_pca
from tallyforge.runtime import materialize, make_scratch_path, create_df_from_rows
from tallyforge.sources.files import get_table_path
from tallyforge.sources.tables import write_tables


def reduce_vectors(
    spark: SparkSession,
    vectors: str,
    output: str,
    k: int = 2,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> dict[str, DataFrame]:
    """Write the first ``k`` principal component scores of each vector in a Parquet table, and the explained variance.

    A vector is invalid if it is null or empty, or contains a null or non-finite value. The expected dimension is the
    most common length among the remaining vectors, with ties going to the smallest. Invalid vectors and those of a
    different dimension are dropped and counted in ``row_counts``. Vectors are not centred or scaled before projection,
    and the number of scores is capped at the dimension.
    """
    if k < 1:
        raise ValueError(f"A vector needs at least one score, not {k}.")
    source_df = spark.read.parquet(vectors)
    vectors_df = source_df.select(
        id_column, F.col(vector_column).cast("array<double>")
    ).toDF("id", "vector")
    # Spark orders NaN above infinity, so a single comparison rejects both.
    is_valid_expr = (
        "size(vector) > 0 AND forall(vector, value -> abs(value) < double('Infinity'))"
    )
    with_dimension_df = vectors_df.selectExpr(
        "*", f"IF({is_valid_expr}, size(vector), NULL) AS width"
    )
    dimension_counts_df = materialize(with_dimension_df.groupBy("width").count())
    dimension = (
        dimension_counts_df.dropna()
        .selectExpr("nvl(min(struct(-count, width)).width, 0)")
        .first()[0]
    )

    valid_df = with_dimension_df.filter(F.col("width") == dimension)
    pca_model = fit_pca(valid_df, "vector")
    components = pca_model.components[:k].tolist() if pca_model else []
    variance_rows = (
        zip(
            range(1, dimension + 1),
            pca_model.eigenvalues.tolist(),
            pca_model.explained(),
        )
        if pca_model
        else []
    )
    # Summing in a fixed order gives equal vectors bit-identical scores, which matrix multiplication does not guarantee.
    scores = F.array(
        *(
            arrays.dot("vector", arrays.vector_literal(component))
            for component in components
        )
    )
    return write_tables(
        output,
        {
            "scores": valid_df.select(
                F.col("id").alias(id_column),
                scores.cast("array<double>").alias("scores"),
            ),
            "components": create_df_from_rows(
                spark, enumerate(components, 1), "component int, loadings array<double>"
            ),
            "eigenvalues": create_df_from_rows(
                spark, variance_rows, "k int, eigenvalue double, explained double"
            ),
            "row_counts": dimension_counts_df.selectExpr(
                f"{dimension} AS width",
                f"nvl(sum(count) FILTER (WHERE width = {dimension}), 0) AS vectors",
                f"nvl(sum(count) FILTER (WHERE width != {dimension}), 0) AS other_width",
                "nvl(sum(count) FILTER (WHERE width IS NULL), 0) AS unsound",
            ),
        },
    )


def vector_reduction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first two principal component scores of each valid embedding of the most common dimension."""
    return reduce_vectors(
        spark, get_table_path(data_dir, "embeddings"), make_scratch_path(spark)
    )["scores"]
