"""TF-IDF weights of product records.

The inverse document frequency is ``N / df`` without a logarithm, so ``pyspark.ml.feature.IDF`` does not apply. The IDF
table grows with the vocabulary, so it is kept as a DataFrame and joined.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.functions import text
from tallyforge.functions.arrays import value_counts
from tallyforge.operators.joins import lookup_join
from tallyforge.operators.ordering import top_k
from tallyforge.runtime import ensure_min_partitions, materialize, create_df_from_rows

RECORD_KEY = ["catalog_name", "record_id"]
MAX_INLINE_STOP_WORDS = 10_000


def with_tokens(
    records_df: DataFrame,
    stop_words_df: DataFrame | None = None,
    pattern: str = text.ASCII_WORD,
) -> DataFrame:
    """Replace ``record_text`` with its ``tokens``, excluding any in the ``word`` column of ``stop_words_df``."""
    tokenized_df = records_df.withColumn(
        "tokens", text.tokenize("record_text", pattern)
    ).drop("record_text")
    return (
        tokenized_df
        if stop_words_df is None
        else remove_stop_words(tokenized_df, stop_words_df)
    )


def remove_stop_words(
    tokenized_df: DataFrame,
    stop_words_df: DataFrame,
    max_inline_words: int = MAX_INLINE_STOP_WORDS,
) -> DataFrame:
    """Remove stop words, preserving the order and duplicates of the remaining tokens.

    Up to ``max_inline_words`` stop words are inlined in the query plan; longer lists use an anti join.
    """
    stop_tokens_df = stop_words_df.select(F.col("word").alias("token")).dropna()
    stop_word_rows = stop_tokens_df.take(max_inline_words + 1)
    if len(stop_word_rows) <= max_inline_words:
        return tokenized_df.withColumn(
            "tokens", text.remove_words("tokens", {row.token for row in stop_word_rows})
        )

    exploded_df = tokenized_df.select(
        *RECORD_KEY, F.posexplode("tokens").alias("position", "token")
    )
    filtered_df = lookup_join(
        exploded_df, materialize(stop_tokens_df.distinct()), ["token"], "left_anti"
    )
    token_arrays_df = filtered_df.groupBy(*RECORD_KEY).agg(
        F.expr("sort_array(collect_list(struct(position, token))).token AS tokens")
    )
    joined_df = tokenized_df.drop("tokens").join(token_arrays_df, RECORD_KEY, "left")
    return joined_df.withColumn("tokens", F.expr("coalesce(tokens, array())")).select(
        *tokenized_df.columns
    )


def token_totals(tokenized_df: DataFrame) -> DataFrame:
    """Return each catalog's record count, token count and longest record, breaking ties by the smallest id."""
    lengths_df = tokenized_df.selectExpr(*RECORD_KEY, "size(tokens) AS length")
    return lengths_df.groupBy("catalog_name").agg(
        F.expr("count(*) AS records"),
        F.expr("sum(length) AS tokens"),
        F.expr("min(struct(-length, record_id)).record_id AS longest_id"),
        F.expr("max(length) AS longest_tokens"),
    )


def longest_records(tokenized_df: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` records with the most tokens."""
    lengths_df = tokenized_df.selectExpr(*RECORD_KEY, "size(tokens) AS token_count")
    return top_k(lengths_df, [F.desc("token_count"), *RECORD_KEY], k)


def build_inverted_index(tokenized_df: DataFrame) -> DataFrame:
    """Return one row per token and record containing it."""
    return tokenized_df.selectExpr(
        "explode(array_distinct(tokens)) AS token", *RECORD_KEY
    )


def term_frequencies(tokenized_df: DataFrame) -> DataFrame:
    """Compute ``tf``, each token's relative frequency in its record. Counting within the row avoids a shuffle."""
    counts_df = tokenized_df.select(
        *RECORD_KEY, F.size("tokens").alias("length"), F.inline(value_counts("tokens"))
    )
    return counts_df.selectExpr(*RECORD_KEY, "value AS token", "count / length AS tf")


def document_frequencies(tokenized_df: DataFrame) -> DataFrame:
    """Return each token's document frequency ``df``, its ``idf`` and whether it is ``shared`` by several catalogs."""
    # Comparing hashes of the catalog names keeps this a hash aggregate; strings would force a sort aggregate.
    is_shared = F.expr(
        "min(xxhash64(catalog_name)) != max(xxhash64(catalog_name)) AS shared"
    )
    counts_df = (
        build_inverted_index(tokenized_df)
        .groupBy("token")
        .agg(F.expr("count(*) AS df"), is_shared)
    )
    return counts_df.select(
        "token",
        "df",
        (tokenized_df.groupBy().count().scalar() / F.col("df")).alias("idf"),
        "shared",
    )


def most_common_tokens(frequencies_df: DataFrame, k: int = 11) -> DataFrame:
    """Return the ``k`` tokens with the lowest ``idf``, breaking ties by ascending token."""
    return top_k(
        frequencies_df.select("token", "df", "idf"), [F.desc("df"), "token"], k
    )


def idf_histogram(frequencies_df: DataFrame, num_bins: int = 50) -> DataFrame:
    """Count tokens in equal-width bins over the ``idf`` range, including empty bins. Empty input gives no rows."""
    spark = frequencies_df.sparkSession
    idf_counts_df = materialize(frequencies_df.groupBy("idf").count())
    min_idf, max_idf = idf_counts_df.agg(F.min("idf"), F.max("idf")).collect()[0]
    if min_idf is None:
        return create_df_from_rows(
            spark, [], "bin int, bin_start double, tokens bigint"
        )
    bin_index = (
        F.floor(F.round(num_bins * (F.col("idf") - min_idf) / (max_idf - min_idf), 7))
        if max_idf > min_idf
        else F.lit(0)
    )
    binned_df = idf_counts_df.select(
        F.least(bin_index, F.lit(num_bins - 1)).cast("int").alias("bin"), "count"
    )
    by_bin = binned_df.union(
        spark.range(num_bins, numPartitions=1).selectExpr("int(id)", "0L")
    ).groupBy("bin")
    return by_bin.agg(
        (min_idf + F.col("bin") * (max_idf - min_idf) / num_bins).alias("bin_start"),
        F.sum("count").alias("tokens"),
    )


def _compute_tfidf_weights(
    tokenized_df: DataFrame, frequencies_df: DataFrame, key_count_col: str | None = None
) -> DataFrame:
    terms_df = term_frequencies(ensure_min_partitions(tokenized_df, RECORD_KEY))
    return lookup_join(
        terms_df, frequencies_df, ["token"], uses=key_count_col
    ).selectExpr("*", "tf * idf AS weight")


def weights(tokenized_df: DataFrame, frequencies_df: DataFrame) -> DataFrame:
    """Return ``tf``, ``weight`` and ``record_norm`` per record and token, ignoring tokens not in ``frequencies_df``."""
    norm_expr = f"sqrt(sum(weight * weight) OVER (PARTITION BY {', '.join(RECORD_KEY)})) AS record_norm"
    return _compute_tfidf_weights(tokenized_df, frequencies_df).selectExpr(
        *RECORD_KEY, "token", "tf", "weight", norm_expr
    )


def compute_norms(tokenized_df: DataFrame, frequencies_df: DataFrame) -> DataFrame:
    """Compute the L2 norm of each record's TF-IDF vector."""
    return (
        _compute_tfidf_weights(tokenized_df, frequencies_df)
        .groupBy(*RECORD_KEY)
        .agg(F.expr("sqrt(sum(weight * weight)) AS record_norm"))
    )


def build_unit_vectors(
    tokenized_df: DataFrame, frequencies_df: DataFrame, own_frequencies: bool = False
) -> DataFrame:
    """Build each record's ``terms`` as ``array<struct<token, unit, reach>>``, by descending document frequency.

    ``unit`` is the token's L2-normalized weight, so cosine similarity is a plain dot product. ``reach`` is the prefix
    norm, the norm of the vector up to and including the token. Tokens that are not ``shared`` count towards the
    record's norm but are then dropped, since they cannot match. Records with no shared tokens are omitted.

    Set ``own_frequencies`` if ``frequencies_df`` was computed from these same records, to avoid recounting tokens.
    """
    window_prefix = f"PARTITION BY {', '.join(RECORD_KEY)} ORDER BY df DESC, token ROWS BETWEEN UNBOUNDED PRECEDING AND"
    with_norms_df = _compute_tfidf_weights(
        tokenized_df, frequencies_df, "df" if own_frequencies else None
    ).selectExpr(
        "*",
        f"sqrt(sum(weight * weight) OVER ({window_prefix} UNBOUNDED FOLLOWING)) AS norm",
        f"sqrt(sum(IF(shared, weight * weight, 0)) OVER ({window_prefix} CURRENT ROW)) AS so_far",
    )
    term_expr = "struct(token, weight / norm AS unit, so_far / norm AS reach)"
    sorted_terms = F.expr(
        f"sort_array(collect_list(struct(-df, {term_expr} AS term))).term AS terms"
    )
    return with_norms_df.filter("shared").groupBy(*RECORD_KEY).agg(sorted_terms)


def compute_pair_cosine_similarity(
    pairs_df: DataFrame,
    frequencies_df: DataFrame,
    stop_words_df: DataFrame | None = None,
) -> DataFrame:
    """Compute the cosine ``similarity`` of ``left_text`` and ``right_text`` per ``pair_id``, using the given IDFs."""
    unpivot_expr = "stack(2, 'left', left_text, 'right', right_text) AS (catalog_name, record_text)"
    weights_df = _compute_tfidf_weights(
        with_tokens(
            pairs_df.selectExpr("pair_id AS record_id", unpivot_expr), stop_words_df
        ),
        frequencies_df,
    )
    pivoted_df = weights_df.groupBy(F.col("record_id").alias("pair_id"), "token").agg(
        F.expr("sum(IF(catalog_name = 'left', weight, 0)) AS a"),
        F.expr("sum(IF(catalog_name = 'right', weight, 0)) AS b"),
    )
    cosine = F.expr(
        "try_divide(sum(a * b), sqrt(sum(a * a) * sum(b * b))) AS similarity"
    )
    similarities_df = pivoted_df.groupBy("pair_id").agg(cosine)
    return (
        pairs_df.drop("left_text", "right_text")
        .join(similarities_df, "pair_id", "left")
        .fillna(0.0, "similarity")
    )
