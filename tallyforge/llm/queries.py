"""Queries that run each operator on a full table in a data directory, replacing large outputs with digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.llm import vector_search
from tallyforge.llm.byte_pairs import encode_texts
from tallyforge.llm.language import fit_language_model, identify_languages
from tallyforge.llm.licence_scan import scan_licences
from tallyforge.llm.licence_templates import BASE_TEMPLATES
from tallyforge.llm.main_text import extract_main_text
from tallyforge.llm.mixing import mix_sources, word_count
from tallyforge.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from tallyforge.llm.repeats import remove_repeated_spans
from tallyforge.llm.secret_scan import BASE_RULES, scan_secrets
from tallyforge.runtime import materialize, make_scratch_path
from tallyforge.sources.files import get_table_path
from tallyforge.sources.lines import should_repartition

NUM_NEIGHBOURS = 20
IS_QUERY = "vec_id % 20 = 0"
IS_HELD_OUT = "crc32(binary(string(doc_id))) % 4 <=> 2"


def read_corpus(
    spark: SparkSession, data_dir: str, table: str, *columns: str
) -> DataFrame:
    """Read the given columns (default: all), repartitioning by the first if there are too few partitions for the cores."""
    df = spark.read.parquet(get_table_path(data_dir, table))
    selected = df.select(*columns) if columns else df
    return (
        selected.repartition(spark.sparkContext.defaultParallelism, selected[0])
        if should_repartition(df)
        else selected
    )


def _read_documents(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return read_corpus(spark, data_dir, "documents", "doc_id", "text", *extra_columns)


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    return encode_texts(_read_documents(spark, data_dir), round_trip=True).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(concat_ws(' ', CAST(token_ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 20 neighbours by inner product for every 20th embedding, quantized to steps of 1/64."""
    vectors = spark.read.parquet(get_table_path(data_dir, "embeddings"))
    return vector_search.exact_top_k(
        vectors.filter(IS_QUERY), vectors, NUM_NEIGHBOURS, scale=64
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (80% Jaccard similarity on 4-word shingles) and whether it is kept."""
    return find_near_duplicate_groups(
        _read_documents(spark, data_dir), SimilarityConfig(shingle_words=4, percent=80)
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document using a fresh ledger, returning counts and a digest for the base rules and spans for all rules."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings,
            lambda finding: F.concat_ws(
                ":", finding["kind"], finding["start"], finding["end"]
            ),
        )
        return F.array_join(spans, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scan_secrets(
        _read_documents(spark, data_dir), make_scratch_path(spark)
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def licence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels and top score, plus the count and word range of its base template matches."""
    scanned = scan_licences(_read_documents(spark, data_dir))
    return scanned.selectExpr(
        "*", f"filter(licences, one -> one.template < {len(BASE_TEMPLATES)}) AS base"
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.word) AS first_word",
        "array_max(base.word) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(licences.label)), ',') AS labels",
        "coalesce(array_max(licences.score), 0D) AS score",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word windows, returning each document's word counts and a digest of the remaining text."""
    cleaned = remove_repeated_spans(_read_documents(spark, data_dir), window=35)
    return cleaned.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept_text, 256) AS kept_sha256"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_corpus(spark, data_dir, "pages", "page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top 20 neighbours for every 20th embedding, using an HNSW index."""
    vectors = spark.read.parquet(get_table_path(data_dir, "embeddings"))
    index = vector_search.build_graph_index(vectors)
    return vector_search.approximate_top_k(
        vectors.filter(IS_QUERY), index, NUM_NEIGHBOURS
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained with 25% of the documents held out."""
    docs = _read_documents(spark, data_dir, "lang").selectExpr(
        "*", f"{IS_HELD_OUT} AS held_out"
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the temperature sampling schedule across all sources, with one row each time a document is sampled."""
    stat_columns = word_count().alias("n_tokens"), F.xxhash64("text").alias("digest")
    doc_stats = materialize(
        _read_documents(spark, data_dir, "source").select(
            "doc_id", "source", *stat_columns
        )
    )
    return mix_sources(
        doc_stats, tokens=F.col("n_tokens"), identity=["doc_id", "digest"]
    ).drop("digest")
