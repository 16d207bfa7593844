"""Build a tokenized training mixture from raw documents in five stages, with Parquet tables between stages.

Every stage takes the session, the previous stage's output, and the data directory. All but the last preserve the
input schema, including extra columns. No stage truncates long texts, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.llm.byte_pairs import encode_texts
from tallyforge.llm.frames import unpack_row, to_utf8_bytes, pack_row
from tallyforge.llm.language import fit_language_model, identify_languages
from tallyforge.llm.mixing import mix_sources
from tallyforge.llm.near_duplicates import drop_near_duplicates
from tallyforge.llm.queries import read_corpus
from tallyforge.llm.secret_scan import redact, scan_secrets
from tallyforge.runtime import build_session, make_scratch_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents rejected by a model fitted on their ``lang`` labels, including null texts and those with no letters.

    Unlabelled documents are classified like any other. If no document has a label, the result is empty.
    """
    classified = identify_languages(
        docs.select(pack_row(), "text"), fit_language_model(docs)
    )
    return unpack_row(classified.filter("NOT rejected"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the one with the smallest id.

    Duplicate rows are kept once, and all rows with a null id are kept.
    """
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all secrets and update ``n_chars`` for the modified texts. No rows are dropped."""
    redacted = redact(
        scan_secrets(
            docs.select(pack_row(), "doc_id", "text"), make_scratch_path(spark)
        )
    )
    n_chars = F.when(F.size("findings") > 0, F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    row = F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    return unpack_row(redacted.select(row.alias("row")))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance the sources by downsampling large ones and upsampling small ones by at most 2x.

    Null is treated as a separate source, and documents with no words are never sampled.
    """
    return unpack_row(mix_sources(docs.select(pack_row(), "doc_id", "text", "source")))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and ``lossless``, which flags an exact round trip.

    A null text is treated as empty and has no tokens.
    """
    encoded = encode_texts(docs, round_trip=True)
    return encoded.withColumn(
        "lossless", F.col("decoded") == to_utf8_bytes("text")
    ).drop("text", "decoded")


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_to_weights),
    ("byte_pair_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each writes to ``<output>/<stage>``, by default in the shared scratch directory."""
    docs = read_corpus(spark, sf_dir, "documents")
    output_dir = output or make_scratch_path(spark)
    for name, stage in PIPELINE_STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data", required=True, help="a folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the table of each stage"
    )
    args = parser.parse_args()
    run(build_session("tallyforge corpus pipeline"), args.data, args.output)


if __name__ == "__main__":
    main()
