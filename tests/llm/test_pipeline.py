"""Tests for the corpus pipeline. The documents and the credential used here are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from tallyforge.llm import queries
from tallyforge.llm.byte_pairs import decode_tokens
from tests.llm.corpus import (
    SCHEMAS,
    apply_random_edits,
    read_rows,
    generate_language_text,
    add_conflicting_columns,
    write_table,
)
from tests.support import assert_rows_equal, collect_tuples

ALL_QUERIES = [
    queries.byte_pair_round_trip,
    queries.exact_neighbours,
    queries.near_duplicates,
    queries.secret_findings,
    queries.licence_labels,
    queries.repeated_passages,
    queries.page_texts,
    queries.approximate_neighbours,
    queries.document_languages,
    queries.source_mixture,
    corpus_pipeline.run,
]


def make_document_row(doc_id, text, lang="north", source="hot"):
    return doc_id, text, lang, source, None if text is None else len(text)


def test_each_stage_transforms_documents_and_preserves_extra_columns(spark, tmp_path):
    languages = ["north", "south"]
    sources = ["hot"] * 6 + ["rare"]
    clean_rows = [
        make_document_row(
            n,
            generate_language_text(languages[n % 2], n, 150),
            languages[n % 2],
            sources[n % 7],
        )
        for n in range(140)
    ]
    clean_rows += [
        make_document_row(None, generate_language_text("north", 200, 50), None, None)
    ]
    rejected_rows = [
        make_document_row(300, None),
        make_document_row(301, ""),
        make_document_row(302, "404"),
        make_document_row(303, "語語語 語語", None),
    ]
    duplicate_rows = [
        clean_rows[0],
        make_document_row(400, clean_rows[2][1]),
        make_document_row(401, apply_random_edits(clean_rows[4][1].split(), 1, 1)),
    ]
    row_with_secret = make_document_row(
        500, f"{generate_language_text('north', 500, 50)} token=made.up.for.test"
    )
    data_dir = write_table(
        tmp_path,
        "documents",
        [*clean_rows, *rejected_rows, *duplicate_rows, row_with_secret],
    )

    docs_df = add_conflicting_columns(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    )
    schema, stage_outputs = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        assert (
            docs_df.dtypes == schema
            and docs_df.filter("score != 'extra' OR findings != 'extra'").isEmpty()
        )
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        stage_outputs[name] = docs_df = spark.read.parquet(f"{data_dir}/{name}")

    columns = SCHEMAS["documents"].names
    assert_rows_equal(
        stage_outputs["language_id"].select(columns),
        [*clean_rows, *duplicate_rows, row_with_secret],
    )
    assert_rows_equal(
        stage_outputs["near_dedup"].select(columns), [*clean_rows, row_with_secret]
    )
    assert_rows_equal(
        stage_outputs["secret_scan"].select(columns),
        [
            *clean_rows,
            make_document_row(
                500, f"{generate_language_text('north', 500, 50)} [REDACTED]"
            ),
        ],
    )
    source_counts = Counter(
        source
        for (source,) in collect_tuples(stage_outputs["source_mixing"].select("source"))
    )
    assert source_counts["hot"] < 110 and source_counts["rare"] > 20
    decoded_df = decode_tokens(
        stage_outputs["byte_pair_encoding"].filter("lossless")
    ).selectExpr("doc_id", "string(decoded)")
    assert_rows_equal(
        decoded_df,
        collect_tuples(stage_outputs["source_mixing"].select("doc_id", "text")),
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("language_id", {1: 1, 2: 2}),
        ("near_dedup", {1: 1, 2: 1, 3: 1, None: 1}),
        ("secret_scan", {1: 1, 2: 2, 3: 1, None: 1}),
        ("source_mixing", {1: 1, 2: 4}),
        ("byte_pair_encoding", {1: 1, 2: 2, 3: 1, None: 1}),
    ],
)
def test_each_stage_handles_null_empty_long_and_duplicate_rows(
    spark, tmp_path, name, expected
):
    short_row = make_document_row(
        2, generate_language_text("north", 2, 30), source=None
    )
    rows = [
        make_document_row(1, generate_language_text("north", 1, 300_000)),
        short_row,
        short_row,
        make_document_row(3, ""),
        (None,) * 5,
    ]
    docs_df = spark.read.parquet(
        f"{write_table(tmp_path, 'documents', rows)}/documents.parquet"
    )
    result_df = dict(corpus_pipeline.PIPELINE_STAGES)[name](
        spark, docs_df, str(tmp_path)
    )
    assert Counter(row[0] for row in collect_tuples(result_df)) == expected


def test_pipeline_deduplicates_redacts_and_tokenizes_sample_data(spark, sample_data):
    result_df = decode_tokens(corpus_pipeline.run(spark, sample_data)).selectExpr(
        "doc_id", "string(decoded) AS text"
    )
    decoded_texts = dict(collect_tuples(result_df))
    original_texts = dict(read_rows(sample_data, "documents", "doc_id", "text"))
    assert (
        len(set(decoded_texts.values()))
        == len(decoded_texts)
        > 0.7 * len(original_texts)
    )
    assert all(
        text == original_texts[doc_id] or "[REDACTED]" in text
        for doc_id, text in decoded_texts.items()
    )
    assert result_df.filter("text RLIKE '[0-9a-f]{16}'").isEmpty()


@pytest.mark.parametrize("query", ALL_QUERIES, ids=lambda query: query.__name__)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    for name in SCHEMAS:
        write_table(tmp_path, name, [])
    assert query(spark, str(tmp_path)).collect() == []
