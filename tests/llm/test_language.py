import zlib

import numpy as np
import pytest

from tallyforge.llm import queries
from tallyforge.llm.language import (
    TrainingConfig,
    fit_language_model,
    identify_languages,
)
from tallyforge.runtime import create_df_from_rows
from tests.llm.corpus import (
    SYLLABLES,
    create_docs_df,
    read_rows,
    generate_language_text,
    add_conflicting_columns,
    write_table,
)
from tests.support import assert_rows_equal, collect_tuples

LABELLED_ROWS = [
    (generate_language_text(language, seed, 5 + seed), language)
    for language in SYLLABLES
    for seed in range(60)
]


def create_labelled_df(spark, rows):
    return create_df_from_rows(spark, rows, "text string, lang string")


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [
        (None, "void"),
        ("123", "digits"),
        ("unlabelled", None),
        *[LABELLED_ROWS[0]] * 100,
    ]
    return fit_language_model(
        add_conflicting_columns(
            create_labelled_df(spark, LABELLED_ROWS + edge_case_rows)
        )
    )


def test_held_out_accuracy_on_sample_data(spark, sample_data):
    true_labels = dict(read_rows(sample_data, "documents", "doc_id", "lang"))
    predictions = collect_tuples(queries.document_languages(spark, sample_data))
    assert sorted(row[:2] for row in predictions) == [
        (doc_id, is_held_out(doc_id)) for doc_id in sorted(true_labels)
    ]
    assert (
        np.mean(
            [
                lang_pred == true_labels[doc_id]
                for doc_id, held_out, lang_pred, *_ in predictions
                if held_out
            ]
        )
        >= 0.99
    )
    assert (
        all(0 <= row[3] <= 1 for row in predictions)
        and np.mean([row[4] for row in predictions]) < 0.01
    )


def test_scores_are_calibrated_on_single_words(spark, sample_data):
    docs_df = spark.read.parquet(f"{sample_data}/documents.parquet")
    words_df = docs_df.filter("doc_id % 2 = 1").selectExpr(
        "lang", "explode(slice(split(text, ' '), 2, 10)) AS text"
    )
    predictions_df = identify_languages(
        words_df, fit_language_model(docs_df.filter("doc_id % 2 = 0"))
    ).filter("lang_pred != 'und'")
    metrics_df = (
        predictions_df.selectExpr("rejected", "score", "int(lang_pred = lang) AS right")
        .groupBy("rejected")
        .avg()
    )
    (_, accepted_score, accepted_accuracy), (_, rejected_score, rejected_accuracy) = (
        sorted(collect_tuples(metrics_df))
    )
    assert accepted_score == pytest.approx(
        accepted_accuracy, abs=0.03
    ) and rejected_score == pytest.approx(rejected_accuracy, abs=0.15)
    assert rejected_accuracy < 0.7 and accepted_accuracy > 0.9


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (doc_id, text, "leak" if is_held_out(doc_id) else lang)
        for doc_id, (text, lang) in enumerate(LABELLED_ROWS)
    ]
    predictions_df = queries.document_languages(
        spark, write_table(tmp_path, "documents", [*rows, (None, None)])
    )
    expected = [
        (doc_id, is_held_out(doc_id), lang)
        for doc_id, (_, lang) in enumerate(LABELLED_ROWS)
    ]
    assert_rows_equal(
        predictions_df.select("doc_id", "held_out", "lang_pred"),
        [*expected, (None, False, "und")],
    )


def test_edge_case_texts(spark, model):
    assert model.languages == sorted(SYLLABLES)
    mixed_language_text = f"{generate_language_text('north', 1, 5_000)} {generate_language_text('south', 2, 400_000)}"
    texts = [
        None,
        "",
        "12 34 ... \u0301",
        generate_language_text("east", 99, 8).upper(),
        mixed_language_text,
        "これは別の文字です " * 20,
    ]
    docs_df = add_conflicting_columns(
        create_docs_df(spark, [*enumerate(texts), (3, texts[3])])
    )
    predictions = sorted(
        collect_tuples(
            identify_languages(docs_df, model).select(
                "doc_id", "lang_pred", "rejected", "score", "row"
            )
        )
    )
    assert predictions[:3] == [
        (doc_id, "und", True, 0.0, "extra") for doc_id in range(3)
    ]
    assert predictions[3] == predictions[4] and [
        row[1:3] for row in predictions[4:6]
    ] == [("east", False), ("south", False)]
    assert predictions[6][1] in SYLLABLES and predictions[6][2]


def test_bounded_sample_keeps_rare_languages_and_is_independent_of_partitioning(spark):
    rows = [
        (generate_language_text("north", seed, 40), "north") for seed in range(2000)
    ] + [(generate_language_text("east", 1, 900), "east")]
    config = TrainingConfig(sample_bytes=4000, steps_per_language=20)
    model_a, model_b = (
        fit_language_model(
            create_labelled_df(spark, rows).repartition(num_partitions), config
        )
        for num_partitions in (1, 7)
    )
    assert model_a.languages == ["east", "north"] and np.array_equal(
        model_a.embeddings, model_b.embeddings
    )


def test_model_trained_without_labels_predicts_undetermined(spark):
    docs_df = create_labelled_df(spark, [("some words", None)])
    assert collect_tuples(identify_languages(docs_df, fit_language_model(docs_df))) == [
        ("some words", None, "und", 0.0, True)
    ]
