import re

import pytest

from tallyforge.llm import queries
from tallyforge.llm.licence_scan import scan_licences
from tallyforge.llm.licence_templates import DEFAULT_TEMPLATES, LicenceTemplate
from tests.llm.corpus import (
    create_docs_df,
    generate_text,
    read_rows,
    add_conflicting_columns,
    write_table,
)
from tests.support import assert_rows_equal, get_executed_plan, collect_tuples

LICENCE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def brute_force_licence_scan(rows):
    for doc_id, text in rows:
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        matches = [
            (start, label)
            for phrase, label in (
                (phrase.split(), label) for phrase, label in LICENCE_PHRASES.items()
            )
            for start in range(len(words))
            if words[start : start + len(phrase)] == phrase
        ]
        starts = [start for start, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        yield doc_id, len(words), len(matches), min(starts, default=None), max(
            starts, default=None
        ), labels


def assert_labels(spark, data_dir):
    result_df = queries.licence_labels(spark, data_dir)
    assert_rows_equal(
        result_df.drop("labels", "score"),
        brute_force_licence_scan(read_rows(data_dir, "documents", "doc_id", "text")),
    )
    for base_labels, labels, score in collect_tuples(
        result_df.select("base_labels", "labels", "score")
    ):
        assert set(base_labels.split(",")) - {""} <= set(labels.split(","))
        assert 0 < score <= 1 if labels else score == 0


def test_sample_base_phrases_match_brute_force(spark, sample_data):
    assert_labels(spark, sample_data)


def test_edge_case_and_very_long_texts(spark, tmp_path):
    texts = [
        None,
        "",
        "...",
        "by cc",
        "CC_BY cc-by CC\nBY",
        "écc by",
        "cc\xa0by",
        "reserved rights all",
        "cc x by",
    ]
    texts += ["public license", "All RIGHTS, reserved"]
    texts += [f"{generate_text(1, 200_000)} General Public License", "cc by " * 20_000]
    assert_labels(
        spark,
        write_table(
            tmp_path, "documents", [*enumerate(texts), (4, texts[4]), (None, "cc by")]
        ),
    )


def test_every_template_matches_its_own_wording(spark):
    rows = [
        (index, f"{generate_text(index, index % 3)} {template.wording}")
        for index, template in enumerate(DEFAULT_TEMPLATES)
    ]
    for index, licences in collect_tuples(
        scan_licences(create_docs_df(spark, rows)).select("doc_id", "licences")
    ):
        assert [
            licence["score"] for licence in licences if licence["template"] == index
        ] == [1.0]


def test_key_phrases_are_required_and_may_shift_within_slack(spark):
    # A fictional licence for this test.
    template = LicenceTemplate(
        "toy",
        "[share this toy freely] with anyone who asks but [never sell the toy]",
        slack=2,
    )
    texts = [
        "// share this toy freely with anyone who asks\n// but never sell the toy",
        "share this toy freely with all the people who ask, but never sell the toy",
        "share this toy freely with anyone who asks for it twice but never sell the toy",
        "share this toy freely with anyone who asks but never sell a toy",
        "never sell the toy with anyone who asks but share this toy freely",
    ]
    scanned_df = scan_licences(
        add_conflicting_columns(create_docs_df(spark, enumerate(texts))), [template]
    )
    scores = dict(collect_tuples(scanned_df.select("doc_id", "licences.score")))
    assert (
        scores[0] == [1.0]
        and 0.5 < scores[1][0] < 1
        and scores[2] == scores[3] == scores[4] == []
    )
    assert scanned_df.first()["words"] == "extra"


def test_scan_plan_has_no_shuffle_or_python_udf(spark, sample_data):
    plan = get_executed_plan(
        scan_licences(spark.read.parquet(f"{sample_data}/documents.parquet"))
    )
    assert (
        not re.search("Exchange|Python|Arrow", plan)
        and plan.count("regexp_extract_all") == 1
    )


def test_template_without_key_phrase_raises(spark):
    with pytest.raises(ValueError, match="key phrase"):
        scan_licences(
            create_docs_df(spark, []), [LicenceTemplate("vague", "no brackets here")]
        )
