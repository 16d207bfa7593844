"""Licence detection using a positional index of rare template words, implemented in pure Spark SQL expressions."""

import json
import math
import re
import string
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.arrays import with_pushdown_barrier
from tallyforge.llm.frames import unpack_row, pack_row
from tallyforge.llm.licence_templates import DEFAULT_TEMPLATES, LicenceTemplate

# Matches a run of digits, lowercase ASCII letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
NUM_RARE_WORDS = 3

INDEX_SCHEMA = """array<struct<
    template: int, label: string, length: int, slack: int,
    postings: array<struct<word: string, offset: int>>,
    phrases: array<struct<words: array<string>, offset: int>>,
    weights: array<struct<word: string, idf: double>>>>"""

# Candidate start positions of template t: each occurrence of the posting's word, minus its offset in the template.
_CANDIDATE_STARTS_SQL = """transform(
    filter(sequence(0, size(words) - 1), i -> words[i] = {posting}.word), i -> i - {posting}.offset)"""
_ALIGNED_STARTS_SQL = f"""aggregate(
    slice(t.postings, 2, {NUM_RARE_WORDS}),
    {_CANDIDATE_STARTS_SQL.format(posting="t.postings[0]")},
    (starts, p) -> array_intersect(
        starts, flatten(transform({_CANDIDATE_STARTS_SQL.format(posting="p")}, s -> sequence(s - t.slack, s + t.slack)))))"""
_HAS_PHRASES_SQL = """forall(t.phrases, p -> exists(
    sequence(start + p.offset - t.slack, start + p.offset + t.slack),
    i -> i >= 0 AND slice(words, greatest(i, 0) + 1, size(p.words)) = p.words))"""
_WORD_WINDOW_SQL = "slice(words, greatest(start - t.slack, 0) + 1, t.length + t.slack + least(start, t.slack))"
_SCORE_SQL = f"""aggregate(t.weights, 0D, (total, w) -> total + if(array_contains({_WORD_WINDOW_SQL}, w.word), w.idf, 0))
    / aggregate(t.weights, 0D, (total, w) -> total + w.idf)"""
_MATCHES_SQL = f"""sort_array(flatten(transform(
    filter(index, t -> forall(t.postings, p -> array_contains(rare_words, p.word))),
    t -> transform(
        filter({_ALIGNED_STARTS_SQL}, start -> {_HAS_PHRASES_SQL}),
        start -> named_struct(
            'word', bigint(greatest(start + t.phrases[0].offset, 0)),
            'template', t.template, 'label', t.label, 'score', {_SCORE_SQL})))))"""


def scan_licences(
    docs: DataFrame, templates: Sequence[LicenceTemplate] = DEFAULT_TEMPLATES
) -> DataFrame:
    """Add ``n_words`` and the ``licences`` matched in each ``text``: ``word``, ``template``, ``label`` and ``score``.

    A first pass computes the document frequency of each template word. Each template is then indexed by the
    positions of its rarest required words. For each document, the postings of the rare words it contains are
    intersected by relative position, and the key phrases are verified wherever they align. ``word`` is the expected
    zero-based position of the first key phrase, and ``score`` is the IDF-weighted fraction of the full template found
    at the match. No text is shuffled.

    Matching is ASCII case-insensitive, and ASCII punctuation separates words. Texts are never truncated, and null is
    treated as empty. All matches are returned, sorted by word and then by template. Each input row yields one output
    row, including duplicates. Other columns are preserved, nulls included, unless an added one overwrites them.
    """
    idf = _compute_idf(docs, templates)
    index = [
        _build_index_entry(template_id, template, idf)
        for template_id, template in enumerate(templates)
    ]
    rare_words = sorted(
        {posting["word"] for entry in index for posting in entry["postings"]}
    )

    words_df = docs.select(
        pack_row(), with_pushdown_barrier(_tokenize_text_column()).alias("words")
    )
    words_df = words_df.withColumn(
        "rare_words",
        with_pushdown_barrier(
            F.array_intersect("words", _json_literal(rare_words, "array<string>"))
        ),
    )
    words_df = words_df.withColumn("index", _json_literal(index, INDEX_SCHEMA))
    matches_df = words_df.selectExpr(
        "row", "bigint(size(words)) AS n_words", f"{_MATCHES_SQL} AS licences"
    )
    return unpack_row(matches_df, "n_words", "licences")


def _tokenize_text_column() -> Column:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return F.regexp_extract_all(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase),
        F.lit(WORD_PATTERN),
        0,
    )


def _tokenize_string(wording: str) -> list[str]:
    return re.findall(WORD_PATTERN, wording.encode().lower().decode())


def _json_literal(value: list, schema: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), schema)


def _compute_idf(
    docs: DataFrame, templates: Sequence[LicenceTemplate]
) -> dict[str, float]:
    """Compute each template word's IDF over the documents and templates. Collects one row per word to the driver."""
    doc_freqs = Counter(
        word
        for template in templates
        for word in set(_tokenize_string(template.wording))
    )
    matched_words = F.array_intersect(
        _tokenize_text_column(), _json_literal(sorted(doc_freqs), "array<string>")
    )
    # Append an empty-string sentinel to every document to get the document count in the same pass.
    doc_freqs.update(
        dict(
            docs.select(F.explode(F.array_append(matched_words, "")))
            .groupBy("col")
            .count()
            .collect()
        )
    )
    num_docs = doc_freqs.pop("", 0) + len(templates)
    return {word: math.log1p(num_docs / count) for word, count in doc_freqs.items()}


def _build_index_entry(
    template_id: int, template: LicenceTemplate, idf: Mapping[str, float]
) -> dict:
    words, phrases = [], []
    for i, segment in enumerate(
        map(_tokenize_string, re.split(r"[\[\]]", template.wording))
    ):
        if i % 2 and segment:
            phrases.append({"words": segment, "offset": len(words)})
        words += segment
    if not phrases:
        raise ValueError(
            f"The template for {template.label} has no key phrase in brackets."
        )

    required_offsets = [
        phrase["offset"] + k for phrase in phrases for k in range(len(phrase["words"]))
    ]
    rarest_offsets = sorted(required_offsets, key=lambda offset: -idf[words[offset]])[
        :NUM_RARE_WORDS
    ]
    return {
        "template": template_id,
        "label": template.label,
        "length": len(words),
        "slack": template.slack,
        "postings": [
            {"word": words[offset], "offset": offset} for offset in rarest_offsets
        ],
        "phrases": phrases,
        "weights": [{"word": word, "idf": idf[word]} for word in dict.fromkeys(words)],
    }
