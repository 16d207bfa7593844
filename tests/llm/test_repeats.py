import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyforge.llm import queries
from tallyforge.llm.fm_index import SEPARATOR, FmIndex
from tallyforge.llm.repeats import ShardConfig, remove_repeated_spans
from tests.llm.corpus import (
    create_docs_df,
    apply_random_edits,
    generate_text,
    read_rows,
    add_conflicting_columns,
    words,
)
from tests.support import assert_rows_equal, get_executed_plan, collect_tuples


def brute_force_repeats(rows, window):
    tokenized_docs = [(text or "").encode().split() for _, text in rows]
    ngrams_by_doc = [
        [b" ".join(tokens[k : k + window]) for k in range(len(tokens) - window + 1)]
        for tokens in tokenized_docs
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for (doc_id, _), tokens, ngrams in zip(rows, tokenized_docs, ngrams_by_doc):
        repeated_mask = np.zeros(len(tokens), bool)
        for start in (k for k, ngram in enumerate(ngrams) if counts[ngram] > 1):
            repeated_mask[start : start + window] = True
        yield doc_id, len(tokens), repeated_mask.sum(), b" ".join(
            token
            for token, is_repeated in zip(tokens, repeated_mask)
            if not is_repeated
        ).decode()


def test_span_removal_matches_brute_force_on_sample_data(spark, sample_data):
    expected = brute_force_repeats(
        read_rows(sample_data, "documents", "doc_id", "text"), 35
    )
    expected_hashed = [
        (*id_and_counts, sha256(deduped_text.encode()).hexdigest())
        for *id_and_counts, deduped_text in expected
    ]
    assert_rows_equal(queries.repeated_passages(spark, sample_data), expected_hashed)


def test_span_removal_handles_edge_case_rows_and_window_boundary(spark):
    full_window = generate_text(1, 35)
    below_window = generate_text(2, 34)
    repeated_text = generate_text(3, 40)
    texts = [
        None,
        "",
        " \n",
        f"a {full_window} b",
        full_window.replace(" ", "\t\r\n"),
        f"c {below_window} d",
        f"e {below_window} f",
    ]
    texts += [
        full_window.upper(),
        f"{repeated_text} é\xa0é {repeated_text}",
        "x " * 35,
        "y " * 36,
        f"{generate_text(4, 300_000)} {full_window}",
    ]
    rows = [
        *enumerate(texts),
        (20, generate_text(5, 50)),
        (20, generate_text(5, 50)),
        (20, generate_text(6, 50)),
        (None, full_window),
        (None, below_window),
    ]
    result_df = remove_repeated_spans(
        add_conflicting_columns(create_docs_df(spark, rows)), 35
    )
    assert_rows_equal(result_df.drop("removed"), brute_force_repeats(rows, 35))


@pytest.mark.parametrize("window", [1, 4, 35])
def test_detects_frequent_passages_split_across_shards(spark, as_if_large, window):
    rng = random.Random(window)
    base_words = words(1, 900)
    long_passage = generate_text(2, 60)
    short_passage = generate_text(3, 20)
    texts = [apply_random_edits(base_words, seed % 9, seed) for seed in range(30)] + [
        "z " * 2000
    ]
    texts += [
        f"{generate_text(seed, 40)} {rng.choice([long_passage, short_passage])} {generate_text(-seed - 500, 40)}"
        for seed in range(10, 70)
    ]
    texts += [" ".join(rng.choices("ab", [9, 1], k=150)) for _ in range(20)]
    rows = [*enumerate(texts), *[(999, generate_text(4, 80))] * 30]
    result_df = remove_repeated_spans(
        create_docs_df(spark, rows), window, ShardConfig(shard_bytes=20_000, crowd=4)
    )
    assert_rows_equal(result_df.drop("removed"), brute_force_repeats(rows, window))


def test_intervals_are_merged_and_texts_are_shuffled_once(spark):
    shared_text = generate_text(1, 2000)
    result_df = remove_repeated_spans(
        create_docs_df(spark, [(1, f"a b {shared_text} c"), (2, shared_text)])
    ).select("doc_id", "removed")
    assert dict(collect_tuples(result_df)) == {
        1: [{"start": 2, "stop": 2002}],
        2: [{"start": 0, "stop": 2000}],
    }
    result_df.collect()
    assert "ReusedExchange" in get_executed_plan(result_df)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.text("abc", min_size=1, max_size=30), min_size=1, max_size=5),
    st.integers(1, 3),
)
def test_matching_statistics_match_brute_force(passages, min_occurrences):
    joined_text = "".join(f"{passage}\0" for passage in passages)
    symbols = np.unique(list(map(ord, joined_text)), return_inverse=True)[1]
    counts = Counter(
        passage[a:b]
        for passage in passages
        for a in range(len(passage))
        for b in range(a + 1, len(passage) + 1)
    )
    expected = [
        max(
            (
                length
                for length in range(31)
                if counts[joined_text[start : start + length]] >= min_occurrences
            ),
            default=0,
        )
        for start in range(len(joined_text))
    ]
    assert (
        FmIndex(symbols).matching_statistics(symbols, min_occurrences).tolist()
        == expected
    )


def test_wavelet_tree_size_is_close_to_text_entropy():
    samples = np.random.default_rng(0).zipf(1.3, 50_000)
    _, ids, counts = np.unique(samples, return_inverse=True, return_counts=True)
    entropy = -(counts * np.log2(counts / len(ids))).sum()
    assert 8 * FmIndex(
        np.append(ids + 1, SEPARATOR)
    ).transform.bits.nbytes < entropy + len(ids)
