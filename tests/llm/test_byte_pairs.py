import base64
import os
from hashlib import sha256
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyforge.llm import queries
from tallyforge.llm.byte_pairs import (
    DEFAULT_RANK_FILE,
    SPLIT_PATTERN,
    BpeCodec,
    decode_tokens,
    encode_texts,
)
from tallyforge.runtime import create_df_from_rows
from tests.llm.corpus import (
    create_docs_df,
    generate_text,
    read_rows,
    add_conflicting_columns,
    write_table,
)
from tests.support import assert_rows_equal, get_executed_plan, collect_tuples

RANK_LINES = Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE).read_bytes()
RANKS = {
    base64.b64decode(token): int(rank)
    for token, rank in map(bytes.split, RANK_LINES.splitlines())
}
REFERENCE_ENCODING = tiktoken.Encoding(
    "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=RANKS, special_tokens={}
)
SMALL_CHUNK_CODEC = BpeCodec(RANK_LINES, chunk_chars=1)


def compute_expected_digests(rows):
    for doc_id, text in rows:
        token_ids = REFERENCE_ENCODING.encode_ordinary(text or "")
        serialized_ids = " ".join(map(str, token_ids))
        yield doc_id, len(token_ids), sha256(
            serialized_ids.encode()
        ).hexdigest(), sha256((text or "").encode()).hexdigest()


def test_sample_documents_match_reference_encoding(spark, sample_data):
    expected = compute_expected_digests(
        read_rows(sample_data, "documents", "doc_id", "text")
    )
    assert_rows_equal(queries.byte_pair_round_trip(spark, sample_data), expected)


def test_edge_case_and_very_long_texts(spark, tmp_path):
    texts = [None, "", " ", "<|endoftext|>", "it's  \n\n they'll 🙂\x00"]
    texts += [generate_text(1, 400_000), "語" * 70_000 + "。語"]
    rows = [*enumerate(texts), (4, texts[4]), (None, "no id")]
    assert_rows_equal(
        queries.byte_pair_round_trip(spark, write_table(tmp_path, "documents", rows)),
        compute_expected_digests(rows),
    )


@settings(max_examples=1500, deadline=None)
@given(
    st.text("as'tl1½_.!、語é\u0301 \t\n\r\x1c\x85\xa0\u2003", max_size=24)
    | st.text(max_size=12)
)
def test_chunking_at_every_safe_boundary_preserves_token_ids(text):
    assert SMALL_CHUNK_CODEC.encode(
        text
    ).tolist() == REFERENCE_ENCODING.encode_ordinary(text)


@pytest.mark.parametrize(
    "text",
    ["a" + " " * 1500 + "b", "\n" * 1500 + "b", "a" + " \n" * 800, " " * 1500 + "\x1c"],
)
def test_long_whitespace_runs_match_reference_encoding(text):
    assert SMALL_CHUNK_CODEC.encode(
        text
    ).tolist() == REFERENCE_ENCODING.encode_ordinary(text)


def test_whitespace_run_exceeding_regex_limit_round_trips():
    text = "a" + " " * 1_200_000 + "b"
    codec = BpeCodec(RANK_LINES)
    assert codec.decode(codec.encode(text)) == text.encode()


def test_decode_returns_raw_bytes_or_null(spark):
    emoji_ids = REFERENCE_ENCODING.encode_ordinary("🙂")
    token_id_lists = [emoji_ids, emoji_ids[:1], [], None, [1, None], [len(RANKS)], [-1]]
    decoded_df = decode_tokens(
        create_df_from_rows(
            spark, enumerate(token_id_lists), "n int, token_ids array<int>"
        )
    ).orderBy("n")
    partial_bytes = REFERENCE_ENCODING.decode_bytes(emoji_ids[:1])
    assert [row[2] for row in collect_tuples(decoded_df)] == [
        "🙂".encode(),
        partial_bytes,
        b"",
        None,
        None,
        None,
        None,
    ]


def test_other_columns_pass_through_without_a_shuffle(spark):
    encoded_df = encode_texts(
        add_conflicting_columns(create_docs_df(spark, [(1, "two words")]))
    )
    assert "Exchange" not in get_executed_plan(encoded_df)
    assert collect_tuples(encoded_df.select("n_tokens", "row", "`a.b`")) == [
        (2, "extra", "extra")
    ]


def test_invalid_utf8_is_encoded_as_replacement_character(spark):
    # The text deliberately contains an invalid UTF-8 byte.
    docs_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS string) AS text")
    assert collect_tuples(encode_texts(docs_df, round_trip=True).select("decoded")) == [
        ("a\ufffdb".encode(),)
    ]
