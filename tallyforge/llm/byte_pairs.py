"""Byte-level BPE with tiktoken and a local rank file: encode texts to token ids and decode them to raw bytes."""

import base64
import os
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.llm.frames import map_text_column, chunk_slices

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
MAX_RANK_FILE_BYTES = 64 * 2**20
CHUNK_CHARS = 2**15

# Pre-tokenization pattern for the rank files: contractions, letters, digits, punctuation or symbols, and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# No SPLIT_PATTERN match crosses from non-whitespace into whitespace, or from a letter or digit into punctuation.
SAFE_BOUNDARY = re.compile(r"(?<=\S)(?=[ \t\r\n])|(?<=[^\W_])(?=[!-/:-@\[-`{-~、。，])")
# A run of Unicode whitespace long enough to risk overflowing the backtracking stack of tiktoken's regex engine.
LONG_WHITESPACE_RUN = re.compile(r"(?<![^\S\x1c-\x1f])[^\S\x1c-\x1f]{1000,}")


@dataclass
class BpeCodec:
    """Per-task BPE encoder and decoder built from the contents of a rank file."""

    rank_lines: bytes
    chunk_chars: int = CHUNK_CHARS

    def encode(self, text: str) -> np.ndarray:
        """Encode the text in chunks, producing the same ids as tiktoken does for the whole text."""
        parts, start = [np.empty(0, np.int32)], 0
        while start < len(text):
            boundary = SAFE_BOUNDARY.search(text, start + self.chunk_chars)
            stop = boundary.start() if boundary else len(text)
            parts += (
                np.array(ids, np.int32) for ids in self._encode_chunk(text[start:stop])
            )
            start = stop
        return np.concatenate(parts)

    def decode(self, ids: np.ndarray) -> bytes | None:
        """Decode token ids to bytes, or return None if any id is out of vocabulary."""
        try:
            return self._by_pattern.decode_bytes(ids.tolist())
        except (KeyError, OverflowError):
            return None

    def _encode_chunk(self, chunk: str) -> Iterator[list[int]]:
        start = 0
        for whitespace in (
            LONG_WHITESPACE_RUN.finditer(chunk)
            if len(chunk) > 2 * self.chunk_chars
            else ()
        ):
            # SPLIT_PATTERN leaves the last whitespace character of a run for the next match.
            stop = (
                whitespace.end()
                if whitespace.end() == len(chunk)
                else whitespace.end() - 1
            )
            yield self._by_pattern.encode_ordinary(chunk[start : whitespace.start()])
            yield self._unsplit.encode_ordinary(chunk[whitespace.start() : stop])
            start = stop
        yield self._by_pattern.encode_ordinary(chunk[start:])

    @cached_property
    def _by_pattern(self) -> tiktoken.Encoding:
        return self._encoding(SPLIT_PATTERN)

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        return self._encoding(r"(?s).+")

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        items = self.rank_lines.split()
        ranks = dict(
            zip(map(base64.b64decode, items[0::2]), map(int, items[1::2]), strict=True)
        )
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )


def encode_texts(
    docs: DataFrame,
    rank_file: str | None = None,
    round_trip: bool = False,
    chunk_chars: int = CHUNK_CHARS,
) -> DataFrame:
    """Tokenize ``text`` into ``token_ids`` and ``n_tokens``. With ``round_trip``, also add the ``decoded`` bytes.

    ``rank_file`` is read on the driver, by default from ``$TOKENIZER_DIR``. Texts longer than ``chunk_chars`` are
    split at boundaries that no token can cross, so chunking does not change the ids.

    Rows are mapped one to one, including duplicates, without a shuffle. A null or empty text has no tokens.
    Special tokens are encoded as ordinary text, and invalid UTF-8 is replaced with U+FFFD. Other columns pass
    through unchanged, including nulls, unless an added column has the same name.
    """
    create_codec = _broadcast_codec(docs, rank_file, chunk_chars)

    def init_task() -> Callable[[list[bytes]], Sequence[Sequence]]:
        codec = create_codec()

        def encode(texts: list[bytes]) -> Sequence[Sequence]:
            ids = [codec.encode(text.decode(errors="replace")) for text in texts]
            columns = [ids, list(map(len, ids))]
            return [*columns, list(map(codec.decode, ids))] if round_trip else columns

        return encode

    schema = "token_ids array<int>, n_tokens bigint" + (
        ", decoded binary" if round_trip else ""
    )
    return map_text_column(docs, "text", schema, init_task)


def decode_tokens(df: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Add or replace ``decoded`` with the raw bytes of ``token_ids``. The bytes may end mid-character.

    An empty list decodes to empty bytes. A null list, a null id or an out-of-vocabulary id gives null.
    """
    create_codec = _broadcast_codec(df, rank_file, CHUNK_CHARS)

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = create_codec()
        for batch in batches:
            for chunk in chunk_slices(pc.list_value_length(batch)):
                yield pa.array(
                    [
                        codec.decode(ids.values.fill_null(-1).to_numpy())
                        for ids in batch[chunk]
                    ],
                    pa.binary(),
                )

    return df.withColumn("decoded", decode(F.coalesce("token_ids", F.array(F.lit(-1)))))


def _broadcast_codec(
    df: DataFrame, rank_file: str | None, chunk_chars: int
) -> Callable[[], BpeCodec]:
    path = Path(rank_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE))
    if path.stat().st_size > MAX_RANK_FILE_BYTES:
        raise ValueError(f"{path} is too large to be a rank file.")
    rank_lines = df.sparkSession.sparkContext.broadcast(path.read_bytes())
    return lambda: BpeCodec(rank_lines.value, chunk_chars)
