"""Exact substring deduplication: remove word sequences that repeat in a corpus, using sharded FM-indexes.

Querying every shard with every document would be quadratic, so the corpus is partitioned by content. Each word window
is keyed by its anchor (a minimizer: the smallest hash of its n-grams), so identical windows share a key. Each key is
assigned a leader, one document segment that contains the key, and passages with the same leader go to the same shard.
Every repeat can therefore be found within a single shard, and text whose anchors are unique is never indexed.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.llm.fm_index import SEPARATOR, FmIndex
from tallyforge.llm.frames import chunk_text_batches, to_utf8_bytes
from tallyforge.llm.words import TokenizedTexts, concat_ranges, rolling_hashes
from tallyforge.operators.joins import salted_lookup_join
from tallyforge.runtime import map_groups, materialize

DOCUMENT_KEY = ["id", "version"]
RUNS_SCHEMA = "id bigint, version int, start int, stop int"
SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()}))

ANCHOR_WORDS = 10
LEADER_WINDOWS, PASSAGE_WINDOWS = 256, 384
# Number of 64-bit slots in the hot-anchor Bloom filter, regardless of corpus size. False positives only cost time.
FILTER_SLOTS = 2**20


@dataclass(frozen=True)
class ShardConfig:
    """``shard_bytes`` is the target passage size per index. Keys with more than ``crowd`` occurrences are split up."""

    shard_bytes: int = 4 * 2**20
    crowd: int = 256


def remove_repeated_spans(
    docs: DataFrame, window: int = 50, config: ShardConfig = ShardConfig()
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` consecutive words that also occurs elsewhere.

    For each ``(doc_id, text)`` row, return ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` word offsets as
    half-open ``[start, stop)`` intervals, and ``kept_text``: the remaining words joined by single spaces.
    All occurrences are removed, including repeats within one document. Repeats are detected on the original input.

    Texts are never truncated. A null text has no words, and nothing is removed from a text shorter than ``window``.
    Duplicate rows count as repeats of each other. Rows with a null or non-unique id are treated as ordinary documents.
    Other columns are ignored, and empty input gives empty output.
    """
    if window < 1:
        raise ValueError("A window needs a word at least.")
    texts = docs.select(
        F.col("doc_id").cast("bigint"), to_utf8_bytes("text").alias("text")
    )
    texts = texts.selectExpr(
        "coalesce(doc_id, xxhash64(text)) AS id",
        "hash(text) AS version",
        "doc_id",
        "text",
    )

    routed = _join_runs_to_texts(
        texts, _route_candidate_runs(texts, window, config.crowd), "inner"
    )
    passages = routed.mapInArrow(
        lambda batches: (
            _extract_passages(chunk, window) for chunk in chunk_text_batches(batches)
        ),
        "id bigint, version int, start int, leader bigint, first_salt int, last_salt int, text binary",
    )
    salted = passages.selectExpr(
        "*", "explode(sequence(first_salt, last_salt)) AS salt"
    )
    # Duplicate rows produce identical passages. Collapse them into a count so they cannot overload a single task.
    passage_counts = salted.groupBy(
        F.xxhash64("leader", "salt").alias("group"), *DOCUMENT_KEY, "start", "text"
    ).count()
    repeats = map_groups(
        passage_counts,
        "group",
        lambda groups: (
            _find_repeated_spans(shard, window)
            for shard in _pack_shards(groups, config)
        ),
        RUNS_SCHEMA,
    )

    schema = "doc_id bigint, n_words bigint, n_removed bigint, removed array<struct<start: int, stop: int>>"
    cleaned = _join_runs_to_texts(texts, repeats, "left").mapInArrow(
        lambda batches: map(_remove_spans, chunk_text_batches(batches)),
        f"{schema}, kept_text binary",
    )
    return cleaned.withColumn("kept_text", F.col("kept_text").cast("string"))


def _join_runs_to_texts(texts: DataFrame, runs: DataFrame, how: str) -> DataFrame:
    """Join each text to its sorted ``runs``. Both calls use the same join, so the texts are shuffled once, with no sort."""
    sorted_runs = F.sort_array(
        F.collect_set(F.struct(*runs.drop(*DOCUMENT_KEY).columns))
    ).alias("runs")
    return texts.join(
        runs.groupBy(*DOCUMENT_KEY).agg(sorted_runs).hint("shuffle_hash"),
        DOCUMENT_KEY,
        how,
    )


def _route_candidate_runs(
    texts: DataFrame, window: int, hot_key_threshold: int
) -> DataFrame:
    """Return the runs of windows whose key occurs more than once, each with its leader and salt range.

    Windows with a hot anchor are rekeyed by a hash of the full window. Only these keys can exceed ``hot_key_threshold``.
    Their windows are identical, so each only needs to be compared with the leader, which is replicated to every salt.
    """
    anchor_counts = (
        _extract_keyed_runs(texts, window, np.zeros(1, np.int64)).groupBy("key").count()
    )
    hot_slots = anchor_counts.filter(F.col("count") > hot_key_threshold).groupBy(
        F.expr(f"pmod(key >> 6, {FILTER_SLOTS}) AS slot")
    )
    hot_slots = hot_slots.agg(F.expr("bit_or(1L << int(key & 63)) AS bits")).toArrow()
    hot_filter = np.zeros(FILTER_SLOTS, np.int64)
    hot_filter[hot_slots["slot"].to_numpy()] = hot_slots["bits"].to_numpy()

    runs = _extract_keyed_runs(texts, window, hot_filter)
    segment_expr = f"xxhash64(id, version, start div {LEADER_WINDOWS})"
    key_stats = runs.groupBy("key").agg(
        F.expr(f"min({segment_expr}) AS leader"), F.count("*").alias("uses")
    )
    candidates = salted_lookup_join(
        runs, materialize(key_stats.filter("uses > 1")), ["key"], uses="uses"
    )
    # Round the salt count up to a power of two so neighbouring windows get the same salt and stay in one passage.
    num_salts_expr = f"int(pow(2, ceil(log2(ceil(uses / {hot_key_threshold})))))"
    candidates = candidates.selectExpr(
        "*", f"{segment_expr} = leader AS leads", f"{num_salts_expr} AS salts"
    )
    return candidates.selectExpr(
        *DOCUMENT_KEY,
        "start",
        "stop",
        "leader",
        "if(leads, 0, pmod(hash(id, version), salts)) AS first_salt",
        "if(leads, salts - 1, pmod(hash(id, version), salts)) AS last_salt",
    )


def _extract_keyed_runs(
    texts: DataFrame, window: int, hot_filter: np.ndarray
) -> DataFrame:
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(hot_filter)
    return texts.mapInArrow(
        lambda batches: (
            _split_into_runs(chunk, window, broadcast_filter.value)
            for chunk in chunk_text_batches(batches)
        ),
        f"{RUNS_SCHEMA}, key bigint",
    )


def _split_into_runs(
    docs: pa.RecordBatch, window: int, hot_filter: np.ndarray
) -> pa.RecordBatch:
    """Split each text's windows into runs that share an anchor position. A window with a hot anchor is its own run."""
    words = TokenizedTexts(docs["text"].to_pylist())
    anchor_words = min(ANCHOR_WORDS, window)
    word_hashes = words.hashes()
    ngram_hashes = rolling_hashes(word_hashes, anchor_words)
    window_counts = np.maximum(np.diff(words.bounds) - window + 1, 0)
    window_starts = concat_ranges(words.bounds[:-1], window_counts)

    anchor_positions = _sliding_argmin(ngram_hashes, window - anchor_words + 1)[
        window_starts
    ]
    keys = ngram_hashes.view(np.int64)[anchor_positions]
    is_hot = (hot_filter[(keys >> 6) % len(hot_filter)] >> (keys & 63) & 1).astype(bool)
    if is_hot.any():
        keys[is_hot] = rolling_hashes(word_hashes, window).view(np.int64)[
            window_starts[is_hot]
        ]

    first_windows = np.flatnonzero(
        is_hot | (np.diff(anchor_positions, prepend=-1) != 0)
    )
    doc_indices = (
        np.searchsorted(words.bounds, window_starts[first_windows], side="right") - 1
    )
    starts = window_starts[first_windows] - words.bounds[doc_indices]
    runs = _build_position_batch(
        docs,
        doc_indices,
        start=starts,
        stop=starts + np.diff(first_windows, append=len(window_starts)),
    )
    return runs.append_column("key", pa.array(keys[first_windows]))


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the argmin of each ``width``-sized sliding window, comparing the upper 32 bits. Ties pick the lowest index."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < width:
        step = min(span, width - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    return (minima & (2**32 - 1)).astype(np.int64)


def _build_position_batch(
    docs: pa.RecordBatch, doc_indices: np.ndarray, **positions: np.ndarray
) -> pa.RecordBatch:
    """Build a batch of word positions, with the document key columns taken from ``docs`` at ``doc_indices``."""
    key_columns = {name: docs[name].take(doc_indices) for name in DOCUMENT_KEY}
    return pa.record_batch(
        key_columns
        | {name: values.astype(np.int32) for name, values in positions.items()}
    )


def _extract_passages(docs: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Merge adjacent runs routed to the same shards into passages and extract their text. No window is in two passages."""
    doc_indices = np.repeat(np.arange(len(docs)), pc.list_value_length(docs["runs"]))
    runs = pa.RecordBatch.from_struct_array(docs["runs"].flatten())
    routing_columns = {
        name: runs[name].to_numpy() for name in ("leader", "first_salt", "last_salt")
    }
    starts = runs["start"].to_numpy()
    stops = runs["stop"].to_numpy()

    is_boundary = starts[1:] != stops[:-1]
    for values in (doc_indices, *routing_columns.values()):
        is_boundary |= values[1:] != values[:-1]
    merged_starts = starts[
        np.maximum.accumulate(np.arange(len(starts)) * np.append(True, is_boundary))
    ]
    is_boundary |= np.diff((starts - merged_starts) // PASSAGE_WINDOWS) != 0
    first_runs = np.flatnonzero(np.append(True, is_boundary))
    last_runs = np.flatnonzero(np.append(is_boundary, True))

    words = TokenizedTexts(docs["text"].to_pylist())
    doc_offsets = words.bounds[doc_indices[first_runs]]
    byte_ranges = zip(
        words.starts[doc_offsets + starts[first_runs]],
        words.stops[doc_offsets + stops[last_runs] + window - 2],
    )
    passages = _build_position_batch(
        docs, doc_indices[first_runs], start=starts[first_runs]
    )
    for name, values in routing_columns.items():
        passages = passages.append_column(name, pa.array(values[first_runs]))
    return passages.append_column(
        "text",
        pa.array([words.data[start:stop] for start, stop in byte_ranges], pa.binary()),
    )


def _pack_shards(
    groups: Iterator[pa.Table], config: ShardConfig
) -> Iterator[pa.RecordBatch]:
    """Pack passage groups into shards of about ``config.shard_bytes``, never splitting a group."""
    buffer, buffer_bytes = [], 0
    for group in groups:
        if buffer and buffer_bytes + group.nbytes > config.shard_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffer_bytes = [], 0
        buffer += group.to_batches()
        buffer_bytes += group.nbytes
    if buffer:
        yield pa.concat_batches(buffer)


def _find_repeated_spans(passages: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Build an FM-index over a shard, query it with the same passages, and return the spans that occur at least twice."""
    passages = passages.take(
        np.repeat(np.arange(len(passages)), np.minimum(passages["count"], 2))
    )
    words = TokenizedTexts(passages["text"].to_pylist())
    token_ids = np.insert(words.vocabulary()[1] + 1, words.bounds[1:], SEPARATOR)
    is_repeated = (
        FmIndex(token_ids).matching_statistics(token_ids, occurrences=2) >= window
    )

    starts, stops = np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    passage_offsets = words.bounds[:-1] + np.arange(len(passages))
    passage_indices = np.searchsorted(passage_offsets, starts, side="right") - 1
    shifts = (passages["start"].to_numpy() - passage_offsets)[passage_indices]
    return _build_position_batch(
        passages,
        passage_indices,
        start=starts + shifts,
        stop=stops + shifts + window - 1,
    )


def _remove_spans(docs: pa.RecordBatch) -> pa.RecordBatch:
    word_counts = []
    removed_counts = []
    spans = []
    texts = []
    for text, runs in zip(docs["text"].to_pylist(), docs["runs"].to_pylist()):
        words = text.split()
        kept_words = []
        merged_spans = []
        cursor = 0
        for run in runs or ():
            if not merged_spans or run["start"] > cursor:
                kept_words += words[cursor : run["start"]]
                merged_spans.append(run)
            merged_spans[-1]["stop"] = cursor = max(cursor, run["stop"])
        kept_words += words[cursor:]
        word_counts.append(len(words))
        removed_counts.append(len(words) - len(kept_words))
        spans.append(merged_spans)
        texts.append(b" ".join(kept_words))
    columns = [
        docs["doc_id"],
        pa.array(word_counts),
        pa.array(removed_counts),
        pa.array(spans, SPANS_TYPE),
        pa.array(texts),
    ]
    return pa.record_batch(
        columns, names=["doc_id", "n_words", "n_removed", "removed", "kept_text"]
    )
