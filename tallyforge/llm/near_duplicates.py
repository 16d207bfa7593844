"""Near-duplicate detection using HyperMinHash LSH for candidate generation and exact Jaccard similarity for verification."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.llm.components import build_spanning_edges
from tallyforge.llm.frames import map_text_column, unpack_row, pack_row
from tallyforge.llm.hyperminhash import (
    NUM_BUCKETS,
    REGISTER_DTYPE,
    SketchBatch,
    hash_shingles,
    compute_sketches,
)
from tallyforge.llm.words import sizes_to_offsets
from tallyforge.operators.components import connected_components
from tallyforge.operators.joins import lookup_join, salted_lookup_join
from tallyforge.runtime import materialize

# For a pair exactly at the threshold: the maximum probability of sharing no LSH band, and the number of standard
# deviations by which its estimated similarity may fall below the threshold.
BAND_MISS_CHANCE, ESTIMATE_DEVIATIONS = 1e-8, 6
# When sizing blocks, this many shingles count as one additional document.
SHINGLES_PER_WEIGHT = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Two documents match if their ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent``%."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 10 <= self.percent <= 100:
            raise ValueError(
                "A shingle needs a word at least, and the threshold lies between 10 and 100 percent."
            )

    def band_width(self) -> int:
        """Return the largest number of registers per LSH band that keeps the false negative rate negligible."""
        miss_probs = {
            width: (1 - (self.percent / 100) ** width) ** (NUM_BUCKETS // width)
            for width in range(1, NUM_BUCKETS + 1)
        }
        return max(
            width for width, prob in miss_probs.items() if prob <= BAND_MISS_CHANCE
        )

    def by_estimate(self, tile: pa.Table) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return a matcher that filters a tile's rows by estimated Jaccard similarity, allowing for sketch error."""
        threshold = self.percent / 100
        lower_bound = threshold - ESTIMATE_DEVIATIONS * math.sqrt(
            max(threshold * (1 - threshold), 0.04) / NUM_BUCKETS
        )
        sketches = SketchBatch(
            tile["registers"].to_pylist(), tile["n_shingles"].to_numpy()
        )
        return lambda row, candidates: candidates[
            sketches.jaccard(row, candidates) >= lower_bound
        ]

    def by_full_sets(self, tile: pa.Table) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return a matcher that prefilters a tile's rows by sketch, then checks their exact Jaccard similarity."""
        prefilter = self.by_estimate(tile)
        sizes = tile["n_shingles"].to_numpy()
        hashes = np.frombuffer(b"".join(tile["shingles"].to_pylist()), np.uint64)
        shingle_sets = np.split(
            np.unique(hashes, return_inverse=True)[1], sizes_to_offsets(sizes)[1:-1]
        )
        last_seen_row = np.full(len(hashes), -1, np.int32)

        def find_matches(row: int, candidates: np.ndarray) -> np.ndarray:
            if not len(candidates := prefilter(row, candidates)):
                return candidates
            last_seen_row[shingle_sets[row]] = row
            is_shared = (
                last_seen_row[
                    np.concatenate(
                        [shingle_sets[candidate] for candidate in candidates.tolist()]
                    )
                ]
                == row
            )
            overlap = np.add.reduceat(
                is_shared, sizes_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            return candidates[
                100 * overlap
                >= self.percent * (sizes[row] + sizes[candidates] - overlap)
            ]

        return find_matches


def find_near_duplicate_groups(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_size: int = 4096,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each ``(doc_id, text)`` row.

    ``component_id`` is the smallest id in the document's connected component, and only that document is ``kept``.
    Identical shingle sets are deduplicated first. Sets that share an LSH band and have a high enough estimated
    similarity form candidate clusters, and matches are verified exactly within each cluster. No task holds more than
    about two blocks of ``block_size`` documents, and candidate pairs are never materialized as rows.

    Texts are never truncated. Null texts and texts without words match nothing. Duplicate rows each produce an output
    row, and rows that share an id are treated as one document with the matches of all its texts. A row with a null id
    matches nothing, has a null component and is kept. Other columns are ignored, and empty input gives empty output.
    """
    sketches = _materialize_sketches(docs, config)
    components = _find_duplicate_components(docs, sketches, config, block_size).toDF(
        "doc_id", "component"
    )
    return lookup_join(
        sketches.select("doc_id", "n_shingles"), components, ["doc_id"], "left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component, doc_id) AS component_id",
        "component IS NULL AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_size: int = 4096,
) -> DataFrame:
    """Return the rows kept by :func:`find_near_duplicate_groups`, with all columns, deduplicated by id and text."""
    sketches = _materialize_sketches(docs, config)
    dropped_ids = _find_duplicate_components(
        docs, sketches, config, block_size
    ).selectExpr("node AS doc_id")
    non_unique_ids = materialize(
        sketches.groupBy("doc_id").count().filter("count > 1").select("doc_id").dropna()
    )

    rows = docs.select(pack_row(), F.col("doc_id").cast("bigint"))
    kept_rows = lookup_join(
        rows, dropped_ids.union(non_unique_ids), ["doc_id"], "left_anti"
    ).select("row")
    if not non_unique_ids.isEmpty():
        non_unique_rows = lookup_join(
            rows, materialize(non_unique_ids.subtract(dropped_ids)), ["doc_id"]
        )
        deduplicated = non_unique_rows.groupBy("doc_id", "row.text").agg(
            F.min_by("row", F.col("row").cast("string")).alias("row")
        )
        kept_rows = kept_rows.union(deduplicated.select("row"))
    return unpack_row(kept_rows)


def _select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.selectExpr("bigint(doc_id) AS doc_id", "text")


def _materialize_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    return materialize(
        _with_sketches(
            _select_id_and_text(docs),
            config,
            lambda data: blake2b(data, digest_size=16).digest(),
        )
    )


def _with_sketches(
    texts: DataFrame,
    config: SimilarityConfig,
    encode_shingles: Callable[[bytes], bytes],
) -> DataFrame:
    """Replace ``text`` with its sketch and a ``shingles`` column holding ``encode_shingles`` of the full shingle set."""

    def sketch_batch(batch: list[bytes]) -> Sequence[Sequence]:
        sets = hash_shingles(batch, config.shingle_words)
        return (
            list(map(len, sets)),
            [row.tobytes() for row in compute_sketches(sets)],
            [encode_shingles(s.tobytes()) for s in sets],
        )

    schema = "n_shingles bigint, registers binary, shingles binary"
    return map_text_column(texts, "text", schema, lambda: sketch_batch).drop("text")


def _find_duplicate_components(
    docs: DataFrame, sketches: DataFrame, config: SimilarityConfig, block_size: int
) -> DataFrame:
    """Return ``(node, component)`` for every document except the one with the smallest id in each component."""
    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    distinct_sets = valid_sketches.groupBy("shingles", "n_shingles", "registers")
    distinct_sets = materialize(
        distinct_sets.agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"))
    )
    duplicate_sets = distinct_sets.filter("copies > 1").select(
        "shingles", "node", "copies"
    )
    duplicate_edges = lookup_join(
        valid_sketches.select("shingles", "doc_id"),
        duplicate_sets,
        ["shingles"],
        uses="copies",
    ).select("doc_id", "node")

    candidates = _build_lsh_groups(distinct_sets, config.band_width()).join(
        distinct_sets.select("node", "n_shingles", "registers"), "node"
    )
    candidates = materialize(candidates.withColumn("weight", F.lit(1)))
    clusters = connected_components(
        build_spanning_edges(candidates, config.by_estimate, block_size)
    )

    members = materialize(
        clusters.union(clusters.select("component", "component").distinct()).toDF(
            "node", "group"
        )
    )
    texts = lookup_join(
        _select_id_and_text(docs).toDF("node", "text"), members, ["node"]
    ).distinct()
    full_sets = _with_sketches(texts, config, bytes).selectExpr(
        "*", f"1 + n_shingles div {SHINGLES_PER_WEIGHT} AS weight"
    )
    return connected_components(
        build_spanning_edges(
            materialize(full_sets), config.by_full_sets, block_size
        ).union(duplicate_edges)
    )


def _build_lsh_groups(sketches: DataFrame, band_width: int) -> DataFrame:
    """Return ``(group, node)`` rows such that any two sketches that share an LSH band also share a group.

    Each bucket is identified by its smallest node id, which merges the many buckets shared by the same near-duplicates.
    """
    band_bytes = band_width * REGISTER_DTYPE.itemsize
    bands = sketches.selectExpr(
        "node",
        "registers",
        f"explode(sequence(0, {NUM_BUCKETS // band_width - 1})) AS band",
    )
    entries = bands.selectExpr(
        "node",
        f"xxhash64(band, substring(registers, band * {band_bytes} + 1, {band_bytes})) AS bucket",
    )
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("group"), F.count("*").alias("members")
    )
    collisions = salted_lookup_join(
        entries, materialize(buckets.filter("members > 1")), ["bucket"], uses="members"
    )
    return collisions.select("group", "node").distinct()
