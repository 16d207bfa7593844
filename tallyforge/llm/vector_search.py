"""Exact and approximate maximum inner product search (MIPS) over ``(vec_id, embedding)`` rows.

Both methods hash-partition the rows into shards of bounded size and index each shard once, storing the index as one
row of flat arrays. Every query block is then searched against every shard, and the per-shard top-k results are merged.

Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are deduplicated by id, keeping
the smallest vector. Shorter vectors are zero-padded. A query never matches its own id, ties are broken by the smaller
``vec_id``, and all candidates are returned if there are fewer than ``k``. Other columns are ignored, and the result is
empty if either input is empty.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.llm.cover_tree import (
    NO_SCORE,
    CoverTree,
    DualTreeSearch,
    build_cover_tree,
)
from tallyforge.llm.small_world import (
    NODES_PER_HOP,
    WALKS_AT_ONCE,
    HnswGraph,
    build_hnsw_graph,
)
from tallyforge.llm.words import concat_ranges
from tallyforge.operators.ordering import top_k_per_group
from tallyforge.runtime import materialize

SHARD_ROWS, BLOCK_ROWS = 8192, 4096
SEARCH_BEAM_WIDTH = 160

COVER_TREE_SCHEMA = """ids array<bigint>, points array<bigint>, first_point array<bigint>, n_points array<bigint>,
    first_child array<bigint>, n_children array<bigint>, radius array<double>"""
HNSW_GRAPH_SCHEMA = """ids array<bigint>, copies array<bigint>, vectors array<double>, layer_sizes array<bigint>,
    neighbours array<int>"""

NamedArrays = dict[str, np.ndarray]
SearchHits = tuple[np.ndarray, np.ndarray, np.ndarray]


class QueryBlock(NamedTuple):
    ids: np.ndarray
    vectors: np.ndarray


def exact_top_k(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    scale: float = 64,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's ``k`` largest integer inner products.

    Each component ``x`` is quantized to ``floor(scale * x)``, so scores and ties are exact; values outside the 64-bit
    range are clamped. Shards and query blocks are both indexed as cover trees and searched by dual-tree traversal.
    """
    quantized = F.transform("embedding", lambda value: F.floor(value * scale))
    blocks = _pack_partitions(
        _filter_valid_vectors(queries).withColumn("embedding", quantized),
        block_rows,
        build_cover_tree,
        COVER_TREE_SCHEMA,
    )
    shards = _pack_partitions(
        _filter_valid_vectors(data).withColumn("embedding", quantized),
        shard_rows,
        build_cover_tree,
        COVER_TREE_SCHEMA,
    )

    def search(block: NamedArrays, shard: NamedArrays) -> Iterator[SearchHits]:
        points = _reshape_to_matrix(shard["points"], len(shard["ids"]))
        query_tree = CoverTree(
            **block
            | {
                "points": _reshape_to_matrix(
                    block["points"], len(block["ids"]), points.shape[1]
                )
            }
        )
        top_k = DualTreeSearch(query_tree, CoverTree(**shard | {"points": points}), k)
        rows, cols = np.nonzero(top_k.scores != NO_SCORE)
        yield query_tree.ids[rows], top_k.ids[rows, cols], top_k.scores[rows, cols]

    return _search_shards(blocks, shards, search, k, "bigint")


def build_graph_index(
    data: DataFrame,
    degree: int = 16,
    beam_width: int = 64,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Build a checkpointed index with one HNSW graph row per shard. Zero vectors are excluded; all others are indexed.

    The index can be written to Parquet and searched later. ``beam_width`` applies to the search for a node's
    neighbours during construction.
    """
    if degree < 2 or beam_width < max(degree, NODES_PER_HOP):
        raise ValueError(
            f"A graph needs a degree of 2 or more, and a beam no less than that or {NODES_PER_HOP}."
        )
    return _pack_partitions(
        _filter_nonzero_vectors(data),
        shard_rows,
        lambda *shard: build_hnsw_graph(*shard, degree, beam_width),
        HNSW_GRAPH_SCHEMA,
    )


def approximate_top_k(
    queries: DataFrame,
    index: DataFrame,
    k: int,
    beam_width: int = SEARCH_BEAM_WIDTH,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's approximate top ``k`` in ``index``.

    Scores are double-precision inner products of the original vectors. A larger ``beam_width`` improves recall but
    takes longer. Zero query vectors are skipped.
    """
    blocks = _pack_partitions(
        _filter_nonzero_vectors(queries),
        block_rows,
        QueryBlock,
        "ids array<bigint>, vectors array<double>",
    )

    def search(block: NamedArrays, shard: NamedArrays) -> Iterator[SearchHits]:
        vectors = _reshape_to_matrix(shard["vectors"], len(shard["copies"]))
        neighbours = _reshape_to_matrix(shard["neighbours"], shard["layer_sizes"].sum())
        graph = HnswGraph(**shard | {"vectors": vectors, "neighbours": neighbours})
        query_vectors = _reshape_to_matrix(
            block["vectors"], len(block["ids"]), vectors.shape[1]
        )
        for start in range(0, len(query_vectors), WALKS_AT_ONCE):
            rows, ids, scores = graph.search(
                query_vectors[start : start + WALKS_AT_ONCE], k + 1, beam_width
            )
            yield block["ids"][start + rows], ids, scores

    return _search_shards(blocks, index, search, k, "double")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS embedding"
    )
    return typed.where(
        "vec_id IS NOT NULL AND forall(embedding, x -> abs(x) < double('Infinity'))"
    )


def _filter_nonzero_vectors(vectors: DataFrame) -> DataFrame:
    return _filter_valid_vectors(vectors).where("exists(embedding, x -> x != 0)")


def _reshape_to_matrix(
    values: np.ndarray, num_rows: int, width: int | None = None
) -> np.ndarray:
    """Reshape a flat array into a matrix, optionally truncated or zero-padded to ``width`` columns.

    Truncating to the other operand's width is safe because the dropped components would be multiplied by zero.
    """
    matrix = values.reshape(num_rows, len(values) // num_rows)
    return (
        matrix
        if width is None
        else np.pad(matrix[:, :width], ((0, 0), (0, max(width - matrix.shape[1], 0))))
    )


def _pack_partitions(
    vectors: DataFrame,
    target_rows: int,
    build_fn: Callable[[np.ndarray, np.ndarray], tuple],
    schema: str,
) -> DataFrame:
    """Hash-partition vectors by id into shards of about ``target_rows``, and store each ``build_fn`` result as a row."""

    def pack_partition(partition: pa.Table) -> pa.Table:
        sizes = pc.list_value_length(partition["embedding"]).to_numpy()
        values = pc.list_flatten(partition["embedding"])
        matrix = np.zeros(
            (len(partition), max(sizes.max(), 1)), values.type.to_pandas_dtype()
        )
        matrix.flat[
            concat_ranges(np.arange(len(partition)) * matrix.shape[1], sizes)
        ] = values
        order = np.argsort(partition["vec_id"])
        arrays = build_fn(
            partition["vec_id"].to_numpy()[order], matrix[order]
        )._asdict()
        return pa.table(
            {"shard": partition["shard"][:1]}
            | {name: [array.ravel()] for name, array in arrays.items()}
        )

    shard_id = F.pmod(
        F.xxhash64("vec_id"), F.lit(max(math.ceil(vectors.count() / target_rows), 1))
    )
    deduplicated = vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    grouped = deduplicated.withColumn("shard", shard_id).groupBy("shard")
    return materialize(grouped.applyInArrow(pack_partition, f"shard bigint, {schema}"))


def _search_shards(
    blocks: DataFrame,
    shards: DataFrame,
    search_fn: Callable[[NamedArrays, NamedArrays], Iterator[SearchHits]],
    k: int,
    score_type: str,
) -> DataFrame:
    """Search every shard with every query block, and keep the top ``k`` hits per query across shards."""
    if k < 1:
        raise ValueError("At least one result per query must be asked for.")

    def replicate(
        df: DataFrame, name: str, other_df: DataFrame, other_name: str
    ) -> DataFrame:
        other_ids = F.explode(
            F.sequence(
                F.lit(0).cast("bigint"),
                F.lit(other_df.agg(F.max("shard")).first()[0] or 0),
            )
        )
        arrays = F.struct(*df.drop("shard").columns).alias(f"{name}_arrays")
        return df.select(
            F.col("shard").alias(name), arrays, other_ids.alias(other_name)
        )

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in zip(*batch.columns):
                block, shard = (
                    {name: array.values.to_numpy() for name, array in side.items()}
                    for side in pair
                )
                for hits in search_fn(block, shard):
                    yield pa.record_batch(
                        list(hits), names=["query_id", "vec_id", "score"]
                    )

    replicated_blocks = replicate(blocks, "block", shards, "shard")
    replicated_shards = replicate(shards, "shard", blocks, "block")
    block_shard_pairs = replicated_blocks.join(
        replicated_shards.hint("merge"), ["block", "shard"]
    ).select("block_arrays", "shard_arrays")
    hits = block_shard_pairs.mapInArrow(
        search_batches, f"query_id bigint, vec_id bigint, score {score_type}"
    )
    top_k = top_k_per_group(
        hits.where("query_id != vec_id"), ["query_id"], [F.desc("score"), "vec_id"], k
    )
    return top_k.selectExpr("query_id", "place AS rank", "vec_id", "score")
