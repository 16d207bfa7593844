"""Spanning edges for connected components within groups that have too many edges to enumerate."""

from collections.abc import Callable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.operators.components import COMPONENTS_SCHEMA, connected_components
from tallyforge.operators.joins import lookup_join
from tallyforge.runtime import map_groups, materialize

TILES_PER_BATCH = 256

# Given a tile, returns a function that maps a row index and candidate row indices to the matching candidates.
TileComparator = Callable[[pa.Table], Callable[[int, np.ndarray], np.ndarray]]


def build_spanning_edges(
    members: DataFrame, comparator: TileComparator, block_weight: int
) -> DataFrame:
    """Return a sparse edge set with the same connected components as an all-pairs comparison within each group.

    ``members`` must be materialized and have ``group``, ``node``, ``weight`` and any columns ``comparator`` reads.
    A group weighing up to ``block_weight`` forms one tile. A larger one is hash-partitioned into blocks twice, with
    different salts, which connects most of it in linear time. Only the members outside its largest component are
    then compared against all of its blocks.
    """
    block_counts = members.groupBy("group").agg(
        F.ceil(F.sum("weight") / block_weight).alias("blocks")
    )
    large_groups = materialize(block_counts.filter("blocks > 1"))
    joined = lookup_join(members, large_groups, ["group"], "left")
    block_ids = F.array(
        _hash_block_id(1, "blocks"), _hash_block_id(2, "blocks") + F.col("blocks")
    )
    blocked = joined.withColumn(
        "block", F.explode_outer(F.when(F.col("blocks") > 1, block_ids))
    )
    tiles = blocked.selectExpr(
        *members.columns,
        "xxhash64(group, block) AS tile",
        "node AS component",
        "true AS seeks",
    )
    edges = _find_edges_in_tiles(tiles, comparator)
    if large_groups.isEmpty():
        return edges

    components = connected_components(edges)
    labelled = joined.filter("blocks > 1").join(components, "node", "left")
    labelled = materialize(
        labelled.withColumn("component", F.coalesce("component", "node"))
    )
    return components.union(
        _find_edges_in_tiles(_build_unmatched_tiles(labelled, block_weight), comparator)
    )


def _hash_block_id(salt: int, n_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64("node", F.lit(salt)), n_blocks_col)


def _build_unmatched_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Build a tile grid per group, pairing each block of nodes outside the largest component with every member block."""
    component_weights = members.groupBy("group", "component").agg(
        F.sum("weight").alias("weight")
    )
    grids = component_weights.groupBy("group").agg(
        F.expr("max(struct(weight, component)).component AS largest"),
        F.expr(f"ceil((sum(weight) - max(weight)) / {block_weight}) AS stray_blocks"),
    )
    joined = lookup_join(
        members, materialize(grids.filter("stray_blocks > 0")), ["group"]
    )
    unmatched = joined.filter("component != largest").withColumns(
        {"row": _hash_block_id(3, "stray_blocks"), "seeks": F.lit(True)}
    )
    candidates = joined.withColumns(
        {"column": _hash_block_id(4, "blocks"), "seeks": F.lit(False)}
    )
    unmatched = unmatched.selectExpr("*", "explode(sequence(0L, blocks - 1)) AS column")
    candidates = candidates.selectExpr(
        "*", "explode(sequence(0L, stray_blocks - 1)) AS row"
    )
    return unmatched.unionByName(candidates).withColumn(
        "tile", F.xxhash64("group", "row", "column")
    )


def _find_edges_in_tiles(tiles: DataFrame, comparator: TileComparator) -> DataFrame:
    """Compare each probe row (``seeks`` is true) with the later rows of its tile not yet in its ``component``."""

    def find_edges(tile: pa.Table) -> np.ndarray:
        is_probe = tile["seeks"].to_numpy()
        tile = (
            tile if is_probe.all() else tile.take(np.argsort(~is_probe, kind="stable"))
        )
        initial_labels = tile["component"].to_numpy()
        labels = initial_labels.copy()
        find_matches = comparator(tile)
        for i in range(is_probe.sum()):
            candidates = i + np.flatnonzero(labels[i:] != labels[i])
            if len(candidates) and len(matches := find_matches(i, candidates)):
                # Label each component with its smallest id so a retried task emits the same edges in any row order.
                merged_labels = np.append(labels[matches], labels[i])
                labels[np.isin(labels, merged_labels)] = merged_labels.min()
        return np.stack([initial_labels, labels])[:, initial_labels != labels]

    def generate_edge_batches(groups: Iterator[pa.Table]) -> Iterator[pa.RecordBatch]:
        for batch in batched(map(find_edges, groups), TILES_PER_BATCH):
            yield pa.record_batch(
                list(np.concatenate(batch, axis=1)), names=["node", "component"]
            )

    return map_groups(tiles, "tile", generate_edge_batches, COMPONENTS_SCHEMA)
