"""Iterative passes over cached data blocks with a sharded model that is too large to broadcast.

The model is a *table*: an RDD with one ``(ids, values)`` pair per shard, sorted by id. The blocks are partitioned and
cached once, together with the ids that each requests from each shard. A pass then shuffles only the requested rows
and the updates computed from them. RDDs are used because a fit makes many passes over the same partitioning, and
lost partitions are recomputed from their lineage.
"""

import gc
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache, partial
from typing import Any

import numpy as np
from pyspark import RDD, StorageLevel

from tallyforge.runtime import checkpoint_rdd

# An array of ids and a matrix with one row of values per id.
KeyedRows = tuple[np.ndarray, np.ndarray]
# Maps a block's data, its current values and its row ownership mask to its contribution to the next values.
BlockStepFn = Callable[[Any, np.ndarray, np.ndarray], np.ndarray]

FIBONACCI_MULTIPLIER = 0x9E3779B97F4A7C15
PASSES_PER_CHECKPOINT = 20


@dataclass(frozen=True)
class RoutedBlocks:
    """Cached ``blocks`` (at most one ``(ids, data)`` pair per partition) and their id ``requests``, keyed by shard."""

    blocks: RDD
    requests: RDD

    def new_table(self, init_fn: Callable[[np.ndarray], np.ndarray]) -> RDD:
        """Create a table of all requested ids, with initial values from ``init_fn``."""

        def init_shard(requests: Iterator[tuple]) -> Iterator[tuple[int, KeyedRows]]:
            if requests := list(requests):
                ids = np.unique(
                    np.concatenate(
                        [requested_ids for _, (_, requested_ids) in requests]
                    )
                )
                yield requests[0][0], (ids, init_fn(ids))

        return self.requests.mapPartitions(init_shard, preservesPartitioning=True)

    def table_of(self, parts: RDD) -> RDD:
        """Build a table from an RDD of ``KeyedRows``, which must include every requested id."""
        num_shards = self.requests.getNumPartitions()
        return (
            parts.flatMap(lambda rows: _partition_rows_by_shard(rows, num_shards))
            .groupByKey(num_shards)
            .mapValues(sum_by_id)
        )

    def exchange(
        self, table: RDD, block_fn: Callable[[Any, KeyedRows], Iterable[KeyedRows]]
    ) -> RDD:
        """Call ``block_fn`` with each block's data and its rows of ``table``, and partition the output by shard."""
        num_shards = self.requests.getNumPartitions()

        def serve_requests(
            _: int, own: KeyedRows, requests: Iterator[tuple[int, np.ndarray]]
        ) -> Iterator[tuple[int, KeyedRows]]:
            ids, values = own
            return (
                (block_id, (requested_ids, values[np.searchsorted(ids, requested_ids)]))
                for block_id, requested_ids in requests
            )

        def process_block(
            _: int, block: tuple[np.ndarray, Any], answers: Iterator[KeyedRows]
        ) -> Iterator[tuple[int, KeyedRows]]:
            received_ids, values = map(np.concatenate, zip(*answers))
            for rows in block_fn(
                block[1], (block[0], values[np.argsort(received_ids)])
            ):
                yield from _partition_rows_by_shard(rows, num_shards)

        responses = _cogroup_one_to_many(
            table, self.requests, serve_requests
        ).partitionBy(self.blocks.getNumPartitions())
        return _cogroup_one_to_many(self.blocks, responses, process_block).partitionBy(
            num_shards
        )

    def iterate(self, table: RDD, steps: Sequence[BlockStepFn]) -> RDD:
        """Run one pass per step over a table from :meth:`new_table`, replacing each row with the sum of its updates.

        Exactly one of the blocks that request a row *owns* it, and must include any carried-over part of the old value
        in its update. Shards therefore hold no state between passes, so one job can run many passes, and values are
        shuffled without their ids.
        """
        if not steps:
            return table
        num_shards = self.requests.getNumPartitions()
        num_blocks = self.blocks.getNumPartitions()
        routes = (
            _cogroup_one_to_many(table, self.requests, _build_routing_table)
            .partitionBy(num_shards)
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        try:
            responses = _cogroup_one_to_many(
                routes,
                table,
                lambda shard, route, own: _serve_block_requests(
                    shard, route, next(own)[1]
                ),
            )
            for pass_number, step in enumerate(steps, start=1):
                block_inputs = responses.partitionBy(num_blocks)
                updates = _cogroup_one_to_many(
                    self.blocks,
                    block_inputs,
                    partial(_compute_block_updates, step, num_shards),
                ).partitionBy(num_shards)
                if pass_number % PASSES_PER_CHECKPOINT == 0:
                    checkpoint_rdd(updates)
                    # Shuffle files would otherwise accumulate until the next garbage collection on the driver.
                    block_inputs.cleanShuffleDependencies()
                responses = _cogroup_one_to_many(
                    routes,
                    updates,
                    lambda shard, route, own: _serve_block_requests(
                        shard, route, _sum_block_updates(route, own)
                    ),
                )
            values = _cogroup_one_to_many(
                routes,
                updates,
                lambda shard, route, own: [(shard, _sum_block_updates(route, own))],
                keeps_keys=True,
            )
            updated_table = _cogroup_one_to_many(
                table,
                values,
                lambda shard, old_rows, new_values: [
                    (shard, (old_rows[0], next(new_values)))
                ],
                keeps_keys=True,
            )
            return checkpoint_rdd(updated_table)
        finally:
            routes.unpersist()


@contextmanager
def routed(blocks: RDD, shards: int) -> Iterator[RoutedBlocks]:
    """Cache ``blocks``, at most one ``(sorted ids, data)`` pair per partition, for the duration of the context."""
    indexed_blocks = blocks.mapPartitionsWithIndex(
        lambda number, own: ((number, block) for block in own)
    )
    cached_blocks = indexed_blocks.partitionBy(
        max(blocks.getNumPartitions(), 1)
    ).persist(StorageLevel.MEMORY_AND_DISK)

    def build_requests(entry: tuple) -> Iterator[tuple[int, tuple[int, np.ndarray]]]:
        block_id, (ids, _) = entry
        return (
            (shard, (block_id, ids[indices]))
            for shard, indices in _group_indices_by_shard(ids, shards)
        )

    requests = (
        cached_blocks.flatMap(build_requests)
        .partitionBy(shards)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        yield RoutedBlocks(cached_blocks, requests)
    finally:
        requests.unpersist()
        cached_blocks.unpersist()


def sum_by_id(parts: Iterable[KeyedRows]) -> KeyedRows:
    """Sum the values by id and return one row per id, in ascending order."""
    ids, values = map(np.concatenate, zip(*parts))
    order = np.argsort(ids, kind="stable")
    unique_ids, group_starts = np.unique(ids[order], return_index=True)
    return unique_ids, np.add.reduceat(values[order], group_starts)


def update_with_sums(
    table: RDD,
    contributions: RDD,
    update_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> RDD:
    """Return a new table by applying ``update_fn`` to the old values and the per-id sums of ``contributions``."""

    def update_shard(
        shard: int, own: KeyedRows, parts: Iterator[KeyedRows]
    ) -> Iterator[tuple[int, KeyedRows]]:
        (ids, values), sums = own, None
        for part_ids, part_values in parts:
            sums = np.zeros((len(ids), part_values.shape[1])) if sums is None else sums
            sums[np.searchsorted(ids, part_ids)] += part_values
        yield shard, (ids, update_fn(values, sums))

    return _cogroup_one_to_many(table, contributions, update_shard, keeps_keys=True)


@cache
def freeze_libraries() -> None:
    """Exclude loaded objects from garbage collection, once per Python worker.

    Workers collect garbage after every task, and scanning the imported libraries takes longer than a short pass.
    """
    gc.freeze()


def _build_routing_table(
    shard: int, own: KeyedRows, requests: Iterator[tuple[int, np.ndarray]]
) -> Iterator[tuple[int, tuple]]:
    """Yield a shard's row count and, per block, the indices of the requested rows and a mask of those it owns."""
    ids, routes_by_block = own[0], {}
    is_unassigned = np.ones(len(ids), bool)
    for block_id, requested_ids in sorted(requests):
        indices = np.searchsorted(ids, requested_ids).astype(
            np.min_scalar_type(len(ids))
        )
        routes_by_block[block_id] = indices, is_unassigned[indices]
        is_unassigned[indices] = False
    yield shard, (len(ids), routes_by_block)


def _serve_block_requests(
    shard: int, route: tuple, values: np.ndarray
) -> Iterator[tuple[int, tuple]]:
    freeze_libraries()
    return (
        (block_id, (shard, values.take(indices, axis=0), is_owned))
        for block_id, (indices, is_owned) in route[1].items()
    )


def _compute_block_updates(
    step: BlockStepFn, shards: int, number: int, block: tuple, answers: Iterator[tuple]
) -> Iterator[tuple]:
    freeze_libraries()
    (ids, data), answers = block, list(answers)
    indices_by_shard = dict(_group_indices_by_shard(ids, shards))
    values = np.empty((len(ids), answers[0][1].shape[1]))
    is_owned = np.empty(len(ids), bool)
    for shard, shard_values, shard_is_owned in answers:
        values[indices_by_shard[shard]], is_owned[indices_by_shard[shard]] = (
            shard_values,
            shard_is_owned,
        )
    update = step(data, values, is_owned)
    return (
        (shard, (number, update.take(indices, axis=0)))
        for shard, indices in indices_by_shard.items()
    )


def _sum_block_updates(
    route: tuple, updates: Iterator[tuple[int, np.ndarray]]
) -> np.ndarray:
    (num_rows, routes_by_block), sums = route, None
    for block_id, update in updates:
        sums = np.zeros((num_rows, update.shape[1])) if sums is None else sums
        sums[routes_by_block[block_id][0]] += update
    return sums


def _cogroup_one_to_many(
    one_rdd: RDD,
    many_rdd: RDD,
    combine_fn: Callable[[int, Any, Iterator], Iterable],
    keeps_keys: bool = False,
) -> RDD:
    """Combine each key's single value in ``one_rdd`` with its values in ``many_rdd``.

    The union of co-partitioned RDDs needs no shuffle.
    """

    def combine_partition(entries: Iterator[tuple]) -> Iterable:
        first = next(entries, None)
        return combine_fn(*first, (value for _, value in entries)) if first else ()

    return one_rdd.union(many_rdd).mapPartitions(
        combine_partition, preservesPartitioning=keeps_keys
    )


def _partition_rows_by_shard(
    rows: KeyedRows, shards: int
) -> Iterator[tuple[int, KeyedRows]]:
    ids, values = rows
    return (
        (shard, (ids[indices], values[indices]))
        for shard, indices in _group_indices_by_shard(ids, shards)
    )


def _group_indices_by_shard(
    ids: np.ndarray, shards: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Hash-partition ``ids`` and return each non-empty shard with the indices of its ids."""
    shard_ids = ((ids.astype(np.uint64) * FIBONACCI_MULTIPLIER >> 32) % shards).astype(
        np.min_scalar_type(shards)
    )
    indices_by_shard = np.split(
        np.argsort(shard_ids, kind="stable"), np.cumsum(np.bincount(shard_ids))
    )
    return (
        (shard, indices)
        for shard, indices in enumerate(indices_by_shard)
        if len(indices)
    )
