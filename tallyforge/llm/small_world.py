"""Hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin, 2018) with batched insertion and search."""

from typing import NamedTuple

import numpy as np

from tallyforge.llm.words import sizes_to_offsets, concat_ranges

NO_NODE = -1
NODES_PER_HOP, WALKS_AT_ONCE = 4, 512


class HnswGraph(NamedTuple):
    """An HNSW graph stored in flat arrays, with one node per distinct vector and inner product as the similarity.

    Node ``n`` maps to ``copies[n]`` consecutive entries of ``ids``, in ascending order. Layer ``l`` contains the first
    ``layer_sizes[l]`` nodes. ``neighbours`` has one adjacency list per node per layer, starting from the bottom layer
    and padded with ``NO_NODE``.
    """

    ids: np.ndarray
    copies: np.ndarray
    vectors: np.ndarray
    layer_sizes: np.ndarray
    neighbours: np.ndarray

    def layers(self) -> list[np.ndarray]:
        return np.split(self.neighbours, sizes_to_offsets(self.layer_sizes)[1:-1])

    def search(
        self, queries: np.ndarray, k: int, beam: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query indices, ids and exact scores for each query's top ``k`` nodes, with up to ``k`` ids per node."""
        points = _scale_to_float32(self.vectors)
        scaled_queries = _scale_to_float32(queries, axis=1)
        nodes = np.zeros((len(queries), 1), np.int32)
        for level, adjacency in reversed(list(enumerate(self.layers()))):
            nodes = _beam_search(
                points,
                adjacency,
                scaled_queries,
                nodes,
                NODES_PER_HOP if level else max(beam, k),
            )

        scores = np.zeros(nodes.shape)
        # Sum the dimensions in a fixed order so identical vectors get identical scores in any shard or batch.
        for components, weights in zip(np.ascontiguousarray(self.vectors.T), queries.T):
            scores += components[nodes] * weights[:, None]
        id_offsets = sizes_to_offsets(self.copies)[:-1]
        top_k = np.lexsort((self.ids[id_offsets][nodes], -scores, nodes == NO_NODE))[
            :, :k
        ]
        nodes = _take_per_row(nodes, top_k).ravel()
        scores = _take_per_row(scores, top_k).ravel()
        id_counts = np.minimum(self.copies[nodes], k) * (nodes != NO_NODE)
        query_indices = np.repeat(np.arange(len(nodes)) // k, id_counts)
        return (
            query_indices,
            self.ids[concat_ranges(id_offsets[nodes], id_counts)],
            np.repeat(scores, id_counts),
        )


def build_hnsw_graph(
    ids: np.ndarray, vectors: np.ndarray, degree: int, beam: int
) -> HnswGraph:
    """Build a graph in random insertion order. Nodes link to ``degree`` neighbours per layer and keep up to twice that."""
    unique_vectors, nodes = np.unique(vectors, axis=0, return_inverse=True)
    order = np.random.default_rng(0).permutation(len(unique_vectors))
    nodes = np.argsort(order)[nodes.ravel()]
    layer_sizes = [len(unique_vectors)]
    while layer_sizes[-1] > degree:
        layer_sizes.append(layer_sizes[-1] // degree)
    neighbours = np.full((sum(layer_sizes), 2 * degree + 1), NO_NODE, np.int32)
    graph = HnswGraph(
        ids[np.lexsort((ids, nodes))],
        np.bincount(nodes),
        unique_vectors[order],
        np.array(layer_sizes),
        neighbours,
    )

    points, layers, num_inserted = (
        _scale_to_float32(graph.vectors),
        [adjacency[:, :-1] for adjacency in graph.layers()],
        1,
    )
    while num_inserted < len(points):
        # Nodes in a batch cannot link to each other, so keep each batch small relative to the graph and on one level.
        stop = min(
            num_inserted + min(num_inserted // 4 + 1, WALKS_AT_ONCE),
            *(size for size in layer_sizes if size > num_inserted)
        )
        new_nodes = np.arange(num_inserted, stop)
        candidates = np.zeros((stop - num_inserted, 1), np.int32)
        for adjacency in reversed(layers):
            is_in_layer = stop <= len(adjacency)
            candidates = _beam_search(
                points,
                adjacency,
                points[new_nodes],
                candidates,
                beam if is_in_layer else NODES_PER_HOP,
            )
            if is_in_layer:
                adjacency[new_nodes, :degree] = _select_diverse_neighbours(
                    points, new_nodes, candidates, degree
                )
                _add_reverse_edges(points, adjacency, new_nodes)
        num_inserted = stop

    # Use the last slot to link each layer into a ring, which guarantees that every node is reachable.
    for adjacency in graph.layers():
        adjacency[:, -1] = np.roll(np.arange(len(adjacency)), -1)
    return graph


def _scale_to_float32(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Scale by the maximum absolute value and cast to float32, which is precise enough for graph traversal."""
    max_abs = np.abs(vectors).max(axis=axis, keepdims=True)
    return (vectors / np.where(max_abs > 0, max_abs, 1)).astype(np.float32)


def _take_per_row(values: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return values.ravel().take(
        columns + values.shape[1] * np.arange(len(values))[:, None]
    )


def _beam_search(
    points: np.ndarray,
    adjacency: np.ndarray,
    queries: np.ndarray,
    frontier: np.ndarray,
    beam: int,
) -> np.ndarray:
    """Search one layer starting from ``frontier``, expanding each query's best nodes until its beam is fully expanded."""
    results = np.empty((len(queries), beam), np.int32)
    active = np.arange(len(queries))
    visited = np.zeros((len(queries), len(adjacency) + 1), bool)
    visited[:, NO_NODE] = True
    nodes = np.full(results.shape, NO_NODE, np.int32)
    scores, pending_scores = np.full((2, *results.shape), -np.inf, np.float32)
    while len(active):
        frontier = np.sort(frontier, axis=1)
        is_new = ~visited[active[:, None], frontier]
        is_new[:, 1:] &= frontier[:, 1:] != frontier[:, :-1]
        query_indices = np.repeat(active, is_new.sum(axis=1))
        new_nodes = frontier[is_new]
        visited[query_indices, new_nodes] = True
        frontier_scores = np.full(frontier.shape, -np.inf, np.float32)
        frontier_scores[is_new] = np.einsum(
            "ij,ij->i",
            points.take(new_nodes, axis=0),
            queries.take(query_indices, axis=0),
        )

        scores = np.hstack([scores, frontier_scores])
        top_indices = np.argpartition(scores, -beam, axis=1)[:, -beam:]
        nodes = _take_per_row(
            np.hstack([nodes, np.where(is_new, frontier, NO_NODE)]), top_indices
        )
        scores = _take_per_row(scores, top_indices)
        pending_scores = _take_per_row(
            np.hstack([pending_scores, frontier_scores]), top_indices
        )
        results[active] = nodes

        is_active = pending_scores.max(axis=1) > -np.inf
        active = active[is_active]
        nodes = nodes[is_active]
        scores = scores[is_active]
        pending_scores = pending_scores[is_active]
        to_expand = np.argpartition(pending_scores, -NODES_PER_HOP, axis=1)[
            :, -NODES_PER_HOP:
        ]
        frontier = np.where(
            _take_per_row(pending_scores, to_expand)[:, :, None] > -np.inf,
            adjacency[_take_per_row(nodes, to_expand)],
            NO_NODE,
        )
        frontier = frontier.reshape(len(active), NODES_PER_HOP * adjacency.shape[1])
        np.put_along_axis(pending_scores, to_expand, -np.inf, axis=1)
    return results


def _select_diverse_neighbours(
    points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, count: int
) -> np.ndarray:
    """Select each node's ``count`` nearest candidates, ranking last any closer to a selected neighbour than to the node."""
    scores = np.where(
        candidates == NO_NODE,
        -np.inf,
        np.einsum("ijk,ik->ij", points[candidates], points[nodes]),
    )
    order = np.argsort(-scores, axis=1)
    candidates = _take_per_row(candidates, order)
    scores = _take_per_row(scores, order)
    candidate_points = points[candidates]
    dominates = (
        candidate_points @ np.ascontiguousarray(candidate_points.transpose(0, 2, 1))
        > scores[:, None, :]
    )
    is_pruned = candidates == NO_NODE
    for rank in range(candidates.shape[1] - 1):
        is_pruned[:, rank + 1 :] |= (
            dominates[:, rank, rank + 1 :] & ~is_pruned[:, rank, None]
        )
    return _take_per_row(
        candidates, np.argsort(is_pruned, axis=1, kind="stable")[:, :count]
    )


def _add_reverse_edges(
    points: np.ndarray, adjacency: np.ndarray, new_nodes: np.ndarray
) -> None:
    """Add the new nodes to their neighbours' adjacency lists, pruning any list that exceeds the maximum degree."""
    rows, slots = np.nonzero(adjacency[new_nodes] != NO_NODE)
    order = np.argsort(adjacency[new_nodes[rows], slots], kind="stable")
    sources = new_nodes[rows][order]
    targets = adjacency[new_nodes[rows], slots][order]
    max_degree = adjacency.shape[1]
    while len(targets):
        unique_targets, target_indices, counts = np.unique(
            targets, return_inverse=True, return_counts=True
        )
        ranks = concat_ranges(0, counts)
        in_batch = ranks < max_degree // 4
        candidates = np.hstack(
            [
                adjacency[unique_targets],
                np.full((len(unique_targets), max_degree // 4), NO_NODE, np.int32),
            ]
        )
        candidates[target_indices[in_batch], max_degree + ranks[in_batch]] = sources[
            in_batch
        ]
        candidates = -np.sort(-candidates, axis=1)
        overflow_rows = np.flatnonzero(candidates[:, max_degree] != NO_NODE)
        for start in range(0, len(overflow_rows), WALKS_AT_ONCE):
            chunk = overflow_rows[start : start + WALKS_AT_ONCE]
            candidates[chunk, :max_degree] = _select_diverse_neighbours(
                points, unique_targets[chunk], candidates[chunk], max_degree
            )
        adjacency[unique_targets] = candidates[:, :max_degree]
        sources = sources[~in_batch]
        targets = targets[~in_batch]
