"""Cover trees over integer vectors, and dual-tree maximum inner product search (Curtin and Ram, 2014)."""

import math
from typing import NamedTuple

import numpy as np

from tallyforge.llm.words import sizes_to_offsets, concat_ranges

BASE, LEAF_POINTS = 1.3, 32
QUERIES_PER_STEP, POINTS_PER_STEP = 256, 1024
NO_SCORE, HIGHEST_SCORE = -(2**63), 2**63 - 1


class CoverTree(NamedTuple):
    """A cover tree stored in flat arrays. Node 0 is the root; each node's points are contiguous, centre first.

    A node's children are also contiguous, and a leaf lists itself as its only child.
    """

    ids: np.ndarray
    points: np.ndarray
    first_point: np.ndarray
    n_points: np.ndarray
    first_child: np.ndarray
    n_children: np.ndarray
    radius: np.ndarray

    def rows(self, nodes: np.ndarray) -> np.ndarray:
        return concat_ranges(self.first_point[nodes], self.n_points[nodes])

    def children(self, nodes: np.ndarray) -> np.ndarray:
        return concat_ranges(self.first_child[nodes], self.n_children[nodes])

    def centres(self, nodes: np.ndarray) -> np.ndarray:
        return self.points[self.first_point[nodes]].astype(np.float64)

    def in_steps(self, nodes: np.ndarray, points: int) -> list[np.ndarray]:
        """Split ``nodes`` into batches of roughly ``points`` points each."""
        return np.split(
            nodes,
            np.flatnonzero(
                np.diff(sizes_to_offsets(self.n_points[nodes])[:-1] // points)
            )
            + 1,
        )


def build_cover_tree(ids: np.ndarray, points: np.ndarray) -> CoverTree:
    """Build a cover tree. Children cover a node at the next smaller power of ``BASE``, with centres further apart than that."""
    order = np.arange(len(ids))
    coordinates = points.astype(np.float64)
    spans, children, radii = [(0, len(ids))], [], []
    for node, (start, size) in enumerate(spans):
        rows = order[start : start + size]
        offsets = coordinates[rows] - coordinates[rows[0]]
        sq_dists = np.einsum("ij,ij->i", offsets, offsets)
        radii.append(math.sqrt(sq_dists.max()))
        if size <= LEAF_POINTS:
            children.append((node, 1))
            continue
        if radii[-1]:
            assignments, sq_dists = _farthest_point_cover(offsets, sq_dists, radii[-1])
        else:
            # Identical points cannot be separated at any scale, so split them into fixed-size leaves.
            assignments = np.arange(size) // LEAF_POINTS
        order[start : start + size] = rows[np.lexsort((sq_dists, assignments))]
        sizes = np.bincount(assignments)
        children.append((len(spans), len(sizes)))
        spans += zip((start + sizes_to_offsets(sizes)).tolist(), sizes.tolist())
    return CoverTree(
        ids[order],
        points[order],
        *np.array(spans).T,
        *np.array(children).T,
        np.array(radii),
    )


def _farthest_point_cover(
    offsets: np.ndarray, sq_dists: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Add the farthest point as a centre until all are covered. Return each point's centre index and squared distance."""
    scale = BASE ** (math.ceil(math.log(radius, BASE) - 1e-9) - 1)
    assignments = np.zeros(len(offsets), np.int64)
    min_sq_dists = sq_dists.copy()
    n_centres = 1
    while min_sq_dists[farthest := min_sq_dists.argmax()] > scale**2:
        new_sq_dists = sq_dists + sq_dists[farthest] - 2 * (offsets @ offsets[farthest])
        assignments[new_sq_dists < min_sq_dists] = n_centres
        np.minimum(min_sq_dists, new_sq_dists, out=min_sq_dists)
        n_centres += 1
    return assignments, min_sq_dists


class DualTreeSearch:
    """Find the top ``k`` points of ``data`` by inner product for each point of ``queries``, excluding its own id.

    ``scores`` and ``ids`` have one row per query, sorted by descending score and padded with ``NO_SCORE``.
    ``scored`` counts the point pairs that were not pruned.
    """

    def __init__(self, queries: CoverTree, data: CoverTree, k: int):
        self._queries = queries
        self._data = data
        self._k = k
        self.scored = 0
        self.scores, self.ids = np.full((2, len(queries.ids), k), NO_SCORE)

        stack = [(np.array([0]), np.array([0]))]
        while stack:
            query_nodes, data_nodes = self._prune(*stack.pop())
            if not len(query_nodes):
                continue
            if (
                queries.n_children[query_nodes].max()
                == data.n_children[data_nodes].max()
                == 1
            ):
                self._score(queries.rows(query_nodes), data.rows(data_nodes))
                continue
            data_nodes = data.children(data_nodes)
            centres = data.centres(data_nodes)
            for query_batch in queries.in_steps(
                queries.children(query_nodes), QUERIES_PER_STEP
            ):
                # Push the most promising nodes last, so they are visited first and raise the pruning thresholds early.
                sorted_nodes = data_nodes[
                    np.argsort(centres @ queries.centres(query_batch).sum(axis=0))
                ]
                stack += [
                    (query_batch, data_batch)
                    for data_batch in data.in_steps(sorted_nodes, POINTS_PER_STEP)
                ]

    def _prune(
        self, query_nodes: np.ndarray, data_nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Keep the nodes of pairs whose score upper bound reaches the query node's lowest k-th score."""
        query_centres = self._queries.centres(query_nodes)
        data_centres = self._data.centres(data_nodes)
        query_norms = np.linalg.norm(query_centres, axis=1)
        data_norms = np.linalg.norm(data_centres, axis=1)
        # Inflate the radii slightly to allow for floating-point rounding error.
        query_radii = (
            self._queries.radius[query_nodes] * (1 + 1e-9) + 1e-9 * query_norms
        )
        data_radii = self._data.radius[data_nodes] * (1 + 1e-9) + 1e-9 * data_norms
        query_terms = np.column_stack([query_centres, query_radii, query_norms])
        upper_bounds = (
            query_terms
            @ np.column_stack([data_centres, data_norms + data_radii, data_radii]).T
        )

        kth_scores = self.scores[self._queries.rows(query_nodes), -1]
        thresholds = np.minimum.reduceat(
            kth_scores, sizes_to_offsets(self._queries.n_points[query_nodes])[:-1]
        )
        is_candidate = (
            upper_bounds
            >= np.where(thresholds > -HIGHEST_SCORE, thresholds, -np.inf)[:, None]
        )
        return (
            query_nodes[is_candidate.any(axis=1)],
            data_nodes[is_candidate.any(axis=0)],
        )

    def _score(self, query_rows: np.ndarray, data_rows: np.ndarray) -> None:
        scores = _exact_inner_products(
            self._queries.points[query_rows], self._data.points[data_rows]
        )
        ids = self._data.ids[data_rows]
        scores[self._queries.ids[query_rows, None] == ids] = NO_SCORE
        self.scored += scores.size
        thresholds = self.scores[query_rows, -1]
        if len(data_rows) > self._k and (thresholds == NO_SCORE).any():
            thresholds = np.maximum(
                thresholds, np.partition(scores, -self._k, axis=1)[:, -self._k]
            )

        rows, columns = np.nonzero(scores >= thresholds[:, None])
        scores = np.append(self.scores[query_rows], scores[rows, columns])
        ids = np.append(self.ids[query_rows], ids[columns])
        rows = np.append(np.repeat(np.arange(len(query_rows)), self._k), rows)
        top_k = np.lexsort((ids, ~scores, rows))[
            sizes_to_offsets(np.bincount(rows))[:-1, None] + np.arange(self._k)
        ]
        self.scores[query_rows], self.ids[query_rows] = scores[top_k], ids[top_k]


def _exact_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact inner products, clipped to the int64 range. Uses float64 whenever that loses no precision."""
    left_float = left.astype(np.float64)
    right_float = right.astype(np.float64)
    if (
        np.abs(left_float).sum(axis=1).max() * np.abs(right_float).max(initial=0)
        < 2**52
    ):
        return (left_float @ right_float.T).astype(np.int64)
    return np.clip(
        left.astype(object) @ right.astype(object).T, -HIGHEST_SCORE, HIGHEST_SCORE
    ).astype(np.int64)
