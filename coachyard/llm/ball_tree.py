"""A ball tree over one shard of vectors, for exact maximum inner product search (Ram and Gray, 2012)."""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np

# Bounds are widened by this fraction of the maximum possible score, so that rounding never prunes a true result.
_BOUND_TOLERANCE = 1e-12
_INT64_MAX = 2**63 - 1


class BallTree(NamedTuple):
    """A complete binary tree in heap order. Node `n` covers the row range `[starts[n], ends[n])`."""

    ids: np.ndarray
    vectors: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    centres: np.ndarray
    radii: np.ndarray


def build_tree(ids: np.ndarray, vectors: np.ndarray, leaf_rows: int) -> BallTree:
    """Build a tree by median splits along the axis between two distant pivots until no leaf exceeds `leaf_rows`."""
    num_leaves = 1 << ((len(ids) - 1) // max(leaf_rows, 2)).bit_length()
    points = vectors.astype(np.float64)
    order = np.arange(len(ids))
    starts = np.zeros(2 * num_leaves - 1, dtype=np.int64)
    ends = np.full(2 * num_leaves - 1, len(ids))
    centres = np.zeros((len(starts), points.shape[1]))
    radii = np.zeros(len(starts))
    for node in range(len(starts)):
        rows = order[starts[node] : ends[node]]
        node_points = points[rows]
        centres[node] = node_points.mean(axis=0)
        distances = np.linalg.norm(node_points - centres[node], axis=1)
        radii[node] = distances.max()
        if node < num_leaves - 1:
            pivot_a = node_points[distances.argmax()]
            pivot_b = node_points[
                np.linalg.norm(node_points - pivot_a, axis=1).argmax()
            ]
            rows[:] = rows[np.argsort(node_points @ (pivot_a - pivot_b))]
            middle = (starts[node] + ends[node]) // 2
            children = [2 * node + 1, 2 * node + 2]
            starts[children], ends[children] = (starts[node], middle), (
                middle,
                ends[node],
            )
    return BallTree(ids[order], vectors[order], starts, ends, centres, radii)


def search_tree(
    tree: BallTree,
    query_ids: np.ndarray,
    queries: np.ndarray,
    k: int,
    min_scores: np.ndarray,
    exclude_self: bool,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query indices, ids and scores of each query's top `k` rows, excluding any below its minimum score.

    Nodes are visited best-first by their upper bound `query . centre + |query| * radius`, and pruned for queries
    whose current kth score exceeds that bound. If dimensions differ, the shorter vector is treated as zero-padded.
    """
    dim = min(queries.shape[1], tree.vectors.shape[1])
    queries = queries[:, :dim]
    vectors = tree.vectors[:, :dim]
    centres = tree.centres[:, :dim]
    points = queries.astype(np.float64)
    norms = np.linalg.norm(points, axis=1)
    tolerance = _BOUND_TOLERANCE * norms * (np.linalg.norm(centres[0]) + tree.radii[0])
    top_k = _TopK(min_scores, k, np.result_type(queries, vectors))
    heap = [(0.0, 0, np.arange(len(queries)), np.full(len(queries), np.inf))]
    while heap:
        _, node, active, bounds = heapq.heappop(heap)
        active = active[bounds >= top_k.floors[active]]
        if not len(active):
            continue
        if 2 * node + 1 < len(tree.radii):
            for child in (2 * node + 1, 2 * node + 2):
                bounds = (
                    points[active] @ centres[child]
                    + norms[active] * tree.radii[child]
                    + tolerance[active]
                )
                heapq.heappush(heap, (-bounds.max(), child, active, bounds))
            continue
        estimates = points[active] @ vectors[
            tree.starts[node] : tree.ends[node]
        ].T.astype(np.float64)
        if exclude_self:
            estimates[
                query_ids[active, None] == tree.ids[tree.starts[node] : tree.ends[node]]
            ] = -np.inf
        thresholds = top_k.floors[active]
        unset = np.flatnonzero(np.isneginf(thresholds))
        if estimates.shape[1] > k:
            thresholds[unset] = np.partition(estimates[unset], -k, axis=1)[:, -k]
        query_idx, rows = np.nonzero(
            (estimates >= (thresholds - tolerance[active])[:, None])
            & (estimates > -np.inf)
        )
        estimates = estimates[query_idx, rows]
        query_idx = active[query_idx]
        rows = rows + tree.starts[node]
        top_k.offer(
            query_idx,
            tree.ids[rows],
            _exact_scores(queries, query_idx, vectors, rows, estimates),
        )
    return top_k.rows()


def _exact_scores(
    queries: np.ndarray,
    asking: np.ndarray,
    vectors: np.ndarray,
    rows: np.ndarray,
    estimates: np.ndarray,
) -> np.ndarray:
    """Compute inner products, summing in component order so that results do not depend on the sharding."""
    scores = np.zeros(len(rows), dtype=np.result_type(queries, vectors))
    for component in range(queries.shape[1]):
        scores += queries[asking, component] * vectors[rows, component]
    if scores.dtype == np.int64:
        scores[estimates >= _INT64_MAX], scores[estimates <= -_INT64_MAX] = (
            _INT64_MAX,
            -_INT64_MAX,
        )
    return scores


class _TopK:
    """The running top `k` rows per query. A query's threshold in `floors` rises to its kth score once it has `k`."""

    def __init__(self, min_scores: np.ndarray, k: int, score_dtype: np.dtype):
        self.floors = min_scores.astype(np.float64)
        self._k = k
        self._filled = np.zeros((len(min_scores), k), dtype=bool)
        self._ids = np.zeros((len(min_scores), k), dtype=np.int64)
        self._scores = np.zeros((len(min_scores), k), dtype=score_dtype)

    def offer(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        affected_queries = np.unique(queries)
        prev, ranks = np.nonzero(self._filled[affected_queries])
        prev = affected_queries[prev]
        queries = np.concatenate([queries, prev])
        ids = np.concatenate([ids, self._ids[prev, ranks]])
        scores = np.concatenate([scores, self._scores[prev, ranks]])
        order = np.lexsort((ids, -scores, queries))
        ranks = np.arange(len(order)) - np.searchsorted(queries[order], queries[order])
        order = order[ranks < self._k]
        ranks = ranks[ranks < self._k]
        slots = queries[order], ranks
        self._filled[slots], self._ids[slots], self._scores[slots] = (
            True,
            ids[order],
            scores[order],
        )
        full_queries = affected_queries[self._filled[affected_queries, -1]]
        self.floors[full_queries] = np.maximum(
            self.floors[full_queries], self._scores[full_queries, -1]
        )

    def rows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return (
            np.nonzero(self._filled)[0],
            self._ids[self._filled],
            self._scores[self._filled],
        )
