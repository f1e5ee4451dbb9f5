"""Vectorized traversal of one shard's search tree for a block of queries."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np

_RESCORED_CELLS = 1 << 20


class SearchTree:
    """Binary tree over the rows of ``points``, rooted at node 0. This base class does no pruning."""

    def __init__(self, points: np.ndarray, leaf_size: int):
        self.points = points
        self.rows = [np.arange(len(points))]
        self.children: dict[int, tuple[int, int]] = {}
        for node, rows in enumerate(self.rows):
            if len(rows) > leaf_size:
                self.children[node] = (len(self.rows), len(self.rows) + 1)
                self.rows.extend(self.split(node, rows))

    def split(self, node: int, rows: np.ndarray) -> list[np.ndarray]:
        """Split a node's row indices between its two children."""
        return np.array_split(rows, 2)

    def bounds_for(
        self, queries: np.ndarray
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return a function mapping a node and active query indices to a score upper bound per child and query."""
        return lambda node, active: np.full((2, len(active)), np.inf)


class TopKCandidates:
    """Tracks each query's top ``k`` candidates and the minimum score (``floor``) a new candidate must reach.

    Candidates are prefiltered with a matrix product. Those that reach the floor, allowing for rounding error, are
    rescored term by term in the original dtype so that identical vectors tie exactly wherever they are stored.
    """

    def __init__(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        floor: np.ndarray,
        k: int,
        max_norm: float,
    ):
        self._query_ids = query_ids
        self._exact = queries
        self._k = k
        self.queries = queries.astype(np.float64)
        score_bounds = np.linalg.norm(self.queries, axis=1) * max_norm
        if queries.dtype.kind == "i" and score_bounds.max() >= 2.0**63:
            raise OverflowError(
                "these whole-number vectors are too long for a 64-bit inner product"
            )
        self._slack = score_bounds * 4 * queries.shape[1] * np.finfo(np.float64).eps
        self.floor = floor - self._slack
        self.ids = np.zeros((len(queries), k), np.int64)
        self.scores = np.zeros((len(queries), k), queries.dtype)
        self.filled = np.zeros((len(queries), k), bool)

    def offer(self, active: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        approx_scores = self.queries[active] @ vectors.T.astype(np.float64, copy=False)
        is_candidate = (approx_scores >= self.floor[active, None]) & (
            self._query_ids[active, None] != ids
        )
        if np.count_nonzero(is_candidate) > 2 * self._k * len(active):
            kth_scores = np.partition(
                np.where(is_candidate, approx_scores, -np.inf), -self._k, axis=1
            )[:, -self._k]
            is_candidate &= approx_scores >= (kth_scores - self._slack[active])[:, None]
        pair_queries, pair_vectors = np.nonzero(is_candidate)
        chunk_size = 1 + _RESCORED_CELLS // vectors.shape[1]
        for i in range(0, len(pair_queries), chunk_size):
            query_idx = active[pair_queries[i : i + chunk_size]]
            vec_idx = pair_vectors[i : i + chunk_size]
            self._keep(
                query_idx,
                ids[vec_idx],
                np.cumsum(self._exact[query_idx] * vectors[vec_idx], axis=1)[:, -1],
            )

    def _keep(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        updated_idx = np.unique(query_idx)
        is_filled = self.filled[updated_idx]
        query_idx = np.concatenate(
            [query_idx, np.repeat(updated_idx, is_filled.sum(axis=1))]
        )
        ids = np.concatenate([ids, self.ids[updated_idx][is_filled]])
        scores = np.concatenate([scores, self.scores[updated_idx][is_filled]])
        order = np.lexsort((ids, -scores, query_idx))
        rank = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        order = order[rank < self._k]
        rank = rank[rank < self._k]
        slots = query_idx[order], rank
        self.ids[slots], self.scores[slots], self.filled[slots] = (
            ids[order],
            scores[order],
            True,
        )
        full_idx = updated_idx[self.filled[updated_idx, -1]]
        self.floor[full_idx] = np.maximum(
            self.floor[full_idx], self.scores[full_idx, -1] - self._slack[full_idx]
        )


def search_best_first(
    tree: SearchTree, ids: np.ndarray, vectors: np.ndarray, top_k: TopKCandidates
) -> None:
    """Run a best-first search, updating ``top_k`` until no frontier node can reach its query's minimum score.

    Each row of ``frontier`` is one query's priority queue. All queries pop nodes in the same iteration, in gradually
    larger batches, so a single matrix product expands a node for many queries.
    """
    compute_bounds = tree.bounds_for(top_k.queries)
    frontier = np.full((len(top_k.queries), len(tree.rows)), -np.inf)
    frontier[:, 0] = np.inf
    batch_size = 1.0
    while (frontier > -np.inf).any():
        kth_index = max(len(tree.rows) - math.floor(batch_size), 0)
        is_popped = (
            frontier >= np.partition(frontier, kth_index, axis=1)[:, kth_index, None]
        ) & (frontier > -np.inf)
        for node in np.flatnonzero(is_popped.any(axis=0)).tolist():
            active = np.flatnonzero(
                is_popped[:, node] & (frontier[:, node] >= top_k.floor)
            )
            if node in tree.children:
                for child, bound in zip(
                    tree.children[node], compute_bounds(node, active)
                ):
                    frontier[active, child] = np.minimum(bound, frontier[active, node])
            else:
                top_k.offer(active, ids[tree.rows[node]], vectors[tree.rows[node]])
        frontier[is_popped | (frontier < top_k.floor[:, None])] = -np.inf
        batch_size *= 1.4
