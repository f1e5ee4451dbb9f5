"""Exact top-k search with a KD-tree for each shard."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame

from fieldpost.llm.search.tiles import (
    BLOCK_QUERIES,
    LEAF_SIZE,
    SHARD_ROWS,
    search_shards,
)
from fieldpost.llm.search.traversal import SearchTree


class KdTree(SearchTree):
    """KD-tree that splits each node at the median of its widest dimension and stores its minimum bounding box."""

    def __init__(self, points: np.ndarray, leaf_size: int):
        super().__init__(points, leaf_size)
        self._low, self._high = np.empty((2, len(self.rows), points.shape[1]))
        for node in reversed(range(len(self.rows))):
            children = list(self.children.get(node, ()))
            coords = (
                np.vstack([self._low[children], self._high[children]])
                if children
                else points[self.rows[node]]
            )
            self._low[node], self._high[node] = coords.min(axis=0), coords.max(axis=0)

    def split(self, node: int, rows: np.ndarray) -> list[np.ndarray]:
        node_points = self.points[rows]
        mid = len(rows) // 2
        return np.split(
            rows[
                np.argpartition(
                    node_points[:, np.ptp(node_points, axis=0).argmax()], mid
                )
            ],
            [mid],
        )

    def bounds_for(
        self, queries: np.ndarray
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return a function that upper-bounds scores using the box corner furthest along each query's direction."""
        positive_part = np.maximum(queries, 0)
        negative_part = np.minimum(queries, 0)

        def compute_upper_bounds(node: int, active: np.ndarray) -> np.ndarray:
            children = list(self.children[node])
            return (
                self._high[children] @ positive_part[active].T
                + self._low[children] @ negative_part[active].T
            )

        return compute_upper_bounds


def exact_top_k(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    leaf_size: int = LEAF_SIZE,
    shard_rows: int = SHARD_ROWS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return the exact top ``k`` rows by inner product for each query.

    The size parameters limit per-task memory and don't affect the result. Bounding-box pruning works well on
    low-dimensional or clustered data; otherwise the search approaches a full scan. See ``search_shards`` for the
    schema and the handling of nulls, ties, duplicate rows and empty input.
    """
    return search_shards(
        rows,
        queries,
        k,
        lambda points: KdTree(points, leaf_size),
        shard_rows,
        block_queries,
    )
