"""Approximate top-k search using one vantage-point tree per shard.

The inner product is not a metric, but it factors into two norms and a cosine. Each tree first partitions its vectors
into narrow norm bands, then searches each band by direction on the unit sphere, where the triangle inequality holds.
Each subtree's bound uses only its own norms, so a large-norm outlier elsewhere does not distort distances.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import exists

from fieldpost.llm.search.tiles import (
    BLOCK_QUERIES,
    LEAF_SIZE,
    SHARD_ROWS,
    search_shards,
)
from fieldpost.llm.search.traversal import SearchTree

# Error tolerance for distances near zero, where the square root amplifies floating-point rounding error.
_DISTANCE_ERROR = 1e-6
# Maximum ratio between the largest and smallest norm in a band.
_BAND_RATIO = 1.25


class VantagePointTree(SearchTree):
    """Splits nodes with a wide norm range by norm, and all others at the median distance from an outlying direction.

    Each child stores its min and max norm and, within a band, its min and max distance from the vantage point (shell).
    """

    def __init__(self, points: np.ndarray, leaf_size: int, relaxation: float):
        self._lengths = _lengths(points)
        self._relaxation = relaxation
        self._vantages: dict[int, np.ndarray] = {}
        self._shells: dict[int, np.ndarray] = {}
        super().__init__(points / self._lengths[:, None], leaf_size)
        self._spans = np.array(
            [
                (self._lengths[rows].min(), self._lengths[rows].max())
                for rows in self.rows
            ]
        )

    def split(self, node: int, rows: np.ndarray) -> list[np.ndarray]:
        log_norms = np.log(self._lengths[rows])
        if np.ptp(log_norms) > np.log(_BAND_RATIO):
            in_upper_band = log_norms >= (log_norms.min() + log_norms.max()) / 2
            return [rows[in_upper_band], rows[~in_upper_band]]
        node_points = self.points[rows]
        mid = len(rows) // 2
        self._vantages[node] = node_points[
            np.argmin(node_points @ node_points.mean(axis=0))
        ].copy()
        distances = _chord_distance(node_points @ self._vantages[node])
        halves = np.split(np.argpartition(distances, mid), [mid])
        self._shells[node] = np.array(
            [(distances[half].min(), distances[half].max()) for half in halves]
        )
        return [rows[half] for half in halves]

    def bounds_for(
        self, queries: np.ndarray
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return a function that bounds each child's score, scaling the triangle-inequality gap by ``relaxation``.

        A query outside both shells is roughly equidistant from the node's best and worst points, so relaxing its
        bounds would prune them indiscriminately. Such queries use exact bounds.
        """
        query_norms = _lengths(queries)
        unit_queries = queries / query_norms[:, None]

        def compute_cosine_bounds(node: int, active: np.ndarray) -> np.ndarray:
            distance = _chord_distance(unit_queries[active] @ self._vantages[node])
            inner, outer = self._shells[node].T[:, :, None]
            gap = np.maximum(
                np.maximum(inner - distance, distance - outer) - _DISTANCE_ERROR, 0
            )
            return (
                1
                - (np.where(distance > outer.max(), 1, self._relaxation) * gap) ** 2 / 2
            )

        def compute_score_bounds(node: int, active: np.ndarray) -> np.ndarray:
            cosines = (
                compute_cosine_bounds(node, active) if node in self._vantages else 1
            )
            min_norm, max_norm = self._spans[list(self.children[node])].T[:, :, None]
            return query_norms[active] * np.maximum(
                min_norm * cosines, max_norm * cosines
            )

        return compute_score_bounds


def approximate_top_k(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    relaxation: float = 2.0,
    leaf_size: int = LEAF_SIZE,
    shard_rows: int = SHARD_ROWS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return the approximate top ``k`` rows by inner product for each query. Every row is indexed.

    relaxation: multiplier on a subtree's distance lower bound. A subtree may be pruned if, at the scaled distance, it
        cannot reach the current kth score. 1 gives an exact search; larger values trade recall for speed. Evaluate a
        setting with ``recall`` and ``brute_force_top_k``.

    Scores are exact inner products of the input vectors. Zero vectors have no direction and are excluded. See
    ``search_shards`` for the schema and the handling of nulls, ties, duplicate rows and empty inputs.
    """
    if relaxation < 1:
        raise ValueError(f"relaxation must be at least 1, not {relaxation}")
    rows, queries = (
        df.filter(exists("embedding", lambda component: component != 0))
        for df in (rows, queries)
    )
    return search_shards(
        rows,
        queries,
        k,
        lambda points: VantagePointTree(points, leaf_size, relaxation),
        shard_rows,
        block_queries,
    )


def _lengths(vectors: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row. ``hypot`` avoids squaring, so tiny norms do not underflow to a zero divisor."""
    return np.hypot.reduce(vectors, axis=1, initial=0)


def _chord_distance(cosines: np.ndarray) -> np.ndarray:
    """Convert cosine similarities to Euclidean distances between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))
