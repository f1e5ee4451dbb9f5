"""Hierarchical softmax for predicting a subword within its class from the context (Morin and Bengio, 2005).

Each class is a Huffman tree over its subwords. Every internal node has its own weights, which map the network's hidden
state to the odds of its two branches. Probabilities therefore sum to one within a class, and scoring a subword only
evaluates the nodes on its path.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import cached_property
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np

from fieldpost.llm.attention import RmsProp, scatter_add_rows, with_builtin_dtypes
from fieldpost.llm.batches import lengths_to_offsets

_MAX_LOG_ODDS = 50


class TreePaths(NamedTuple):
    """Flattened paths for a batch of ids. Each edge has its id's batch position, a node and a sign (-1 for right).

    Edges are stored level by level: the first edge of every path, then the second, and so on. ``order`` lists the batch
    positions by ascending path length, so each level covers the last ``widths[level]`` positions in ``order``.
    """

    places: np.ndarray
    forks: np.ndarray
    signs: np.ndarray
    order: np.ndarray
    widths: list[int]

    def sum_by_place(self, edge_values: np.ndarray) -> np.ndarray:
        """Sum the per-edge rows along each id's path. Adding a whole level at a time is faster than a scatter-add."""
        sums = np.zeros((len(self.order), edge_values.shape[1]), edge_values.dtype)
        start = 0
        for width in self.widths:
            active_sums = sums[-width:]
            active_sums += edge_values[start : start + width]
            start += width
        ranks = np.empty_like(self.order)
        ranks[self.order] = np.arange(len(ranks))
        return _rows(sums, ranks)


@dataclass(frozen=True)
class SubwordTrees:
    """Per-class Huffman trees. ``offsets`` delimits each id's path in ``turns``; an edge is ``2 * node + is_right``.

    ``values`` has one weight row per internal node. The last column is the bias, as hidden states end in a constant.
    """

    turns: np.ndarray
    offsets: np.ndarray
    values: np.ndarray

    def __setstate__(self, state: dict) -> None:
        vars(self).update(with_builtin_dtypes(state))

    @classmethod
    def of_counts(
        cls, counts: np.ndarray, classes: np.ndarray, hidden_size: int
    ) -> SubwordTrees:
        """Build trees initialized to each id's relative frequency in its class. An extra padding id has no edges."""
        vocab_size, log_odds = len(counts), []
        parent_edges = np.full(2 * vocab_size, -1, np.int32)
        for class_id in np.unique(classes):
            members = np.flatnonzero(classes == class_id)
            heap = sorted(zip(counts[members].tolist(), members.tolist()))
            while len(heap) > 1:
                (left_count, left), (right_count, right), node = (
                    heappop(heap),
                    heappop(heap),
                    len(log_odds),
                )
                parent_edges[left], parent_edges[right] = 2 * node, 2 * node + 1
                heappush(heap, (left_count + right_count, vocab_size + node))
                log_odds.append(math.log(right_count / left_count))
        edges_by_level = [np.append(parent_edges[:vocab_size], np.int32(-1))]
        while (has_parent := edges_by_level[-1] >= 0).any():
            edges_by_level.append(
                np.where(
                    has_parent, parent_edges[vocab_size + edges_by_level[-1] // 2], -1
                )
            )
        paths = np.column_stack(edges_by_level)
        weights = np.zeros((len(log_odds), hidden_size), np.float32)
        weights[:, -1] = log_odds
        return cls(
            paths[paths >= 0], lengths_to_offsets((paths >= 0).sum(axis=1)), weights
        )

    def log_probabilities(
        self, hidden_states: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        """Return the natural log of each id's probability within its class, given the hidden state at its position."""
        [order], [starts], [widths] = self._by_length(ids.reshape(1, -1))
        inputs = _rows(hidden_states.reshape(ids.size, -1), order)
        losses = np.zeros(ids.size)
        for level, width in enumerate(widths.tolist()):
            nodes, signs = self._forks_and_signs(starts[-width:] + level)
            products = _rows(self.values, nodes)
            products *= inputs[-width:]
            losses[-width:] += np.log1p(_odds_against(products, signs))
        log_probs = np.empty(ids.size)
        log_probs[order] = -losses
        return log_probs.reshape(ids.shape)

    def walks(self, ids: np.ndarray, batch_size: int) -> list[TreePaths]:
        """Return the paths for ``ids`` in batches of ``batch_size``. This is faster than building each batch alone."""
        ids, remainder = np.split(ids.ravel(), [ids.size - ids.size % batch_size])
        order, starts, widths = self._by_length(ids.reshape(-1, batch_size))
        batch_indices, levels = np.indices(widths.shape).reshape(2, -1)
        bounds = lengths_to_offsets(widths.sum(axis=1)).tolist()
        run_lengths = widths.ravel()
        paths = (batch_size * (batch_indices + 1) - run_lengths.cumsum()).repeat(
            run_lengths
        ) + np.arange(bounds[-1])
        nodes, signs = self._forks_and_signs(
            _rows(starts.ravel(), paths) + levels.repeat(run_lengths)
        )
        edge_arrays = _rows(order.ravel(), paths), nodes, signs
        return [
            TreePaths(
                *(array[start:end] for array in edge_arrays),
                batch_order,
                [w for w in batch_widths if w],
            )
            for start, end, batch_order, batch_widths in zip(
                bounds, bounds[1:], order, widths.tolist()
            )
        ] + (self.walks(remainder, remainder.size) if remainder.size else [])

    def _by_length(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each row of ids, return its positions sorted by path length, their path offsets and paths per level."""
        lengths = self._lengths.take(ids)
        rows = np.arange(len(ids))[:, None]
        order = lengths.argsort(kind="stable")
        n_levels = int(lengths.max(initial=0)) + 1
        counts = np.bincount(
            (lengths + n_levels * rows).ravel(), minlength=n_levels * len(ids)
        ).reshape(-1, n_levels)
        starts = _rows(self.offsets, _rows(ids.ravel(), order + ids.shape[1] * rows))
        return order, starts, ids.shape[1] - counts.cumsum(axis=1)[:, :-1]

    def _forks_and_signs(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        edges = _rows(self.turns, indices)
        return (edges >> 1).astype(np.intp), (1 - 2 * (edges & 1)).astype(
            self.values.dtype
        )

    @cached_property
    def _lengths(self) -> np.ndarray:
        lengths = np.diff(self.offsets)
        return lengths.astype(np.min_scalar_type(lengths.max()))


class TreeTrainer:
    """Trains a copy of ``trees`` with RMSProp, using one mean-square accumulator per internal node."""

    def __init__(self, trees: SubwordTrees, learning_rate: float):
        self.trees = replace(trees, values=trees.values.copy())
        self._rate = learning_rate
        self._rms_prop = RmsProp(np.zeros(len(trees.values), trees.values.dtype))
        self._spreader = np.identity(2, trees.values.dtype).repeat(
            trees.values.shape[1], axis=1
        )

    def learn(self, hidden_states: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Update the nodes on each id's path. Return the negative log-likelihood gradient w.r.t. ``hidden_states``."""
        return self.follow(*self.trees.walks(ids, ids.size), hidden_states)

    def follow(self, paths: TreePaths, hidden_states: np.ndarray) -> np.ndarray:
        """Run the same training step as ``learn`` on precomputed paths."""
        inputs = _rows(hidden_states.reshape(len(paths.order), -1), paths.places)
        weights = _rows(self.trees.values, paths.forks)
        odds_against = _odds_against(inputs * weights, paths.signs)
        d_logits = paths.signs * odds_against / (1 + odds_against)
        d_hidden_states = paths.sum_by_place(self._scale_rows(weights, d_logits))

        scale = (
            self._rms_prop.next_step()
            * float(np.vdot(hidden_states, hidden_states))
            / hidden_states.size
        )
        np.add.at(self._rms_prop.squares, paths.forks, scale * d_logits * d_logits)
        d_logits *= self._rms_prop.rates(
            _rows(self._rms_prop.squares, paths.forks), -self._rate
        )
        scatter_add_rows(
            self._scale_rows(inputs, d_logits), paths.forks, out=self.trees.values
        )
        return d_hidden_states.reshape(hidden_states.shape)

    def _scale_rows(self, rows: np.ndarray, factors: np.ndarray) -> np.ndarray:
        """Scale rows in place. For short rows, expanding pairs of factors with a matmul is faster than broadcasting."""
        paired = rows[: len(rows) // 2 * 2]
        paired *= (factors[: len(paired)].reshape(-1, 2) @ self._spreader).reshape(
            paired.shape
        )
        if len(rows) % 2:
            rows[-1] *= factors[-1]
        return rows


def _odds_against(products: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Compute the odds against taking each edge from the elementwise product of its hidden state and node weights."""
    logits = products @ np.ones(products.shape[1], products.dtype)
    logits *= signs
    return np.exp(logits.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS, out=logits), out=logits)


def _rows(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather rows by index. Indices must be in range: bounds checking is skipped because it would double the cost."""
    return table.take(indices, axis=0, mode="wrap")
