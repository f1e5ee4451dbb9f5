"""Compute a bin-packing plan for training sequences from a histogram of piece lengths.

There are at most ``capacity`` distinct lengths and each pattern is repeated as often as the counts allow, so
neither planning time nor plan size grows with the corpus.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

_MAX_COMBINED_PIECES = 3


@dataclass(frozen=True)
class PackingPattern:
    """A sequence layout, given as ordered ``runs`` of (length, piece count) and repeated ``sequences`` times."""

    runs: tuple[tuple[int, int], ...]
    sequences: int


class _SubsetSumIndex:
    """Subset-sum index over the unpacked pieces, covering combinations of up to three.

    ``_ways[n, total]`` counts the combinations of ``n`` pieces whose lengths sum to ``total``. Sums are small integers,
    so they index the array directly. At most three pieces per length are indexed, since no combination can use more.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.counts = np.zeros(capacity + 1, np.int64)
        self._ways = np.zeros((_MAX_COMBINED_PIECES + 1, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length, count in counts.items():
            self.change(length, count)

    def change(self, length: int, delta: int) -> None:
        old_count = min(self.counts[length], _MAX_COMBINED_PIECES)
        self.counts[length] += delta
        new_count = min(self.counts[length], _MAX_COMBINED_PIECES)
        for _ in range(old_count, new_count):
            for size in range(_MAX_COMBINED_PIECES, 0, -1):
                self._ways[size, length:] += self._ways[size - 1, :-length]
        for _ in range(new_count, old_count):
            for size in range(1, _MAX_COMBINED_PIECES + 1):
                self._ways[size, length:] -= self._ways[size - 1, :-length]

    def longest_within(self, max_length: int) -> int:
        """Return the largest available length up to ``max_length``, or 0 if there is none."""
        return int(np.flatnonzero(self.counts[: max_length + 1]).max(initial=0))

    def take_complement(self, gap: int) -> list[int]:
        """Remove and return the fewest pieces (up to three) that fill ``gap`` exactly, or an empty list if none do."""
        sizes = [
            size for size in range(1, _MAX_COMBINED_PIECES + 1) if self._ways[size, gap]
        ]
        return self._take(gap, sizes[0]) if sizes else []

    def _take(self, total: int, size: int) -> list[int]:
        """Remove ``size`` pieces summing to ``total``, preferring similar lengths to save short ones for small gaps."""
        lengths = np.arange(-(-total // size), total + 1)
        for length in lengths[
            (self.counts[lengths] > 0) & (self._ways[size - 1, total - lengths] > 0)
        ].tolist():
            self.change(length, -1)
            if self._ways[size - 1, total - length]:
                return [
                    length,
                    *(self._take(total - length, size - 1) if size > 1 else []),
                ]
            self.change(length, 1)
        raise AssertionError(f"the index promised {size} pieces that add up to {total}")


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns that pack exactly ``counts[length]`` pieces of each length, using exact fits, then best fit."""
    index = _SubsetSumIndex(counts, capacity)
    patterns, residuals = [], {}
    while longest := index.longest_within(capacity):
        lengths = _fill_gap(index, capacity)
        pattern_counts = Counter(lengths)
        for length, count in pattern_counts.items():
            index.change(length, count)
        if sum(lengths) == capacity:
            n_sequences = min(
                int(index.counts[length]) // count
                for length, count in pattern_counts.items()
            )
            patterns.append(PackingPattern(tuple(pattern_counts.items()), n_sequences))
            for length, count in pattern_counts.items():
                index.change(length, -count * n_sequences)
        else:
            residuals[longest] = int(index.counts[longest])
            index.change(longest, -residuals[longest])
    return patterns + best_fit_decreasing(residuals, capacity)


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Run best-fit-decreasing bin packing, processing identical sequences as a group."""
    bins: list[tuple[int, tuple[tuple[int, int], ...], int]] = []
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            best_index = bisect_left(bins, (length,))
            free_space, runs, n_sequences = (
                bins.pop(best_index)
                if best_index < len(bins)
                else (capacity, (), remaining)
            )
            per_sequence = min(free_space // length, remaining)
            n_used = min(n_sequences, remaining // per_sequence)
            insort(
                bins,
                (
                    free_space - per_sequence * length,
                    (*runs, (length, per_sequence)),
                    n_used,
                ),
            )
            if runs and n_used < n_sequences:
                insort(bins, (free_space, runs, n_sequences - n_used))
            remaining -= per_sequence * n_used
    return [PackingPattern(runs, n_sequences) for _, runs, n_sequences in bins]


def _fill_gap(index: _SubsetSumIndex, gap: int) -> list[int]:
    """Greedily remove the longest pieces that fit until the remaining gap can be filled exactly or nothing fits."""
    lengths = []
    while longest := index.longest_within(gap):
        index.change(longest, -1)
        lengths.append(longest)
        gap -= longest
        if complement := index.take_complement(gap):
            return lengths + complement
    return lengths
