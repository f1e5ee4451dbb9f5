"""Shingling, Order MinHash sketching and sequence alignment for near-duplicate detection.

The similarity of two texts is the fraction of matching columns in the optimal alignment of their shingle sequences.
For order-preserving edits it equals the multiset Jaccard similarity of the shingles; moving a passage lowers it.
See Marcais et al., "Locality-sensitive hashing for the edit distance" (2019).
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from fieldpost.llm.batches import (
    TokenizedTexts,
    group_equal_hashes,
    lengths_to_offsets,
    offsets_to_segment_ids,
    positions_in_segments,
    mix_hash64,
)

_INCIDENCE_CELLS = 8 << 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_texts(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of the lowercased ``width``-word shingles, and per-text offsets. Shorter texts get one shingle."""
    words = TokenizedTexts.of(pc.utf8_lower(texts))
    vocabulary = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    padded = np.insert(word_hashes[words.codes], np.repeat(words.offsets[1:], width), 0)
    rolling_hashes = padded[: len(padded) - width + 1].copy()
    for step in range(1, width):
        rolling_hashes *= _HASH_MULTIPLIER
        rolling_hashes += padded[step : step + len(rolling_hashes)]
    offsets = lengths_to_offsets(np.maximum(np.diff(words.offsets) - width + 1, 1))
    starts = words.offsets[:-1] + width * np.arange(len(texts))
    return (
        mix_hash64(
            rolling_hashes[
                np.repeat(starts, np.diff(offsets)) + positions_in_segments(offsets)
            ]
        ),
        offsets,
    )


def compute_fingerprints(shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a 128-bit fingerprint per text. Texts with identical word sequences get the same fingerprint."""
    return pa.array(
        [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets)
        ],
        pa.binary(),
    )


def compute_band_keys(
    shingles: np.ndarray,
    offsets: np.ndarray,
    bands: int,
    sampled: int,
    first_band: int = 0,
) -> np.ndarray:
    """Compute an LSH key per text and band by hashing the ``sampled`` lowest-ranked shingles in text order.

    Shingles are tagged with their occurrence number, and each band ranks them with a different hash function.
    A text with fewer than ``sampled`` shingles uses all of them.
    """
    hashes = _hash_with_occurrence(shingles, offsets_to_segment_ids(offsets))
    positions = np.arange(len(hashes), dtype=np.uint64)
    position_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    keys = np.empty((len(offsets) - 1, bands), np.uint64)
    for band, multiplier in enumerate(
        mix_hash64(np.arange(1, bands + 1, dtype=np.uint64) + first_band) | 1
    ):
        sort_keys = hashes * multiplier & ~position_mask | positions
        sampled_positions = np.empty((sampled, len(keys)), np.uint64)
        for min_positions in sampled_positions:
            min_positions[:] = (
                np.minimum.reduceat(sort_keys, offsets[:-1]) & position_mask
            )
            sort_keys[min_positions[min_positions != position_mask]] = np.iinfo(
                np.uint64
            ).max
        key = np.full(len(keys), multiplier)
        for position in np.sort(sampled_positions, axis=0):
            key = mix_hash64(
                key
                + hashes.take(position.astype(np.int64), mode="clip")
                * (position != position_mask)
            )
        keys[:, band] = key
    return keys.view(np.int64)


def compute_bucket_keys(
    shingles: np.ndarray, offsets: np.ndarray, tiers: Sequence[tuple[float, int, int]]
) -> pa.Array:
    """List each text's keys from ``compute_band_keys`` for every tier ``(max shingles, bands, sampled)`` it fits."""
    lengths, first_band = np.diff(offsets), 0
    keys = np.empty((len(lengths), sum(bands for _, bands, _ in tiers)), np.int64)
    has_key = np.zeros(keys.shape, bool)
    for max_shingles, bands, sampled in tiers:
        if (in_tier := lengths <= max_shingles).any():
            cells = in_tier, slice(first_band, first_band + bands)
            keys[cells] = compute_band_keys(
                shingles[np.repeat(in_tier, lengths)],
                lengths_to_offsets(lengths[in_tier]),
                bands,
                sampled,
                first_band,
            )
            has_key[cells] = True
        first_band += bands
    return pa.ListArray.from_arrays(
        lengths_to_offsets(has_key.sum(axis=1)), keys[has_key]
    )


def has_alignment(left: np.ndarray, right: np.ndarray, threshold: float) -> bool:
    """Return whether two shingle sequences can be aligned with a match fraction of at least ``threshold``.

    Shingles missing from the other sequence can only be gaps, so they are filtered out first. The remaining gap
    budget limits the search to a band of diagonals, which is widened one gap at a time (Ukkonen 1985, Myers 1986).
    """
    min_matches = int(_min_required_matches(len(left) + len(right), threshold))
    left_shared = left[_is_in(left, right)].tolist()
    right_shared = right[_is_in(right, left)].tolist()
    n_left = len(left_shared)
    n_right = len(right_shared)
    if min(n_left, n_right) < min_matches:
        return False
    furthest = {1: 0}
    for gaps in range(n_left + n_right - 2 * min_matches + 1):
        min_diagonal = max(-gaps, gaps - 2 * (n_right - min_matches))
        max_diagonal = min(gaps, 2 * (n_left - min_matches) - gaps)
        for diagonal in range(min_diagonal, max_diagonal + 1, 2):
            column = max(
                furthest.get(diagonal - 1, -1) + 1, furthest.get(diagonal + 1, 0)
            )
            column_limit = min(n_left, n_right + diagonal)
            while (
                column < column_limit
                and left_shared[column] == right_shared[column - diagonal]
            ):
                column += 1
            if column >= n_left and column - diagonal >= n_right:
                return True
            furthest[diagonal] = column
    return False


def find_spanning_edges(
    texts: Sequence[np.ndarray], classes: Sequence[int], threshold: float
) -> set[tuple[int, int]]:
    """Return a minimal set of edges connecting the clusters in ``classes`` that contain similar texts."""
    labels = np.array(classes)
    lengths = np.array([len(text) for text in texts])
    is_candidate = np.triu(
        _overlap_upper_bounds(texts, lengths)
        >= _min_required_matches(lengths[:, None] + lengths, threshold),
        1,
    )
    for i in np.flatnonzero(is_candidate.any(axis=1)):
        for j in np.flatnonzero(is_candidate[i] & (labels != labels[i])):
            if labels[i] != labels[j] and has_alignment(texts[i], texts[j], threshold):
                min_label, max_label = sorted((labels[i], labels[j]))
                labels[labels == max_label] = min_label
    return {
        (old_label, new_label)
        for old_label, new_label in zip(classes, labels.tolist())
        if old_label != new_label
    }


def _overlap_upper_bounds(
    texts: Sequence[np.ndarray], lengths: np.ndarray
) -> np.ndarray:
    """Return an upper bound on the number of matching shingles for every pair of texts.

    The most frequent shingles are counted with a single matrix product. Any that exceed its memory limit are
    assumed to match, which may cause an extra alignment but never a missed edge.
    """
    text_indices = offsets_to_segment_ids(lengths_to_offsets(lengths))
    order, is_duplicate = group_equal_hashes(
        _hash_with_occurrence(np.concatenate(texts).astype(np.uint64), text_indices)
    )
    text_indices = text_indices[order]
    shingle_ids = np.cumsum(~is_duplicate) - 1
    doc_freq = np.bincount(shingle_ids)
    shared_shingles = np.flatnonzero(doc_freq > 1)
    top_shingles = shared_shingles[
        np.argsort(-doc_freq[shared_shingles])[: _INCIDENCE_CELLS // len(texts)]
    ]
    shingle_to_column = np.full(len(doc_freq), -1)
    shingle_to_column[top_shingles] = np.arange(len(top_shingles))
    columns = shingle_to_column[shingle_ids]
    incidence = np.zeros((len(texts), len(top_shingles)), np.float32)
    incidence[text_indices[columns >= 0], columns[columns >= 0]] = 1
    overflow_counts = np.bincount(
        text_indices[(columns < 0) & (doc_freq[shingle_ids] > 1)], minlength=len(texts)
    )
    return incidence @ incidence.T + np.minimum.outer(overflow_counts, overflow_counts)


def _hash_with_occurrence(shingles: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Hash each shingle with its occurrence number within its text, so that repeated shingles count separately."""
    order, is_duplicate = group_equal_hashes(
        mix_hash64(shingles + text_indices.astype(np.uint64) * _HASH_MULTIPLIER)
    )
    positions = np.arange(len(order))
    occurrence = np.empty(len(order), np.uint64)
    occurrence[order] = positions - np.maximum.accumulate(positions * ~is_duplicate)
    return mix_hash64(shingles + (occurrence + 1) * _HASH_MULTIPLIER)


def _is_in(values: np.ndarray, lookup_values: np.ndarray) -> np.ndarray:
    sorted_lookup = np.sort(lookup_values)
    return (
        sorted_lookup.take(np.searchsorted(sorted_lookup, values), mode="clip")
        == values
    )


def _min_required_matches(
    total_length: np.ndarray | int, threshold: float
) -> np.ndarray:
    """Return the matches needed to reach ``threshold``. An alignment with m has ``total_length - m`` columns."""
    return np.ceil(total_length * (threshold / (1 + threshold)) - 1e-7)
