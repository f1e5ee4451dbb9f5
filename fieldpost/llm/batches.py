"""Arrow and NumPy helpers for processing record batches inside a Spark task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    column: str,
    max_bytes: int,
    max_rows: int = 1 << 16,
) -> Iterator[pa.RecordBatch]:
    """Slice batches so that ``column`` holds at most ``max_bytes`` per slice. An oversized row gets its own slice.

    Allocators retain freed memory and workers are reused across tasks, so unused memory is released periodically.
    """
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy())
        start = 0
        while start < batch.num_rows:
            rows_within_limit = (
                int(np.searchsorted(offsets, offsets[start] + max_bytes, "right"))
                - 1
                - start
            )
            n_rows = min(max(rows_within_limit, 1), max_rows)
            yield batch.slice(start, n_rows)
            start += n_rows
        pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment id of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_in_segments(offsets: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its segment."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment into one binary value. Spark transfers binary data much faster than numeric arrays."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary(column: pa.Array, dtype: str | type) -> tuple[np.ndarray, np.ndarray]:
    """Return the values (zero-copy) and offsets of a binary or string column without nulls."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(column.buffers()[2] or b"", np.uint8)[
        offsets[0] : offsets[-1]
    ].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def lookup_indices(keys: pa.Array, values: pa.Array) -> np.ndarray:
    """Return the index of each key in ``values``, or -1 if it is missing.

    Both arrays must be free of duplicates. The hash table is built only on ``keys``, the smaller side.
    """
    matches = pc.index_in(values, keys).fill_null(-1).to_numpy()
    indices = np.full(len(keys), -1)
    indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
    return indices


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def group_equal_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a stable ordering that groups equal hashes, and a mask of the sorted entries equal to their predecessor.

    The low bits of each hash are replaced with its index, so a plain sort acts as a stable argsort.
    """
    index_bits = len(hashes).bit_length()
    packed = np.sort(
        hashes >> index_bits << index_bits | np.arange(len(hashes), dtype=np.uint64)
    )
    is_duplicate = np.zeros(len(hashes), bool)
    is_duplicate[1:] = (packed[1:] ^ packed[:-1]) >> index_bits == 0
    return (packed & np.uint64((1 << index_bits) - 1)).astype(np.int64), is_duplicate


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts, split on ASCII whitespace and dictionary-encoded.

    The tokens of text ``i`` are ``codes[offsets[i]:offsets[i + 1]]``, which index the distinct words in ``vocabulary``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        token_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        offsets = token_lists.offsets.to_numpy()
        words = tokens.filter(is_word).dictionary_encode()
        n_empty_before = np.searchsorted(np.flatnonzero(~is_word), offsets)
        return cls(words.dictionary, words.indices.to_numpy(), offsets - n_empty_before)
