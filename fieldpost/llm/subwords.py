"""Subword encoding with a pretrained tokenizer file, cached so that each distinct word is encoded once per worker."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from fieldpost.llm.batches import (
    TokenizedTexts,
    from_binary,
    lengths_to_offsets,
    lookup_indices,
    to_binary,
)

DEFAULT_TOKENIZER = "word_bpe_49k.json"

_CACHE_BYTES = 32 << 20
_WORDS_PER_CALL = 512
_IDS_TYPE = pa.list_(pa.uint32())
_PUNCTUATION = ".,;:!?"


def read_tokenizer(path: str | None = None) -> str:
    """Read a ``tokenizers`` file as text, by default from ``$TOKENIZER_DIR``. Executors do not need the file."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        encoding="utf-8"
    )


def end_of_word_suffix(tokenizer: Tokenizer) -> str:
    """Return the tokenizer's end-of-word suffix, or an empty string. Tokenizers that use one discard whitespace."""
    return getattr(tokenizer.model, "end_of_word_suffix", None) or ""


class SubwordEncoder:
    """Produces the same ids as running the tokenizer on whole texts, without adding special tokens.

    When whitespace is only a word delimiter, a word's ids are independent of its context and are cached.
    ``known`` seeds the cache with pre-encoded words. Other tokenizers receive each text unchanged.
    """

    def __init__(self, definition: str, known: pa.Table | None = None):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        suffix = end_of_word_suffix(self._tokenizer)
        vocab = self._tokenizer.get_vocab()
        self._by_word = bool(suffix)
        punct_suffixes = tuple(char + suffix for char in _PUNCTUATION)
        self._ends_word, self._ends_in_stop = np.zeros(
            (2, max(vocab.values()) + 1), bool
        )
        self._ends_word[
            [id_ for token, id_ in vocab.items() if suffix and token.endswith(suffix)]
        ] = True
        self._ends_in_stop[
            [
                id_
                for token, id_ in vocab.items()
                if suffix and token.endswith(punct_suffixes)
            ]
        ] = True
        self._known_words = (
            pa.array([], pa.string())
            if known is None
            else known["word"].combine_chunks()
        )
        self._known_ids = (
            pa.array([], _IDS_TYPE) if known is None else known["ids"].combine_chunks()
        )

    def places_of(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each distinct word's cache index, or -1 on a miss. The ``known`` words come first in the cache."""
        return lookup_indices(vocabulary, self._known_words)

    def encode(
        self,
        texts: pa.Array,
        words: TokenizedTexts | None = None,
        indices: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and their offsets.

        Pass ``words`` if the texts are already split, and ``indices`` if ``places_of`` was just called on those words.
        """
        if not self._by_word:
            ids = pa.array(
                [
                    self._tokenizer.encode(text.as_py(), add_special_tokens=False).ids
                    for text in texts
                ],
                _IDS_TYPE,
            )
            return ids.values.to_numpy(), ids.offsets.to_numpy().astype(np.int64)
        words = words or TokenizedTexts.of(texts)
        id_lists = self._look_up(
            words.vocabulary,
            self.places_of(words.vocabulary) if indices is None else indices,
        )
        packed = to_binary(id_lists.values.to_numpy(), id_lists.offsets.to_numpy())
        ids, offsets = from_binary(
            packed.cast(pa.large_binary()).take(words.codes), np.uint32
        )
        return ids, offsets[words.offsets]

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Return a list of token ids for each word."""
        is_alpha = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        alpha_ids = _encode_in_batches(
            words.filter(is_alpha), partial(self._encode_joined, self._ends_word)
        )
        non_alpha = words.filter(~is_alpha)
        punct_mask = pc.match_substring_regex(
            non_alpha, f"^[^{_PUNCTUATION}]*[{_PUNCTUATION}]$"
        ).to_numpy(zero_copy_only=False)
        punct_ids = _encode_in_batches(
            non_alpha.filter(punct_mask),
            partial(self._encode_joined, self._ends_in_stop),
        )
        other_ids = _encode_in_batches(
            non_alpha.filter(~punct_mask), self._encode_apart
        )
        return _concat_in_original_order(
            [alpha_ids, _concat_in_original_order([punct_ids, other_ids], ~punct_mask)],
            ~is_alpha,
        )

    def _encode_joined(self, is_word_end: np.ndarray, words: list[str]) -> pa.Array:
        """Encode the words as one space-joined string, which is twice as fast because offsets are not tracked.

        This is only valid with exactly one word-ending id per word, so it falls back to ``_encode_apart`` otherwise.
        """
        [encoding] = self._tokenizer.encode_batch_fast(
            [" ".join(words)], add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.uint32)
        end_offsets = np.flatnonzero(is_word_end[ids]) + 1
        if len(end_offsets) != len(words):
            return self._encode_apart(words)
        return pa.ListArray.from_arrays(np.append(0, end_offsets), ids)

    def _encode_apart(self, words: list[str]) -> pa.Array:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths), np.array(encoding.ids, np.uint32)
        )

    def _look_up(self, vocabulary: pa.Array, indices: np.ndarray) -> pa.Array:
        is_cache_miss = indices < 0
        new_words = vocabulary.filter(is_cache_miss)
        cached_ids = self._known_ids.take(indices[~is_cache_miss])
        new_ids = self.encode_words(new_words)
        if self._known_words.nbytes + self._known_ids.nbytes < _CACHE_BYTES:
            self._known_words = pa.concat_arrays([self._known_words, new_words])
            self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        return _concat_in_original_order([cached_ids, new_ids], is_cache_miss)


def broadcast_encoder(
    spark: SparkSession, definition: str
) -> Callable[[], SubwordEncoder]:
    """Return a function that gets the worker-local encoder, including the words cached by earlier tasks.

    The encoder is stored in the broadcast value, which a worker retains for as long as its tasks use it.
    """
    broadcast = spark.sparkContext.broadcast({"definition": definition})

    def get_encoder() -> SubwordEncoder:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = SubwordEncoder(broadcast.value["definition"])
        return broadcast.value["encoder"]

    return get_encoder


def _encode_in_batches(
    words: pa.Array, encode: Callable[[list[str]], pa.Array]
) -> pa.Array:
    encoded_batches = [pa.array([], _IDS_TYPE)]
    for start in range(0, len(words), _WORDS_PER_CALL):
        encoded_batches.append(
            encode(
                words.slice(start, _WORDS_PER_CALL)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
        )
    return pa.concat_arrays(encoded_batches)


def _concat_in_original_order(parts: list[pa.Array], mask: np.ndarray) -> pa.Array:
    """Concatenate two partial results and restore the input order. ``mask`` marks the values in the second part."""
    indices = (
        np.where(mask, np.cumsum(mask) + np.count_nonzero(~mask), np.cumsum(~mask)) - 1
    )
    return pa.concat_arrays(parts).take(indices)
