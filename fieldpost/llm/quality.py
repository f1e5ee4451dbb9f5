"""Scoring the quality of texts by the votes of their nearest labelled neighbours.

Texts are counted into a fixed set of terms, weighted by inverse document frequency and projected onto the leading
singular vectors of the labelled texts (latent semantic analysis). The labelled vectors are broadcast, and every
text is compared with all of them, exactly, a block at a time. Scoring needs no shuffle.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, xxhash64

from fieldpost.llm.batches import (
    TokenizedTexts,
    slice_batches,
    group_equal_hashes,
    from_binary,
    offsets_to_segment_ids,
    mix_hash64,
    to_binary,
)
from fieldpost.llm.rows import passthrough_struct, text_or_empty
from fieldpost.llm.tasks import set_default_arrow_batch_size, sum_over_partitions
from fieldpost.storage import materialize

_TRIGRAM_BITS = 9
_BINS = 24
N_TERMS = 2 * (1 << _TRIGRAM_BITS) + 3 * _BINS

_SLICE_BYTES = 1 << 20
_BLOCK_ROWS = 256
_LABELLED_PER_TASK = 4_096
_PRIOR_WEIGHT = 1e-3

# A text's shape keeps its punctuation and white space, and one sign each for small letters, capitals and digits.
_CHAR_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_lowercase + string.ascii_uppercase + string.digits).encode()
    + bytes(range(128, 256)),
    b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
)


@dataclass(frozen=True)
class QualityModel:
    """``projection`` maps terms to the latent space, where ``vectors`` are the labelled texts at unit length."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def vote(self, texts: pa.Array, neighbours: int) -> np.ndarray:
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        cosines = (
            _normalize_rows(compute_term_features(texts) @ self.projection)
            @ self.vectors.T
        )
        last = max(len(self.labels) - neighbours, 0)
        cosines *= cosines >= np.maximum(
            np.partition(cosines, last, axis=1)[:, last, None], 0
        )
        votes = cosines @ self.labels + _PRIOR_WEIGHT * self.labels.mean(
            dtype=np.float64
        )
        return np.clip(
            votes / (cosines.sum(axis=1, dtype=np.float64) + _PRIOR_WEIGHT), 0, 1
        ).round(5)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_labelled: int = 16_384, dimensions: int = 48
) -> QualityModel:
    """Learn from the texts of ``docs`` to which ``labels`` gives a ``quality`` of 0 or 1.

    max_labelled: the most labelled texts to keep, drawn by a hash of ``doc_id``. It bounds what is collected
        and broadcast: 4 bytes for each text and dimension.

    Labels with a null id or value are ignored. Several labels of one id count as their mean, and of several texts
    with one id, one is used.
    """
    set_default_arrow_batch_size(docs.sparkSession)
    known = labels.filter(col("quality").isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    means = known.groupBy("doc_id").agg(avg("quality").alias("label"))
    drawn = means.orderBy(xxhash64("doc_id"), "doc_id").limit(max_labelled)

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _SLICE_BYTES, _BLOCK_ROWS):
            terms = _matrix_to_binary(
                compute_term_features(batch["text"]).astype(np.float16)
            )
            yield batch.drop_columns("text").append_column("terms", terms)

    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty()).join(
        broadcast(drawn), "doc_id"
    )
    counted = texts.mapInArrow(count_terms, "doc_id bigint, label double, terms binary")
    sample = materialize(
        counted.groupBy("doc_id", "label").agg(F.min("terms").alias("terms"))
    )
    sample = sample.coalesce(math.ceil(max_labelled / _LABELLED_PER_TASK))
    projection = _fit_latent_projection(sample, dimensions)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.drop_columns("terms").append_column(
                "vector",
                _matrix_to_binary(
                    _normalize_rows(_decode_term_matrix(batch) @ projection)
                ),
            )

    voters = (
        sample.mapInArrow(project, "doc_id bigint, label double, vector binary")
        .toArrow()
        .sort_by("doc_id")
    )
    vectors = from_binary(voters["vector"].combine_chunks(), np.float32)[0].reshape(
        -1, projection.shape[1]
    )
    return QualityModel(
        projection, vectors, voters["label"].to_numpy().astype(np.float32)
    )


def score_quality(
    docs: DataFrame, model: QualityModel, neighbours: int = 9
) -> DataFrame:
    """Add ``score``, in place of any column of that name: the mean label of the nearest texts, weighted by cosine.

    Only ``text`` is read, and all of it. Neighbours that tie for the last place all vote. A null or empty text is
    near nothing and gets the mean of all labels; a model without labels gives every text 0.5. Repeated rows stay
    repeated, and an empty table stays empty.
    """
    set_default_arrow_batch_size(docs.sparkSession)
    parts = docs.sparkSession.sparkContext.broadcast(vars(model))

    @arrow_udf("double")
    def vote(texts: pa.Array) -> pa.Array:
        voters = QualityModel(**parts.value)
        blocks = slice_batches(
            [pa.record_batch({"text": texts})], "text", _SLICE_BYTES, _BLOCK_ROWS
        )
        return pa.array(
            np.concatenate(
                [[], *(voters.vote(block["text"], neighbours) for block in blocks)]
            )
        )

    # Marked as non-deterministic only so that a filter on the score does not compute it a second time.
    score = vote.asNondeterministic()(text_or_empty())
    return docs.select(
        passthrough_struct(docs, ["score"]), score.alias("score")
    ).select("row.*", "score")


def compute_term_features(texts: pa.Array) -> np.ndarray:
    """A row per text with the square root of each term's share in its family. No term belongs to one language.

    The families are hashed byte trigrams, hashed trigrams of the text's shape, the lengths of the words, and how
    far back each word, and each three words in a row, last occurred.
    """
    content, offsets = from_binary(texts, np.uint8)
    shape = np.frombuffer(content.tobytes().translate(_CHAR_SHAPE_TABLE), np.uint8)
    text_of_byte = offsets_to_segment_ids(offsets)
    inside = text_of_byte[2:] == text_of_byte[:-2]
    text_of_trigram = text_of_byte[2:][inside]

    words = TokenizedTexts.of(texts)
    text_of_word = offsets_to_segment_ids(words.offsets)
    lengths = np.diff(from_binary(words.vocabulary, np.uint8)[1])[words.codes]
    singles = mix_hash64((text_of_word << 32 | words.codes).astype(np.uint64))
    whole = text_of_word[2:] == text_of_word[:-2]
    triples = mix_hash64(singles[2:] + 3 * singles[1:-1] + 5 * singles[:-2])[whole]

    def shares(owners: np.ndarray, terms: np.ndarray, width: int) -> np.ndarray:
        counts = np.bincount(
            owners * width + terms, minlength=len(texts) * width
        ).reshape(-1, width)
        return np.sqrt(
            counts / np.maximum(counts.sum(axis=1, keepdims=True), 1), dtype=np.float32
        )

    return np.hstack(
        [
            shares(
                text_of_trigram, _hash_trigrams(content)[inside], 1 << _TRIGRAM_BITS
            ),
            shares(text_of_trigram, _hash_trigrams(shape)[inside], 1 << _TRIGRAM_BITS),
            shares(text_of_word, np.minimum(lengths, _BINS) - 1, _BINS),
            shares(text_of_word, _repeat_distance_bins(singles), _BINS),
            shares(text_of_word[2:][whole], _repeat_distance_bins(triples), _BINS),
        ]
    )


def _fit_latent_projection(sample: DataFrame, dimensions: int) -> np.ndarray:
    """Tasks add up the products of the terms, and how many texts have each. Only that fixed square is decomposed."""

    def sum_products(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        sums = np.zeros((N_TERMS + 1, N_TERMS))
        for terms in map(_decode_term_matrix, batches):
            sums[:-1] += terms.T @ terms
            sums[-1] += np.count_nonzero(terms, axis=0)
        return sums

    sums = (
        sum_over_partitions(sample, sum_products, (N_TERMS + 1) * N_TERMS)
        .reshape(-1, N_TERMS)
        .astype(np.float32)
    )
    rarity = 1 + np.log((1 + sample.count()) / (1 + sums[-1]))
    return rarity[:, None] * _top_eigenvectors(
        sums[:-1] * rarity * rarity[:, None], dimensions
    )


def _top_eigenvectors(products: np.ndarray, dimensions: int) -> np.ndarray:
    """The eigenvectors of the largest eigenvalues, by subspace iteration (Halko, Martinsson and Tropp, 2011)."""
    basis = np.random.default_rng(0).standard_normal(
        (len(products), 2 * dimensions), np.float32
    )
    for _ in range(8):
        basis = np.linalg.qr(products @ basis).Q
    return (
        basis @ np.linalg.eigh(basis.T @ products @ basis).eigenvectors[:, -dimensions:]
    )


def _decode_term_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return (
        from_binary(batch["terms"], np.float16)[0]
        .reshape(-1, N_TERMS)
        .astype(np.float32)
    )


def _matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    return to_binary(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _hash_trigrams(content: np.ndarray) -> np.ndarray:
    wide = content.astype(np.uint32)
    return (wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:]) * np.uint32(0x9E3779B1) >> (
        32 - _TRIGRAM_BITS
    )


def _repeat_distance_bins(hashes: np.ndarray) -> np.ndarray:
    """0 for a first occurrence; otherwise the number of binary digits of the distance to the last one."""
    order, repeats = group_equal_hashes(hashes)
    bins = np.zeros(len(hashes), np.int64)
    bins[order] = np.frexp(np.diff(order, prepend=0) * repeats)[1]
    return np.minimum(bins, _BINS - 1)


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), np.float32(1e-12)
    )
