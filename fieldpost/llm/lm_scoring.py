"""Score documents with an attention language model trained on the corpus and with a unigram baseline."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log1p,
    log2,
    monotonically_increasing_id,
    octet_length,
)
from tokenizers import Tokenizer

from fieldpost.llm.attention import Architecture
from fieldpost.llm.batches import (
    TokenizedTexts,
    slice_batches,
    from_binary,
    offsets_to_segment_ids,
    to_binary,
)
from fieldpost.llm.language_model import (
    log10_probability,
    stored_id_type,
    train_language_model,
)
from fieldpost.llm.rows import text_or_empty
from fieldpost.llm.subwords import SubwordEncoder, broadcast_encoder, read_tokenizer
from fieldpost.llm.tasks import set_default_arrow_batch_size
from fieldpost.storage import materialize

# Large enough to avoid splitting a small Arrow batch, since each distinct word is processed once per slice.
_SLICE_BYTES = 9 << 20
_MAX_COMMON_WORD_BYTES = 32


def score_documents(
    docs: DataFrame,
    held_out: Column,
    tokenizer_path: str | None = None,
    architecture: Architecture = Architecture(),
    max_common_words: int = 750_000,
) -> DataFrame:
    """Train on the rows where ``held_out`` is not true, then score every text in full. Texts are ASCII-lowercased.

    Returns ``doc_id`` and ``held_out``, plus:
    n_tokens, n_known: the number of tokens (words plus an end token), and how many of them were seen in training.
    train_tokens: the total token count of the training set.
    base_score: the log10 probability of the text's tokens under a unigram model with add-one smoothing.
    n_subwords, score: the number of subwords plus an end token, and their log10 probability under the attention model.

    ``max_common_words`` limits how many words are broadcast with their counts and ids. The remaining words are
    looked up with a join, so it does not affect the result.

    A null text is treated as empty and has only the end token. Duplicate rows are each counted and scored. A null
    ``held_out`` is treated as false. Other columns are ignored. With no training rows, the subword distribution is
    uniform and ``base_score`` is 0. Empty input returns no rows.
    """
    set_default_arrow_batch_size(docs.sparkSession)
    tokenizer_json = read_tokenizer(tokenizer_path)
    texts = docs.select(
        col("doc_id").cast("bigint"),
        held_out.eqNullSafe(True).alias("held_out"),
        text_or_empty(),
    )
    train_texts = texts.filter(~col("held_out"))
    word_counts = materialize(_count_words(train_texts))
    n_train_docs = train_texts.count()
    encoded = materialize(
        _encode_texts(
            texts,
            _top_common_words(word_counts, tokenizer_json, max_common_words),
            tokenizer_json,
        )
    )
    model = train_language_model(
        encoded.filter(~col("held_out")),
        Tokenizer.from_str(tokenizer_json),
        architecture,
    )

    n_train_words, vocab_size = word_counts.agg(
        coalesce(F.sum("count"), lit(0)), count("*")
    ).first()
    denominator = n_train_words + n_train_docs + vocab_size + (n_train_docs > 0) + 1
    rare_words = encoded.select("row", explode("rare_words").alias("word")).join(
        word_counts, "word"
    )
    rare_stats = rare_words.groupBy("row").agg(
        count("*").alias("n_rare"), F.sum(log1p("count")).alias("rare_logs")
    )
    log_count_sum = (
        col("common_logs") + coalesce("rare_logs", lit(0.0)) + math.log1p(n_train_docs)
    )
    return (
        encoded.withColumn("score", log10_probability("ids", model))
        .join(rare_stats, "row", "left")
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            (
                col("n_common") + coalesce("n_rare", lit(0)) + int(n_train_docs > 0)
            ).alias("n_known"),
            lit(n_train_words + n_train_docs).cast("bigint").alias("train_tokens"),
            (
                (log_count_sum - col("n_tokens") * math.log(denominator)) / math.log(10)
            ).alias("base_score"),
            "score",
            "n_subwords",
        )
    )


def _count_words(texts: DataFrame) -> DataFrame:
    def count_batch_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            words = TokenizedTexts.of(pc.ascii_lower(batch["text"]))
            yield pa.record_batch(
                {"word": words.vocabulary, "count": np.bincount(words.codes)}
            )

    partial_counts = texts.select("text").mapInArrow(
        count_batch_words, "word string, count bigint"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _top_common_words(
    word_counts: DataFrame, tokenizer_json: str, max_words: int
) -> pa.Table:
    """Return up to ``max_words`` of the most frequent short words, with their counts and subword ids."""
    short_words = word_counts.filter(octet_length("word") <= _MAX_COMMON_WORD_BYTES)
    histogram = short_words.groupBy(floor(8 * log2("count"))).agg(
        F.min("count").alias("least"), count("*").alias("words")
    )
    histogram = sorted(histogram.collect(), key=lambda row: -row.least)
    thresholds = [
        row.least
        for row, total in zip(histogram, accumulate(row.words for row in histogram))
        if total <= max_words
    ]
    get_encoder = broadcast_encoder(word_counts.sparkSession, tokenizer_json)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = get_encoder().encode_words(batch["word"])
            yield batch.append_column(
                "ids", to_binary(ids.values.to_numpy(), ids.offsets.to_numpy())
            )

    common_words = short_words.filter(col("count") >= min(thresholds, default=math.inf))
    table = common_words.mapInArrow(
        encode_batches, "word string, count bigint, ids binary"
    ).toArrow()
    ids, offsets = from_binary(table["ids"].combine_chunks(), np.uint32)
    return table.set_column(
        2, "ids", pa.ListArray.from_arrays(offsets, ids)
    ).combine_chunks()


def _encode_texts(
    texts: DataFrame, common_words: pa.Table, tokenizer_json: str
) -> DataFrame:
    """Encode each text as subword ids, sum the unigram statistics of its common words, and list its rare words."""
    broadcast_state = texts.sparkSession.sparkContext.broadcast({"words": common_words})
    id_type = stored_id_type(Tokenizer.from_str(tokenizer_json))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common_vocab = broadcast_state.value["words"]
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            if "encoder" not in broadcast_state.value:
                broadcast_state.value["encoder"] = SubwordEncoder(
                    tokenizer_json, common_vocab
                )
            lowercased = pc.ascii_lower(batch["text"])
            words = TokenizedTexts.of(lowercased)
            vocab_indices = broadcast_state.value["encoder"].places_of(words.vocabulary)
            ids, offsets = broadcast_state.value["encoder"].encode(
                lowercased, words, vocab_indices
            )
            counts = np.append(common_vocab["count"].to_numpy(), 0)[
                np.minimum(vocab_indices, len(common_vocab))
            ]
            log_counts = np.log1p(counts)[words.codes]
            rare_indices = np.flatnonzero(log_counts == 0)
            rare_offsets = np.searchsorted(rare_indices, words.offsets)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "held_out": batch["held_out"],
                    "n_tokens": np.diff(words.offsets) + 1,
                    "n_common": np.diff(words.offsets - rare_offsets),
                    "common_logs": np.bincount(
                        offsets_to_segment_ids(words.offsets),
                        log_counts,
                        batch.num_rows,
                    ).astype(np.float64),
                    "rare_words": pa.ListArray.from_arrays(
                        rare_offsets, words.vocabulary.take(words.codes[rare_indices])
                    ),
                    "n_subwords": np.diff(offsets) + 1,
                    "ids": to_binary(ids.astype(id_type), offsets),
                }
            )

    schema = (
        "doc_id bigint, held_out boolean, n_tokens bigint, n_common bigint, common_logs double, "
        "rare_words array<string>, n_subwords bigint, ids binary"
    )
    return texts.mapInArrow(encode_batches, schema).withColumn(
        "row", monotonically_increasing_id()
    )
