"""Pack tokenized documents into as few training sequences as possible.

Only documents longer than a sequence are split. Spark counts the pieces of each length, ``packing_plan`` turns that
histogram into packing patterns, and each piece is assigned a slot by its rank among pieces of the same length. This
packs the corpus globally, while each task processes only its own partition.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
)

from fieldpost.llm.batches import (
    slice_batches,
    lengths_to_offsets,
    offsets_to_segment_ids,
    positions_in_segments,
    to_binary,
)
from fieldpost.llm.packing_plan import PackingPattern, plan_sequences
from fieldpost.llm.rows import (
    RunningTotals,
    passthrough_struct,
    deterministic_random,
    text_or_empty,
)
from fieldpost.llm.subwords import broadcast_encoder, read_tokenizer
from fieldpost.llm.tasks import set_default_arrow_batch_size
from fieldpost.storage import materialize

_SLICE_BYTES = 5 << 20
_ADDED_COLUMNS = ("sequence_id", "offset")
_SLOT_COLUMNS = (
    "slot_length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def tokenize_and_split(
    docs: DataFrame, capacity: int, end_id: int, tokenizer_path: str | None = None
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the result into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian uint32). A null or empty text produces one piece containing only ``end_id``. Duplicate rows produce
    duplicate pieces, a null ``doc_id`` stays null, other columns are ignored, and empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError(f"capacity must be positive, not {capacity}")
    set_default_arrow_batch_size(docs.sparkSession)
    get_encoder = broadcast_encoder(docs.sparkSession, read_tokenizer(tokenizer_path))

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            ids, offsets = get_encoder().encode(batch["text"])
            doc_lengths = np.diff(offsets) + 1
            piece_offsets = lengths_to_offsets(-(-doc_lengths // capacity))
            doc_indices = offsets_to_segment_ids(piece_offsets)
            piece_indices = positions_in_segments(piece_offsets)
            piece_lengths = np.minimum(
                doc_lengths[doc_indices] - piece_indices * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": piece_lengths,
                    "ids": to_binary(
                        np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False),
                        lengths_to_offsets(piece_lengths),
                    ),
                }
            )

    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty())
    return texts.mapInArrow(
        encode_and_split,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add or replace the ``sequence_id`` and ``offset`` columns. Each piece must have 1 to ``capacity`` tokens.

    Sequences are numbered from 0 and filled contiguously from offset 0. Pieces of equal length are assigned in a
    deterministic pseudorandom order derived from ``doc_id`` and ``piece``. Duplicate pieces are placed separately.
    """
    rows = materialize(
        pieces.select(
            passthrough_struct(pieces, _ADDED_COLUMNS),
            "doc_id",
            "piece",
            "length",
            deterministic_random("doc_id", "piece"),
        )
    )
    running_counts = RunningTotals(rows, "length", lit(1))
    counts = dict(running_counts.totals("pieces").take(capacity + 1))
    if not all(length and 0 < length <= capacity for length in counts):
        raise ValueError(f"every piece must have a length between 1 and {capacity}")
    # A pattern repeats until too few pieces of some length remain, so the slot count is a small multiple of capacity.
    slots = pieces.sparkSession.createDataFrame(
        _slots(plan_sequences(counts, capacity))
    )

    rank = col("rank")
    length = col("length")
    per_sequence = col("per_sequence")
    join_condition = (
        (length == col("slot_length"))
        & (rank >= col("first_rank"))
        & (rank < col("end_rank"))
    )
    rank_in_slot = rank - col("first_rank")
    n_sequences = call_function(
        "div", col("end_rank") - col("first_rank"), per_sequence
    )
    with_slots = running_counts.amounts_before("rank", ["doc_id", "piece"]).join(
        broadcast(slots), join_condition
    )
    return with_slots.select(
        "row.*",
        (col("first_sequence") + rank_in_slot % n_sequences).alias("sequence_id"),
        (
            col("first_offset")
            + call_function("div", rank_in_slot, n_sequences) * length
        ).alias("offset"),
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence: its ``ids``, plus its pieces' ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select("sequence_id", ids, "pieces.doc_id", "pieces.offset")
        .toDF("sequence_id", "ids", "doc_ids", "offsets")
    )


def _slots(patterns: Sequence[PackingPattern]) -> pa.Table:
    """Build a lookup table with one row per pattern run, mapping a range of piece ranks to sequences and offsets."""
    rows, next_rank, first_sequence = [], Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, per_sequence in pattern.runs:
            rows.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + per_sequence * pattern.sequences,
                    per_sequence,
                    first_sequence,
                    offset,
                )
            )
            next_rank[length] += per_sequence * pattern.sequences
            offset += per_sequence * length
        first_sequence += pattern.sequences
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T),
        names=_SLOT_COLUMNS,
    )
