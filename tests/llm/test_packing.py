import math
import os
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fieldpost.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from fieldpost.llm.packing_plan import best_fit_decreasing, plan_sequences
from fieldpost.llm.queries import packed_pieces
from fieldpost.llm.subwords import SubwordEncoder, read_tokenizer
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import read_table_rows

COUNTS = st.dictionaries(st.integers(1, 30), st.integers(1, 12))


def reference_chunks(rows, capacity):
    tokenizer = Tokenizer.from_str(read_tokenizer())
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, piece, start, len(ids[start : start + capacity]), ids[
                start : start + capacity
            ].tobytes()


def collect_validated_sequences(packed_rows, capacity):
    """Group pieces by sequence, asserting that they are contiguous from offset 0 and fit within ``capacity``."""
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        *offsets, total = accumulate((piece.length for piece in pieces), initial=0)
        assert [piece.offset for piece in pieces] == offsets and total <= capacity
    return sequences


def get_sequence_lengths(patterns):
    return sorted(
        sum(map(math.prod, pattern.runs))
        for pattern in patterns
        for _ in range(pattern.sequences)
    )


@settings(deadline=None)
@given(COUNTS)
def test_plan_assigns_every_piece_exactly_once(counts):
    patterns = plan_sequences(counts, 30)
    assigned_counts = Counter()
    for pattern in patterns:
        for length, count_per_sequence in pattern.runs:
            assigned_counts[length] += count_per_sequence * pattern.sequences
    assert assigned_counts == counts and all(
        load <= 30 for load in get_sequence_lengths(patterns)
    )


@settings(deadline=None)
@given(COUNTS)
def test_batched_best_fit_matches_sequential_best_fit(counts):
    bin_loads = []
    for length in sorted(Counter(counts).elements(), reverse=True):
        best_load = max((load for load in bin_loads if load + length <= 30), default=0)
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + length)
    assert get_sequence_lengths(best_fit_decreasing(counts, 30)) == sorted(bin_loads)


def test_exact_complements_beat_best_fit_and_plan_size_stays_bounded():
    counts = {
        length: count * 10**9
        for length, count in {51: 6, 27: 6, 26: 6, 24: 12, 23: 12, 22: 6, 50: 3}.items()
    }
    planned, best_fit = (
        sum(p.sequences for p in plan(counts, 100))
        for plan in (plan_sequences, best_fit_decreasing)
    )
    assert planned < best_fit and len(plan_sequences(counts, 100)) < 10


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_full_text_tokenization(name):
    tokenizer_json = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = SubwordEncoder(tokenizer_json)
    edge_cases = st.sampled_from(
        [" ", "\n", "\x0b", "\x1c", "\x85", "\u0301", "'s", "Σ", "<|endoftext|>", "ab"]
    )

    @settings(deadline=None)
    @given(
        st.lists(st.lists(edge_cases | st.text(max_size=3)).map("".join), min_size=1)
    )
    def assert_matches_tokenizer(texts):
        ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected

    assert_matches_tokenizer()


def test_words_with_trailing_punctuation_match_individual_tokenization():
    tokenizer = Tokenizer.from_str(read_tokenizer())
    encoder = SubwordEncoder(read_tokenizer())
    fragments = st.sampled_from(
        [*".,;:!?')7", "\x85", "\u037e", "\u0301", "'s", "Σ", "<|endoftext|>", "ab"]
    )
    stems = st.lists(fragments | st.text(min_size=1, max_size=2), max_size=3).map(
        "".join
    )

    @settings(deadline=None)
    @given(st.lists(st.tuples(stems, st.sampled_from([*".,;:!?", "a"])).map("".join)))
    def assert_matches_tokenizer(words):
        expected = [
            tokenizer.encode(word, add_special_tokens=False).ids for word in words
        ]
        assert (
            encoder.encode_words(pa.array(words, pa.string())).to_pylist() == expected
        )

    assert_matches_tokenizer()


def test_sample_corpus_packs_into_minimum_number_of_sequences(spark, tables):
    packed = packed_pieces(spark, tables).collect()
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(tables, "documents")
    ]
    expected = [
        (*piece, zlib.crc32(ids)) for *piece, ids in reference_chunks(rows, 4096)
    ]
    assert sorted(tuple(row)[:5] for row in packed) == sorted(expected)
    assert len(collect_validated_sequences(packed, 4096)) == math.ceil(
        sum(row.length for row in packed) / 4096
    )


def test_edge_case_rows_round_trip_through_packing(spark):
    packed_df = pack_pieces(
        tokenize_and_split(
            make_documents_df(spark, make_edge_case_rows()), 64, end_id=1
        ),
        64,
    )
    rows = packed_df.collect()
    assert Counter(tuple(row)[:5] for row in rows) == Counter(
        reference_chunks(make_edge_case_rows(), 64)
    )
    expected = {
        seq_id: b"".join(piece.ids for piece in pieces)
        for seq_id, pieces in collect_validated_sequences(rows, 64).items()
    }
    assert (
        dict(assemble_sequences(packed_df).select("sequence_id", "ids").collect())
        == expected
    )


def test_piece_exceeding_capacity_raises(spark):
    pieces = with_conflicting_columns(spark, pa.table({"doc_id": [9], "piece": [0]}))
    assert (
        pack_pieces(pieces.withColumn("length", pieces.doc_id), 9).first()["rank"]
        == "extra"
    )
    with pytest.raises(ValueError, match="between 1 and 8"):
        pack_pieces(pieces.withColumn("length", pieces.doc_id), 8)


def test_empty_table(spark):
    assert (
        pack_pieces(
            tokenize_and_split(make_documents_df(spark, []), 64, end_id=1), 64
        ).collect()
        == []
    )
