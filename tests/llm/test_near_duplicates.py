import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldpost.llm import order_minhash
from fieldpost.llm.near_duplicates import (
    OrderMinHash,
    drop_near_duplicates,
    near_duplicate_classes,
)
from fieldpost.llm.order_minhash import (
    has_alignment,
    shingle_texts,
    compute_band_keys,
    find_spanning_edges,
)
from fieldpost.llm.queries import near_duplicates
from fieldpost.operators import skew
from tests.llm.support import make_documents_df, make_edge_case_rows, generate_text
from tests.support import sort_rows, collect_sorted_rows, read_table_rows

SEQUENCES = st.lists(st.integers(0, 4), min_size=1, max_size=14)


def reference_similarity(left, right):
    """Return matches divided by alignment length, using the full longest common subsequence DP table."""
    row = np.zeros(len(right) + 1, int)
    right = np.array(right)
    for item in left:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + (right == item)))
    return Fraction(int(row[-1]), len(left) + len(right) - int(row[-1]))


def reference_classes(rows):
    """Map each document to its near-duplicate class by brute-force pairwise comparison."""
    words = {doc_id: text.lower().split() for doc_id, text in rows}
    shingles = {
        n: [hash(tuple(doc[i : i + 5])) for i in range(max(len(doc) - 4, 1))]
        for n, doc in words.items()
    }
    shingle_sets, classes = {n: set(hashes) for n, hashes in shingles.items()}, {
        n: n for n in words
    }
    for left, right in combinations(words, 2):
        if classes[left] == classes[right] or shingle_sets[left].isdisjoint(
            shingle_sets[right]
        ):
            continue
        is_candidate = sum(
            shingle in shingle_sets[right] for shingle in shingles[left]
        ) >= 0.79 * len(shingles[left])
        if is_candidate and reference_similarity(
            shingles[left], shingles[right]
        ) >= Fraction(4, 5):
            merged_ids = {classes[left], classes[right]}
            classes = {
                n: min(merged_ids) if class_id in merged_ids else class_id
                for n, class_id in classes.items()
            }
    return classes


def apply_random_edits(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for edit in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [f"new{seed}x{edit}"]
    return " ".join(words)


@settings(max_examples=500, deadline=None)
@given(SEQUENCES, SEQUENCES, st.integers(1, 10))
def test_banded_alignment_matches_full_alignment(left, right, threshold_tenths):
    expected = reference_similarity(left, right) >= Fraction(threshold_tenths, 10)
    assert (
        has_alignment(np.array(left), np.array(right), threshold_tenths / 10)
        == expected
    )


def test_band_collision_rate_reflects_similarity_order_and_repetition():
    words = generate_text(1, 400).split()
    texts = [words, words[:360], words[200:] + words[:200], words * 2]
    keys = compute_band_keys(
        *shingle_texts(pa.array(map(" ".join, texts)), 5), bands=1_000, sampled=3
    )
    truncated_rate, rotated_rate, repeated_rate = (keys[1:] == keys[0]).mean(axis=1)
    assert (truncated_rate, rotated_rate, repeated_rate) == pytest.approx(
        (0.9**3, 2 * 0.5**3, 0.5**3), abs=0.05
    )


def test_loose_similarity_bound_does_not_drop_edges(monkeypatch):
    texts = [
        np.arange(start, start + 100, dtype=np.uint32) for start in (0, 10, 20, 60)
    ]
    monkeypatch.setattr(order_minhash, "_INCIDENCE_CELLS", 20)
    assert find_spanning_edges(texts, [7, 8, 9, 10], 0.8) == {(8, 7), (9, 7)}


def test_short_near_duplicates_are_found_and_verified_by_alignment(spark):
    texts, expected = [], []
    for short_len, long_len, similar in [
        (8, 9, True),
        (9, 10, True),
        (12, 14, True),
        (7, 8, False),
        (8, 10, False),
    ]:
        for pair in range(200):
            words = generate_text(f"{short_len} {long_len} {pair}", long_len).split()
            expected += [len(texts), len(texts) if similar else len(texts) + 1]
            texts += [
                " ".join(words),
                " ".join(words[:short_len] if pair % 2 else words[-short_len:]),
            ]
    classes_df = near_duplicate_classes(make_documents_df(spark, enumerate(texts)))
    assert collect_sorted_rows(classes_df, "doc_id", "class_id") == list(
        enumerate(expected)
    )


def test_sample_corpus_classes_match_brute_force(spark, tables):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(tables, "documents")
    ]
    assert dict(
        collect_sorted_rows(near_duplicates(spark, tables), "doc_id", "class_id")
    ) == reference_classes(rows)


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    "search", [OrderMinHash(), OrderMinHash(bands=8, sampled=1, block_texts=2)]
)
def test_large_groups_transitive_chains_and_shared_passages(spark, search):
    original = generate_text("group", 150)
    passage = generate_text("passage", 80)
    chain = [generate_text("chain", 100)]
    for step in range(12):
        chain.append(apply_random_edits(chain[-1], 1, f"c{step}"))
    with_passage = [f"{passage} {generate_text(n, 12 + n)}" for n in range(25)]
    texts = [
        *[original] * 20,
        *(apply_random_edits(original, 1 + n % 5, n) for n in range(40)),
        *chain,
        *with_passage,
        *(f"{text} more" for text in with_passage[::2]),
    ]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    expected = reference_classes(list(enumerate(texts)))
    class_sizes = Counter(expected.values())
    actual = collect_sorted_rows(
        near_duplicate_classes(make_documents_df(spark, rows), search)
    )
    assert actual == [
        (doc_id, class_id, class_sizes[class_id])
        for doc_id, class_id in expected.items()
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_duplicate_rows_and_skewed_buckets_are_salted_when_broadcast_is_disabled(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    chain = [generate_text("chain", 100)]
    for step in range(12):
        chain.append(apply_random_edits(chain[-1], 1, f"c{step}"))
    docs = make_documents_df(
        spark,
        [*enumerate(chain), (50, generate_text("alone", 100)), *[(None, None)] * 30],
    )
    deduplicated_df = drop_near_duplicates(
        docs, OrderMinHash(bands=8, sampled=1, block_texts=2)
    )
    assert "_salt" in deduplicated_df._jdf.queryExecution().optimizedPlan().toString()
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [(None,), (0,), (50,)]


def test_edge_case_rows(spark):
    extra_rows = [
        (1, "Two  words"),
        (2, "two\nWORDS "),
        (3, "words two"),
        (4, apply_random_edits(generate_text("long", 30_000), 300, 0)),
    ]
    docs = make_documents_df(spark, make_edge_case_rows() + extra_rows)
    expected = [
        (901, 901, 3),
        (902, 901, 3),
        (903, 901, 3),
        (None, None, 1),
        (904, 4, 2),
        (4, 4, 2),
        (905, 905, 2),
    ]
    expected += [
        (905, 905, 2),
        (905, 905, 1),
        (-7, -7, 1),
        (1, 1, 2),
        (2, 1, 2),
        (3, 3, 1),
    ]
    assert collect_sorted_rows(near_duplicate_classes(docs)) == sort_rows(expected)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert [doc_id for (doc_id,) in collect_sorted_rows(deduplicated_df, "doc_id")] == [
        None,
        -7,
        1,
        3,
        4,
        901,
        905,
        905,
    ]


def test_empty_table(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []
