import random
from collections import defaultdict
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import pytest
from pyspark.sql.functions import spark_partition_id

from fieldpost.operators import similarity
from fieldpost.operators.similarity import find_similar_pairs
from fieldpost.plans.doctors import similar_doctor_names
from tests.support import make_df, collect_sorted_rows, read_table_rows


def bounded_edit_distance(a, b):
    """Return the Levenshtein distance if it is at most 2, otherwise a value of at least 3."""
    if abs(len(a) - len(b)) > 2:
        return 3
    previous_row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        current_row = [i]
        for j, char_b in enumerate(b, 1):
            current_row.append(
                min(
                    previous_row[j] + 1,
                    current_row[-1] + 1,
                    previous_row[j - 1] + (char_a != char_b),
                )
            )
        previous_row = current_row
    return previous_row[-1]


@pytest.mark.parametrize("crowded_above", [1000, 3])
def test_finds_all_pairs_regardless_of_bucket_split_threshold(spark, crowded_above):
    rng = random.Random(11)

    def apply_random_edits(text):
        for _ in range(rng.randrange(4)):
            index = rng.randrange(len(text) + 1)
            text = (
                text[:index]
                + rng.choice(["", "a", "b", "é", "🩺"])
                + text[index + rng.randrange(2) :]
            )
        return text

    base_names = [
        "",
        "a",
        "ab",
        "aba",
        "abéab",
        "aaaaaaa",
        "drmavsulethhulith",
        "careof" * 6,
    ]
    rows = [(n % 2, n, apply_random_edits(rng.choice(base_names))) for n in range(300)]
    pairs = [
        (rep_a, id_a, id_b, bounded_edit_distance(name_a, name_b))
        for (rep_a, id_a, name_a), (rep_b, id_b, name_b) in combinations(rows, 2)
        if rep_a == rep_b
    ]
    result_df = find_similar_pairs(
        make_df(spark, "rep bigint, id bigint, name string", rows),
        "rep",
        "id",
        "name",
        crowded_above,
    )
    assert collect_sorted_rows(result_df) == sorted(
        pair for pair in pairs if pair[3] <= 2
    )


def test_long_near_duplicate_names_need_few_bucket_splits(spark, monkeypatch):
    original_split, split_calls = similarity._cut, []
    monkeypatch.setattr(
        similarity, "_cut", lambda *args: split_calls.append(1) or original_split(*args)
    )
    infixes = ["same"] * 50 + [str(n * 7919 % 100_000) for n in range(150)]
    rows = [
        (1, row_id, "🩺x" * 500 + infix + "careof" * 200)
        for row_id, infix in enumerate(infixes)
    ]
    pairs = [
        (1, id_a, id_b, bounded_edit_distance(infix_a, infix_b))
        for (id_a, infix_a), (id_b, infix_b) in combinations(enumerate(infixes), 2)
    ]
    result_df = find_similar_pairs(
        make_df(spark, "rep bigint, id bigint, name string", rows), "rep", "id", "name"
    )
    assert collect_sorted_rows(result_df) == [pair for pair in pairs if pair[3] <= 2]
    assert 1 <= len(split_calls) <= 2


def test_similar_doctor_names_matches_brute_force_comparison(spark, any_tables):
    names, reps = {}, defaultdict(set)
    for line in sorted(
        read_table_rows(any_tables, "request_lines"), key=lambda line: line["row_id"]
    ):
        reps[line["doctor_code"]] |= {line["rep_code"]} - {None}
        if line["doctor_code"] is not None and line["doctor_name"] is not None:
            names.setdefault(line["doctor_code"], line["doctor_name"])
    normalised_names = {
        code: name.translate(str.maketrans(ascii_uppercase, ascii_lowercase, " ."))
        for code, name in names.items()
    }
    expected = [
        (a, b, names[a], names[b], distance, len(reps[a] & reps[b]))
        for a, b in combinations(
            sorted(code for code in names if normalised_names[code]), 2
        )
        if reps[a] & reps[b]
        and (
            distance := bounded_edit_distance(normalised_names[a], normalised_names[b])
        )
        <= 2
    ]
    assert expected
    assert collect_sorted_rows(similar_doctor_names(spark, any_tables)) == expected


def test_pairs_of_identical_names_are_distributed_across_partitions(spark, monkeypatch):
    captured_dfs, original_join = [], similarity._meet
    monkeypatch.setattr(
        similarity,
        "_meet",
        lambda *args: captured_dfs.append(original_join(*args)) or captured_dfs[-1],
    )
    names_df = make_df(
        spark,
        "rep bigint, id bigint, name string",
        [(1, n, "unknown") for n in range(2_000)],
    )
    assert find_similar_pairs(names_df, "rep", "id", "name").count() == 1_999_000
    [pairs_df] = captured_dfs
    assert (
        max(
            n_rows
            for _, n_rows in pairs_df.groupBy(spark_partition_id()).count().collect()
        )
        < 800_000
    )
