import random
import statistics
from collections import Counter
from datetime import date
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, length, lit, repeat, spark_partition_id

from fieldpost.operators import groups, skew
from fieldpost.operators.components import connected_components
from fieldpost.operators.counts import Measure, count_measures
from fieldpost.operators.filters import filter_in, filter_not_in
from fieldpost.operators.groups import (
    collect_group_rows,
    first_row_per_group,
    build_recipient_list,
)
from fieldpost.operators.hierarchy import Hierarchy
from fieldpost.operators.layout import sheet_layout
from fieldpost.operators.ordering import sequence_rows
from fieldpost.operators.quantiles import histogram_median, histogram_percentiles
from fieldpost.operators.skew import HotGroups, broadcast_if_small, salted_join
from fieldpost.operators.versions import VersionedTable
from tests.support import make_df, sort_rows, collect_sorted_rows

nullable_small_ints = st.none() | st.integers(0, 4)


@pytest.fixture
def skewed(spark):
    """Return skewed rows and their DataFrame, with key 0 and the null key each holding a third of the rows."""
    rows = [((0, None, n % 40)[n % 3], n * 7919 % 601) for n in range(600)]
    return rows, make_df(spark, "key bigint, id bigint", rows).repartition(5)


@settings(max_examples=8, deadline=None)
@given(
    st.lists(
        st.tuples(nullable_small_ints, nullable_small_ints, nullable_small_ints),
        min_size=10,
        max_size=60,
    )
)
def test_count_measures_matches_set_based_distinct_counts(spark, rows):
    measures = [
        Measure("a", "a"),
        Measure("a_where_b", "a", col("b") > 1),
        Measure("b", "b"),
    ]
    expected = []
    for key in {row[0] for row in rows}:
        group = [row for row in rows if row[0] == key]
        value_sets = [
            {a for _, a, _ in group},
            {a for _, a, b in group if b and b > 1},
            {b for _, _, b in group},
        ]
        expected.append(
            (key, len(group), *(len(values - {None}) for values in value_sets))
        )
    df = make_df(spark, "key bigint, a bigint, b bigint", rows).repartition(3)
    assert collect_sorted_rows(
        count_measures(df, ["key"], measures, row_count="n")
    ) == sort_rows(expected)


def test_filters_with_nulls_and_empty_lists(spark):
    df = make_df(spark, "value string", [("a",), ("b",), (None,)])
    assert collect_sorted_rows(filter_in(df, "value", ["a", "A"])) == [("a",)]
    assert collect_sorted_rows(filter_in(df, "value", [])) == []
    assert collect_sorted_rows(filter_not_in(df, "value", ["a", None])) == [("b",)]
    assert collect_sorted_rows(filter_not_in(df, "value", [])) == [("a",), ("b",)]


def test_first_row_preserves_nulls_and_recipient_list_preserves_duplicates(spark):
    rows = [
        (1, 9, "b"),
        (1, 2, None),
        (1, 5, "b"),
        (1, 7, "a"),
        (2, 1, None),
        (None, 3, "c"),
    ]
    df = make_df(spark, "key bigint, row_id bigint, email string", rows).repartition(3)
    assert collect_sorted_rows(
        first_row_per_group(df, ["key"], ["email"], "row_id")
    ) == [(1, None, 4), (2, None, 1)]
    assert collect_sorted_rows(
        build_recipient_list(df, ["key"], "email", "row_id")
    ) == [(1, "b; a; b", 3), (2, "", 0)]


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    ("max_rows", "listed"),
    [(1000, 10), (50, 10), (50, 1)],
    ids=["none hot", "two hot", "list full"],
)
def test_sequence_rows_result_is_independent_of_hot_groups(
    skewed, monkeypatch, max_rows, listed
):
    monkeypatch.setattr(skew, "MAX_LISTED_GROUPS", listed)
    rows, df = skewed
    expected = []
    for key, group in groupby(sort_rows(rows), key=lambda row: row[0]):
        ids = [None, *(row_id for _, row_id in group), None]
        expected += [
            (key, ids[n], n, ids[n - 1], ids[n + 1]) for n in range(1, len(ids) - 1)
        ]
    result_df = sequence_rows(
        df, HotGroups(df, ["key"], max_rows), ["id"], {"before": "id"}, {"after": "id"}
    )
    assert (
        collect_sorted_rows(result_df, "key", "id", "position", "before", "after")
        == expected
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_large_groups_are_split_into_parts_of_max_rows(skewed):
    rows, df = skewed
    parts = collect_sorted_rows(
        collect_group_rows(df, ["key"], "id", ["id"], max_rows=64)
    )
    assert [(part_no, n_rows) for key, part_no, n_rows, _ in parts if key == 0] == [
        (1, 64),
        (2, 64),
        (3, 64),
        (4, 13),
    ]
    assert [(key, row_id) for key, _, _, ids in parts for row_id in ids] == sorted(
        row for row in rows if row[0] is not None
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_hot_group_is_collected_into_one_ordered_list_by_default(skewed):
    rows, df = skewed
    grouped_rows = collect_sorted_rows(collect_group_rows(df, ["key"], "id", ["id"]))
    assert len(grouped_rows) == len({key for key, _ in rows} - {None})
    assert [
        (key, row_id) for key, _, _, ids in grouped_rows for row_id in ids
    ] == sorted(row for row in rows if row[0] is not None)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_concat_group_texts_rejects_oversized_text_and_reports_keys(spark, monkeypatch):
    monkeypatch.setattr(groups, "MAX_TEXT_BYTES", 50)
    df = make_df(
        spark,
        "key bigint, id bigint",
        [(size, n) for size in (50, 51, 52) for n in range(size)],
    )
    with pytest.raises(ValueError, match="for key: 51, 52$"):
        groups.concat_group_texts(df, ["key"], {"text": lit("x")}, ["id"])
    parts_df = groups.concat_group_texts(
        df, ["key"], {"text": lit("x")}, ["id"], max_rows=50
    )
    assert collect_sorted_rows(
        parts_df.filter("key < 52"), "key", "part_no", "n_parts", length("text")
    ) == [(50, 1, 1, 50), (51, 1, 2, 50), (51, 2, 2, 1)]


def test_bloom_filter_keeps_all_matches_with_few_false_positives(spark):
    filtered_df = skew.bloom_filter_rows(
        spark.range(100_000), spark.range(0, 100_000, 100).select(col("id").cast("int"))
    )
    assert (
        filtered_df.filter("id % 100 = 0").count() == 1_000
        and filtered_df.count() < 1_010
    )


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    _, facts_df = skewed
    lookup_df = make_df(
        spark, "key bigint, name string", [(0, "x"), (0, "y"), (2, "z"), (None, "n")]
    )
    int_key_lookup_df = lookup_df.withColumn("key", col("key").cast("int"))
    joined_df = salted_join(
        facts_df, int_key_lookup_df, HotGroups(facts_df, ["key"]), ["id"], how
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        facts_df.join(lookup_df, "key", how)
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_salted_join_distributes_hot_key_across_partitions(spark, skewed):
    _, facts_df = skewed
    joined_df = salted_join(
        facts_df, spark.range(40).toDF("key"), HotGroups(facts_df, ["key"]), ["id"]
    )
    rows_per_partition = Counter(
        partition_id
        for key, partition_id in joined_df.select("key", spark_partition_id()).collect()
        if key == 0
    )
    assert max(rows_per_partition.values()) < 0.6 * rows_per_partition.total()


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    ("width", "join"), [(1, "BroadcastHashJoin"), (1 << 20, "SortMergeJoin")]
)
def test_broadcast_if_small_uses_measured_table_size(spark, capsys, width, join):
    lookup_df = spark.range(70).withColumn(
        "text", repeat(col("id").cast("string"), width)
    )
    spark.range(100).join(broadcast_if_small(lookup_df), "id").explain()
    assert join in capsys.readouterr().out


def test_sheet_layout_ignores_numeric_widths_and_supports_columns_beyond_z(spark):
    df = make_df(
        spark,
        "key bigint, n bigint, text string",
        [(1, 123456, "🩺🩺🩺"), (1, None, None)],
    )
    columns = {
        "Q": "n",
        "T": "text",
        **{chr(ord("a") + n): lit(None).cast("string") for n in range(25)},
    }
    [layout] = sheet_layout(df, ["key"], columns).collect()
    assert (layout.table_range, layout.widths[:3]) == ("A1:AA3", [3, 5, 3])


def test_histogram_quantiles_match_exact_quantiles(spark):
    rng = random.Random(3)
    values_by_key = {
        key: sorted(rng.randrange(-30, 30) for _ in range(key)) for key in range(1, 40)
    }
    rows = [(key, value) for key, values in values_by_key.items() for value in values]
    histogram_df = (
        make_df(spark, "key bigint, value bigint", rows).groupBy("key", "value").count()
    )
    medians_df = histogram_median(histogram_df, ["key"], "value", bin_width=7)
    assert dict(medians_df.collect()) == {
        key: statistics.median(values) for key, values in values_by_key.items()
    }
    p90_df = histogram_percentiles(histogram_df, ["key"], "value", {"p90": 90}).drop(
        "n_values"
    )
    assert dict(p90_df.collect()) == {
        key: values[(9 * key + 9) // 10 - 1] for key, values in values_by_key.items()
    }


def test_as_of_join_uses_latest_entry_and_does_not_forward_fill_nulls(spark):
    may, june = date(2024, 5, 1), date(2024, 6, 1)
    rows = [(1, may, 2, "corrected"), (1, may, 1, "typo"), (1, june, 0, None)]
    versions = VersionedTable(
        make_df(spark, "id bigint, since date, entry bigint, name string", rows),
        "id",
        "since",
        "entry",
    )
    facts_df = make_df(
        spark,
        "n bigint, who bigint, day date",
        [(1, 1, date(2024, 4, 30)), (2, 1, may), (3, 1, june), (4, 1, None)],
    )
    result_df = versions.attach(
        facts_df, HotGroups(facts_df, ["who"], 2), "day", {"then": "name"}, "n"
    )
    assert collect_sorted_rows(result_df, "n", "then") == [
        (1, None),
        (2, "corrected"),
        (3, None),
        (4, None),
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_connected_components_of_path_star_and_cycle_graphs(spark):
    path = random.Random(5).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((350, n) for n in range(300, 400)),
        (500, 501),
        (501, 502),
        (502, 500),
        (600, 600),
    ]
    roots = dict(
        connected_components(
            make_df(spark, "node bigint, other bigint", edges)
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        range(301, 400), 300
    ) | {501: 500, 502: 500}


@pytest.mark.usefixtures("as_on_a_cluster")
def test_hierarchy_matches_naive_ancestor_traversal(spark):
    rng = random.Random(7)
    parents = {n: n + 1 for n in range(70)} | {
        n: rng.choice([None, n, *range(100, 140)]) for n in range(100, 140)
    }
    path_into_cycle = rng.sample(range(200, 230), 30)
    parents |= dict(
        zip(path_into_cycle, [*path_into_cycle[1:], path_into_cycle[18]])
    ) | {300: 300, 301: 300}
    ancestor_paths = {node: [node] for node in parents}
    for path in ancestor_paths.values():
        while parents[path[-1]] in parents and parents[path[-1]] not in path:
            path.append(parents[path[-1]])

    nodes_df = make_df(spark, "node bigint, parent bigint", parents.items())
    hierarchy = Hierarchy(nodes_df)
    positions = collect_sorted_rows(hierarchy.places())
    assert [position[:4] for position in positions] == sorted(
        (node, len(path) - 1, path[-1], parents[path[-1]] in path)
        for node, path in ancestor_paths.items()
    )
    origins_df = nodes_df.selectExpr("node", "node AS origin")
    rollup_sums = dict(hierarchy.sum_up(origins_df, ["origin"]).collect())
    propagated_rows = collect_sorted_rows(hierarchy.copy_up(origins_df))
    for node, *_, head in positions:
        descendants = sorted(
            origin for origin, path in ancestor_paths.items() if node in path
        )
        assert (
            rollup_sums[head],
            [origin for ancestor, origin in propagated_rows if ancestor == head],
        ) == (sum(descendants), descendants)
