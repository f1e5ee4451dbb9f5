from collections import Counter, defaultdict

import numpy as np
import pytest

from fieldpost.llm.mixing import assign_schedules_round_robin, mix_by_curriculum
from fieldpost.llm.queries import curriculum_mix, build_training_mix
from fieldpost.operators import skew
from tests.llm.support import make_documents_df, make_edge_case_rows, generate_text
from tests.support import collect_sorted_rows, read_table_rows

SCHEDULES = {
    "fading": [4.0, 0.0],
    "steady": [2.0, 2.0, 2.0],
    "late": [0.0, 0.0, 3.0, 1.0],
}


@pytest.fixture(scope="module")
def three_sources(spark):
    docs = make_documents_df(
        spark,
        [(n, generate_text(n, 5 + n % 11), list(SCHEDULES)[n % 3]) for n in range(900)],
    )
    return docs, spark.createDataFrame(
        SCHEDULES.items(), "source string, weights array<double>"
    )


def reference_targets(sizes):
    """Compute per-source token targets by iteratively redistributing the excess budget of capped sources."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sources)
    }, {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped = {
            source: 2 * sizes[source]
            for source in shares
            if shares[source] > 2 * sizes[source]
        }
        if not capped:
            return targets | shares
        targets |= capped
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def test_source_totals_are_within_half_a_document_of_targets(spark, tables):
    word_counts = {
        row["doc_id"]: len(row["text"].encode().split())
        for row in read_table_rows(tables, "documents")
    }
    mix = curriculum_mix(spark, tables).collect()
    by_source = defaultdict(list)
    for row in mix:
        by_source[row.source].append(row)
    assert sorted((row.doc_id, row.size) for row in mix) == sorted(word_counts.items())
    assert all(row.taken in (0, row.size, 2 * row.size) for row in mix)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        rows = by_source[source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in rows
        )
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )


def test_cumulative_tokens_follow_schedule_integral(three_sources):
    mix = mix_by_curriculum(*three_sources, budget=1.2).collect()
    assert [row.position for row in mix] == sorted(row.position for row in mix)
    times = np.linspace(0, 1, 10_001)
    for source, weights in SCHEDULES.items():
        rows = [row for row in mix if row.source == source]
        integral = np.cumsum(np.interp(times, np.linspace(0, 1, len(weights)), weights))
        for step in range(0, 10_001, 500):
            cumulative_tokens = sum(
                row.size for row in rows if row.position <= times[step]
            )
            assert cumulative_tokens == pytest.approx(
                rows[0].target * integral[step] / integral[-1], abs=9
            )


def test_mix_is_independent_of_partitioning(three_sources, set_conf):
    docs, schedules = three_sources
    expected = collect_sorted_rows(
        mix_by_curriculum(docs, schedules), "doc_id", "epoch", "position"
    )
    set_conf("spark.sql.shuffle.partitions", 13)
    assert (
        collect_sorted_rows(
            mix_by_curriculum(docs.repartition(5), schedules),
            "doc_id",
            "epoch",
            "position",
        )
        == expected
    )


def test_skewed_sources_are_salted_when_broadcast_is_disabled(
    three_sources, set_conf, monkeypatch
):
    expected = collect_sorted_rows(
        mix_by_curriculum(*three_sources), "doc_id", "epoch", "position"
    )
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    set_conf(skew.MAX_GROUP_ROWS_SETTING, 100)
    mix = mix_by_curriculum(*three_sources)
    assert "_salt" in mix._jdf.queryExecution().optimizedPlan().toString()
    assert collect_sorted_rows(mix, "doc_id", "epoch", "position") == expected


def test_oversized_budget_stops_at_max_epochs_and_skips_unscheduled_sources(
    three_sources,
):
    docs, schedules = three_sources
    mix = mix_by_curriculum(
        docs, schedules.filter("source != 'late'"), budget=10, max_epochs=3
    )
    assert Counter(row.doc_id for row in mix.collect()) == {
        n: 3 for n in range(900) if n % 3 != 2
    }


def test_edge_case_rows(spark):
    mix = build_training_mix(
        make_documents_df(spark, make_edge_case_rows()), keep_unused=True
    )
    assert "Python" not in mix._jdf.queryExecution().executedPlan().toString()
    first_epoch_rows = [row for row in mix.collect() if not row.epoch]
    assert Counter(
        (row.doc_id, row.text, row.source) for row in first_epoch_rows
    ) == Counter(make_edge_case_rows())
    assert {row.source: row.target for row in first_epoch_rows} == pytest.approx(
        reference_targets({row.source: row.source_size for row in first_epoch_rows})
    )
    assert all(
        (row.copies, row.position) == (0, None)
        for row in first_epoch_rows
        if row.doc_id in (901, 902, 903)
    )
    assert all(
        row["row"] == row["a.b"] == row["draw"] == "extra" for row in first_epoch_rows
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_input_without_tokens_produces_empty_mix(spark, rows):
    docs = make_documents_df(spark, rows)
    assert (
        mix_by_curriculum(docs, assign_schedules_round_robin(docs, [(1, 1)])).count()
        == 0
    )
