"""Tests for behavior the SQL definitions do not cover: estimates, sampling, persisted tables and reruns."""

from collections import defaultdict
from dataclasses import replace
from datetime import date

import pytest

from fieldpost.definitions import load_sql_definition
from fieldpost.functions.dates import DAY_FIRST
from fieldpost.plans import analytics, feed, quality
from fieldpost.plans.analytics.incremental import IncrementalSummary
from fieldpost.plans.analytics.items import estimate_reach, build_doctor_sketches
from fieldpost.plans.analytics.sampling import sample_requests
from fieldpost.plans.feed.upsert import apply_updates
from fieldpost.plans.quality.cleaning import first_copies
from fieldpost.sinks.outbox import read_outbox
from fieldpost.sources.tables import read_lines, read_table
from tests.support import (
    make_lines_df,
    with_row_ids,
    query_duckdb,
    collect_sorted_rows,
    read_table_rows,
    write_tables,
)


def test_approx_doctor_reach_is_close_to_exact_counts(spark, any_tables, run):
    sql = f"""
        SELECT item_code, coalesce(division_code::TEXT, 'all'), coalesce(period, 'all'),
               count(*), count(DISTINCT doctor_code)
        FROM (SELECT *, coalesce(strftime(request_date, '%Y-%m'), 'unknown') AS period
              FROM ({load_sql_definition("dated_lines")}))
        WHERE item_code IS NOT NULL AND division_code IS NOT NULL AND doctor_code IS NOT NULL
        GROUP BY item_code, CUBE (division_code, period) ORDER BY ALL"""
    expected = [
        tuple(row.values()) for row in query_duckdb(any_tables, sql).to_pylist()
    ]
    estimated = collect_sorted_rows(
        analytics.approx_doctor_reach(spark, any_tables, run)
    )
    assert [row[:4] for row in estimated] == [row[:4] for row in expected]
    assert all(
        1 <= estimate[4] == pytest.approx(exact[4], rel=0.05, abs=1)
        for estimate, exact in zip(estimated, expected)
    )


def test_sketches_are_compact_and_mergeable_across_loads(spark):
    def make_sketches(first_doctor_id):
        columns = [
            "'I' AS item_code",
            "1 AS division_code",
            "DATE '2024-05-01' AS request_date",
            "string(id) AS doctor_code",
        ]
        return build_doctor_sketches(
            spark.range(first_doctor_id, first_doctor_id + 200_000).selectExpr(*columns)
        )

    assert len(make_sketches(0).first().doctors) < 9_000
    estimates = [
        row.approx_doctors
        for row in estimate_reach(
            make_sketches(0).union(make_sketches(100_000))
        ).collect()
    ]
    assert estimates == pytest.approx([300_000] * 4, rel=0.04)


def test_review_sample_is_complete_uniform_and_deterministic(spark, any_tables, run):
    requests = defaultdict(lambda: defaultdict(list))
    for line in read_table_rows(any_tables, "request_lines"):
        if line["division_code"] is not None and line["request_id"] is not None:
            requests[line["division_code"]][line["request_id"]].append(
                (line["row_id"],)
            )
    sample = collect_sorted_rows(analytics.review_sample(spark, any_tables, run))

    assert [row[:2] for row in sample] == [
        (code, n + 1)
        for code in sorted(requests)
        for n in range(min(20, len(requests[code])))
    ]
    assert all(
        sizes == [len(requests[code][request]), len(requests[code])]
        for code, _, request, *sizes in sample
    )
    ranks = [
        (sorted(requests[code]).index(request) + 0.5) / population
        for code, _, request, _, population in sample
    ]
    assert sum(ranks) / len(ranks) == pytest.approx(0.5, abs=1.2 / len(ranks) ** 0.5)
    sampled_lines_df = spark.read.parquet(f"{run.out}/sampled_lines")
    assert collect_sorted_rows(sampled_lines_df, "row_id") == sorted(
        row_id for code, _, request, *_ in sample for row_id in requests[code][request]
    )
    assert (
        collect_sorted_rows(
            sample_requests(read_lines(spark, any_tables).repartition(5), 20, seed=0)
        )
        == sample
    )


def test_incremental_summary_resumes_skips_applied_loads_and_rejects_out_of_order_loads(
    spark, out
):
    def make_load(*statuses):
        return make_lines_df(
            spark,
            *(
                {"division_code": 1, "request_id": "R", "status": status}
                for status in statuses
            ),
        )

    IncrementalSummary(spark, str(out)).apply(1, make_load("Delivered"))
    resumed = IncrementalSummary(spark, str(out))
    resumed.apply(1, make_load("Return"))
    resumed.apply(2, make_load())
    resumed.apply(4, make_load("Return", "Delivered"))
    with pytest.raises(ValueError, match="out of turn"):
        resumed.apply(3, make_load())
    history = collect_sorted_rows(
        resumed.history(), "load_no", "n_raised", "n_delivered", "n_returned"
    )
    assert history == [(1, 1, 1, 0), (2, 1, 1, 0), (4, 1, 1, 1)]


def test_rerun_with_day_first_format_overwrites_clean_table(spark, tmp_path, run, out):
    tables = write_tables(
        tmp_path / "in",
        request_lines=with_row_ids(
            [{"request_date": "03/04/2025", "sku_name": " kept "}]
        ),
    )
    quality.clean_request_lines(spark, tables, run)
    quality.clean_request_lines(spark, tables, replace(run, date_formats=(DAY_FIRST,)))
    clean_df = spark.read.parquet(f"{out}/clean_lines")
    assert collect_sorted_rows(clean_df, "period", "request_text", "sku_name") == [
        ("2025-04", "03-Apr-2025", " kept ")
    ]


def test_every_line_is_either_accepted_or_quarantined_unchanged(
    spark, awkward_tables, run
):
    lines_df = read_lines(spark, awkward_tables)
    invalid_ids_df = (
        quality.line_validation(spark, awkward_tables, run).select("row_id").distinct()
    )
    accepted_df, quarantined_df = (
        spark.read.parquet(f"{run.out}/validated_lines/verdict={v}")
        for v in ("accepted", "quarantined")
    )
    assert collect_sorted_rows(quarantined_df, "row_id") == collect_sorted_rows(
        invalid_ids_df
    )
    assert collect_sorted_rows(
        accepted_df.union(quarantined_df), *lines_df.columns
    ) == collect_sorted_rows(lines_df)


def test_deduplication_is_idempotent(spark, awkward_tables, run):
    quality.deduplicate_lines(spark, awkward_tables, run)
    assert set(
        collect_sorted_rows(
            first_copies(spark.read.parquet(f"{run.out}/distinct_lines")), "n_copies"
        )
    ) == {(1,)}


def test_status_upsert_is_idempotent(spark, awkward_tables, run):
    feed.upsert_status_updates(spark, awkward_tables, run)
    first_upsert_df = spark.read.parquet(f"{run.out}/current_lines")
    second_upsert_df = apply_updates(
        first_upsert_df,
        read_table(spark, awkward_tables, "status_updates"),
        date(2025, 1, 25),
    )
    assert collect_sorted_rows(second_upsert_df.drop("action")) == collect_sorted_rows(
        first_upsert_df.drop("action")
    )


def test_each_rep_with_changes_has_one_digest_after_rerun(spark, awkward_tables, run):
    feed.rep_change_digest(spark, awkward_tables, run)
    changes_df = feed.rep_change_digest(spark, awkward_tables, run)
    rep_counts_df = changes_df.groupBy(changes_df.rep_code.cast("string")).count()
    assert collect_sorted_rows(
        read_outbox(spark, f"{run.out}/outbox"), "group_key", "n_rows"
    ) == collect_sorted_rows(rep_counts_df)
