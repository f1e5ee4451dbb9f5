"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from datetime import datetime

import pytest

from fieldpost.jobs import JOBS
from fieldpost.operators import skew
from fieldpost.plans import reports
from fieldpost.plans.analytics.incremental import IncrementalSummary
from fieldpost.plans.feed.refresh import refresh_lines
from fieldpost.plans.ingest.merging import merge_lines
from fieldpost.schema import REQUEST_FIELDS
from fieldpost.sources.tables import read_lines, read_table
from tests.delivered_files import build_csv, write_landing_files
from tests.support import (
    sort_rows,
    make_lines_df,
    with_row_ids,
    collect_sorted_rows,
    count_shuffled_rows,
    capture_stages,
    write_tables,
)


@pytest.fixture
def plan_of(spark, tables, capsys):
    def explain(job_name):
        JOBS[job_name](spark, tables).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "division_summary",
        "rep_bodies",
        "field_hierarchy_summary",
        "status_at_run_dates",
    ],
)
def test_plan_has_no_python_udf_cross_join_or_expand(plan_of, name):
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop|Expand", plan_of(name)
    )


def test_division_summary_prunes_unused_columns(plan_of):
    scanned_columns = {
        column
        for schema in re.findall("ReadSchema: (.*)", plan_of("division_summary"))
        for column in re.findall(r"(\w+):", schema)
    }
    assert scanned_columns == {
        "affiliate",
        "division_code",
        "division_name",
        "rep_code",
        "doctor_code",
        "request_id",
        "status",
        "rto_reason",
    }


@pytest.mark.parametrize(
    ("name", "condition"),
    [
        ("addressable_area_lines", "Not(EqualTo(area_mgr_email,0))"),
        ("open_request_aging", "In(status"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan_of, name, condition):
    assert condition in re.search("PushedFilters: .*", plan_of(name)).group()


def test_spark_job_count_does_not_grow_with_recipient_count(spark, tmp_path, run):
    def count_spark_jobs(n_managers):
        lines = with_row_ids(
            {"area_mgr_code": code, "area_mgr_email": "m@example.com"}
            for code in range(n_managers)
        )
        spark.sparkContext.setLocalProperty(
            "spark.jobGroup.id", f"{n_managers} managers"
        )
        reports.area_packet(
            spark, write_tables(tmp_path / str(n_managers), request_lines=lines), run
        )
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(
                f"{n_managers} managers"
            )
        )

    assert 0 < count_spark_jobs(200) <= count_spark_jobs(2) + 1


@pytest.mark.parametrize(
    ("name", "scans"), [("rep_digest", 2), ("area_packet", 2), ("division_packet", 3)]
)
def test_report_scans_lines_expected_number_of_times(spark, tables, run, name, scans):
    n_input_records = sum(
        stage.inputRecords()
        for stage in capture_stages(spark, lambda: JOBS[name](spark, tables, run))
    )
    assert n_input_records // read_lines(spark, tables).count() == scans


def test_incremental_load_shuffle_does_not_grow_with_history(spark, out):
    summary = IncrementalSummary(spark, str(out))

    def apply_load(load_no, request_ids):
        summary.apply(
            load_no,
            make_lines_df(
                spark,
                *({"division_code": 1, "request_id": str(n)} for n in request_ids),
            ),
        )

    apply_load(1, range(1_000))
    baseline_shuffled_rows = count_shuffled_rows(
        spark, lambda: apply_load(2, range(990, 1_010))
    )
    apply_load(3, range(10_000))
    assert (
        0
        < count_shuffled_rows(spark, lambda: apply_load(4, range(9_990, 10_010)))
        <= 1.3 * baseline_shuffled_rows
    )
    assert collect_sorted_rows(summary.history(), "n_raised") == [
        (1_000,),
        (1_010,),
        (10_000,),
        (10_010,),
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_refresh_does_not_shuffle_unchanged_lines(spark, tmp_path, run, monkeypatch):
    request_ids = [*map(str, range(5_000)), *["2"] * 20, None, None]
    lines = with_row_ids(
        {"request_id": request_id, "item_code": "a", "dispatch_date": "1/2/2025"}
        for request_id in request_ids
    )
    base_update = {
        "update_id": 1,
        "item_code": "a",
        "status": "Delivered",
        "changed_at": datetime(2025, 1, 30),
    }
    updates = [
        {**base_update, "request_id": request_id}
        for request_id in ("1", "2", "only in the feed", None)
    ]
    tables = write_tables(tmp_path / "in", request_lines=lines, status_updates=updates)
    extract_df = make_lines_df(
        spark,
        *(
            {"request_id": request_id, "item_code": "a"}
            for request_id in ("1", "3", "new")
        ),
    )
    extract_df = extract_df.selectExpr(
        "*", "1L AS file_id", "row_id AS record_no"
    ).drop("row_id")
    master_df = read_lines(spark, tables)
    feed_df = read_table(spark, tables, "status_updates")
    results = []

    def run_refresh():
        results.append(
            collect_sorted_rows(refresh_lines(master_df, extract_df, feed_df, run, 7))
        )

    run_refresh()
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    assert count_shuffled_rows(spark, run_refresh) < len(lines) / 10
    assert results[0] == results[1] and len(results[0]) == len(lines) + 3


@pytest.mark.parametrize("broadcast_bytes", [skew.MAX_BROADCAST_BYTES, 0])
def test_refresh_scans_master_three_times_and_materializes_only_candidate_rows(
    spark, tmp_path, run, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    request_ids = [*map(str, range(5_000)), "2", None, "1"]
    lines = with_row_ids(
        {"request_id": request_id, "item_code": "a", "delivery_date": "soon"}
        for request_id in request_ids
    )
    lines += [lines[2], lines[3]]
    base_update = {
        "update_id": 1,
        "item_code": "a",
        "status": "Delivered",
        "changed_at": datetime(2025, 1, 30),
    }
    updates = [
        {**base_update, "request_id": request_id}
        for request_id in ("2", "only in the feed")
    ]
    updates += [
        {**base_update, "request_id": "3", "status": None},
        {**base_update, "request_id": "4", "changed_at": None},
    ]
    tables = write_tables(tmp_path / "in", request_lines=lines, status_updates=updates)
    extract_df = make_lines_df(
        spark,
        *(
            {"request_id": request_id, "item_code": "a"}
            for request_id in ("1", None, "new")
        ),
    )
    extract_df = extract_df.selectExpr(
        "*", "1L AS file_id", "row_id AS record_no"
    ).drop("row_id")
    master_df = read_lines(spark, tables)
    feed_df = read_table(spark, tables, "status_updates")
    actual = []

    def run_refresh():
        actual.extend(
            collect_sorted_rows(
                refresh_lines(master_df, extract_df, feed_df, run, 7),
                "row_id",
                "request_id",
                "delivery_date",
            )
        )

    stages = capture_stages(spark, run_refresh)
    assert sum(stage.inputRecords() for stage in stages) // len(lines) == 3
    assert sum(stage.outputRecords() for stage in stages) < len(lines) / 10
    retained_rows = [
        (line["row_id"], line["request_id"])
        for line in lines
        if line["request_id"] != "1"
    ]
    inserted_rows = [
        (5_004, "1", None),
        (5_005, "new", None),
        (5_006, "only in the feed", "2025-01-30"),
    ]
    assert actual == sort_rows(
        [
            *(
                (*line, "2025-01-30" if line[1] == "2" else "soon")
                for line in retained_rows
            ),
            *inserted_rows,
        ]
    )


def test_refresh_without_extracts_or_updates_returns_master_unchanged(
    spark, tmp_path, run
):
    tables = write_tables(
        tmp_path / "in",
        request_lines=with_row_ids([{"request_id": "1", "item_code": "a"}, {}]),
    )
    master_df = read_lines(spark, tables)
    feed_df = read_table(spark, tables, "status_updates")
    extract_df = (
        make_lines_df(spark)
        .selectExpr("*", "1L AS file_id", "row_id AS record_no")
        .drop("row_id")
    )
    assert collect_sorted_rows(
        refresh_lines(master_df, extract_df, feed_df, run, 7)
    ) == collect_sorted_rows(master_df)


def test_refresh_parses_many_small_extracts_in_few_tasks(
    spark, tmp_path, run, set_conf
):
    set_conf("spark.sql.files.maxPartitionBytes", 16 << 20)
    set_conf("spark.sql.files.minPartitionNum", 1)
    header = [field.header for field in REQUEST_FIELDS]
    line = [
        {"request_id": "1", "item_code": "a"}.get(field.name, "")
        for field in REQUEST_FIELDS
    ]
    contents = ["", *[build_csv([header, line, line])] * 99]
    extracts = write_landing_files(
        [{"file_id": n, "content": text} for n, text in enumerate(contents, 1)],
        tmp_path / "extracts",
    )
    stages = capture_stages(
        spark,
        lambda: JOBS["refresh_and_report"](
            spark, extracts, write_tables(tmp_path / "in"), run
        ),
    )
    assert max(stage.numTasks() for stage in stages) < 15
    assert collect_sorted_rows(
        read_lines(spark, f"{run.out}/refreshed"), "row_id", "request_id"
    ) == [(1, "1"), (2, "1")]
    assert collect_sorted_rows(
        spark.read.parquet(f"{run.out}/quarantine"), "file_id", "reason"
    ) == [(1, "missing_headers")]
    assert spark.conf.get("spark.sql.files.openCostInBytes").startswith(str(4 << 20))


def make_merge_inputs(spark, folder, master_request_ids, extract_records):
    lines = with_row_ids(
        {"request_id": request_id, "item_code": "a", "doctor_name": "x" * 50}
        for request_id in master_request_ids
    )
    master_df = read_lines(spark, write_tables(folder, request_lines=lines))
    extract_lines = (
        {"request_id": request_id, "item_code": "a", "quantity": file_id}
        for file_id, request_id in extract_records
    )
    extract_df = make_lines_df(spark, *extract_lines).selectExpr(
        "*", "quantity AS file_id", "row_id AS record_no"
    )
    return master_df, extract_df.drop("row_id")


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("first", [0, 20_000], ids=["replacing", "adding"])
def test_merge_io_is_unchanged_when_extract_exceeds_broadcast_threshold(
    spark, tmp_path, monkeypatch, first
):
    extract_records = [(1, str(first + offset)) for offset in range(0, 20_000, 20)]
    master_df, extract_df = make_merge_inputs(
        spark, tmp_path, map(str, range(20_000)), extract_records
    )

    def measure_merge_io():
        stages = capture_stages(
            spark,
            lambda: merge_lines(master_df, extract_df)
            .write.format("noop")
            .mode("append")
            .save(),
        )
        return sum(stage.inputRecords() for stage in stages), sum(
            stage.shuffleWriteRecords() for stage in stages
        )

    baseline_io = measure_merge_io()
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 10_000)
    assert measure_merge_io() == baseline_io and baseline_io[0] // 20_000 == 2
    merged_df = merge_lines(master_df, extract_df)
    assert count_shuffled_rows(spark, merged_df.collect) < len(extract_records) / 10


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    ("filter_bits", "broadcast_bytes"), [(21, 1 << 20), (1, 1 << 20), (1, 0)]
)
def test_merge_is_exact_when_bloom_filter_is_saturated(
    spark, tmp_path, monkeypatch, filter_bits, broadcast_bytes
):
    monkeypatch.setattr(skew, "_FILTER_WORD_BITS", filter_bits)
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    master_request_ids = [*map(str, range(600)), *["1", "599"] * 20, None, None]
    extract_records = [(1, str(n)) for n in range(-50, 300)] + [
        (2, "1"),
        (2, "-1"),
    ] * 20
    master_df, extract_df = make_merge_inputs(
        spark,
        tmp_path,
        master_request_ids,
        [*extract_records, (2, None), (None, "2"), (None, "400")],
    )
    latest_file_by_request = {
        request_id: file_id for file_id, request_id in extract_records
    }
    expected = [
        ("kept", row_id, 0)
        for row_id, request_id in enumerate(master_request_ids, 1)
        if request_id not in latest_file_by_request
    ]
    expected += [
        (
            "replaced" if request_id in master_request_ids else "added",
            file_id,
            record_no,
        )
        for record_no, (file_id, request_id) in enumerate(extract_records, 1)
        if file_id == latest_file_by_request[request_id]
    ]
    assert collect_sorted_rows(
        merge_lines(master_df, extract_df), "action", "origin_id", "record_no"
    ) == sort_rows(expected)


def test_validation_writes_both_tables_in_one_scan_without_buffering(
    spark, tables, run
):
    stages = capture_stages(spark, lambda: JOBS["line_validation"](spark, tables, run))
    n_lines = read_lines(spark, tables).count()
    assert (
        sum(stage.inputRecords() for stage in stages)
        == sum(stage.outputRecords() for stage in stages)
        == n_lines
    )
    assert {stage.peakExecutionMemory() for stage in stages} == {0}
