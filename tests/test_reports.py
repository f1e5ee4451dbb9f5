import re
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from fieldpost.plans import feed, reports
from fieldpost.plans.reports import runs
from fieldpost.plans.reports.messages import Attachments, MessageTemplate
from fieldpost.plans.reports.rep import publish_rep_digest
from fieldpost.plans.reports.summary import summarise_divisions, with_ordered_subtotals
from fieldpost.schema import MissingColumnsError
from fieldpost.sinks.outbox import read_outbox
from fieldpost.sources.tables import read_lines
from fieldpost.storage import HadoopPath, materialize
from tests.delivered_files import parse_workbook
from tests.support import (
    make_lines_df,
    with_row_ids,
    collect_sorted_rows,
    capture_stages,
    write_tables,
)

NORTH_DIVISION = {"affiliate": "A", "division_code": 8, "division_name": "North"}
MANAGER_FIELDS = {
    "area_mgr_code": 5,
    "area_mgr_email": "m@example.com",
    "area_code": "N/1",
}


def write_tables_with_lines(tmp_path, *lines):
    return write_tables(tmp_path / "tables", request_lines=with_row_ids(lines))


def read_run_outbox(spark, run):
    return read_outbox(spark, f"{run.out}/outbox")


def raise_connection_error(*_, **__):
    raise ConnectionError("the cluster went away")


def test_dispatched_count_includes_every_non_pending_status(spark):
    statuses = ["Out of stock", "Cancelled", "On hold", None]
    lines_df = make_lines_df(
        spark,
        *(
            {**NORTH_DIVISION, "request_id": str(status), "status": status}
            for status in statuses
        ),
    )
    assert collect_sorted_rows(
        summarise_divisions(lines_df), "n_raised", "n_dispatched"
    ) == [(4, 2)]


def test_split_request_counts_once_per_category_and_reasons_match_exactly(spark):
    status_reasons = [
        ("Delivered", None),
        ("Delivered", " - Incomplete Address"),
        ("Return", "Doctor refused to accept"),
    ]
    lines_df = make_lines_df(
        spark,
        *(
            {
                **NORTH_DIVISION,
                "request_id": "R",
                "status": status,
                "rto_reason": reason,
            }
            for status, reason in status_reasons
        ),
    )
    measures = ["n_raised", "n_delivered", "n_returned", "n_bad_address", "n_refused"]
    assert collect_sorted_rows(summarise_divisions(lines_df), *measures) == [
        (1, 1, 1, 1, 0)
    ]


def test_division_code_with_two_names_duplicates_counts_in_rows_and_subtotals(spark):
    base_line = {**NORTH_DIVISION, "status": "Delivered", "doctor_code": "D"}
    lines_df = make_lines_df(
        spark,
        {**base_line, "request_id": "1"},
        {**base_line, "request_id": "2", "division_name": "South"},
    )
    summary_df = with_ordered_subtotals(summarise_divisions(lines_df))
    assert collect_sorted_rows(
        summary_df, "position", "n_doctors", "n_raised", "n_delivered"
    ) == [(1, 1, 1, 2), (2, 1, 1, 2), (3, 2, 2, 4)]


def test_subtotal_follows_its_affiliate_rows(spark):
    lines_df = make_lines_df(
        spark,
        *(
            {**NORTH_DIVISION, "affiliate": affiliate, "division_code": code}
            for affiliate in ("A B", "A")
            for code in (999, 10, 2)
        ),
    )
    ordered_rows = collect_sorted_rows(
        with_ordered_subtotals(summarise_divisions(lines_df)),
        "position",
        "affiliate",
        "division_code",
    )
    assert [f"{affiliate}:{code}" for _, affiliate, code in ordered_rows[:5]] == [
        "A:2",
        "A:10",
        "A:999",
        "A Total:",
        "A B:2",
    ]


def test_counts_are_unaffected_by_duplicates_and_repartitioning(spark, awkward_tables):
    lines_df = read_lines(spark, awkward_tables)
    assert collect_sorted_rows(
        summarise_divisions(lines_df.union(lines_df).repartition(7))
    ) == collect_sorted_rows(summarise_divisions(lines_df))


def test_rep_digest_takes_recipient_from_first_line_and_drops_lines_without_rep(
    spark, tmp_path, run
):
    tables = write_tables_with_lines(
        tmp_path,
        {"rep_code": 1},
        {"rep_code": 1, "rep_email": "r@example.com"},
        {"rep_email": "x@example.com"},
    )
    [message] = reports.rep_digest(spark, tables, run).collect()
    assert (message.to_addr, message.disposition, message.hold_reason) == (
        None,
        "hold",
        "no_recipient",
    )
    assert (
        re.findall("<td>(.*?)</td>", message.html_body)
        == ([""] * 9 + ["-"] * 4 + ["", "-"]) * 2
    )


def test_long_digest_is_split_into_parts_without_data_loss(spark, awkward_tables, run):
    [full_message] = (
        reports.rep_digest(spark, awkward_tables, run)
        .filter("group_key = '1'")
        .collect()
    )
    reports.rep_digest(spark, awkward_tables, replace(run, message_rows=50))
    parts = (
        read_run_outbox(spark, run)
        .filter("group_key = '1'")
        .orderBy("part_no")
        .collect()
    )
    assert [part.subject for part in parts] == [
        f"{full_message.subject} (part {n} of 3)" for n in (1, 2, 3)
    ]
    assert (
        "".join(part.html_body[3:-4] for part in parts) == full_message.html_body[3:-4]
    )
    assert ({part.to_addr for part in parts}, sum(part.n_rows for part in parts)) == (
        {full_message.to_addr},
        full_message.n_rows,
    )


def test_million_line_rep_digest_is_one_message_built_by_multiple_tasks(spark, run):
    n_lines = 1_100_000
    columns = {
        name: lit(None).cast(dtype) for name, dtype in make_lines_df(spark).dtypes
    }
    permuted_id = col("id") * 7_919 % n_lines
    columns |= {"rep_code": lit(1), "row_id": permuted_id, "quantity": permuted_id}
    lines_df = materialize(spark.range(n_lines).withColumns(columns))
    stages = capture_stages(
        spark, lambda: publish_rep_digest(lines_df, MessageTemplate("Lines on"), run)
    )
    [message] = pq.read_table(f"{run.out}/outbox").to_pylist()
    assert (message["subject"], message["n_rows"]) == ("Lines on 2025-01-31", n_lines)
    row_template = (
        "<tr>"
        + "<td></td>" * 8
        + "<td>{}</td>"
        + "<td>-</td>" * 4
        + "<td></td><td>-</td></tr>"
    )
    body_matches = message["html_body"] == "".join(
        map(row_template.format, range(n_lines))
    )
    assert body_matches
    [chunking_stage] = [
        stage for stage in stages if stage.shuffleReadRecords() == n_lines
    ]
    assert (
        chunking_stage.numCompleteTasks() > 20
        and chunking_stage.shuffleWriteRecords() > 20
    )


def test_long_filename_is_not_truncated_and_overlong_filename_error_reports_keys(
    spark, tmp_path, run, out
):
    [message] = reports.area_packet(
        spark,
        write_tables_with_lines(tmp_path, {**MANAGER_FIELDS, "area_code": "x" * 200}),
        run,
    ).collect()
    assert (
        message.attachment_path.endswith(f" - {'x' * 200}_5.xlsx")
        and (out / message.attachment_path).is_file()
    )
    paths_before = set(out.rglob("*"))
    overlong_label_lines = [
        {**MANAGER_FIELDS, "area_mgr_code": code, "area_code": "x" * 225}
        for code in (6, 7)
    ]
    with pytest.raises(ValueError, match="area_mgr_code: 6, 7$"):
        reports.area_packet(
            spark,
            write_tables_with_lines(tmp_path, MANAGER_FIELDS, *overlong_label_lines),
            run,
        )
    assert set(out.rglob("*")) == paths_before


def test_interrupt_at_any_rename_keeps_outbox_and_workbooks_consistent(
    spark, tmp_path, run, out, monkeypatch
):
    def publish(manager_code):
        reports.area_packet(
            spark,
            write_tables_with_lines(
                tmp_path, {**MANAGER_FIELDS, "area_mgr_code": manager_code}
            ),
            run,
        )

    def make_interrupting_move(max_renames):
        remaining_renames = iter(range(max_renames))
        original_move = HadoopPath.move_to

        def move_or_interrupt(source, target):
            if next(remaining_renames, None) is None:
                raise KeyboardInterrupt
            original_move(source, target)

        return move_or_interrupt

    publish(0)
    for n_renames in range(6):
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(HadoopPath, "move_to", make_interrupting_move(n_renames))
            publish(n_renames or 99)
        outbox_rows = [
            row
            for path in out.glob("outbox/report=area/as_of=*")
            for row in pq.read_table(path).to_pylist()
        ]
        assert all((out / row["attachment_path"]).is_file() for row in outbox_rows)
        [message] = read_run_outbox(spark, run).collect()
        assert message.group_key == str(n_renames)
        assert list(out.glob("ABM_files_*/*")) == [out / message.attachment_path]


def test_overdue_and_change_digests_use_default_sender(spark, awkward_tables, run):
    reports.overdue_escalation_digest(spark, awkward_tables, run)
    feed.rep_change_digest(spark, awkward_tables, run)
    senders = set(collect_sorted_rows(read_run_outbox(spark, run), "report", "sender"))
    assert senders == {
        ("overdue", "desk@example.com"),
        ("rep_changes", "desk@example.com"),
    }


def test_unaddressable_lines_are_dropped_before_selecting_first_row(
    spark, tmp_path, run, out
):
    unaddressable_line = {
        **MANAGER_FIELDS,
        "area_mgr_email": "0",
        "zone_mgr_email": "z@example.com",
        "affiliate": "skipped",
    }
    tables = write_tables_with_lines(
        tmp_path,
        unaddressable_line,
        {**MANAGER_FIELDS, "zone_mgr_email": "0", "affiliate": "kept"},
    )
    [message] = reports.area_packet(spark, tables, run).collect()
    assert (message.to_addr, message.cc_addr, message.n_rows) == (
        "m@example.com",
        None,
        1,
    )
    _, rows = parse_workbook((out / message.attachment_path).read_bytes())
    assert [cells[0] for _, cells in rows] == ["kept"]


@pytest.mark.parametrize(
    "job", [reports.area_packet, reports.division_packet, reports.zone_packet]
)
def test_message_attachments_match_written_workbooks_and_row_counts(
    spark, awkward_tables, run, out, job
):
    job(spark, awkward_tables, replace(run, sheet_rows=40))
    messages = read_run_outbox(spark, run).collect()
    assert sorted(
        out / path for message in messages for path in message.attachments
    ) == sorted(out.glob("*_files_*/*"))
    for message in messages:
        row_counts = [
            len(parse_workbook((out / path).read_bytes())[1])
            for path in message.attachments
        ]
        assert (
            message.attachments[0],
            sum(row_counts),
            set(row_counts[:-1]) - {40},
        ) == (message.attachment_path, message.n_rows, set())


def test_rerun_removes_stale_workbooks_and_failed_run_leaves_output_unchanged(
    spark, tmp_path, run, out, monkeypatch
):
    reports.area_packet(
        spark,
        write_tables_with_lines(
            tmp_path, MANAGER_FIELDS, {**MANAGER_FIELDS, "area_mgr_code": 6}
        ),
        run,
    )
    reports.area_packet(spark, write_tables_with_lines(tmp_path, MANAGER_FIELDS), run)
    monkeypatch.setattr(Attachments, "write", raise_connection_error)
    with pytest.raises(ConnectionError):
        reports.area_packet(
            spark,
            write_tables_with_lines(tmp_path, {**MANAGER_FIELDS, "area_mgr_code": 7}),
            run,
        )
    assert collect_sorted_rows(read_run_outbox(spark, run), "group_key") == [("5",)]
    assert [path.name for path in out.glob("ABM_files_2025-01-31/*")] == [
        "Sample Request Raised - N_1_5.xlsx"
    ]


def test_all_missing_columns_are_reported_before_any_write(spark, tmp_path, run, out):
    tables = write_tables_with_lines(tmp_path, NORTH_DIVISION)
    path = f"{tables}/request_lines.parquet"
    pq.write_table(
        pq.read_table(path).drop_columns(
            ["division_name", "area_code", "zone_mgr_code"]
        ),
        path,
    )
    with pytest.raises(MissingColumnsError) as exc_info:
        reports.run_all_reports(spark, tables, run)
    assert exc_info.value.missing == ["area_code", "division_name"]
    assert not out.exists()


def test_restart_skips_completed_reports_unless_input_changed(
    spark, tmp_path, run, monkeypatch
):
    line = {**NORTH_DIVISION, **MANAGER_FIELDS, "rep_code": 1}
    tables = write_tables_with_lines(tmp_path, line)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(runs, "publish_division_packet", raise_connection_error)
        reports.run_all_reports(spark, tables, run)
    with monkeypatch.context() as patch:
        patch.setattr(runs, "publish_rep_digest", raise_connection_error)
        patch.setattr(runs, "publish_area_packet", raise_connection_error)
        totals = collect_sorted_rows(reports.run_all_reports(spark, tables, run))
    assert totals == [
        ("area", "send", 1, 1, 1),
        ("division", "hold", 1, 1, 1),
        ("rep", "hold", 1, 1, 0),
    ]
    updated_tables = write_tables_with_lines(tmp_path, line, line)
    assert collect_sorted_rows(
        reports.run_all_reports(spark, updated_tables, run, ["rep"])
    ) == [("rep", "hold", 1, 2, 0)]


def test_pilot_run_does_not_write_to_outbox(spark, awkward_tables, run, out):
    reports.pilot_run(spark, awkward_tables, run)
    assert [path.name for path in out.iterdir()] == ["pilot_messages"]


def test_pilot_report_messages_match_pilot_run(spark, awkward_tables, run, out):
    pilot_run_df = reports.pilot_run(spark, awkward_tables, run)
    columns = ["group_key", "to_addr", "n_rows"]
    for report_name in ("rep", "area", "zone", "division"):
        report_df = reports.pilot_report(spark, awkward_tables, run, report_name)
        assert (
            collect_sorted_rows(report_df, *columns)
            == collect_sorted_rows(
                pilot_run_df.filter(pilot_run_df.list_name == report_name), *columns
            )
            != []
        )
    assert not (out / "outbox").exists()


@pytest.mark.parametrize(
    ("job", "key"),
    [
        (reports.overdue_escalation_digest, "area_mgr_code"),
        (reports.zone_packet, "zone_mgr_code"),
    ],
)
def test_message_row_count_matches_job_output_per_recipient(
    spark, awkward_tables, run, job, key
):
    expected = {
        str(code): count
        for code, count in job(spark, awkward_tables, run)
        .groupBy(key)
        .count()
        .collect()
    }
    assert {
        message.group_key: message.html_body.count("<tr><td>")
        for message in read_run_outbox(spark, run).collect()
    } == expected
