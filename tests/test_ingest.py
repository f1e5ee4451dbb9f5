"""Tests that compare the file ingestion jobs against pure-Python reference parsers."""

from collections import defaultdict
from dataclasses import replace
from datetime import date

import pytest

from fieldpost.definitions import load_sql_definition
from fieldpost.plans import feed, ingest, reports
from fieldpost.plans.ingest.merging import RESULT_COLUMNS
from fieldpost.schema import (
    DIRECTORY_FIELDS,
    REPORTS,
    REQUEST_COLUMNS,
    get_required_fields,
)
from fieldpost.sources.tables import read_lines
from tests.delivered_files import (
    HEADERS,
    parse_delivered_lines,
    parse_file,
    write_landing_files,
    read_date,
    build_workbook,
)
from tests.support import (
    assert_matches_sql,
    sort_rows,
    with_row_ids,
    query_duckdb,
    collect_sorted_rows,
    read_table_rows,
    write_tables,
)


def read_keyed_lines(tables, table_name):
    lines = parse_delivered_lines(
        read_table_rows(tables, table_name), get_required_fields("division")
    )
    return [
        (get_line_key(line), line) for line in lines if None not in get_line_key(line)
    ]


def get_line_key(line):
    return line["request_id"], line["item_code"]


def write_stored_tables(tables, folder, lines, directory=()):
    config_tables = {
        name: read_table_rows(tables, name) for name in ("report_templates", "cc_rules")
    }
    return write_tables(
        folder,
        request_lines=with_row_ids(lines),
        division_directory=with_row_ids(directory),
        **config_tables,
    )


@pytest.mark.parametrize(
    ("report", "name"), [("rep", "rep_digest"), ("area", "area_packet")]
)
def test_report_from_workbooks_matches_sql_on_parsed_lines(
    spark, any_tables, tmp_path, run, report, name
):
    files = read_table_rows(any_tables, "request_workbooks")
    messages_df = getattr(reports, f"{name}_from_workbooks")(
        spark, write_landing_files(files, tmp_path / "in"), any_tables, run
    )
    reference_tables = write_stored_tables(
        any_tables,
        tmp_path / "stored",
        parse_delivered_lines(files, get_required_fields(report)),
    )
    assert_matches_sql(messages_df, reference_tables, load_sql_definition(name))
    assert ("unreadable", report) in collect_sorted_rows(
        spark.read.parquet(f"{run.out}/quarantine"), "reason", "report"
    )


def test_division_packet_from_csv_uses_latest_valid_directory(
    spark, any_tables, tmp_path, run
):
    csv_files = read_table_rows(any_tables, "request_csv_files")
    directory_files = read_table_rows(any_tables, "directory_workbooks")
    landing_dirs = write_landing_files(csv_files, tmp_path / "in"), write_landing_files(
        directory_files, tmp_path / "directories"
    )
    entries = parse_delivered_lines(directory_files, DIRECTORY_FIELDS, DIRECTORY_FIELDS)
    latest_entries = [
        entry for entry in entries if entry["file_id"] == entries[-1]["file_id"]
    ]
    reference_tables = write_stored_tables(
        any_tables,
        tmp_path / "stored",
        parse_delivered_lines(csv_files, get_required_fields("division")),
        latest_entries,
    )
    drafts_df = reports.division_packet_from_csv(spark, *landing_dirs, any_tables, run)
    assert_matches_sql(
        drafts_df, reference_tables, load_sql_definition("division_packet")
    )


def test_all_divisions_are_held_without_valid_directory(
    spark, awkward_tables, tmp_path, run
):
    landing_dirs = write_landing_files(
        read_table_rows(awkward_tables, "request_csv_files"), tmp_path / "in"
    ), write_landing_files([], tmp_path / "directories")
    drafts_df = reports.division_packet_from_csv(
        spark, *landing_dirs, awkward_tables, run
    )
    assert set(collect_sorted_rows(drafts_df, "disposition", "hold_reason")) == {
        ("hold", "not_in_directory")
    }


def test_header_check(spark, any_tables):
    expected = []
    for source, table in [
        ("csv", "request_csv_files"),
        ("workbook", "request_workbooks"),
    ]:
        first_id_by_content = {}
        for file in sorted(
            read_table_rows(any_tables, table), key=lambda file: file["file_id"]
        ):
            parsed = parse_file(file)
            header = set(parsed[0] if parsed else ()) - {None, ""}
            has_required_headers = [
                all(field.header in header for field in get_required_fields(report))
                for report in REPORTS
            ]
            missing = "|".join(sorted(set(HEADERS) - header))
            n_unknown = len(header - set(HEADERS))
            expected.append(
                (
                    source,
                    file["file_id"],
                    bool(parsed),
                    missing,
                    n_unknown,
                    *has_required_headers,
                    first_id_by_content.get(file["content"]),
                )
            )
            first_id_by_content.setdefault(file["content"], file["file_id"])
    assert (
        collect_sorted_rows(ingest.extract_header_check(spark, any_tables)) == expected
    )


def test_reconciliation(spark, any_tables):
    csv_rows, workbook_rows = (
        {
            key: (line["status"], line["quantity"], read_date(line["delivery_date"]))
            for key, line in read_keyed_lines(any_tables, name)
        }
        for name in ("request_csv_files", "request_workbooks")
    )
    expected = []
    for key in csv_rows.keys() | workbook_rows.keys():
        if csv_rows.get(key) != workbook_rows.get(key):
            difference = (
                "only_csv"
                if key not in workbook_rows
                else "only_workbook" if key not in csv_rows else "changed"
            )
            value_pairs = zip(
                csv_rows.get(key, [None] * 3), workbook_rows.get(key, [None] * 3)
            )
            expected.append(
                (*key, difference, *(value for pair in value_pairs for value in pair))
            )
    assert collect_sorted_rows(
        ingest.extract_reconciliation(spark, any_tables)
    ) == sort_rows(expected)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_merge(spark, any_tables, run):
    master = read_table_rows(any_tables, "request_lines")
    extract_by_key = defaultdict(list)
    for key, line in read_keyed_lines(any_tables, "request_csv_files"):
        extract_by_key[key].append(line)
    master_keys = set(map(get_line_key, master))
    merged = [
        ("master", line["row_id"], 0, "kept", line)
        for line in master
        if get_line_key(line) not in extract_by_key
    ]
    merged += [
        (
            "extract",
            line["file_id"],
            line["record_no"],
            "replaced" if key in master_keys else "added",
            line,
        )
        for key, lines in extract_by_key.items()
        for line in lines
        if line["file_id"] == lines[-1]["file_id"]
    ]
    expected = [
        (*lineage, *(line[name] for name in RESULT_COLUMNS[4:]))
        for *lineage, line in merged
    ]
    assert collect_sorted_rows(
        ingest.merge_extract_into_master(spark, any_tables, run)
    ) == sort_rows(expected)
    assert set(REQUEST_COLUMNS) < set(
        spark.read.parquet(f"{run.out}/merged_lines").columns
    )
    reasons = {
        reason
        for (reason,) in collect_sorted_rows(
            spark.read.parquet(f"{run.out}/merge_quarantine"), "reason"
        )
    }
    assert reasons == {"malformed", "missing_headers", "missing_key"}


def test_refresh_and_report_uses_merged_and_upserted_lines(
    spark, any_tables, tmp_path, run
):
    extract = read_keyed_lines(any_tables, "request_csv_files")
    latest_file_ids = {key: line["file_id"] for key, line in extract}
    master = sorted(
        read_table_rows(any_tables, "request_lines"), key=lambda line: line["row_id"]
    )
    merged = [line for line in master if get_line_key(line) not in latest_file_ids]
    merged += [line for key, line in extract if line["file_id"] == latest_file_ids[key]]
    merged = with_row_ids(
        {name: line[name] for name in REQUEST_COLUMNS} for line in merged
    )
    other_tables = (
        "status_updates",
        "report_templates",
        "cc_rules",
        "division_directory",
    )
    other_tables = {name: read_table_rows(any_tables, name) for name in other_tables}
    merged_tables = write_tables(
        tmp_path / "merged", request_lines=merged, **other_tables
    )
    upserted = query_duckdb(
        merged_tables, load_sql_definition("upsert_status_updates")
    ).to_pylist()
    lines = []
    for line in sorted(
        upserted,
        key=lambda line: (line["row_id"] is None, line["row_id"], get_line_key(line)),
    ):
        iso_dates = {
            name: line[name] and line[name].isoformat()
            for name in ("dispatch_date", "delivery_date")
        }
        lines.append(
            (merged[line["row_id"] - 1] if line["row_id"] else {})
            | line
            | iso_dates
            | {"row_id": len(lines)}
        )
    reference_tables = write_tables(
        tmp_path / "refreshed", request_lines=lines, **other_tables
    )

    landing_dir = write_landing_files(
        read_table_rows(any_tables, "request_csv_files"), tmp_path / "in"
    )
    messages_df = feed.refresh_and_report(spark, landing_dir, any_tables, run)
    for report, name in {
        "rep": "rep_digest",
        "area": "area_packet",
        "division": "division_packet",
    }.items():
        columns = query_duckdb(reference_tables, load_sql_definition(name)).schema.names
        assert_matches_sql(
            messages_df.filter(messages_df.report == report).select(columns),
            reference_tables,
            load_sql_definition(name),
        )
    assert (
        read_lines(spark, f"{run.out}/refreshed").dtypes
        == read_lines(spark, any_tables).dtypes
    )
