import email
import email.policy
import tracemalloc
import zipfile
from dataclasses import replace
from xml.etree import ElementTree

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, lit, sha2

from fieldpost.definitions import load_sql_definition
from fieldpost.operators.skew import MAX_GROUP_ROWS_SETTING
from fieldpost.plans import exports, reports
from fieldpost.plans.reports.details import AREA_SHEET_HEADINGS
from fieldpost.settings import MAX_SHEET_ROWS
from fieldpost.sinks.outbox import write_outbox
from fieldpost.sinks.workbooks import export_workbooks, read_exported_workbooks
from fieldpost.sinks.xlsx import count_data_rows
from fieldpost.sources.files import LARGE_FILE_SETTING
from tests.awkward import EDGE_CASE_STRINGS
from tests.delivered_files import HEADERS, parse_csv, parse_workbook
from tests.support import (
    assert_matches_sql,
    make_df,
    with_row_ids,
    collect_sorted_rows,
    count_shuffled_rows,
    capture_stages,
    read_table_rows,
    write_tables,
)

MANAGER_FIELDS = {"area_mgr_code": 5, "area_mgr_email": "m@example.com"}

# Synthetic strings containing characters that XML and CSV writers often fail to preserve.
EXPORT_EDGE_CASE_STRINGS = [
    *EDGE_CASE_STRINGS,
    "bell\x07",
    "nul\x00",
    "\x00first",
    "\uffff",
    "\ufeffmark",
    "_x0041_",
    "_x005F_x0041_",
    "]]>",
]


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    "name",
    [
        "area_workbook_export",
        "division_workbook_export",
        "workbook_sheet_layout",
        "area_mail_files",
    ],
)
def test_groups_over_row_limit_are_split_across_workbooks(
    spark, awkward_tables, run, name
):
    result_df = getattr(exports, name)(
        spark, awkward_tables, replace(run, sheet_rows=25)
    )
    assert_matches_sql(
        result_df,
        awkward_tables,
        load_sql_definition(name).replace(str(MAX_SHEET_ROWS), "25"),
    )


def test_edge_case_strings_round_trip_through_workbook_and_csv(spark, tmp_path, run):
    tables = write_tables(
        tmp_path / "in",
        request_lines=with_row_ids(
            {**MANAGER_FIELDS, "affiliate": text} for text in EXPORT_EDGE_CASE_STRINGS
        ),
    )
    workbook_rows = collect_sorted_rows(
        exports.area_workbook_export(spark, tables, run), "sheet_row", "affiliate"
    )
    assert [text for _, text in workbook_rows] == EXPORT_EDGE_CASE_STRINGS
    csv_rows = collect_sorted_rows(
        exports.division_csv_export(spark, tables, run), "line_no", "affiliate"
    )
    assert [text for _, text in csv_rows] == [
        text or None for text in EXPORT_EDGE_CASE_STRINGS
    ]


def test_workbook_has_styled_table_and_autofit_columns(spark, tmp_path, run, out):
    lines = [
        {**MANAGER_FIELDS, "affiliate": "=SUM(A1:A9)+10", "division_code": 10**15},
        MANAGER_FIELDS,
    ]
    exports.area_workbook_export(
        spark, write_tables(tmp_path / "in", request_lines=with_row_ids(lines)), run
    )
    [path] = out.glob("exports/ABM_files_2025-01-31/*")
    with zipfile.ZipFile(path) as archive:
        parts = {
            name: ElementTree.fromstring(archive.read(name))
            for name in archive.namelist()
        }
    sheet = parts["xl/worksheets/sheet1.xml"]
    table = parts["xl/tables/table1.xml"]

    assert {
        part.get("PartName")[1:]
        for part in parts["[Content_Types].xml"].findall("{*}Override")
    } <= parts.keys()
    assert [tab.get("name") for tab in parts["xl/workbook.xml"].find("{*}sheets")] == [
        "Data"
    ]
    assert (table.get("displayName"), table.get("ref")) == ("Table1", "A1:S3")
    assert [column.get("name") for column in table.find("{*}tableColumns")] == list(
        AREA_SHEET_HEADINGS.values()
    )
    assert table.find("{*}tableStyleInfo").attrib == {
        "name": "TableStyleLight13",
        "showRowStripes": "1",
        "showColumnStripes": "1",
    }
    assert [column.get("width") for column in sheet.find("{*}cols")][:3] == [
        "16",
        "14",
        "8",
    ]
    assert [
        sheet.find(f".//{{*}}c[@r='{cell_ref}']").get("t") for cell_ref in ("A2", "B2")
    ] == ["inlineStr", None]
    assert sheet.find(".//{*}f") is None
    [style_index] = {int(cell.get("s")) for cell in sheet.iterfind(".//{*}c")}
    assert parts["xl/styles.xml"].find("{*}cellXfs")[style_index][0].attrib == {
        "horizontal": "left",
        "vertical": "center",
    }


def test_csv_part_files_sorted_by_name_parse_to_ordered_division_lines(
    spark, awkward_tables, run, out, set_conf
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    exports.division_csv_export(spark, awkward_tables, run)
    files = [
        parse_csv(path.read_bytes().decode())
        for path in sorted(out.glob("exports/division_csv/division_key=2/*.csv"))
    ]
    lines = sorted(
        tuple(line.values())
        for line in read_table_rows(awkward_tables, "request_lines")
        if line["division_code"] == 2
    )
    assert len(files) > 1
    assert all(header == HEADERS for header, _ in files)
    expected = [
        ["" if value is None else str(value) for value in line[1:]] for line in lines
    ]
    assert [record for _, records in files for _, record in records] == expected


def test_mail_file_is_valid_mime_and_prevents_header_injection(
    spark, tmp_path, run, out
):
    # The address containing a line break simulates a header injection attempt.
    line = {
        **MANAGER_FIELDS,
        "area_mgr_email": " M@example.com ",
        "zone_mgr_email": "z@example.com,\r\nBcc: spy@example.com;",
    }
    exports.area_mail_files(
        spark,
        write_tables(tmp_path / "in", request_lines=with_row_ids([line, line])),
        run,
    )
    [path] = out.glob("mail/area_2025-01-31/*")
    message = email.message_from_bytes(path.read_bytes(), policy=email.policy.strict)
    assert (message["To"], message["Bcc"], message["Subject"]) == (
        "M@example.com",
        None,
        "Status on 2025-01-31",
    )
    assert message["Date"].datetime.date() == run.as_of
    assert message.get_body().get_content() == "<h></h>"
    [attachment] = message.iter_attachments()
    assert attachment.get_filename() == "Sample Request Raised - _5.xlsx"
    assert len(parse_workbook(attachment.get_content())[1]) == 2


def test_split_workbooks_are_attached_to_one_mail_file(spark, tmp_path, run, out):
    tables = write_tables(
        tmp_path / "in", request_lines=with_row_ids([MANAGER_FIELDS] * 17)
    )
    messages_df = exports.area_mail_files(spark, tables, replace(run, sheet_rows=2))
    assert collect_sorted_rows(
        messages_df, "area_mgr_code", "n_attachments", "n_rows"
    ) == [(5, 9, 17)]
    [path] = out.glob("mail/area_2025-01-31/*")
    assert (
        len(
            list(
                email.message_from_bytes(
                    path.read_bytes(), policy=email.policy.strict
                ).iter_attachments()
            )
        )
        == 9
    )


def test_recipients_and_subject_round_trip_through_email_parser(
    spark, tmp_path, run, out
):
    recipients = [f"Head.{number}@example.com" for number in range(80)]
    subject = " Cœur\u2028\x0b =?utf-8?q?x?=  😀: " + "long " * 40
    columns = "group_key string, to_addr string, cc_addr string, bcc_addr string, subject string, disposition string"
    rows = [
        (
            "1",
            "; ".join(["0", *recipients, " a@exam\nple.com ", recipients[0]]),
            "Cy <c@example.com>;;n/a",
            "b@x.org;d@x.org",
        ),
        ("2", "0; nobody", "c@example.com", None),
    ]
    rows = [(*row, f"{subject}\r\n", "send") for row in rows] + [
        ("3", "a@example.com", None, None, None, "hold")
    ]
    outbox_df = make_df(spark, f"{columns}, n_rows bigint", rows)
    write_outbox(outbox_df, str(tmp_path / "outbox"), "news", run.as_of)

    [decoded] = exports.export_run_as_mail(
        spark, str(tmp_path / "outbox"), run, ["news"]
    ).collect()
    [path] = out.glob("mail/news_2025-01-31/*")
    message = email.message_from_bytes(path.read_bytes(), policy=email.policy.strict)
    parsed_addresses = [
        [address.addr_spec for address in message[header].addresses]
        for header in ("To", "Cc", "Bcc")
    ]
    assert parsed_addresses == [
        [*recipients, "a@example.com", recipients[0]],
        ["c@example.com"],
        ["b@x.org", "d@x.org"],
    ]
    assert [decoded.to_addrs, decoded.cc_addrs, decoded.bcc_addrs] == list(
        map(",".join, parsed_addresses)
    )
    assert message["Subject"] == decoded.subject == subject
    assert max(map(len, path.read_bytes().splitlines())) <= 78
    skipped_df = spark.read.parquet(f"{out}/mail_skipped")
    assert collect_sorted_rows(skipped_df, "group_key", "reason") == [
        ("2", "no_recipient"),
        ("3", "hold"),
    ]


def test_all_missing_attachments_are_reported_before_any_file_is_written(
    spark, tmp_path, run, out
):
    lines = with_row_ids(
        {**MANAGER_FIELDS, "area_mgr_code": code} for code in (1, 2, 3)
    )
    reports.area_packet(spark, write_tables(tmp_path / "in", request_lines=lines), run)
    for path in out.glob("ABM_files_2025-01-31/*_[13].xlsx"):
        path.unlink()
    with pytest.raises(
        FileNotFoundError, match=r": ABM[^,]*_1\.xlsx, ABM[^,]*_3\.xlsx$"
    ):
        exports.export_run_as_mail(spark, f"{out}/outbox", run, ["area"])
    assert not list(out.glob("mail*"))


def test_layout_column_widths_match_written_sheets(spark, awkward_tables, run, out):
    exports.area_workbook_export(spark, awkward_tables, run)
    written_widths = []
    for path in out.glob("exports/ABM_files_2025-01-31/*"):
        with zipfile.ZipFile(path) as archive:
            columns = ElementTree.fromstring(
                archive.read("xl/worksheets/sheet1.xml")
            ).find("{*}cols")
        written_widths += [
            (
                int(path.stem.rpartition("_")[2]),
                int(column.get("min")),
                int(column.get("width")),
            )
            for column in columns
        ]
    layout_df = exports.workbook_sheet_layout(spark, awkward_tables)
    assert collect_sorted_rows(
        layout_df, "area_mgr_code", "column_no", "width"
    ) == sorted(written_widths)


def test_drafts_are_marked_unsent_and_held_messages_are_skipped(
    spark, awkward_tables, run, out
):
    drafts_df = reports.division_packet(spark, awkward_tables, run).filter(
        "disposition = 'draft'"
    )
    exports.export_run_as_mail(spark, f"{out}/outbox", run, ["division"])
    messages = [
        email.message_from_bytes(path.read_bytes())
        for path in out.glob("mail/division_2025-01-31/*")
    ]
    assert sorted(
        (message["X-Report-Key"],) for message in messages
    ) == collect_sorted_rows(drafts_df.filter("to_addr != ''"), "group_key")
    assert ("-1", "no_recipient") in collect_sorted_rows(
        spark.read.parquet(f"{out}/mail_skipped"), "group_key", "reason"
    )
    assert {message["X-Unsent"] for message in messages} == {"1"}


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("name", ["division_workbook_export", "area_mail_files"])
def test_exports_are_idempotent_under_task_retries(
    spark, awkward_tables, run, monkeypatch, name
):
    dataframe_class = type(spark.range(0))
    map_in_arrow = dataframe_class.mapInArrow

    def map_with_injected_failure(df, function, schema):
        def fail_first_attempt(batches):
            for batch in function(batches):
                yield batch
                if TaskContext.get().attemptNumber() == 0:
                    raise RuntimeError("the executor was lost")

        return map_in_arrow(df, fail_first_attempt, schema)

    monkeypatch.setattr(dataframe_class, "mapInArrow", map_with_injected_failure)
    assert_matches_sql(
        getattr(exports, name)(spark, awkward_tables, run),
        awkward_tables,
        load_sql_definition(name),
    )


def test_large_workbook_export_uses_bounded_task_memory(
    spark, out, set_conf, monkeypatch
):
    set_conf(MAX_GROUP_ROWS_SETTING, 10_000)
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 500)
    dataframe_class = type(spark.range(0))
    n_rows = 150_000
    memory_limit = 4 << 20
    map_in_arrow = dataframe_class.mapInArrow

    def map_with_memory_limit(df, function, schema):
        def check_peak_memory(batches):
            tracemalloc.start()
            yield from function(batches)
            current_bytes, peak_bytes = tracemalloc.get_traced_memory()
            tracemalloc.stop()
            if peak_bytes - current_bytes > memory_limit:
                raise MemoryError(f"a task held {peak_bytes - current_bytes} bytes")

        return map_in_arrow(df, check_peak_memory, schema)

    monkeypatch.setattr(dataframe_class, "mapInArrow", map_with_memory_limit)
    rows_df = spark.range(n_rows).withColumn("key", lit(1).cast("bigint"))
    groups_df = make_df(
        spark, "key bigint, file_name string, n_rows bigint", [(1, "a.xlsx", n_rows)]
    )
    columns = {"Digest": sha2(col("id").cast("string"), 512)}
    assert collect_sorted_rows(
        export_workbooks(
            rows_df, groups_df, "key", columns, "id", str(out), MAX_SHEET_ROWS
        )
    ) == [("a.xlsx", n_rows)]
    content = (out / "a.xlsx").read_bytes()
    assert len(content) > 2 * memory_limit and count_data_rows(content) == n_rows


@pytest.mark.parametrize("large_above", [10_000, 10**9])
def test_reading_workbooks_does_not_shuffle_file_contents(
    spark, out, set_conf, large_above
):
    set_conf(LARGE_FILE_SETTING, large_above)
    rows_df = spark.range(6000).selectExpr(
        "id", "id % 2 AS key", "if(id % 7 = 0, NULL, sha2(string(id), 256)) AS text"
    )
    groups_df = make_df(
        spark,
        "key bigint, file_name string, n_rows bigint",
        [(0, "0.xlsx", 3000), (1, "1.xlsx", 3000)],
    )
    export_workbooks(
        rows_df, groups_df, "key", {"Text": "text"}, "id", str(out), MAX_SHEET_ROWS
    )
    actual = []
    stages = capture_stages(
        spark,
        lambda: actual.extend(
            collect_sorted_rows(
                read_exported_workbooks(spark, str(out), {"text": "Text"})
            )
        ),
    )
    assert actual == collect_sorted_rows(
        rows_df.selectExpr("key || '.xlsx'", "id div 2 + 2", "text")
    )
    assert (
        sum(stage.shuffleWriteBytes() for stage in stages)
        < sum(path.stat().st_size for path in out.iterdir()) / 20
    )


@pytest.mark.parametrize("batch_rows", [1, 7, 10_000])
def test_small_workbooks_are_written_with_a_single_shuffle(
    spark, out, set_conf, batch_rows
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    # Key 0 has rows but no matching group, and key 10 has a group but no rows.
    rows_df = spark.range(100).selectExpr(
        "id", "id % 10 AS key", "repeat('<', id) AS text"
    )
    groups = [(key, f"{key}.xlsx", 10) for key in range(1, 11)]
    groups_df = make_df(spark, "key bigint, file_name string, n_rows bigint", groups)
    n_shuffled = count_shuffled_rows(
        spark,
        lambda: export_workbooks(
            rows_df, groups_df, "key", {"Text": "text"}, "id", str(out), 50
        ),
    )
    assert n_shuffled == rows_df.count() + len(groups)
    assert {path.name for path in out.iterdir()} == {name for _, name, _ in groups}
    expected = [(f"{n % 10}.xlsx", n // 10 + 2, "<" * n) for n in range(100) if n % 10]
    assert collect_sorted_rows(
        read_exported_workbooks(spark, str(out), {"text": "Text"})
    ) == sorted(expected)
