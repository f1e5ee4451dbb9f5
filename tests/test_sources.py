import os
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from fieldpost.schema import DATE, INTEGER, Field, MissingColumnsError
from fieldpost.sources.conform import conform_columns
from fieldpost.sources.extracts import ParsedExtracts
from fieldpost.sources.files import LARGE_FILE_SETTING, scan_files
from fieldpost.sources.workbooks import scan_workbooks, read_sheet_cells
from fieldpost.storage import concurrent_partition_writes
from tests.delivered_files import write_landing_files, build_sheet_xml, build_workbook
from tests.support import make_df, collect_sorted_rows, capture_stages

FIELDS = [
    Field("name", "Dr. `Name`"),
    Field("units", "Units", INTEGER),
    Field("day", "Day", DATE),
]
HEADER = "Dr. `Name`,Units,Day"
HEADER_ROW = build_sheet_xml([HEADER.split(",")])


def write_and_read_files(reader, spark, tmp_path, *contents):
    files = [
        {"file_id": file_id, "content": content}
        for file_id, content in enumerate(contents, 1)
    ]
    return reader(
        spark, write_landing_files(files, tmp_path / "in"), FIELDS, FIELDS[:2]
    )


def test_conform_columns_casts_values_and_fills_missing_columns_with_null(spark):
    raw_values = [
        "12",
        "-012.0",
        "12.5",
        "12.00",
        " 12",
        "+1",
        "1e3",
        "12\n",
        "9" * 20,
        "NA",
        " NA",
        "na",
    ]
    df = make_df(
        spark,
        "a bigint, b string, c string",
        [(n, value, value) for n, value in enumerate(raw_values)],
    )
    rows = collect_sorted_rows(
        conform_columns(df.toDF("row_id", "Units", "Dr. `Name`"), FIELDS, FIELDS[:2])
    )
    assert [name for _, name, _, _ in rows] == [
        None if value == "NA" else value for value in raw_values
    ]
    assert [units for _, _, units, _ in rows] == [12, -12] + [None] * 10
    assert {day for *_, day in rows} == {None}


def test_conform_columns_reports_all_missing_headers(spark):
    with pytest.raises(MissingColumnsError) as exc_info:
        conform_columns(
            make_df(spark, "row_id bigint, units string", []), FIELDS, FIELDS
        )
    assert exc_info.value.missing == ["Day", "Dr. `Name`", "Units"]


def test_parses_all_workbook_cell_types(spark, tmp_path):
    shared_strings_xml = '<si><t xml:space="preserve"> a </t></si><si><r><t>ri</t></r><r><t>ch</t></r><rPh><t>aid</t></rPh></si>'
    rows_xml = (
        '<row r="2"><c r="A2" t="s"><v>0</v></c><c r="C2" s="1"><v>45540</v></c></row>'
        '<row r="5"><c r="A5" t="s"><v>1</v></c><c r="B5"><f>1+1</f><v>2</v></c>'
        '<c r="C5" s="3"><v>45540.99</v></c></row>'
        '<row><c><v>0</v></c><c t="e"><v>#DIV/0!</v></c><c s="4"><v>45540</v></c></row>'
        '<row><c s="2"><v>45540</v></c><c><v>1.2E+3</v></c><c t="d"><v>2024-09-05T10:00:00</v></c></row>'
        '<row r="8"><c r="A8" t="str"><f>A1</f><v>N/A</v></c><c r="C8" s="1"/><c r="D8"><v>1</v></c></row>'
        '<row><c t="inlineStr"><is><t>a_x000D_b_x005F_x0041_</t></is></c><c/><c s="2"><v>59</v></c></row>'
        '<row><c t="b"><v>1</v></c><c><v>1.5</v></c><c s="1"><v>60</v></c></row>'
    )
    workbook_1904 = build_workbook(
        f'{HEADER_ROW}<row r="2"><c r="C2" s="1"><v>44078</v></c></row>', from_1904=True
    )
    assert collect_sorted_rows(
        write_and_read_files(
            scan_workbooks,
            spark,
            tmp_path,
            build_workbook(HEADER_ROW + rows_xml, shared_strings_xml),
            workbook_1904,
        ).lines()
    ) == [
        (1, 2, " a ", None, "2024-09-05"),
        (1, 5, "rich", 2, "2024-09-05"),
        (1, 6, "0", None, "45540"),
        (1, 7, "45540", 1200, "2024-09-05"),
        (1, 9, "a\rb_x0041_", None, "1900-02-28"),
        (1, 10, "TRUE", None, "60"),
        (2, 2, None, None, "2024-09-05"),
    ]


def test_invalid_workbook_is_quarantined_without_affecting_other_files(spark, tmp_path):
    # The corrupt files are synthetic test data.
    large_sheet_xml = build_sheet_xml([HEADER.split(","), *[["a", 1]] * 6000])
    files = [
        build_workbook(large_sheet_xml)[:500],
        build_workbook(large_sheet_xml + "<row><c>"),
        build_workbook(build_sheet_xml([[], HEADER.split(",")])),
        build_workbook(large_sheet_xml),
    ]
    extracts = write_and_read_files(scan_workbooks, spark, tmp_path, *files)
    assert collect_sorted_rows(extracts.lines().groupBy("file_id").count()) == [
        (4, 6000)
    ]
    assert collect_sorted_rows(extracts.quarantine(), "file_id", "reason") == [
        (1, "unreadable"),
        (2, "unreadable"),
        (3, "missing_headers"),
    ]


@pytest.mark.parametrize("large_above", [1000, 10**9])
def test_corruption_rejects_entire_workbook_regardless_of_size(
    spark, tmp_path, set_conf, large_above
):
    # The corrupt files are synthetic test data.
    set_conf(LARGE_FILE_SETTING, large_above)
    sheet_xml = build_sheet_xml([HEADER.split(","), *[["a", 1]] * 500])
    files = [
        build_workbook(sheet_xml).replace(b'"A400"', b'"B400"'),
        build_workbook(sheet_xml + "<c>"),
        build_workbook(sheet_xml),
        b"",
    ]
    extracts = write_and_read_files(scan_workbooks, spark, tmp_path, *files)
    assert collect_sorted_rows(
        extracts.quarantine(), "file_id", "record_no", "reason"
    ) == [(n, 0, "unreadable") for n in (1, 2, 4)]
    assert collect_sorted_rows(
        extracts.files().filter("reason IS NULL"), "file_id"
    ) == [(3,)]
    assert collect_sorted_rows(extracts.lines().groupBy("file_id").count()) == [
        (3, 500)
    ]


@pytest.mark.parametrize("reachable", [True, False])
def test_large_workbook_falls_back_to_content_only_if_path_is_unreachable(
    spark, tmp_path, set_conf, reachable
):
    set_conf(LARGE_FILE_SETTING, 1000)
    content = build_workbook(
        build_sheet_xml([HEADER.split(","), *(["a", n] for n in range(500))])
    )
    (tmp_path / "50% of 1+1.xlsx").write_bytes(content)
    column_overrides = (
        {"content": lit(b"")} if reachable else {"path": lit("other://store/a.xlsx")}
    )
    cells_df = read_sheet_cells(
        scan_files(spark, str(tmp_path)).withColumns(column_overrides), FIELDS[:2]
    )
    assert collect_sorted_rows(
        cells_df.filter("record_no > 0"), "record_no", "cells"
    ) == [(n + 2, ["a", str(n)]) for n in range(500)]


def test_parallel_read_from_path_matches_single_task_split_of_content(
    spark, tmp_path, set_conf
):
    # The corrupt files are synthetic test data.
    set_conf(LARGE_FILE_SETTING, 1000)
    large_sheet_xml = build_sheet_xml(
        [HEADER.split(","), *(["a", n] for n in range(500))]
    )
    sparse_sheet_xml = build_sheet_xml(
        [HEADER.split(","), [None, 1], ["a" * 9000, 2], [], ["a", None]]
    )
    unnumbered_sheet_xml = re.sub(r'<row r="\d+">', "<row>", large_sheet_xml)
    contents = [
        build_workbook(xml)
        for xml in (
            large_sheet_xml,
            sparse_sheet_xml,
            unnumbered_sheet_xml,
            HEADER_ROW,
            large_sheet_xml + "<c>",
        )
    ]
    contents += [
        build_workbook(large_sheet_xml).replace(b">old<", b">new<"),
        build_workbook(large_sheet_xml).replace(b'"A400"', b'<A400"'),
    ]
    for file_id, content in enumerate(contents, 1):
        (tmp_path / f"{file_id}__x.xlsx").write_bytes(content)
    files_df = scan_files(spark, str(tmp_path))
    from_path_df, from_content_df = (
        read_sheet_cells(source_df, FIELDS[:2])
        for source_df in (files_df, files_df.drop("path"))
    )
    assert sorted(map(str, from_path_df.collect())) == sorted(
        map(str, from_content_df.collect())
    )
    assert collect_sorted_rows(from_path_df.groupBy("file_id").count()) == list(
        enumerate([501, 5, 501, 1, 1, 501, 1], 1)
    )


def test_records_are_partitioned_by_kind_without_sorting(spark):
    records_df = spark.range(1000).withColumn(
        "kind", when(col("id") % 3 == 0, "note").otherwise("line")
    )
    assert {
        stage.peakExecutionMemory()
        for stage in capture_stages(spark, lambda: ParsedExtracts.store(records_df, []))
    } == {0}
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_concurrent_writers_conf_is_restored_only_after_last_context_exits(spark):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    first_context = concurrent_partition_writes(spark, 2)
    first_context.__enter__()
    with concurrent_partition_writes(spark, 2):
        first_context.__exit__(None, None, None)
        assert spark.conf.get(conf_key) == "3"
    assert spark.conf.get(conf_key) == "0"
