"""Report bursting steps that split the master table by recipient."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, count, lit, struct, to_json

from fieldpost.functions.text import key_to_text
from fieldpost.operators.filters import filter_present
from fieldpost.operators.groups import (
    collect_group_rows,
    first_row_per_group,
    render_html_table,
)
from fieldpost.operators.ordering import number_groups
from fieldpost.plans.exports.workbooks import (
    build_division_workbooks,
    publish_workbooks,
    compute_workbook_layouts,
)
from fieldpost.plans.reports.details import DIVISION_DETAIL, REP_DETAIL
from fieldpost.plans.reports.recipients import filter_addressable_area_lines
from fieldpost.schema import AREA, DIVISION, LINE_KEY
from fieldpost.settings import Run
from fieldpost.sources.tables import read_lines


def first_rep_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Return the name and email address from each rep's first line, with the rep's line count."""
    return first_row_per_group(
        read_lines(spark, tables), ["rep_code"], ["rep_name", "rep_email"], "row_id"
    )


def rep_item_lists(spark: SparkSession, tables: str, run: Run = Run()) -> DataFrame:
    """Collect each rep's requests, items and quantities in source order into a JSON array for other renderers."""
    row = struct(*LINE_KEY, "quantity")
    parts = collect_group_rows(
        read_lines(spark, tables), ["rep_code"], row, ["row_id"], run.message_rows
    )
    return parts.withColumn("rows", to_json("rows", {"ignoreNullFields": "false"}))


def rep_tables(spark: SparkSession, tables: str, run: Run = Run()) -> DataFrame:
    """Render each rep's lines as a complete HTML table with a header row."""
    lines = read_lines(spark, tables)
    columns = REP_DETAIL.cells(lines, run.date_formats)
    return render_html_table(lines, ["rep_code"], columns, ["row_id"], run.message_rows)


def ordered_area_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Return the line count for each area message, numbered in lexicographic key order."""
    keys = [lit(AREA).alias("report"), key_to_text("area_mgr_code").alias("group_key")]
    groups = (
        filter_addressable_area_lines(read_lines(spark, tables))
        .groupBy(*keys)
        .agg(count("*").alias("n_rows"))
    )
    return number_groups(groups, ["report"], ["group_key"])


def division_sheet_layouts(
    spark: SparkSession, tables: str, run: Run = Run()
) -> DataFrame:
    """Compute the table range and comma-separated column widths for each division worksheet."""
    lines = filter_present(read_lines(spark, tables), "division_code")
    layouts = compute_workbook_layouts(lines, "division_code", DIVISION_DETAIL, run)
    return layouts.withColumn(
        "widths", array_join(col("widths").cast("array<string>"), ",")
    )


def division_workbook_list(
    spark: SparkSession, tables: str, run: Run = Run()
) -> DataFrame:
    """Write the division workbooks and return each file's name and line count."""
    return publish_workbooks(
        build_division_workbooks(read_lines(spark, tables), run),
        DIVISION,
        run.placed(spark),
    )
