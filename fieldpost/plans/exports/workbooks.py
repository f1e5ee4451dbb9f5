"""Export standalone area and division workbooks, without messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, posexplode

from fieldpost.functions.mail import (
    attachment_folder,
    extract_workbook_number,
    extract_group_key,
)
from fieldpost.operators.layout import sheet_layout
from fieldpost.operators.ordering import paginate_rows
from fieldpost.operators.skew import HotGroups
from fieldpost.plans.reports.area import build_area_workbooks
from fieldpost.plans.reports.details import (
    AREA_DETAIL,
    AREA_SHEET_HEADINGS,
    DetailLayout,
)
from fieldpost.plans.reports.division import build_division_attachments
from fieldpost.plans.reports.messages import Attachments
from fieldpost.plans.reports.recipients import (
    filter_addressable_area_lines,
    get_reported_divisions,
)
from fieldpost.schema import AREA, DIVISION, INTEGER_COLUMNS, require_report_columns
from fieldpost.settings import Run
from fieldpost.sinks.workbooks import read_exported_workbooks
from fieldpost.sources.tables import read_lines
from fieldpost.storage import materialize, atomic_publish


def area_workbook_export(
    spark: SparkSession, tables: str, run: Run = Run()
) -> DataFrame:
    """Write one styled workbook of request lines per area manager, and return the file contents."""
    rows = _export_and_read_back(
        build_area_workbooks(read_lines(spark, tables), run), AREA, run
    )
    return rows.select(
        extract_group_key("file_name").alias("area_mgr_code"),
        "book_no",
        "sheet_row",
        *AREA_SHEET_HEADINGS,
    )


def division_workbook_export(
    spark: SparkSession, tables: str, run: Run = Run()
) -> DataFrame:
    """Write each division's lines to one or more styled workbooks, and return the file contents."""
    return _export_and_read_back(
        build_division_workbooks(read_lines(spark, tables), run), DIVISION, run
    ).drop("file_name")


def build_division_workbooks(lines: DataFrame, run: Run) -> Attachments:
    """Build the workbook attachments for the reported divisions, identified by division code only."""
    require_report_columns(lines, DIVISION)
    divisions = materialize(get_reported_divisions(lines)).withColumn(
        "label", lit("Division")
    )
    return build_division_attachments(lines, divisions)


def publish_workbooks(workbooks: Attachments, report: str, run: Run) -> DataFrame:
    """Overwrite the export folder for the run date, and return each workbook's ``file_name`` and ``n_rows``."""
    write = workbooks.writer(run)
    with atomic_publish(
        workbooks.lines.sparkSession, _workbook_export_path(report, run)
    ) as staging_path:
        return write(staging_path)


def _workbook_export_path(report: str, run: Run) -> str:
    """Return the export path, which is separate from the workbooks referenced by outbox messages."""
    return f"{run.out}/exports/{attachment_folder(report, run.as_of)}"


def _export_and_read_back(workbooks: Attachments, report: str, run: Run) -> DataFrame:
    spark = workbooks.lines.sparkSession
    run = run.placed(spark)
    publish_workbooks(workbooks, report, run)
    headings = workbooks.detail.headings
    rows = read_exported_workbooks(spark, _workbook_export_path(report, run), headings)
    typed_columns = [
        col(name).cast("bigint") if name in INTEGER_COLUMNS else name
        for name in headings
    ]
    return rows.select(
        "file_name",
        extract_workbook_number("file_name").alias("book_no"),
        "sheet_row",
        *typed_columns,
    )


def workbook_sheet_layout(
    spark: SparkSession, tables: str, run: Run = Run()
) -> DataFrame:
    """Compute the table range and column widths of every area workbook without writing it."""
    layouts = compute_workbook_layouts(
        filter_addressable_area_lines(read_lines(spark, tables)),
        "area_mgr_code",
        AREA_DETAIL,
        run,
    )
    return layouts.select("*", posexplode("widths").alias("index", "width")).select(
        "area_mgr_code",
        "book_no",
        (col("index") + 1).alias("column_no"),
        get(lit(list(AREA_SHEET_HEADINGS.values())), "index").alias("header"),
        "width",
        "n_rows",
        "table_range",
    )


def compute_workbook_layouts(
    lines: DataFrame, key: str, detail: DetailLayout, run: Run
) -> DataFrame:
    """Return ``n_rows``, ``table_range`` and ``widths`` for each ``key`` and ``book_no``."""
    paginated = paginate_rows(
        lines,
        HotGroups(lines, [key], run.sheet_rows),
        ["row_id"],
        run.sheet_rows,
        "book_no",
    )
    return sheet_layout(
        paginated, [key, "book_no"], detail.cells(lines, run.date_formats)
    )
