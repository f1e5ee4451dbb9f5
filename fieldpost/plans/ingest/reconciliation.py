"""Reconcile the source extracts for the division reports and the field reports."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct, when

from fieldpost.concurrency import run_concurrently
from fieldpost.operators.filters import filter_present
from fieldpost.schema import DIVISION, LINE_KEY, REQUEST_FIELDS, get_required_fields
from fieldpost.settings import Run
from fieldpost.sources.csv_files import csv_records
from fieldpost.sources.extracts import ParsedExtracts, RecordReader
from fieldpost.sources.tables import read_file_table, with_parsed_dates
from fieldpost.sources.workbooks import parse_workbook_records

COMPARED_COLUMNS = ("status", "quantity", "delivery_date")


def extract_reconciliation(
    spark: SparkSession, tables: str, run: Run = Run()
) -> DataFrame:
    """List the requests and items that differ between the CSV extract and the workbook extract."""
    fields = [
        field
        for field in REQUEST_FIELDS
        if field.name in (*LINE_KEY, *COMPARED_COLUMNS)
    ]

    def load_extract_lines(table: str, reader: RecordReader) -> DataFrame:
        records = reader(
            read_file_table(spark, tables, table), fields, get_required_fields(DIVISION)
        )
        return ParsedExtracts.store(records, fields).lines()

    csv_lines, workbook_lines = run_concurrently(
        spark,
        partial(load_extract_lines, "request_csv_files", csv_records),
        partial(load_extract_lines, "request_workbooks", parse_workbook_records),
    )
    return reconcile(csv_lines, workbook_lines, run.date_formats)


def reconcile(
    csv_lines: DataFrame, workbook_lines: DataFrame, formats: Sequence[str]
) -> DataFrame:
    """Compare each side's latest line per request and item. Dates are parsed, so format differences are ignored."""
    csv, workbook = col("csv"), col("workbook")
    latest_csv = _get_latest_lines(csv_lines, "csv", formats)
    joined = latest_csv.join(
        _get_latest_lines(workbook_lines, "workbook", formats), LINE_KEY, "full"
    )
    difference = (
        when(workbook.isNull(), "only_csv")
        .when(csv.isNull(), "only_workbook")
        .otherwise("changed")
    )
    values = [
        col(f"{side}.{name}").alias(f"{side}_{name}")
        for name in COMPARED_COLUMNS
        for side in ("csv", "workbook")
    ]
    return joined.filter(~csv.eqNullSafe(workbook)).select(
        *LINE_KEY, difference.alias("difference"), *values
    )


def _get_latest_lines(lines: DataFrame, side: str, formats: Sequence[str]) -> DataFrame:
    latest = max_by(struct(*COMPARED_COLUMNS), struct("file_id", "record_no"))
    return (
        with_parsed_dates(filter_present(lines, *LINE_KEY), formats)
        .groupBy(*LINE_KEY)
        .agg(latest.alias(side))
    )
