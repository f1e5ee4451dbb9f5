"""Row filters and column projections used by the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldpost.functions.lines import OPEN_STATUSES, WAITING_STATUSES
from fieldpost.operators.filters import filter_in, filter_not_in, filter_valid_recipient
from fieldpost.operators.routing import semi_join_groups
from fieldpost.plans.reports.details import (
    project_area_detail,
    project_division_detail,
    project_rep_detail,
)
from fieldpost.plans.reports.recipients import get_reported_divisions
from fieldpost.settings import Run
from fieldpost.sources.tables import read_lines


def rep_detail(spark: SparkSession, tables: str, run: Run = Run()) -> DataFrame:
    """Return all lines formatted for the rep digest."""
    return project_rep_detail(read_lines(spark, tables), run.date_formats)


def area_detail(spark: SparkSession, tables: str, run: Run = Run()) -> DataFrame:
    """Return all lines formatted for an area workbook."""
    return project_area_detail(read_lines(spark, tables), run.date_formats)


def division_detail(spark: SparkSession, tables: str, run: Run = Run()) -> DataFrame:
    """Return all lines formatted for a division workbook."""
    return project_division_detail(read_lines(spark, tables), run.date_formats)


def addressable_area_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Return lines with a valid area manager email address."""
    return filter_valid_recipient(read_lines(spark, tables), "area_mgr_email")


def open_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Return lines that are waiting, out of stock or in transit."""
    return filter_in(read_lines(spark, tables), "status", OPEN_STATUSES)


def dispatched_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Return lines that the summary counts as dispatched: those that have a status and are not waiting."""
    return filter_not_in(read_lines(spark, tables), "status", WAITING_STATUSES)


def reported_division_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Return all lines for divisions in the summary, including lines with a missing affiliate or division name."""
    lines = read_lines(spark, tables)
    return semi_join_groups(
        lines, get_reported_divisions(lines), ["division_code"]
    ).select(*lines.columns)
