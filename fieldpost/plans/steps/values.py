"""Steps that clean and format individual column values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldpost.functions.dates import format_date
from fieldpost.functions.mail import address_or_null
from fieldpost.functions.text import fill_placeholder, key_to_text
from fieldpost.schema import DATE_COLUMNS
from fieldpost.settings import Run
from fieldpost.sources.tables import read_dated_lines, read_lines


def parsed_dates(spark: SparkSession, tables: str, run: Run = Run()) -> DataFrame:
    """Parse each line's three date columns, returning null for unparseable values."""
    return read_dated_lines(spark, tables, run).select("row_id", *DATE_COLUMNS)


def displayed_dates(spark: SparkSession, tables: str, run: Run = Run()) -> DataFrame:
    """Format each line's three date columns for display in reports."""
    formatted_dates = [format_date(name).alias(name) for name in DATE_COLUMNS]
    return read_dated_lines(spark, tables, run).select("row_id", *formatted_dates)


def dashed_values(spark: SparkSession, tables: str) -> DataFrame:
    """Return each line's quantity and shipping details as strings, filling missing values with a dash."""
    columns = ["quantity", "rto_reason", "invoice_no", "docket_no", "transporter"]
    return read_lines(spark, tables).select(
        "row_id", *(fill_placeholder(name).alias(name) for name in columns)
    )


def area_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Return the area message group key for each line, or null if the manager code is missing."""
    return read_lines(spark, tables).select(
        "row_id", key_to_text("area_mgr_code").alias("group_key")
    )


def copy_addresses(spark: SparkSession, tables: str) -> DataFrame:
    """Return each line's zone manager email as the CC address, or null if it is missing or invalid."""
    return read_lines(spark, tables).select(
        "row_id", address_or_null("zone_mgr_email").alias("cc_addr")
    )
