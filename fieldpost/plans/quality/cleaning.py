"""Publish cleaned and deduplicated copies of the master table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from fieldpost.functions.dates import format_date, period_label
from fieldpost.functions.mail import address_or_null
from fieldpost.functions.text import fill_placeholder
from fieldpost.schema import ADDRESS_COLUMNS, DATE_COLUMNS, REQUEST_COLUMNS
from fieldpost.settings import Run
from fieldpost.sources.tables import read_lines, with_parsed_dates
from fieldpost.storage import publish_table

_DATE_TEXT_COLUMNS = ("request_text", "dispatch_text", "delivery_text")
_DASH_FILL_COLUMNS = ("rto_reason", "invoice_no", "docket_no", "transporter")


def clean_request_lines(
    spark: SparkSession, tables: str, run: Run = Run()
) -> DataFrame:
    """Publish the master table partitioned by month, with parsed dates, display text and no placeholder addresses."""
    # Rebalance to avoid small files while still splitting any month that is too large for one task.
    cleaned = clean_lines(read_lines(spark, tables), run.date_formats).hint(
        "rebalance", "period"
    )
    table = publish_table(
        cleaned, f"{run.placed(spark).out}/clean_lines", partition_by=["period"]
    )
    return table.select(
        "row_id",
        "period",
        *DATE_COLUMNS,
        *_DATE_TEXT_COLUMNS,
        *ADDRESS_COLUMNS,
        *_DASH_FILL_COLUMNS,
    )


def clean_lines(lines: DataFrame, formats: Sequence[str]) -> DataFrame:
    """Parse dates using ``formats``, normalise missing values, and add formatted dates and the request month."""
    return with_parsed_dates(lines, formats).withColumns(
        {
            **{name: address_or_null(name) for name in ADDRESS_COLUMNS},
            **{name: fill_placeholder(name) for name in _DASH_FILL_COLUMNS},
            "request_text": format_date("request_date"),
            "dispatch_text": fill_placeholder(format_date("dispatch_date")),
            "delivery_text": fill_placeholder(format_date("delivery_date")),
            "period": period_label("request_date"),
        }
    )


def deduplicate_lines(spark: SparkSession, tables: str, run: Run = Run()) -> DataFrame:
    """Publish the master table deduplicated on all source columns, keeping the first occurrence."""
    table = publish_table(
        first_copies(read_lines(spark, tables)),
        f"{run.placed(spark).out}/distinct_lines",
    )
    return table.select("row_id", "request_id", "item_code", "n_copies", "last_row_id")


def first_copies(lines: DataFrame) -> DataFrame:
    """Return the first occurrence of each distinct line, with its occurrence count and last ``row_id``."""
    deduplicated = lines.groupBy(*REQUEST_COLUMNS).agg(
        F.min("row_id").alias("row_id"),
        count("*").alias("n_copies"),
        F.max("row_id").alias("last_row_id"),
    )
    return deduplicated.select("row_id", *REQUEST_COLUMNS, "n_copies", "last_row_id")
