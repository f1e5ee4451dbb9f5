"""Parse manually entered dates and format dates for display."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, date_format, lit, trunc, try_to_date, when

from fieldpost.functions.text import ColumnOrName, as_column

ISO_DATE = "yyyy-MM-dd"
ISO_DATE_TIME = "yyyy-MM-dd HH:mm:ss"
MONTH_FIRST = "M/d/yyyy"
DAY_FIRST = "d/M/yyyy"
MONTH_NAME = "d-MMM-yyyy"

DATE_FORMATS = (ISO_DATE, ISO_DATE_TIME, MONTH_FIRST, MONTH_NAME)
DISPLAY_FORMAT = "dd-MMM-yyyy"
UNKNOWN_PERIOD = "unknown"

# Regex for each supported datetime pattern field.
_FIELD_PATTERNS = {
    "yyyy": r"(?!0000)\d{4}",
    "yy": r"\d\d",
    "MMMM": "[A-Za-z]{3,9}",
    "MMM": "[A-Za-z]{3}",
    "MM": "(?:0[1-9]|1[0-2])",
    "M": "(?:0?[1-9]|1[0-2])",
    "dd": r"(?:0[1-9]|[12]\d|3[01])",
    "d": r"(?:0?[1-9]|[12]\d|3[01])",
    "HH": r"(?:[01]\d|2[0-3])",
    "H": r"(?:[01]?\d|2[0-3])",
    "mm": r"[0-5]\d",
    "ss": r"[0-5]\d",
}


def parse_date(text: ColumnOrName, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse the full, untrimmed text as a date using the first matching format, or return null.

    Spark's parser throws an exception on a mismatch, which is slow, so each format is tried
    only on text that matches its regex.
    """
    text = as_column(text)
    return coalesce(
        *(
            when(text.rlike(_format_to_regex(fmt)), _parse_with_format(text, fmt))
            for fmt in formats
        )
    )


def format_date(date_col: ColumnOrName) -> Column:
    """Format a date for reports, such as ``05-Sep-2024``. Nulls are preserved."""
    return date_format(date_col, DISPLAY_FORMAT)


def truncate_to_month(date_col: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def month_start(base_date: date, month_offset: int = 0) -> date:
    """Return the first day of the month ``month_offset`` months after ``base_date``. The offset may be negative."""
    year, month = divmod(base_date.year * 12 + base_date.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


def truncate_to_week(date_col: ColumnOrName) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(date_col, "week")


def period_label(date_col: ColumnOrName) -> Column:
    """Format a date's month as ``2024-09``, or return ``unknown`` for a null date."""
    return coalesce(date_format(date_col, "yyyy-MM"), lit(UNKNOWN_PERIOD))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds between two ``TIMESTAMP_NTZ`` values, independent of the session time zone."""
    seconds = (as_column(end) - as_column(start)).cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("bigint")


def _parse_with_format(text: Column, fmt: str) -> Column:
    return (
        text.try_cast("date")
        if fmt in (ISO_DATE, ISO_DATE_TIME)
        else try_to_date(text, fmt)
    )


def _format_to_regex(fmt: str) -> str:
    parts = []
    for match in re.finditer(r"'([^']+)'|([A-Za-z])\2*|.", fmt):
        quoted, letter = match.groups()
        if not letter:
            parts.append(re.escape(quoted or match.group()))
        elif match.group() in _FIELD_PATTERNS:
            parts.append(_FIELD_PATTERNS[match.group()])
        else:
            raise ValueError(
                f"date format {fmt!r} uses {match.group()!r}; supported: {', '.join(_FIELD_PATTERNS)}"
            )
    return rf"\A{''.join(parts)}\z"
