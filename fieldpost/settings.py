"""Per-run job configuration."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import SparkSession

from fieldpost.functions.dates import DATE_FORMATS, ISO_DATE
from fieldpost.storage import new_scratch_path

# A worksheet has 1,048,576 rows, one of which is reserved for the header.
MAX_SHEET_ROWS = 1_048_575


@dataclass(frozen=True)
class Run:
    """Settings for a single job run.

    as_of: the run date. It is never read from the system clock, so reruns are deterministic.
    out: the output directory for tables and files. Defaults to a new directory under the shared directory.
    date_formats: accepted date formats, as Spark datetime patterns. The first matching pattern is used.
    sheet_rows: maximum lines per workbook. Larger attachments are split across multiple workbooks.
    message_rows: if set, larger tables are split into messages of exactly this many rows, plus one for any remainder.
    every: the streaming trigger interval, such as ``"1 minute"``. If unset, streams process available input and stop.
    """

    as_of: date = date(2025, 1, 31)
    out: str | None = None
    date_formats: tuple[str, ...] = DATE_FORMATS
    sheet_rows: int = MAX_SHEET_ROWS
    message_rows: int | None = None
    every: str | None = None

    def __post_init__(self) -> None:
        if not 1 <= self.sheet_rows <= MAX_SHEET_ROWS:
            raise ValueError(
                f"sheet_rows must be between 1 and {MAX_SHEET_ROWS}, not {self.sheet_rows}"
            )
        if self.message_rows is not None and self.message_rows < 1:
            raise ValueError(f"message_rows must be positive, not {self.message_rows}")

    def placed(self, spark: SparkSession) -> Run:
        """Return these settings with the output directory resolved, using a new scratch path if it is unset."""
        return self if self.out else replace(self, out=new_scratch_path(spark, "run"))

    def for_workbooks(self) -> Run:
        """Return a copy that tries the ISO format first, since workbook date cells are always read as ISO strings."""
        return replace(
            self, date_formats=tuple(dict.fromkeys([ISO_DATE, *self.date_formats]))
        )
