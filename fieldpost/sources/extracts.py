"""Track the parse result of each input record in a table format shared by CSV files and workbooks.

A record table has ``file_id``, ``file_name``, ``record_no``, ``reason``, ``detail``, the declared
fields and ``kind``. Records of kind ``line`` are data rows. Records of kind ``note`` are audit rows: one
per file, with ``record_no`` 0 and a reason if the file was rejected, and one per skipped record.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, coalesce, col, struct, when

from fieldpost.schema import Field
from fieldpost.sources.conform import conform_values, missing_headers
from fieldpost.storage import (
    materialize,
    concurrent_partition_writes,
    limit_codegen_method_size,
)

LINE, NOTE = "line", "note"
UNREADABLE = "unreadable"
MISSING_HEADERS = "missing_headers"
MALFORMED = "malformed"
BLANK = "blank"
FILE_RECORD_NO = 0
HEADER_SEPARATOR = "|"
QUARANTINE_COLUMNS = ("file_id", "file_name", "record_no", "reason", "detail")

# Builds a record table from the input files, the fields to read and the required fields.
RecordReader = Callable[[DataFrame, Sequence[Field], Sequence[Field]], DataFrame]


@dataclass(frozen=True)
class ParsedExtracts:
    """Views over a materialized record table. Files are parsed once, regardless of how many views are used."""

    records: DataFrame
    fields: Sequence[Field]

    @classmethod
    def store(cls, records: DataFrame, fields: Sequence[Field]) -> ParsedExtracts:
        with concurrent_partition_writes(
            records.sparkSession, n_folders=2
        ), limit_codegen_method_size(records.sparkSession):
            return cls(materialize(records, partition_by=["kind"]), fields)

    def lines(self, *extra_columns: str) -> DataFrame:
        """Return the data rows with ``file_id``, ``record_no``, any ``extra_columns`` and the typed fields."""
        field_names = [field.name for field in self.fields]
        return self.records.filter(col("kind") == LINE).select(
            "file_id", "record_no", *extra_columns, *field_names
        )

    def ordered_lines(self) -> DataFrame:
        """Return the data rows with a ``row_id`` that sorts in delivery order, for use in place of a stored table."""
        return self.lines().withColumn("row_id", struct("file_id", "record_no"))

    def files(self) -> DataFrame:
        """Return one row per file; ``reason`` is null for accepted files."""
        return self._notes().filter(col("record_no") == FILE_RECORD_NO)

    def quarantine(self) -> DataFrame:
        """Return the rejected files and malformed records with their rejection reasons."""
        return self._notes().filter(col("reason") != BLANK)

    def _notes(self) -> DataFrame:
        return self.records.filter(col("kind") == NOTE).select(*QUARANTINE_COLUMNS)


def dated_record_schema(fields: Sequence[Field]) -> str:
    """Return the DDL schema of a record table after date parsing."""
    fields_ddl = ", ".join(f"{field.name} {field.kind}" for field in fields)
    return f"file_id bigint, file_name string, record_no bigint, reason string, detail string, {fields_ddl}, kind string"


def build_records(
    parsed_df: DataFrame,
    fields: Sequence[Field],
    required: Sequence[Field],
    raw_columns: Sequence[Column],
) -> DataFrame:
    """Build a record table from the raw records of a format-specific parser.

    ``parsed_df`` has ``file_id``, ``file_name``, ``record_no``, ``cells`` (the header row on record 0) and
    ``fault``, the error for an unreadable file or record. ``raw_columns`` has one string expression per field.
    """
    values = conform_values(raw_columns, fields)
    is_file_record = col("record_no").eqNullSafe(FILE_RECORD_NO)
    missing = when(
        is_file_record,
        array_join(missing_headers(col("cells"), required), HEADER_SEPARATOR),
    )
    typed_df = parsed_df.select(
        "file_id", "file_name", "record_no", "fault", missing.alias("missing"), *values
    )

    has_error = col("fault").isNotNull()
    has_missing_headers = col("missing") != ""
    is_blank = coalesce(*(col(field.name).cast("string") for field in fields)).isNull()
    file_reason = when(has_error, UNREADABLE).when(has_missing_headers, MISSING_HEADERS)
    return typed_df.select(
        "file_id",
        "file_name",
        "record_no",
        when(is_file_record, file_reason)
        .when(has_error, MALFORMED)
        .when(is_blank, BLANK)
        .alias("reason"),
        coalesce("fault", when(has_missing_headers, col("missing"))).alias("detail"),
        *(field.name for field in fields),
        when(is_file_record | has_error | is_blank, NOTE).otherwise(LINE).alias("kind"),
    )
