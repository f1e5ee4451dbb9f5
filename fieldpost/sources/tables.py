"""Readers for the input tables, which are stored in a single directory as ``<name>.parquet``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import octet_length

from fieldpost.functions.dates import DATE_FORMATS, parse_date
from fieldpost.operators.versions import VersionedTable
from fieldpost.schema import DATE_COLUMNS
from fieldpost.settings import Run


def table_path(tables: str, name: str) -> str:
    return f"{tables.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables, name))


def read_file_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read a table with one row per input file, in the same format that ``scan_files`` returns for a directory."""
    return read_table(spark, tables, name).withColumn("length", octet_length("content"))


def read_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Read the master table of request lines, leaving dates in their source format."""
    return read_table(spark, tables, "request_lines")


def read_dated_lines(spark: SparkSession, tables: str, run: Run) -> DataFrame:
    """Read the master table of request lines and parse its date columns."""
    return with_parsed_dates(read_lines(spark, tables), run.date_formats)


def read_roster(spark: SparkSession, tables: str) -> VersionedTable:
    """Read the staff roster, which holds the full version history of each employee."""
    return VersionedTable(
        read_table(spark, tables, "staff_roster"), "emp_code", "valid_from", "roster_id"
    )


def with_parsed_dates(
    lines: DataFrame, formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Parse the date columns that are still strings. Unparseable values become null."""
    dtypes = dict(lines.dtypes)
    return lines.withColumns(
        {
            name: parse_date(name, formats)
            for name in DATE_COLUMNS
            if dtypes.get(name) == "string"
        }
    )
