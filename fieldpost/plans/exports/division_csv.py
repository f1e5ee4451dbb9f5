"""Export the master table as CSV files in the source layout, partitioned by division."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fieldpost.functions.text import key_or_none
from fieldpost.schema import REQUEST_COLUMNS, REQUEST_FIELDS
from fieldpost.settings import Run
from fieldpost.sinks.csv_export import export_csv, read_csv_export
from fieldpost.sources.tables import read_lines


def division_csv_export(
    spark: SparkSession, tables: str, run: Run = Run()
) -> DataFrame:
    """Export all lines as CSV, partitioned by division and sorted by ``row_id``, and return the file contents."""
    path = f"{run.placed(spark).out}/exports/division_csv"
    lines = read_lines(spark, tables).withColumn(
        "division_key", key_or_none("division_code")
    )
    export_csv(lines, "division_key", REQUEST_FIELDS, "row_id", path)
    exported = read_csv_export(spark, path, "division_key", REQUEST_FIELDS)
    return exported.select(
        "division_key", col("position").alias("line_no"), *REQUEST_COLUMNS
    )
