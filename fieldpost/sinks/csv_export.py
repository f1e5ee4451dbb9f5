"""CSV exports partitioned by group, preserving row order and exact values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index

from fieldpost.operators.ordering import number_slices
from fieldpost.operators.skew import get_shuffle_partitions
from fieldpost.schema import Field
from fieldpost.sources.conform import conform_columns
from fieldpost.sources.csv_files import scan_csv
from fieldpost.storage import atomic_publish

# Spark zero-pads part file numbers to five digits, so file name order matches task order only up to this limit.
_MAX_ORDERED_FILES = 100_000
_LINE_END = "\n"


def export_csv(
    df: DataFrame, key: str, fields: Sequence[Field], order_by: str, path: str
) -> None:
    """Overwrite the export at ``path``. Reading a group's files in name order yields its rows sorted by ``order_by``.

    Rows are range-partitioned, so a large group is written to multiple files by parallel tasks.
    """
    spark = df.sparkSession
    exceeds_file_limit = get_shuffle_partitions(spark) > _MAX_ORDERED_FILES
    partitioned_df = df.repartitionByRange(
        *([_MAX_ORDERED_FILES] if exceeds_file_limit else []), key, order_by
    )
    output_df = partitioned_df.sortWithinPartitions(key, order_by).select(
        key, *(col(field.name).alias(field.header) for field in fields)
    )
    with atomic_publish(spark, path) as staging_path:
        output_df.write.mode("append").partitionBy(key).option(
            "maxRecordsPerFile", 0
        ).csv(
            staging_path,
            header=True,
            escape='"',
            emptyValue="",
            lineSep=_LINE_END,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )


def read_csv_export(
    spark: SparkSession, path: str, key: str, fields: Sequence[Field]
) -> DataFrame:
    """Read a CSV export. ``position`` is the row number within each directory, and only empty fields become null."""
    headers = [field.header for field in fields]
    raw_df = scan_csv(
        spark,
        path,
        headers,
        multi_line=True,
        lineSep=_LINE_END,
        recursiveFileLookup="true",
    )
    partition_value = substring_index(
        substring_index(col("row_id.file"), f"/{key}=", -1), "/", 1
    )
    conformed_df = conform_columns(raw_df, fields, null_tokens=[""]).withColumn(
        key, partition_value
    )
    return number_slices(
        conformed_df, [key], col("row_id.file"), col("row_id.serial")
    ).drop("row_id", "group_size")
