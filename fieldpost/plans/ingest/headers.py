"""Validate the headers of incoming files before a run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_remove,
    coalesce,
    col,
    lit,
    nullif,
    size,
)

from fieldpost.operators.skew import HotGroups, salted_join
from fieldpost.schema import REPORTS, REQUEST_FIELDS, get_required_fields
from fieldpost.sources.conform import sorted_headers, missing_headers
from fieldpost.sources.csv_files import csv_header
from fieldpost.sources.extracts import HEADER_SEPARATOR
from fieldpost.sources.files import content_digest
from fieldpost.sources.tables import read_file_table
from fieldpost.sources.workbooks import read_workbook_header
from fieldpost.storage import materialize


def extract_header_check(spark: SparkSession, tables: str) -> DataFrame:
    """Validate each incoming file's header against the columns required by each report."""
    return check_headers(
        read_file_table(spark, tables, "request_csv_files"),
        read_file_table(spark, tables, "request_workbooks"),
    )


def check_headers(csv_files: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Return one validation result per file. For duplicates, ``copy_of`` is the ID of the first identical file."""
    csv_headers = csv_files.select(
        lit("csv").alias("source"),
        "file_id",
        lit(True).alias("readable"),
        csv_header(col("content")).alias("header"),
        content_digest(),
    )
    parsed = workbooks.select(
        "file_id",
        read_workbook_header(col("content")).alias("header"),
        content_digest(),
    )
    workbook_headers = parsed.select(
        lit("workbook"), "file_id", col("header").isNotNull(), "header", "digest"
    )
    files = materialize(csv_headers.union(workbook_headers))
    originals = files.groupBy("source", "digest").agg(
        F.min("file_id").alias("original")
    )

    header = coalesce("header", array())
    unknown_headers = array_except(
        array_remove(header, ""), sorted_headers(REQUEST_FIELDS)
    )
    return salted_join(
        files, originals, HotGroups(files, ["source", "digest"]), ["file_id"]
    ).select(
        "source",
        "file_id",
        "readable",
        array_join(missing_headers(header, REQUEST_FIELDS), HEADER_SEPARATOR).alias(
            "missing_headers"
        ),
        size(unknown_headers).cast("bigint").alias("n_unknown"),
        *(
            (size(missing_headers(header, get_required_fields(report))) == 0).alias(
                f"ok_{report}"
            )
            for report in REPORTS
        ),
        nullif("original", "file_id").alias("copy_of"),
    )
