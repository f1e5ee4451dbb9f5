"""Merge a newer extract into the master table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, isnull, lit, mode, when

from fieldpost.operators.filters import filter_present
from fieldpost.operators.skew import (
    HotGroups,
    flag_bloom_matches,
    salted_join,
    split_by_bloom_filter,
    sparse_join,
)
from fieldpost.schema import (
    DIVISION,
    LINE_KEY,
    REQUEST_COLUMNS,
    REQUEST_FIELDS,
    get_required_fields,
)
from fieldpost.settings import Run
from fieldpost.sources.csv_files import csv_records
from fieldpost.sources.extracts import ParsedExtracts
from fieldpost.sources.tables import read_file_table, read_lines
from fieldpost.storage import materialize, publish_table

MISSING_KEY = "missing_key"
RESULT_COLUMNS = (
    "origin origin_id record_no action request_id item_code rep_code division_code quantity status dispatch_date "
    "delivery_date"
).split()


def merge_extract_into_master(
    spark: SparkSession, tables: str, run: Run = Run()
) -> DataFrame:
    """Merge the CSV extract into a copy of the master table, replacing matched lines and inserting new ones."""
    output_dir = run.placed(spark).out
    files = read_file_table(spark, tables, "request_csv_files")
    extract = ParsedExtracts.store(
        csv_records(files, REQUEST_FIELDS, get_required_fields(DIVISION)),
        REQUEST_FIELDS,
    )
    publish_table(find_skipped_records(extract), f"{output_dir}/merge_quarantine")
    merged = merge_lines(read_lines(spark, tables), extract.lines())
    return publish_table(merged, f"{output_dir}/merged_lines").select(*RESULT_COLUMNS)


def find_skipped_records(extract: ParsedExtracts) -> DataFrame:
    """Return rejected files, malformed records and lines with a null request ID or item code, each with a reason."""
    null_key_lines = (
        extract.lines("file_name")
        .filter(col("request_id").isNull() | col("item_code").isNull())
        .select("file_id", "file_name", "record_no", lit(MISSING_KEY).alias("reason"))
    )
    return extract.quarantine().unionByName(null_key_lines, allowMissingColumns=True)


def merge_lines(master: DataFrame, extract: DataFrame) -> DataFrame:
    """Merge ``extract`` into ``master``, tagging each line with its ``origin`` and ``action``.

    For each merge key (request and item), the lines from the latest file with that key replace all its master lines.

    Actions are determined from the keys alone. Bloom filters, bounded in size however large the extract is, then
    resolve most lines without a shuffle, so only the remaining lines need a join.
    """
    valid_lines = filter_present(extract, "file_id", *LINE_KEY)
    flagged_master = flag_bloom_matches(master, valid_lines.select(*LINE_KEY), "marked")
    merge_keys = materialize(
        _classify_merge_keys(flagged_master.filter(col("marked")), valid_lines)
    )
    return _get_retained_master_lines(flagged_master, merge_keys).union(
        _get_incoming_lines(valid_lines, filter_present(merge_keys, "last_file"))
    )


def _classify_merge_keys(master: DataFrame, extract: DataFrame) -> DataFrame:
    """Return the first and last extract file, extract line count and ``action`` for each key in either table."""
    keys = extract.select(*LINE_KEY, "file_id").unionByName(
        master.select(*LINE_KEY), allowMissingColumns=True
    )
    in_master = bool_or(isnull("file_id"))
    return keys.groupBy(*LINE_KEY).agg(
        F.min("file_id").alias("first_file"),
        F.max("file_id").alias("last_file"),
        count("file_id").alias("n_lines"),
        when(in_master, "replaced").otherwise("added").alias("action"),
    )


def _get_retained_master_lines(master: DataFrame, merge_keys: DataFrame) -> DataFrame:
    """Return the master lines not ``marked`` by the Bloom filter, plus its false positives."""
    false_positives = merge_keys.filter(isnull("last_file")).select(
        *LINE_KEY, lit(True).alias("mistaken")
    )
    joined = sparse_join(master, false_positives, LINE_KEY, ["row_id"])
    return joined.filter(~col("marked") | col("mistaken")).select(
        lit("master").alias("origin"),
        col("row_id").alias("origin_id"),
        lit(0).cast("bigint").alias("record_no"),
        lit("kept").alias("action"),
        *REQUEST_COLUMNS,
    )


def _get_incoming_lines(extract: DataFrame, incoming_keys: DataFrame) -> DataFrame:
    """Return the lines from each key's latest file. Keys with one file and the most common action need no join."""
    default_action = lit(incoming_keys.agg(mode("action")).first()[0])
    lookup_keys = incoming_keys.filter(
        (col("action") != default_action) | (col("first_file") != col("last_file"))
    )
    candidates, passthrough = split_by_bloom_filter(
        extract, lookup_keys.select(*LINE_KEY)
    )
    hot_groups = HotGroups(incoming_keys, LINE_KEY, size="n_lines")
    return (
        salted_join(candidates, lookup_keys, hot_groups, ["file_id", "record_no"])
        .unionByName(passthrough, allowMissingColumns=True)
        .filter(col("file_id") == coalesce("last_file", "file_id"))
        .select(
            lit("extract"),
            "file_id",
            "record_no",
            coalesce("action", default_action),
            *REQUEST_COLUMNS,
        )
    )
