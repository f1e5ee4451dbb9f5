"""Streaming ingestion of CSV extracts from a landing directory."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by

from fieldpost.operators.counts import Measure, count_measures
from fieldpost.operators.routing import attach_measures
from fieldpost.schema import DIVISION, REQUEST_FIELDS, get_required_fields
from fieldpost.settings import Run
from fieldpost.sinks.batches import BatchTable
from fieldpost.sources.csv_files import csv_records
from fieldpost.sources.extracts import MALFORMED, ParsedExtracts, dated_record_schema
from fieldpost.sources.files import content_digest, empty_files, stream_files
from fieldpost.sources.tables import with_parsed_dates
from fieldpost.streaming.job import StreamJob

FILES_PER_BATCH = 10_000
_DELIVERY_SCHEMA = "file_id bigint, file_name string, digest string"
_EMPTY_DIGEST = hashlib.sha256().hexdigest()


def stream_extract_ingest(
    spark: SparkSession, extracts: str, run: Run = Run()
) -> DataFrame:
    """Ingest new CSV extracts from a directory, deduplicating files by content, and return the ingestion metrics."""
    return ExtractStream(spark, run, extracts).catch_up(
        stream_files(spark, extracts, "csv", FILES_PER_BATCH)
    )


class ExtractStream(StreamJob):
    """Records every delivered file with its content digest, and ingests only files with a new digest."""

    name = "extracts"

    def __init__(self, spark: SparkSession, run: Run, extracts: str):
        super().__init__(spark, run)
        self._extracts = extracts
        self._date_formats = run.date_formats
        self._deliveries = BatchTable(
            spark, f"{self.folder}/deliveries", _DELIVERY_SCHEMA
        )
        self._records = BatchTable(
            spark,
            f"{self.folder}/records",
            dated_record_schema(REQUEST_FIELDS),
            ["kind"],
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # An empty file triggers a micro-batch but produces no row, so add any that have not been recorded yet.
        all_empty_files = empty_files(batch_df.sparkSession, self._extracts, "csv")
        recorded_empty_files = self._deliveries.read(before=batch_id).filter(
            col("digest") == _EMPTY_DIGEST
        )
        batch_df = batch_df.unionByName(
            all_empty_files.join(recorded_empty_files, "file_name", "left_anti")
        )
        deliveries = self._deliveries.write(
            batch_id, batch_df.select("file_id", "file_name", content_digest())
        )
        unique_files = deliveries.groupBy("digest").agg(
            min_by("file_name", "file_id").alias("file_name")
        )
        new_files = unique_files.join(
            self._deliveries.read(before=batch_id).select("digest").distinct(),
            "digest",
            "left_anti",
        )
        records = csv_records(
            batch_df.join(new_files, "file_name", "left_semi"),
            REQUEST_FIELDS,
            get_required_fields(DIVISION),
        )
        self._records.write(batch_id, with_parsed_dates(records, self._date_formats))

    def loaded(self) -> ParsedExtracts:
        """Return the lines and quarantined records of all ingested extracts."""
        return ParsedExtracts(self._records.read(), REQUEST_FIELDS)

    def result(self) -> DataFrame:
        """Return metrics from the stored tables, with one row per content digest, keyed by its lowest ``file_id``."""
        deliveries = self._deliveries.read()
        metrics = (
            _aggregate_file_metrics(self.loaded())
            .join(deliveries.select("file_id", "digest"), "file_id")
            .drop("file_id")
        )
        delivery_counts = deliveries.groupBy("digest").agg(
            F.min("file_id").alias("file_id"), count("*").alias("n_deliveries")
        )
        return delivery_counts.join(metrics, "digest").drop("digest")


def _aggregate_file_metrics(extracts: ParsedExtracts) -> DataFrame:
    file_statuses = extracts.files().select(
        "file_id", col("reason").isNull().alias("accepted")
    )
    line_counts = count_measures(
        extracts.lines(),
        ["file_id"],
        [Measure("n_requests", "request_id")],
        row_count="n_lines",
    )
    malformed = extracts.quarantine().filter(col("reason") == MALFORMED)
    malformed_counts = malformed.groupBy("file_id").agg(count("*").alias("n_malformed"))
    return attach_measures(
        attach_measures(file_statuses, line_counts, ["file_id"]),
        malformed_counts,
        ["file_id"],
    )
