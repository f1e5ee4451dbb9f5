"""Streaming job that maintains the current status of every request line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from fieldpost.operators.filters import filter_present
from fieldpost.schema import LINE_KEY, UPDATE_ORDER
from fieldpost.settings import Run
from fieldpost.sinks.batches import KeyedTable
from fieldpost.streaming.job import StreamJob, read_feed_stream

_SCHEMA = (
    "request_id string, item_code string, update_id bigint, changed_at timestamp_ntz, status string, "
    "rto_reason string, rep_code bigint, division_code bigint, docket_no string, transporter string"
)


def stream_latest_line_status(
    spark: SparkSession, tables_dir: str, run: Run = Run()
) -> DataFrame:
    """Process all available change feed records and return every request line's current status."""
    return LineStatusStream(spark, run).catch_up(read_feed_stream(spark, tables_dir))


class LineStatusStream(StreamJob):
    """Upsert each line's latest update by event time, keeping the latest non-null docket number and transporter."""

    name = "line_status"

    def __init__(self, spark: SparkSession, run: Run):
        super().__init__(spark, run)
        self._lines = KeyedTable(spark, f"{self.folder}/lines", _SCHEMA, LINE_KEY)

    def prepare(self, source: DataFrame) -> DataFrame:
        latest_update = F.max(
            struct(*UPDATE_ORDER, "status", "rto_reason", "rep_code", "division_code")
        )
        return (
            filter_present(source, "status")
            .groupBy(*LINE_KEY)
            .agg(
                latest_update.alias("latest"),
                _latest_non_null("docket_no"),
                _latest_non_null("transporter"),
            )
            .select("*", "latest.*")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._lines.write(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self._lines.read()


def _latest_non_null(column: str) -> Column:
    return F.max(when(col(column).isNotNull(), struct(*UPDATE_ORDER, column)))[
        column
    ].alias(column)
