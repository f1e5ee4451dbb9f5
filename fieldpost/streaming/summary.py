"""Streaming job that incrementally maintains the division summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from fieldpost.operators.filters import filter_present
from fieldpost.operators.groups import last_row_per_group
from fieldpost.operators.reshape import fan_out
from fieldpost.operators.subtotals import compute_subtotals
from fieldpost.plans.measures import status_measures
from fieldpost.schema import LINE_KEY, UPDATE_ORDER
from fieldpost.settings import Run
from fieldpost.sinks.batches import BatchTable, KeyedTable
from fieldpost.storage import materialize
from fieldpost.streaming.job import StreamJob, read_feed_stream

_STATE_COLUMNS = ["division_code", "rep_code", "status", "rto_reason"]
_LINE_SCHEMA = "request_id string, item_code string, division_code bigint, rep_code bigint, status string, rto_reason string"
_MEMBER_KEYS = ["division_code", "measure", "member"]
_MEMBER_SCHEMA = "division_code bigint, measure string, member string, n_lines bigint, n_lines_before bigint"


def stream_division_summary(
    spark: SparkSession, tables_dir: str, run: Run = Run()
) -> DataFrame:
    """Process all available change feed records and return the current status measures for each division."""
    return DivisionSummaryStream(spark, run).catch_up(
        read_feed_stream(spark, tables_dir)
    )


class DivisionSummaryStream(StreamJob):
    """Maintain exact distinct counts with support for retractions.

    For each measure, the job stores a reference count of contributing lines per rep or request. An updated
    line retracts its old contribution and adds its new one. The measure changes only when a reference
    count rises from zero or drops to zero.
    """

    name = "division_summary"

    def __init__(self, spark: SparkSession, run: Run):
        super().__init__(spark, run)
        self._measures = [
            measure
            for measure in status_measures()
            if measure.column in (*LINE_KEY, *_STATE_COLUMNS)
        ]
        self._names = [measure.name for measure in self._measures]
        self._lines = KeyedTable(spark, f"{self.folder}/lines", _LINE_SCHEMA, LINE_KEY)
        self._members = KeyedTable(
            spark, f"{self.folder}/members", _MEMBER_SCHEMA, _MEMBER_KEYS
        )
        summary_schema = ", ".join(
            f"{name} bigint" for name in ["division_code", *self._names]
        )
        self._summaries = BatchTable(spark, f"{self.folder}/summary", summary_schema)

    def prepare(self, source: DataFrame) -> DataFrame:
        return last_row_per_group(
            filter_present(source, "status"), LINE_KEY, _STATE_COLUMNS, UPDATE_ORDER
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        current_df = self._lines.write(batch_id, batch_df)
        previous_df = self._lines.read(
            before=batch_id, only=current_df.select(*LINE_KEY)
        )
        contributions_df = self._support(current_df, 1).union(
            self._support(previous_df, -1)
        )
        deltas_df = materialize(
            contributions_df.groupBy(*_MEMBER_KEYS)
            .agg(F.sum("move").alias("move"))
            .filter(col("move") != 0)
        )
        members_df = self._members.write(
            batch_id, self._moved_members(deltas_df, batch_id)
        )
        self._summaries.write(batch_id, self._moved_summary(members_df, batch_id))

    def result(self) -> DataFrame:
        return self._summaries.read_last()

    def _moved_members(self, deltas_df: DataFrame, batch_id: int) -> DataFrame:
        previous_count = coalesce("n_lines", lit(0))
        new_count = previous_count + col("move")
        stored_df = self._members.read(
            before=batch_id, only=deltas_df.select(*_MEMBER_KEYS)
        )
        return deltas_df.join(stored_df, _MEMBER_KEYS, "left").withColumns(
            {
                "n_lines_before": previous_count,
                "n_lines": new_count,
                "removed": new_count == 0,
            }
        )

    def _moved_summary(self, members_df: DataFrame, batch_id: int) -> DataFrame:
        delta = (col("n_lines") > 0).cast("bigint") - (col("n_lines_before") > 0).cast(
            "bigint"
        )
        measure_deltas = [
            when(col("measure") == name, delta).otherwise(0).alias(name)
            for name in self._names
        ]
        combined_df = members_df.select("division_code", *measure_deltas).unionByName(
            self._summaries.read_last(before=batch_id)
        )
        return compute_subtotals(combined_df, "division_code", self._names).filter(
            col("n_raised") > 0
        )

    def _support(self, lines_df: DataFrame, delta: int) -> DataFrame:
        """Return one row per line and measure it contributes to, with the rep or request as ``member``."""
        member_exprs = {}
        for measure in self._measures:
            member = col(measure.column).cast("string")
            member_exprs[measure.name] = [
                member if measure.where is None else when(measure.where, member)
            ]
        unpivoted_df = fan_out(
            filter_present(lines_df, "division_code"),
            "measure",
            ["member"],
            member_exprs,
            ["division_code"],
        )
        return filter_present(unpivoted_df, "member").withColumn("move", lit(delta))
