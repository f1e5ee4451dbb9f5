"""Streaming counts of status changes per day and division."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    current_timestamp,
    lit,
    struct,
    to_date,
)

from fieldpost.functions.text import key_or_none, key_to_text
from fieldpost.operators.filters import filter_present
from fieldpost.operators.reshape import fan_out
from fieldpost.settings import Run
from fieldpost.sinks.batches import KeyedTable
from fieldpost.storage import materialize
from fieldpost.streaming.job import StreamJob, read_feed_stream

LATENESS_THRESHOLD = timedelta(hours=24)

_GROUP_KEYS = ["change_day", "division_key", "status"]
_SCHEMA = "change_day date, division_key string, status string, n_updates bigint, n_requests bigint, n_late bigint"


def stream_daily_status_counts(
    spark: SparkSession, tables_dir: str, run: Run = Run()
) -> DataFrame:
    """Process new change feed records and return deduplicated status change counts per day and division."""
    return DailyCountsStream(spark, run).catch_up(read_feed_stream(spark, tables_dir))


class DailyCountsStream(StreamJob):
    """Counts updates, distinct requests and late updates per change date. Late updates count toward their change date.

    Structured Streaming does not support exact distinct counts, so each update is expanded into two members of its
    group: its update ID and its request ID. A micro-batch counts only the members not seen in an earlier batch.
    The state store holds one small row per member.
    """

    name = "daily_counts"

    def __init__(self, spark: SparkSession, run: Run):
        super().__init__(spark, run)
        self._counts = KeyedTable(spark, f"{self.folder}/counts", _SCHEMA, _GROUP_KEYS)

    def prepare(self, source: DataFrame) -> DataFrame:
        group_columns = [
            to_date("changed_at").alias("change_day"),
            key_or_none("division_code").alias("division_key"),
            "status",
        ]
        member_columns = {
            "update": [
                key_to_text("update_id"),
                col("logged_at") > col("changed_at") + LATENESS_THRESHOLD,
            ],
            "request": ["request_id", lit(False)],
        }
        # Unlike dropDuplicates, an aggregation combines duplicates before the shuffle. current_timestamp()
        # returns the micro-batch timestamp, which stays the same when a batch is replayed.
        members = fan_out(
            filter_present(source, "status"),
            "kind",
            ["member", "is_late"],
            member_columns,
            group_columns,
        )
        return (
            members.withColumn("batch_time", current_timestamp())
            .groupBy(*_GROUP_KEYS, "kind", "member", "is_late")
            .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        conditions = {
            "n_updates": col("kind") == "update",
            "n_requests": col("kind") == "request",
            "n_late": "is_late",
        }
        counts = struct(
            *(count_if(condition).alias(name) for name, condition in conditions.items())
        )
        increments = materialize(
            batch_df.filter("is_new").groupBy(*_GROUP_KEYS).agg(counts.alias("added"))
        )
        prior_counts = self._counts.read(
            before=batch_id, only=increments.select(*_GROUP_KEYS)
        )
        totals = {
            name: coalesce(name, lit(0)) + col("added")[name] for name in conditions
        }
        self._counts.write(
            batch_id,
            increments.join(prior_counts, _GROUP_KEYS, "left").withColumns(totals),
        )

    def result(self) -> DataFrame:
        return self._counts.read()
