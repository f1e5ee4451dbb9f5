"""Streaming job that sessionizes each rep's status changes, producing one notification per session."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from fieldpost.functions.lines import RETURNED, has_status
from fieldpost.operators.filters import filter_present
from fieldpost.operators.sessions import with_session_start
from fieldpost.operators.skew import HotGroups, salted_join
from fieldpost.settings import Run
from fieldpost.sinks.batches import BatchTable, KeyedTable
from fieldpost.streaming.job import StreamJob, read_feed_stream

SESSION_GAP = timedelta(minutes=60)

_UPDATE_SCHEMA = "update_id bigint, rep_code bigint, request_id string, status string, logged_at timestamp_ntz"
_SCHEMA = (
    "rep_code bigint, first_at timestamp_ntz, last_at timestamp_ntz, n_updates bigint, n_requests bigint, "
    "n_returns bigint"
)


def stream_rep_update_batches(
    spark: SparkSession, tables_dir: str, run: Run = Run()
) -> DataFrame:
    """Process new change feed records and return each rep's updates aggregated into sessions."""
    return UpdateSessionStream(spark, run).catch_up(read_feed_stream(spark, tables_dir))


class UpdateSessionStream(StreamJob):
    """Maintains per-rep sessions that accept arbitrarily late updates.

    Spark's session windows drop data that is older than the watermark. Instead, each micro-batch finds the stored
    sessions near its updates, regardless of age, and re-sessionizes the rep's updates in that time range.
    """

    name = "update_bundles"

    def __init__(self, spark: SparkSession, run: Run):
        super().__init__(spark, run)
        self._updates = BatchTable(spark, f"{self.folder}/updates", _UPDATE_SCHEMA)
        self._bundles = KeyedTable(
            spark, f"{self.folder}/bundles", _SCHEMA, ["rep_code", "first_at"]
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        return filter_present(source, "rep_code")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_updates = self._updates.write(batch_id, batch_df)
        affected_ranges = new_updates.groupBy("rep_code").agg(
            (F.min("logged_at") - SESSION_GAP).alias("since"),
            (F.max("logged_at") + SESSION_GAP).alias("until"),
        )
        affected_sessions = (
            self._bundles.read(batch_id, only=affected_ranges.select("rep_code"))
            .join(affected_ranges, "rep_code")
            .filter(
                (col("last_at") >= col("since")) & (col("first_at") <= col("until"))
            )
        )
        reprocess_ranges = affected_sessions.groupBy("rep_code").agg(
            F.min("first_at").alias("since"), F.max("last_at").alias("until")
        )
        # A literal lower bound is pushed down to the scan, which can then skip files of older updates.
        lower_bound = lit(
            reprocess_ranges.agg(F.min("since").cast("string")).first()[0]
        ).cast("timestamp_ntz")
        prior_updates = (
            self._updates.read(before=batch_id)
            .filter(col("logged_at") >= lower_bound)
            .drop("batch")
        )
        hot_groups = HotGroups(new_updates.unionByName(prior_updates), ["rep_code"])
        affected_updates = salted_join(
            prior_updates, reprocess_ranges, hot_groups, ["update_id"], "inner"
        ).filter("logged_at BETWEEN since AND until")
        sessions = sessionize_updates(
            new_updates.union(affected_updates.select(*new_updates.columns)), hot_groups
        )
        self._bundles.write(batch_id, sessions, replacing=affected_sessions)

    def result(self) -> DataFrame:
        return self._bundles.read()


def sessionize_updates(updates: DataFrame, hot_groups: HotGroups) -> DataFrame:
    """Aggregate updates into one row per rep and session, deduplicating redelivered updates."""
    return (
        with_session_start(updates, hot_groups, "logged_at", SESSION_GAP, "update_id")
        .distinct()
        .groupBy("rep_code", col("session_start").alias("first_at"))
        .agg(
            F.max("logged_at").alias("last_at"),
            count("*").alias("n_updates"),
            count_distinct("request_id").alias("n_requests"),
            count_if(has_status(RETURNED)).alias("n_returns"),
        )
    )
