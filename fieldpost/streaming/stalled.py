"""Streaming job that detects dispatched lines that are neither delivered nor returned within the timeout."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from fieldpost.functions.lines import DELIVERED, IN_TRANSIT, RETURNED
from fieldpost.operators.filters import filter_in
from fieldpost.operators.skew import HotGroups, salted_join
from fieldpost.schema import LINE_KEY, UPDATE_ORDER
from fieldpost.settings import Run
from fieldpost.sinks.batches import BatchTable, KeyedTable
from fieldpost.storage import materialize
from fieldpost.streaming.job import StreamJob, read_feed_stream

STALL_TIMEOUT = timedelta(days=10)

_LINE_KEY_SCHEMA = "request_id string, item_code string"
_PARCEL_SCHEMA = "docket_no string, transporter string"
_EVENT_SCHEMA = f"{_LINE_KEY_SCHEMA}, changed_at timestamp_ntz, update_id bigint, status string, {_PARCEL_SCHEMA}"
_DISPATCH_SCHEMA = f"changed_at timestamp_ntz, {_LINE_KEY_SCHEMA}"
_SCHEMA = f"{_LINE_KEY_SCHEMA}, dispatched_at timestamp_ntz, {_PARCEL_SCHEMA}, closed_at timestamp_ntz"


def stream_stalled_shipments(
    spark: SparkSession, tables_dir: str, run: Run = Run()
) -> DataFrame:
    """Process all available change feed records and return the lines not closed within ten days of dispatch."""
    return StalledShipmentStream(spark, run).catch_up(
        read_feed_stream(spark, tables_dir)
    )


class StalledShipmentStream(StreamJob):
    """Track stalled shipments, using the maximum event time in the feed as the current time.

    Each micro-batch re-evaluates the lines it updates and those whose deadline has just expired. A line can
    therefore stall without a new event, and is retracted if a late-arriving event shows that it closed on time.
    """

    name = "stalled_shipments"

    def __init__(self, spark: SparkSession, run: Run):
        super().__init__(spark, run)
        self._events = KeyedTable(
            spark, f"{self.folder}/events", _EVENT_SCHEMA, [*LINE_KEY, "update_id"]
        )
        # Sort by event time so that newly expired dispatches are stored together.
        self._dispatches = KeyedTable(
            spark,
            f"{self.folder}/dispatches",
            _DISPATCH_SCHEMA,
            ["changed_at", *LINE_KEY],
        )
        self._clock = BatchTable(
            spark, f"{self.folder}/clock", "changed_at timestamp_ntz"
        )
        self._stalled = KeyedTable(spark, f"{self.folder}/stalled", _SCHEMA, LINE_KEY)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_events_df = self._events.write(
            batch_id, filter_in(batch_df, "status", [IN_TRANSIT, DELIVERED, RETURNED])
        )
        self._dispatches.write(
            batch_id, filter_in(new_events_df, "status", [IN_TRANSIT])
        )
        event_times_df = batch_df.select("changed_at").union(
            self._clock.read_last(before=batch_id)
        )
        self._clock.write(
            batch_id, event_times_df.agg(F.max("changed_at").alias("changed_at"))
        )
        previous_time = self._time(before=batch_id)
        current_time = self._time(before=batch_id + 1)

        is_newly_expired = col("changed_at").between(
            previous_time - STALL_TIMEOUT, current_time - STALL_TIMEOUT
        )
        newly_expired_df = self._dispatches.read(before=batch_id).filter(
            is_newly_expired
        )
        affected_keys_df = new_events_df.select(*LINE_KEY).union(
            newly_expired_df.select(*LINE_KEY)
        )
        events_df = materialize(
            self._events.read(before=batch_id + 1, only=affected_keys_df)
        )
        previous_stalled_df = self._stalled.read(
            before=batch_id, only=events_df.select(*LINE_KEY)
        )
        self._stalled.write(
            batch_id,
            find_stalled_lines(events_df, current_time, HotGroups(events_df, LINE_KEY)),
            replacing=previous_stalled_df,
        )

    def result(self) -> DataFrame:
        return self._stalled.read()

    def _time(self, before: int) -> Column:
        max_event_time = (
            self._clock.read_last(before)
            .agg(F.max("changed_at").cast("string"))
            .first()[0]
        )
        return lit(max_event_time).cast("timestamp_ntz")


def find_stalled_lines(
    events_df: DataFrame, current_time: Column, hot_groups: HotGroups
) -> DataFrame:
    """Return the lines whose timeout, measured from the first dispatch, expired before delivery or return."""
    first_dispatches_df = (
        filter_in(events_df, "status", [IN_TRANSIT])
        .groupBy(*LINE_KEY)
        .agg(F.min(struct(*UPDATE_ORDER, "docket_no", "transporter")).alias("first"))
        .select(
            *LINE_KEY,
            col("first.changed_at").alias("dispatched_at"),
            "first.docket_no",
            "first.transporter",
        )
    )
    deadline = col("dispatched_at") + STALL_TIMEOUT
    expired_df = first_dispatches_df.filter(deadline < current_time)
    closed_df = (
        salted_join(
            filter_in(events_df, "status", [DELIVERED, RETURNED]),
            expired_df,
            hot_groups,
            ["update_id"],
            "inner",
        )
        .filter(col("changed_at") >= col("dispatched_at"))
        .groupBy(*LINE_KEY)
        .agg(F.min("changed_at").alias("closed_at"))
    )
    return expired_df.join(closed_df, LINE_KEY, "left").filter(
        col("closed_at").isNull() | (col("closed_at") > deadline)
    )
