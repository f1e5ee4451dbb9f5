"""Sessionization of each key's events by inactivity gap."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, pmod, when

from fieldpost.functions.dates import micros_between
from fieldpost.operators.skew import HotGroups, salted_join


def with_session_start(
    events: DataFrame, hot: HotGroups, time_col: str, gap: timedelta, spread_by: str
) -> DataFrame:
    """Add ``session_start``. Within a group of ``hot.keys``, inactivity longer than ``gap`` starts a new session.

    Events in the same time slot of width ``gap`` always share a session, so the window runs over slots rather
    than events. Its size is therefore bounded by the time span, regardless of how many events a key has.
    """
    since_epoch = micros_between(lit("1970-01-01").cast("timestamp_ntz"), time_col)
    slotted = events.withColumn(
        "_slot", since_epoch - pmod(since_epoch, lit(gap // timedelta(microseconds=1)))
    )
    slots = slotted.groupBy(*hot.keys, "_slot").agg(
        F.min(time_col).alias("first"), F.max(time_col).alias("last")
    )
    window = Window.partitionBy(*hot.keys).orderBy("_slot")
    is_same_session = col("first") <= lag("last").over(window) + gap
    starts = slots.withColumn(
        "start", when(is_same_session, None).otherwise(col("first"))
    )
    sessions = starts.select(
        *hot.keys, "_slot", F.max("start").over(window).alias("session_start")
    )
    return salted_join(
        slotted, sessions, hot, [spread_by], "inner", on=[*hot.keys, "_slot"]
    ).drop("_slot")
