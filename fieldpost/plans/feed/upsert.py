"""Upsert status updates from the change feed into the master table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when

from fieldpost.functions.lines import DELIVERED, IN_TRANSIT, has_status
from fieldpost.operators.filters import filter_present
from fieldpost.operators.skew import sparse_join
from fieldpost.schema import LINE_KEY, UPDATE_ORDER
from fieldpost.settings import Run
from fieldpost.sources.tables import read_dated_lines, read_table
from fieldpost.storage import materialize, publish_table

# An update always replaces the overwrite columns, replaces the coalesce columns only with non-null
# values, and sets the insert-only columns only on new lines.
_OVERWRITE_COLUMNS = ("status", "rto_reason")
_COALESCE_COLUMNS = ("docket_no", "transporter", "dispatch_date", "delivery_date")
_INSERT_ONLY_COLUMNS = ("rep_code", "division_code")


def upsert_status_updates(
    spark: SparkSession, tables: str, run: Run = Run(), export_age_days: int = 7
) -> DataFrame:
    """Write a copy of the master table with the status changes made since it was exported.

    The master is treated as a snapshot taken at the end of the day ``export_age_days`` before the run date.
    """
    since = run.as_of - timedelta(export_age_days - 1)
    current = apply_updates(
        read_dated_lines(spark, tables, run),
        read_table(spark, tables, "status_updates"),
        since,
    )
    published = publish_table(current, f"{run.placed(spark).out}/current_lines")
    return published.select(
        "row_id",
        *LINE_KEY,
        *_INSERT_ONLY_COLUMNS,
        *_OVERWRITE_COLUMNS,
        *_COALESCE_COLUMNS,
        "action",
    )


def apply_updates(
    master: DataFrame,
    updates: DataFrame,
    since: date,
    spread_by: Sequence[str] = ("row_id",),
) -> DataFrame:
    """Upsert each line's latest update on or after ``since`` into ``master``, and record the ``action`` taken.

    ``master`` must have parsed dates. ``spread_by`` lists columns that distinguish its rows, used to salt hot keys.
    """
    latest_updates = materialize(_get_latest_updates(updates, since))
    update = col("update")
    new_values = latest_updates.select(
        *LINE_KEY, struct(*_OVERWRITE_COLUMNS, *_COALESCE_COLUMNS).alias("update")
    )
    joined = sparse_join(master, new_values, LINE_KEY, spread_by)
    existing = joined.withColumns(
        {
            **{
                name: when(update.isNull(), col(name)).otherwise(update[name])
                for name in _OVERWRITE_COLUMNS
            },
            **{name: coalesce(update[name], name) for name in _COALESCE_COLUMNS},
            "action": when(update.isNull(), "unchanged").otherwise("updated"),
        }
    )
    matched_keys = joined.filter(update.isNotNull()).select(*LINE_KEY).distinct()
    inserted = latest_updates.join(matched_keys, LINE_KEY, "left_anti").withColumn(
        "action", lit("inserted")
    )
    output_columns = dict.fromkeys([*master.columns, "action"])
    return existing.select(*output_columns).unionByName(
        inserted, allowMissingColumns=True
    )


def filter_updates_since(updates: DataFrame, since: date) -> DataFrame:
    """Return updates with a non-null status made on or after ``since``. Only these can change a line."""
    return filter_present(updates, "status").filter(
        col("changed_at") >= lit(since).cast("timestamp_ntz")
    )


def _get_latest_updates(updates: DataFrame, since: date) -> DataFrame:
    def latest_status_date(status: str) -> Column:
        return F.max(when(has_status(status), col("changed_at"))).cast("date")

    latest_update = max_by(
        struct(*_OVERWRITE_COLUMNS, "docket_no", "transporter", *_INSERT_ONLY_COLUMNS),
        struct(*UPDATE_ORDER),
    )
    return (
        filter_updates_since(updates, since)
        .groupBy(*LINE_KEY)
        .agg(
            latest_update.alias("winner"),
            latest_status_date(IN_TRANSIT).alias("dispatch_date"),
            latest_status_date(DELIVERED).alias("delivery_date"),
        )
        .select(*LINE_KEY, "winner.*", "dispatch_date", "delivery_date")
    )
