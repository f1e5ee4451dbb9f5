"""Compare statuses as known at each past run with statuses restated for late-arriving updates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lead,
    lit,
    size,
    struct,
    when,
)

from fieldpost.functions.text import key_or_none
from fieldpost.operators.filters import filter_present
from fieldpost.operators.reshape import fan_out
from fieldpost.schema import LINE_KEY, UPDATE_ORDER
from fieldpost.sources.tables import read_table


def status_at_run_dates(spark: SparkSession, tables: str) -> DataFrame:
    """Count lines per division and status at each past run date, both as known then and as later restated."""
    return restate_runs(
        read_table(spark, tables, "status_updates"),
        read_table(spark, tables, "send_log"),
    )


def restate_runs(updates: DataFrame, send_log: DataFrame) -> DataFrame:
    """Return known and actual line counts per run date, division and status.

    To avoid a cross join with run dates, each update is assigned only to the first run that it could affect.
    A line's latest state is then carried forward until the next run in which it changes.
    """
    run_dates = lit(sorted(send_log.agg(collect_set("as_of")).first()[0])).cast(
        "array<date>"
    )
    intervals = _build_state_intervals(updates, run_dates)
    covered_dates = F.slice(run_dates, col("first_run") + 1, col("n_runs"))

    def count_lines(view: str) -> Column:
        return F.sum(when(col("view") == view, col("count")).otherwise(0)).alias(
            f"n_{view}"
        )

    return (
        intervals.groupBy(*intervals.columns)
        .count()
        .withColumn("as_of", explode(covered_dates))
        .groupBy("as_of", key_or_none("division_code").alias("division_key"), "status")
        .agg(count_lines("known"), count_lines("actual"))
    )


def _build_state_intervals(updates: DataFrame, run_dates: Column) -> DataFrame:
    """Return one row per line, ``view`` and state, valid for ``n_runs`` runs starting at index ``first_run``."""

    def first_run_index(timestamp: Column) -> Column:
        return size(F.filter(run_dates, lambda as_of: as_of < timestamp.cast("date")))

    views = {
        "actual": [first_run_index(col("changed_at"))],
        "known": [first_run_index(greatest("changed_at", "logged_at"))],
    }
    state = struct(*UPDATE_ORDER, "status", "division_code").alias("state")
    run_window = Window.partitionBy(*LINE_KEY, "view").orderBy("first_run")
    next_change = coalesce(lead("first_run").over(run_window), size(run_dates))
    return (
        fan_out(
            filter_present(updates, "status"),
            "view",
            ["first_run"],
            views,
            [*LINE_KEY, state],
        )
        .filter(col("first_run") < size(run_dates))
        .groupBy(*LINE_KEY, "view", "first_run")
        .agg(F.max("state").alias("state"))
        .withColumns(
            {
                "state": F.max("state").over(run_window),
                "n_runs": next_change - col("first_run"),
            }
        )
        .select("view", "first_run", "n_runs", "state.division_code", "state.status")
    )
