"""Status history and transition times for request lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, when

from fieldpost.functions.dates import micros_between
from fieldpost.functions.text import key_or_none
from fieldpost.operators.filters import filter_present
from fieldpost.operators.ordering import sequence_rows
from fieldpost.operators.quantiles import histogram_median
from fieldpost.operators.skew import HotGroups
from fieldpost.schema import LINE_KEY, UPDATE_ORDER
from fieldpost.settings import Run
from fieldpost.sources.tables import read_table
from fieldpost.storage import materialize, publish_table

_MICROS_PER_HOUR = 3_600_000_000
_STATUS_EVENT_COLUMNS = [*LINE_KEY, *UPDATE_ORDER, "status"]


def status_history(spark: SparkSession, tables: str, run: Run = Run()) -> DataFrame:
    """Publish an SCD Type 2 table of each line's status history from the change feed."""
    intervals = build_status_intervals(read_table(spark, tables, "status_updates"))
    return publish_table(intervals, f"{run.placed(spark).out}/status_history")


def build_status_intervals(updates: DataFrame) -> DataFrame:
    """Collapse each line's consecutive updates with the same status into one validity interval."""
    events = filter_present(updates, "status").select(*_STATUS_EVENT_COLUMNS)
    hot_groups = HotGroups(events, LINE_KEY)
    sequenced = sequence_rows(
        events.distinct(),
        hot_groups,
        UPDATE_ORDER,
        {"from_status": "status"},
        {"next_id": "update_id"},
    )
    # Emit a boundary at each interval's first update, plus a sentinel after a line's last update, so
    # that an interval's update count is always the distance to the next boundary.
    position = col("position")
    start = when(~col("from_status").eqNullSafe(col("status")), position)
    end = when(col("next_id").isNull(), position + 1)
    boundaries = filter_present(
        sequenced.withColumn("step", explode(array(start, end))), "step"
    ).select(
        *LINE_KEY,
        "step",
        "status",
        when(col("step") == position, col("changed_at")).alias("valid_from"),
    )
    intervals = sequence_rows(
        boundaries,
        hot_groups,
        ["step"],
        following={"valid_to": "valid_from", "next_step": "step"},
    )
    return filter_present(intervals, "valid_from").select(
        *LINE_KEY,
        position.cast("int").alias("version_no"),
        "status",
        "valid_from",
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
        (col("next_step") - col("step")).alias("n_updates"),
    )


def status_transition_times(spark: SparkSession, tables: str) -> DataFrame:
    """Measure the frequency and duration of status transitions per division."""
    return summarise_transition_times(read_table(spark, tables, "status_updates"))


def summarise_transition_times(updates: DataFrame) -> DataFrame:
    """Return the transition count, share and exact duration statistics in hours per division and status pair."""
    keys = ["division_key", "from_status", "to_status"]
    count = col("count")
    histogram = materialize(
        find_status_transitions(updates).groupBy(*keys, "micros").count()
    )
    stats = histogram.groupBy(*keys).agg(
        F.sum(count).alias("n_moves"),
        (
            F.sum(col("micros").cast("decimal(20,0)") * count).cast("double")
            / F.sum(count)
        ).alias("mean"),
        F.max("micros").alias("max"),
    )
    n_outgoing = F.sum("n_moves").over(
        Window.partitionBy("division_key", "from_status")
    )
    return stats.join(
        histogram_median(histogram, keys, "micros", _MICROS_PER_HOUR), keys
    ).select(
        *keys,
        "n_moves",
        (col("n_moves") / n_outgoing).alias("share"),
        *(
            (col(name) / _MICROS_PER_HOUR).alias(f"{name}_hours")
            for name in ("mean", "median", "max")
        ),
    )


def find_status_transitions(updates: DataFrame) -> DataFrame:
    """Return one row per status transition of a line, with the time spent in the previous status as ``micros``.

    Only the first of consecutive updates with the same status is kept, which also deduplicates redelivered updates.
    """
    events = filter_present(updates, "status").select(
        *_STATUS_EVENT_COLUMNS, "division_code"
    )
    hot_groups = HotGroups(events, LINE_KEY)
    # Range partitioning cannot split identical rows, so deduplicate first when there are hot keys.
    sequenced = sequence_rows(
        events.distinct() if hot_groups else events,
        hot_groups,
        UPDATE_ORDER,
        {"from_status": "status"},
    )
    changes = sequenced.filter(~col("from_status").eqNullSafe(col("status"))).drop(
        "position"
    )
    return filter_present(
        sequence_rows(changes, hot_groups, UPDATE_ORDER, {"since": "changed_at"}),
        "since",
    ).select(
        key_or_none("division_code").alias("division_key"),
        "from_status",
        col("status").alias("to_status"),
        micros_between("since", "changed_at").alias("micros"),
    )
