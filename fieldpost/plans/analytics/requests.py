"""Request outcomes, open request aging and the dispatch backlog."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    date_diff,
    explode,
    greatest,
    lit,
    min_by,
    sequence,
    when,
)

from fieldpost.functions.dates import month_start
from fieldpost.functions.lines import (
    DELIVERED,
    OPEN_STATUSES,
    RETURNED,
    UNDISPATCHED_STATUSES,
    has_status,
    positive_units,
)
from fieldpost.operators.filters import filter_in, filter_present
from fieldpost.operators.reshape import fan_out
from fieldpost.settings import Run
from fieldpost.sources.tables import read_dated_lines
from fieldpost.storage import materialize


def request_outcomes(spark: SparkSession, tables: str, run: Run = Run()) -> DataFrame:
    """Roll lines up to one outcome per request, separating full from partial deliveries."""
    return summarise_request_outcomes(read_dated_lines(spark, tables, run))


def summarise_request_outcomes(lines: DataFrame) -> DataFrame:
    """Aggregate dated ``lines`` to one row per request, taking the rep and division from its first line."""
    requests = (
        filter_present(lines, "request_id")
        .groupBy("request_id")
        .agg(
            min_by("rep_code", "row_id").alias("rep_code"),
            min_by("division_code", "row_id").alias("division_code"),
            F.min("request_date").alias("request_date"),
            count("*").alias("n_lines"),
            count_if(has_status(DELIVERED)).alias("n_delivered_lines"),
            count_if(has_status(RETURNED)).alias("n_returned_lines"),
            F.sum(positive_units()).alias("units"),
            bool_or(has_status(*OPEN_STATUSES)).alias("is_open"),
            F.max("delivery_date").alias("last_delivery"),
        )
    )
    is_fully_delivered = col("n_delivered_lines") == col("n_lines")
    outcome = (
        when(is_fully_delivered, "delivered")
        .when(col("n_delivered_lines") > 0, "partly_delivered")
        .when(col("n_returned_lines") > 0, "returned")
        .when(col("is_open"), "open")
        .otherwise("other")
    )
    lead_time = when(is_fully_delivered, date_diff("last_delivery", "request_date"))
    return requests.withColumns(
        {"outcome": outcome, "days_to_complete": lead_time}
    ).drop("is_open", "last_delivery")


def open_request_aging(spark: SparkSession, tables: str, run: Run = Run()) -> DataFrame:
    """Break each division's open requests down by status and age."""
    return age_open_requests(read_dated_lines(spark, tables, run), run.as_of)


def age_open_requests(lines: DataFrame, as_of: date) -> DataFrame:
    """Count requests by age bucket for each division and open status.

    A request's age is measured from its oldest line with that division and status.
    """
    age = col("age")
    return (
        filter_in(
            filter_present(lines, "division_code", "request_id"),
            "status",
            OPEN_STATUSES,
        )
        .groupBy("division_code", "status", "request_id")
        .agg(date_diff(lit(as_of), F.min("request_date")).alias("age"))
        .groupBy("division_code", "status")
        .agg(
            count("*").alias("n_requests"),
            count_if(age <= 7).alias("n_to_7"),
            count_if(age.between(8, 30)).alias("n_8_to_30"),
            count_if(age.between(31, 90)).alias("n_31_to_90"),
            count_if(age > 90).alias("n_over_90"),
            count_if(age.isNull()).alias("n_undated"),
            F.max(age).alias("max_age_days"),
        )
    )


def daily_dispatch_backlog(
    spark: SparkSession, tables: str, run: Run = Run()
) -> DataFrame:
    """Reconstruct each division's daily count of lines awaiting dispatch over the last twelve months."""
    return compute_daily_backlog(
        read_dated_lines(spark, tables, run), month_start(run.as_of, -11), run.as_of
    )


def compute_daily_backlog(
    lines: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the backlog per division and day.

    Uses a running sum of lines entering and leaving the backlog to avoid exploding each line into daily rows.
    """
    is_dispatched = col("dispatch_date").isNotNull()
    intervals = materialize(
        filter_present(lines, "division_code", "request_date")
        .filter(has_status(*UNDISPATCHED_STATUSES) | is_dispatched)
        .groupBy("division_code", "request_date", "dispatch_date")
        .count()
    )
    bounds = {
        1: ["request_date"],
        -1: [when(is_dispatched, greatest("request_date", "dispatch_date"))],
    }
    events = filter_present(
        fan_out(intervals, "step", ["report_day"], bounds, ["division_code", "count"]),
        "report_day",
    )
    date_range = explode(sequence(lit(start_date), lit(end_date)))
    date_spine = (
        intervals.select("division_code")
        .distinct()
        .withColumn("report_day", date_range)
    )
    running_window = Window.partitionBy("division_code").orderBy("report_day")
    return (
        events.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("division_code", "report_day")
        .agg(
            F.sum(when(col("step") == 1, col("count")).otherwise(0)).alias("n_entered"),
            F.sum(when(col("step") == -1, col("count")).otherwise(0)).alias("n_left"),
        )
        .withColumn(
            "n_backlog", F.sum(col("n_entered") - col("n_left")).over(running_window)
        )
        .filter(col("report_day").between(start_date, end_date))
    )
