"""Detect repeat returns and repeat requests for the same doctor."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_diff, lit, unix_date

from fieldpost.functions.lines import (
    OPEN_STATUSES,
    RETURNED,
    has_status,
    positive_units,
    reason_predicates,
)
from fieldpost.operators.counts import conditional_distinct_counts
from fieldpost.operators.filters import filter_in, filter_present
from fieldpost.operators.groups import last_row_per_group
from fieldpost.operators.ordering import sequence_rows
from fieldpost.operators.skew import HotGroups, salted_join
from fieldpost.settings import Run
from fieldpost.sources.tables import read_dated_lines, read_lines

_DOCTOR_ITEM_KEY = ["doctor_code", "item_code"]


def repeat_return_doctors(spark: SparkSession, tables: str) -> DataFrame:
    """List doctors with repeated parcel returns, along with the rep who should correct the record."""
    return find_doctors_with_returns(read_lines(spark, tables))


def find_doctors_with_returns(lines: DataFrame, min_returns: int = 2) -> DataFrame:
    """Find doctors with at least ``min_returns`` returned requests.

    The doctor name and rep come from the last returned line by ``row_id``.
    """
    valid_lines = filter_present(lines, "doctor_code", "request_id")
    count_conditions = {
        "n_requests": lit(True),
        "n_returned": has_status(RETURNED),
        **reason_predicates(),
        "n_open": has_status(*OPEN_STATUSES),
    }
    counts = conditional_distinct_counts(
        valid_lines, ["doctor_code"], "request_id", count_conditions
    )
    returned_lines = filter_in(valid_lines, "status", [RETURNED])
    latest_returns = last_row_per_group(
        returned_lines, ["doctor_code"], ["doctor_name", "rep_code"], ["row_id"]
    )
    return latest_returns.join(
        counts.filter(col("n_returned") >= min_returns), "doctor_code"
    )


def repeat_requests(spark: SparkSession, tables: str, run: Run = Run()) -> DataFrame:
    """Flag repeat requests for the same doctor and item within 30 days, with rolling request and unit totals."""
    return find_repeat_requests(read_dated_lines(spark, tables, run), days=30)


def find_repeat_requests(lines: DataFrame, days: int) -> DataFrame:
    """Return requests made within ``days`` of the previous one for the same doctor and item, with rolling totals."""
    valid_lines = filter_present(lines, *_DOCTOR_ITEM_KEY, "request_id")
    hot_groups = HotGroups(valid_lines, _DOCTOR_ITEM_KEY)
    requests = (
        filter_present(valid_lines, "request_date")
        .groupBy(*_DOCTOR_ITEM_KEY, "request_id")
        .agg(
            F.min("request_date").alias("request_date"),
            F.sum(positive_units()).alias("units"),
        )
    )
    lag_columns = {"previous_request_id": "request_id", "previous_date": "request_date"}
    sequenced = sequence_rows(
        requests, hot_groups, ["request_date", "request_id"], lag_columns
    )
    totals = _rolling_totals(days)
    return (
        _with_rolling_totals(
            sequenced.withColumn("requests", lit(1)), hot_groups, totals
        )
        .withColumn("gap_days", date_diff("request_date", "previous_date"))
        .filter(col("gap_days") <= days)
        .select(
            *_DOCTOR_ITEM_KEY,
            "request_id",
            "request_date",
            "previous_request_id",
            "gap_days",
            *totals,
        )
    )


def _rolling_totals(days: int) -> dict[str, Column]:
    window = (
        Window.partitionBy(*_DOCTOR_ITEM_KEY)
        .orderBy(unix_date("request_date"))
        .rangeBetween(-days, 0)
    )
    return {
        f"n_requests_{days}d": F.sum("requests").over(window),
        f"units_{days}d": F.sum("units").over(window),
    }


def _with_rolling_totals(
    requests: DataFrame, hot_groups: HotGroups, totals: dict[str, Column]
) -> DataFrame:
    """Add rolling totals. Hot keys are pre-aggregated by day before windowing, then joined back to their requests."""
    if not hot_groups:
        return requests.withColumns(totals)
    regular_rows, hot_rows = hot_groups.split(requests)
    day_key = [*_DOCTOR_ITEM_KEY, "request_date"]
    daily = hot_rows.groupBy(*day_key).agg(
        F.sum("requests").alias("requests"), F.sum("units").alias("units")
    )
    joined = salted_join(
        hot_rows,
        daily.withColumns(totals).select(*day_key, *totals),
        hot_groups,
        ["request_id"],
        on=day_key,
    )
    return regular_rows.withColumns(totals).unionByName(joined)
