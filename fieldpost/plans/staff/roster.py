"""Jobs that join request lines with the staff roster."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from fieldpost.functions.dates import month_start
from fieldpost.functions.mail import address_or_null
from fieldpost.operators.filters import filter_present
from fieldpost.operators.skew import HotGroups, salted_join
from fieldpost.operators.versions import VersionedTable
from fieldpost.schema import REP
from fieldpost.settings import Run
from fieldpost.sources.tables import read_dated_lines, read_roster


def rep_participation(spark: SparkSession, tables: str, run: Run = Run()) -> DataFrame:
    """Return request activity for every current rep, including reps with no requests, who appear in no report."""
    return classify_rep_activity(
        read_dated_lines(spark, tables, run), read_roster(spark, tables), run.as_of
    )


def classify_rep_activity(
    lines: DataFrame, roster: VersionedTable, as_of: date, recent_months: int = 3
) -> DataFrame:
    """Label each roster rep ``active`` (requests in recent calendar months), ``idle`` (none recent) or ``never``."""
    last_request_date = F.max(when(col("request_date") <= as_of, col("request_date")))
    activity = (
        filter_present(lines, "rep_code", "request_id")
        .groupBy(col("rep_code").alias("emp_code"), "request_id")
        .agg(last_request_date.alias("last_day"))
        .groupBy("emp_code")
        .agg(
            count("*").alias("n_requests"),
            count_if(col("last_day") >= month_start(as_of, 1 - recent_months)).alias(
                "n_recent"
            ),
            F.max("last_day").alias("last_request_date"),
        )
    )
    reps = (
        roster.on(as_of, "emp_role", "manager_code")
        .filter(col("emp_role") == REP)
        .drop("emp_role")
    )
    label = (
        when(col("n_requests") == 0, "never")
        .when(col("n_recent") == 0, "idle")
        .otherwise("active")
    )
    return (
        reps.join(activity, "emp_code", "left")
        .fillna(0, ["n_requests", "n_recent"])
        .withColumn("activity", label)
    )


def reroute_by_roster(spark: SparkSession, tables: str, run: Run = Run()) -> DataFrame:
    """For each line, look up the rep's manager as of the request date and the current manager to route it to."""
    return reroute_lines(
        read_dated_lines(spark, tables, run), read_roster(spark, tables), run.as_of
    )


def reroute_lines(lines: DataFrame, roster: VersionedTable, as_of: date) -> DataFrame:
    """Return one row per dated line with a rep, setting ``reroute`` if the roster now lists a different manager."""
    rep_lines = filter_present(lines, "rep_code")
    hot_groups = HotGroups(rep_lines, ["rep_code"])
    enriched_lines = roster.attach(
        rep_lines,
        hot_groups,
        "request_date",
        {"manager_then": "manager_code"},
        "row_id",
    )
    manager_changed = col("manager_now").isNotNull() & ~col("manager_now").eqNullSafe(
        col("area_mgr_code")
    )
    return salted_join(
        enriched_lines, _get_current_managers(roster, as_of), hot_groups, ["row_id"]
    ).select(
        "row_id",
        "rep_code",
        "area_mgr_code",
        "manager_then",
        "manager_now",
        "manager_email",
        manager_changed.alias("reroute"),
    )


def _get_current_managers(roster: VersionedTable, as_of: date) -> DataFrame:
    snapshot = roster.on(as_of, "manager_code", "email")
    direct_reports = filter_present(snapshot, "manager_code").drop("email")
    addresses = snapshot.select("emp_code", address_or_null("email")).toDF(
        "manager_code", "manager_email"
    )
    return salted_join(
        direct_reports,
        addresses,
        HotGroups(roster.rows, ["manager_code"]),
        ["emp_code"],
    ).select(
        col("emp_code").alias("rep_code"),
        col("manager_code").alias("manager_now"),
        "manager_email",
    )
