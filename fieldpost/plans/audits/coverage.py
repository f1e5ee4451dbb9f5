"""Report and directory coverage audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit, min_by, when

from fieldpost.functions.mail import is_usable_address, extract_mailbox
from fieldpost.functions.text import key_to_text
from fieldpost.operators.counts import Measure, count_measures
from fieldpost.operators.filters import filter_present
from fieldpost.operators.reshape import fan_out
from fieldpost.operators.routing import (
    NO_RECIPIENT,
    NOT_IN_DIRECTORY,
    route_by_directory,
)
from fieldpost.operators.skew import HotGroups, broadcast_if_small, salted_join
from fieldpost.plans.reports.recipients import (
    get_rep_recipients,
    get_reported_divisions,
)
from fieldpost.schema import AREA, DIVISION, REP
from fieldpost.sources.tables import read_lines, read_table
from fieldpost.storage import materialize


def unreported_lines_audit(spark: SparkSession, tables: str) -> DataFrame:
    """List every line that a report would exclude or put on hold, with the reason."""
    return find_unreported_lines(
        read_lines(spark, tables), read_table(spark, tables, "division_directory")
    )


def find_unreported_lines(lines: DataFrame, directory: DataFrame) -> DataFrame:
    """Return one row per report and line that would not be sent to any recipient.

    For each report, these lines and the lines of messages not on hold account for the entire input.
    """
    reps = get_rep_recipients(lines).select(
        "rep_code", col("hold_reason").alias("rep_held")
    )
    held_reps = filter_present(reps, "rep_held")
    divisions = route_by_directory(
        get_reported_divisions(lines), directory, "division_code"
    ).select(
        "division_code",
        lit(True).alias("summarised"),
        col("hold_reason").alias("division_held"),
    )
    routed = salted_join(
        lines.join(broadcast_if_small(materialize(divisions)), "division_code", "left"),
        materialize(held_reps),
        HotGroups(lines, ["rep_code"]),
        ["row_id"],
    )
    report_cols = {
        REP: ["rep_code", "rep_held"],
        AREA: [
            "area_mgr_code",
            when(~is_usable_address("area_mgr_email"), NO_RECIPIENT),
        ],
        DIVISION: [
            "division_code",
            when(col("summarised"), col("division_held")).otherwise("no_summary"),
        ],
    }
    line_reasons = fan_out(
        routed, "report", ["code", "reason"], report_cols, ["row_id", "request_id"]
    ).select(
        "report",
        "row_id",
        key_to_text("code").alias("group_key"),
        "request_id",
        when(col("code").isNull(), "no_key").otherwise(col("reason")).alias("reason"),
    )
    return filter_present(line_reasons, "reason")


def directory_coverage_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile the directory with the request lines, flagging divisions without recipients and unused entries."""
    return check_directory_coverage(
        read_lines(spark, tables), read_table(spark, tables, "division_directory")
    )


def check_directory_coverage(lines: DataFrame, directory: DataFrame) -> DataFrame:
    """Return one ``finding`` per division present in either table."""
    valid_lines = filter_present(lines, "division_code")
    activity = count_measures(
        valid_lines,
        ["division_code"],
        [Measure("n_requests", "request_id")],
        row_count="n_lines",
    )
    entries = (
        filter_present(directory, "division_code")
        .groupBy("division_code")
        .agg(
            min_by("directory_name", "row_id").alias("directory_name"),
            count("*").alias("n_entries"),
            count_distinct(extract_mailbox("email")).alias("n_addresses"),
            count_distinct("directory_name").alias("n_names"),
        )
    )
    count_cols = ["n_lines", "n_requests", "n_entries", "n_addresses", "n_names"]
    finding = (
        when(col("n_entries") == 0, NOT_IN_DIRECTORY)
        .when(col("n_lines") == 0, "unused")
        .when(col("n_addresses") == 0, NO_RECIPIENT)
        .when(col("n_names") > 1, "name_conflict")
        .otherwise("ok")
    )
    divisions = activity.join(entries, "division_code", "full").fillna(0, count_cols)
    return divisions.select(
        "division_code", "directory_name", *count_cols, finding.alias("finding")
    )
