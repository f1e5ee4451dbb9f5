"""Message dispatch: the send order for the mail tool, and requeuing unsent messages after an interruption."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from fieldpost.functions.mail import is_usable_address
from fieldpost.functions.text import key_to_text
from fieldpost.operators.filters import filter_present
from fieldpost.operators.ordering import number_groups
from fieldpost.operators.reshape import fan_out
from fieldpost.plans.reports.recipients import (
    get_area_recipients,
    has_summary_keys,
    get_rep_recipients,
)
from fieldpost.schema import AREA, DIVISION, FAILED, REP, SENT
from fieldpost.settings import Run
from fieldpost.sources.tables import read_lines, read_table
from fieldpost.storage import publish_table


def message_send_order(spark: SparkSession, tables: str) -> DataFrame:
    """Number each report's messages in send order."""
    return assign_send_order(read_lines(spark, tables))


def assign_send_order(lines: DataFrame) -> DataFrame:
    """Order messages by code: numerically for reps and divisions, lexicographically for areas (10 precedes 2)."""
    codes_by_report = {
        REP: ["rep_code"],
        AREA: [when(is_usable_address("area_mgr_email"), col("area_mgr_code"))],
        DIVISION: [when(has_summary_keys(), col("division_code"))],
    }
    groups = filter_present(
        fan_out(lines, "report", ["code"], codes_by_report), "code"
    ).distinct()
    with_sort_keys = groups.select(
        "report",
        key_to_text("code").alias("group_key"),
        when(col("report") != AREA, col("code")).alias("number"),
    )
    return number_groups(with_sort_keys, ["report"], ["number", "group_key"]).select(
        "report", "group_key", "position"
    )


def resume_unsent_messages(
    spark: SparkSession, tables: str, run: Run = Run()
) -> DataFrame:
    """Queue only the unsent rep and area messages of an interrupted run, to avoid duplicate emails."""
    unsent = find_unsent_messages(
        read_lines(spark, tables), read_table(spark, tables, "send_log"), run.as_of
    )
    return publish_table(
        unsent, f"{run.placed(spark).out}/send_queue/as_of={run.as_of.isoformat()}"
    )


def find_unsent_messages(
    lines: DataFrame, send_log: DataFrame, as_of: date
) -> DataFrame:
    """Return the addressable messages with no successful send for ``as_of``, each with an ``action``.

    The action is ``send`` if there were no attempts and ``retry`` if every attempt failed. After a bounce
    or an unknown outcome it is ``review``, since a retry might bounce again or send a duplicate.
    """
    columns = ["to_addr", "n_rows"]
    reps = get_rep_recipients(lines).select(
        lit(REP).alias("report"), col("rep_code").alias("emp_code"), *columns
    )
    areas = get_area_recipients(lines).select(lit(AREA), "area_mgr_code", *columns)
    attempt_counts = (
        send_log.filter(col("as_of") == as_of)
        .select("report", "emp_code", "attempt_id", "outcome")
        .distinct()
        .groupBy("report", "emp_code")
        .agg(
            count("*").alias("n_attempts"),
            count_if(col("outcome") == SENT).alias("n_sent"),
            count_if(col("outcome") == FAILED).alias("n_failed"),
        )
    )
    expected_messages = filter_present(reps.union(areas), "to_addr").join(
        attempt_counts, ["report", "emp_code"], "left"
    )
    n_attempts = coalesce("n_attempts", lit(0))
    action = (
        when(n_attempts == 0, "send")
        .when(col("n_failed") == n_attempts, "retry")
        .otherwise("review")
    )
    return expected_messages.filter(coalesce("n_sent", lit(0)) == 0).select(
        "report",
        "emp_code",
        *columns,
        n_attempts.alias("n_attempts"),
        action.alias("action"),
    )
