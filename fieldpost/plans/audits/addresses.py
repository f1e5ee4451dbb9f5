"""Email address audits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_union,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    min_by,
    split,
    struct,
    transform,
    when,
)

from fieldpost.functions.mail import (
    normalize_address,
    is_usable_address,
    extract_mailbox,
    address_or_null,
)
from fieldpost.operators.filters import filter_present
from fieldpost.operators.reshape import fan_out
from fieldpost.operators.routing import attach_measures
from fieldpost.operators.skew import HotGroups, salted_join
from fieldpost.plans.reports.messages import MessageTemplate
from fieldpost.plans.reports.recipients import (
    get_area_recipients,
    get_division_recipients,
    get_rep_recipients,
)
from fieldpost.schema import (
    ADDRESS_COLUMNS,
    AREA,
    BOUNCED,
    DIVISION,
    FIELD_STAFF_COLUMNS,
    REP,
    SENT,
)
from fieldpost.sinks.outbox import HOLD
from fieldpost.sources.tables import read_lines, read_table


def recipient_conflict_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Find employees with conflicting addresses, where using the first line's could drop or misroute email."""
    return find_conflicting_addresses(read_lines(spark, tables))


def find_conflicting_addresses(lines: DataFrame) -> DataFrame:
    """Return employees with multiple usable addresses, or with one that is missing from their first line."""
    employee_key = ["emp_role", "emp_code"]
    employee_rows = filter_present(
        fan_out(
            lines, "emp_role", ["emp_code", "raw"], FIELD_STAFF_COLUMNS, ["row_id"]
        ),
        "emp_code",
    )
    raw_counts = employee_rows.groupBy(*employee_key, "raw").agg(
        count("*").alias("n"), F.min("row_id").alias("row_id")
    )
    address_counts = raw_counts.groupBy(
        *employee_key, normalize_address(address_or_null("raw")).alias("address")
    ).agg(
        F.sum("n").alias("n"),
        F.min("row_id").alias("row_id"),
        min_by("raw", "row_id").alias("raw"),
    )
    is_usable = col("address").isNotNull()
    employees = address_counts.groupBy(*employee_key).agg(
        min_by("raw", "row_id").alias("first_addr"),
        min_by("address", when(is_usable, struct(-col("n"), "row_id"))).alias(
            "commonest_addr"
        ),
        count("address").alias("n_addresses"),
        F.sum(when(is_usable, 0).otherwise(col("n"))).alias("n_unusable"),
    )
    n_addresses = col("n_addresses")
    return employees.filter(
        (n_addresses > 1) | ((n_addresses == 1) & ~is_usable_address("first_addr"))
    )


def mailbox_load(spark: SparkSession, tables: str) -> DataFrame:
    """Count the messages and request lines that each mailbox would receive in one run."""
    directory = read_table(spark, tables, "division_directory")
    cc_rules = read_table(spark, tables, "cc_rules")
    template = MessageTemplate.load(
        read_table(spark, tables, "report_templates"), DIVISION
    )
    return count_messages_per_mailbox(
        read_lines(spark, tables), directory, cc_rules, template.bcc
    )


def count_messages_per_mailbox(
    lines: DataFrame,
    directory: DataFrame,
    cc_rules: DataFrame,
    division_bcc: str | None,
) -> DataFrame:
    """Count the messages addressed to each mailbox, excluding those on hold.

    A message counts once per mailbox, even if it lists that mailbox multiple times.
    """

    def select_sendable(
        report: str, recipients: DataFrame, cc_and_bcc: Column
    ) -> DataFrame:
        return recipients.filter(col("disposition") != HOLD).select(
            lit(report).alias("report"), "n_rows", "to_addr", cc_and_bcc.alias("copied")
        )

    division_recipients = get_division_recipients(lines, directory, cc_rules)
    messages = (
        select_sendable(REP, get_rep_recipients(lines), lit(""))
        .union(
            select_sendable(AREA, get_area_recipients(lines), concat_ws(";", "cc_addr"))
        )
        .union(
            select_sendable(
                DIVISION,
                division_recipients,
                concat_ws(";", "cc_addr", lit(division_bcc)),
            )
        )
        .withColumn("direct", _parse_mailboxes("to_addr"))
    )
    exploded = messages.withColumn(
        "mailbox", explode(array_union("direct", _parse_mailboxes("copied")))
    )
    return exploded.groupBy("mailbox").agg(
        count("*").alias("n_messages"),
        count_if(array_contains("direct", col("mailbox"))).alias("n_direct"),
        count_distinct("report").alias("n_reports"),
        F.sum("n_rows").alias("n_lines"),
    )


def _parse_mailboxes(column: str) -> Column:
    return array_compact(transform(split(column, ";"), extract_mailbox))


def bounced_address_list(spark: SparkSession, tables: str) -> DataFrame:
    """List mailboxes with repeated bounces, with the number of request lines still addressed to them."""
    return find_bouncing_mailboxes(
        read_table(spark, tables, "send_log"), read_lines(spark, tables)
    )


def find_bouncing_mailboxes(
    send_log: DataFrame, lines: DataFrame, min_runs: int = 2
) -> DataFrame:
    """Return mailboxes that have bounced in at least ``min_runs`` runs since their last successful send."""
    attempts = filter_present(
        send_log.withColumn("mailbox", extract_mailbox("to_addr")), "mailbox"
    )
    sent = (
        attempts.filter(col("outcome") == SENT)
        .groupBy("mailbox")
        .agg(F.max("attempted_at").alias("last_sent_at"))
    )
    bounces = attempts.filter(col("outcome") == BOUNCED).select(
        "mailbox", "attempt_id", "as_of", "attempted_at"
    )
    bouncing = (
        salted_join(
            bounces.distinct(), sent, HotGroups(bounces, ["mailbox"]), ["attempt_id"]
        )
        .filter(
            col("last_sent_at").isNull() | (col("attempted_at") > col("last_sent_at"))
        )
        .groupBy("mailbox")
        .agg(
            count_distinct("as_of").alias("n_runs"),
            count("*").alias("n_bounces"),
            F.min("attempted_at").alias("first_bounce_at"),
            F.max("last_sent_at").alias("last_sent_at"),
        )
        .filter(col("n_runs") >= min_runs)
    )
    line_mailboxes = array_distinct(array(*map(extract_mailbox, ADDRESS_COLUMNS)))
    line_counts = (
        lines.groupBy(*ADDRESS_COLUMNS)
        .count()
        .select(explode(line_mailboxes).alias("mailbox"), "count")
    )
    return attach_measures(
        bouncing,
        line_counts.groupBy("mailbox").agg(F.sum("count").alias("n_lines")),
        ["mailbox"],
    )
