"""Incremental digest of status changes since each rep's last successfully sent digest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, first, max_by, struct, when

from fieldpost.functions.mail import address_or_null
from fieldpost.operators.filters import filter_present
from fieldpost.operators.groups import last_row_per_group, render_html_rows
from fieldpost.operators.skew import HotGroups, salted_join
from fieldpost.plans.reports.messages import (
    MessageTemplate,
    compose_messages,
    publish_messages,
    get_default_sender,
)
from fieldpost.plans.reports.recipients import with_disposition
from fieldpost.schema import LINE_KEY, REP, SENT, UPDATE_ORDER
from fieldpost.settings import Run
from fieldpost.sources.tables import read_table
from fieldpost.storage import materialize

REP_CHANGES = "rep_changes"
_TABLE_HEADINGS = {
    "request_id": "Request",
    "item_code": "Item",
    "old_status": "Was",
    "new_status": "Is",
    "changed_at": "Since",
}


def rep_change_digest(spark: SparkSession, tables: str, run: Run = Run()) -> DataFrame:
    """Write one outbox message per rep listing the changes since their last digest, and return the changes."""
    last_sent = get_last_sent_digests(read_table(spark, tables, "send_log"))
    changes = materialize(
        find_changes_since_last_digest(
            read_table(spark, tables, "status_updates"), last_sent
        )
    )
    rendered = render_html_rows(
        changes, ["rep_code"], list(_TABLE_HEADINGS), LINE_KEY, run.message_rows
    )
    message_parts = with_disposition(rendered.join(last_sent, "rep_code", "left"))
    title = "Changes to your sample requests up to"
    intro = "These lines have changed."
    template = MessageTemplate.plain(
        title, intro, _TABLE_HEADINGS.values(), get_default_sender(spark, tables, REP)
    )
    publish_messages(
        compose_messages(message_parts, "rep_code", template, run), REP_CHANGES, run
    )
    return changes


def get_last_sent_digests(send_log: DataFrame) -> DataFrame:
    """Return the timestamp and recipient address of each rep's last successfully sent digest."""
    sent = send_log.filter((col("report") == REP) & (col("outcome") == SENT))
    return last_row_per_group(
        sent, ["emp_code"], ["attempted_at", "to_addr"], ["attempted_at", "attempt_id"]
    ).select(
        col("emp_code").alias("rep_code"),
        col("attempted_at").alias("last_sent_at"),
        address_or_null("to_addr").alias("to_addr"),
    )


def find_changes_since_last_digest(
    updates: DataFrame, last_sent: DataFrame
) -> DataFrame:
    """Return lines whose current status differs from the status logged as of their rep's last sent digest."""
    valid_updates = filter_present(updates, "status")
    latest = last_row_per_group(
        valid_updates, LINE_KEY, ["rep_code", "status", "changed_at"], UPDATE_ORDER
    )
    with_digest = salted_join(
        filter_present(latest, "rep_code"),
        last_sent,
        HotGroups(valid_updates, ["rep_code"]),
        LINE_KEY,
    )
    current_state = struct(
        "rep_code", col("status").alias("new_status"), "changed_at", "last_sent_at"
    ).alias("now")
    order_if_logged = when(
        col("logged_at") <= col("now.last_sent_at"), struct(*UPDATE_ORDER)
    )
    return (
        salted_join(
            valid_updates,
            with_digest.select(*LINE_KEY, current_state),
            HotGroups(valid_updates, LINE_KEY),
            ["update_id"],
            "inner",
        )
        .groupBy(*LINE_KEY)
        .agg(
            first("now").alias("now"),
            max_by("status", order_if_logged).alias("old_status"),
        )
        .filter(~col("old_status").eqNullSafe(col("now.new_status")))
        .select(
            *LINE_KEY,
            "now.rep_code",
            "old_status",
            "now.new_status",
            "now.changed_at",
            "now.last_sent_at",
        )
    )
