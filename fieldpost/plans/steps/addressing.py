"""Steps that build a message from each recipient's group of lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldpost.functions.mail import attachment_path, subject_line
from fieldpost.functions.text import key_to_text
from fieldpost.operators.groups import build_recipient_list
from fieldpost.operators.routing import route_by_directory, route_cc_rules
from fieldpost.plans.reports.messages import MessageTemplate
from fieldpost.plans.reports.recipients import (
    get_area_recipients,
    get_division_recipients,
    get_reported_divisions,
)
from fieldpost.plans.reports.rep import build_rep_messages
from fieldpost.schema import AREA, DIVISION, REP
from fieldpost.settings import Run
from fieldpost.sinks.outbox import write_outbox
from fieldpost.sources.tables import read_lines, read_table


def division_addresses(spark: SparkSession, tables: str) -> DataFrame:
    """Return the addresses and line count for each reported division listed in the directory."""
    addresses = build_recipient_list(
        read_table(spark, tables, "division_directory"),
        ["division_code"],
        "email",
        "row_id",
    )
    return get_reported_divisions(read_lines(spark, tables)).join(
        addresses, "division_code"
    )


def division_routes(spark: SparkSession, tables: str) -> DataFrame:
    """Return each reported division with its directory name and recipients, or the hold reason for its message."""
    directory = read_table(spark, tables, "division_directory")
    return route_by_directory(
        get_reported_divisions(read_lines(spark, tables)), directory, "division_code"
    )


def division_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Return each reported division with the CC addresses configured for its affiliate."""
    divisions = get_reported_divisions(read_lines(spark, tables))
    routed = route_cc_rules(
        divisions, read_table(spark, tables, "cc_rules"), "affiliate"
    )
    return routed.select(*divisions.columns, "cc_addr")


def division_subjects(spark: SparkSession, tables: str, run: Run = Run()) -> DataFrame:
    """Return the subject line of each division's message."""
    title = MessageTemplate.load(
        read_table(spark, tables, "report_templates"), DIVISION
    ).title
    directory = read_table(spark, tables, "division_directory")
    cc_rules = read_table(spark, tables, "cc_rules")
    divisions = get_division_recipients(read_lines(spark, tables), directory, cc_rules)
    return divisions.select(
        "division_code", subject_line(title, run.as_of, "label").alias("subject")
    )


def area_attachment_paths(
    spark: SparkSession, tables: str, run: Run = Run()
) -> DataFrame:
    """Return the output path of each area manager's workbook without writing it."""
    path = attachment_path(AREA, run.as_of, "label", "area_mgr_code")
    return get_area_recipients(read_lines(spark, tables)).select(
        "area_mgr_code", path.alias("attachment_path")
    )


def rep_bodies(spark: SparkSession, tables: str, run: Run = Run()) -> DataFrame:
    """Preview each rep's message body without writing to the outbox."""
    template = MessageTemplate.load(read_table(spark, tables, "report_templates"), REP)
    return build_rep_messages(read_lines(spark, tables), template, run).select(
        "rep_code", "part_no", "html_body"
    )


def area_outbox_entries(
    spark: SparkSession, tables: str, run: Run = Run()
) -> DataFrame:
    """Write area message addresses, without bodies or workbooks, to a trial outbox for testing a mail tool."""
    entries = get_area_recipients(read_lines(spark, tables)).withColumn(
        "group_key", key_to_text("area_mgr_code")
    )
    written = write_outbox(
        entries, f"{run.placed(spark).out}/trial_outbox", AREA, run.as_of
    )
    return written.select(
        "report", "as_of", "group_key", "to_addr", "cc_addr", "n_rows", "disposition"
    )
