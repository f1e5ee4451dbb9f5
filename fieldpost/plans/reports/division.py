"""The division packet: one draft per division with its status summary and a workbook of its request lines."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fieldpost.concurrency import run_concurrently
from fieldpost.functions.text import html_row
from fieldpost.operators.groups import concat_ordered
from fieldpost.operators.skew import bloom_filter_rows
from fieldpost.plans.reports.details import DIVISION_DETAIL
from fieldpost.plans.reports.messages import (
    Attachments,
    MessageTemplate,
    compose_messages,
    load_report_inputs,
    publish_with_attachments,
    publish_quarantine,
)
from fieldpost.plans.reports.recipients import resolve_division_addresses
from fieldpost.plans.reports.summary import project_summary, summarise_divisions
from fieldpost.schema import (
    DIRECTORY_FIELDS,
    DIVISION,
    REQUEST_FIELDS,
    get_required_fields,
    require_columns,
    require_report_columns,
)
from fieldpost.settings import Run
from fieldpost.sinks.outbox import DISPLAY_COLUMNS
from fieldpost.sources.csv_files import scan_csv_extracts
from fieldpost.sources.extracts import ParsedExtracts
from fieldpost.sources.tables import read_table
from fieldpost.sources.workbooks import scan_workbooks
from fieldpost.storage import materialize


def division_packet(spark: SparkSession, tables: str, run: Run = Run()) -> DataFrame:
    """Draft one message per division in the master table, with its status summary and a workbook of its lines."""
    template, lines, directory, cc_rules = load_report_inputs(
        spark, tables, DIVISION, "division_directory", "cc_rules"
    )
    return publish_division_packet(lines, directory, cc_rules, template, run).select(
        *DISPLAY_COLUMNS
    )


def division_packet_from_csv(
    spark: SparkSession,
    extracts_path: str,
    directory_workbooks_path: str,
    tables: str,
    run: Run = Run(),
) -> DataFrame:
    """Draft the division messages from a folder of CSV extracts and a folder of directory workbooks."""
    run = run.placed(spark)
    template = MessageTemplate.load(
        read_table(spark, tables, "report_templates"), DIVISION
    )
    request_extracts, directory_extracts = run_concurrently(
        spark,
        partial(
            scan_csv_extracts,
            spark,
            extracts_path,
            REQUEST_FIELDS,
            get_required_fields(DIVISION),
        ),
        partial(
            scan_workbooks,
            spark,
            directory_workbooks_path,
            DIRECTORY_FIELDS,
            DIRECTORY_FIELDS,
        ),
    )
    publish_quarantine(
        request_extracts.quarantine().unionByName(directory_extracts.quarantine()),
        DIVISION,
        run,
    )
    directory = get_latest_directory(directory_extracts)
    cc_rules = read_table(spark, tables, "cc_rules")
    messages = publish_division_packet(
        request_extracts.ordered_lines(), directory, cc_rules, template, run
    )
    return messages.select(*DISPLAY_COLUMNS)


def get_latest_directory(directory_extracts: ParsedExtracts) -> DataFrame:
    """Return the rows of the latest valid directory workbook, or an empty DataFrame if none is valid."""
    latest_file_id = (
        directory_extracts.files().filter(col("reason").isNull()).agg(F.max("file_id"))
    )
    return directory_extracts.ordered_lines().filter(
        col("file_id") == latest_file_id.scalar()
    )


def require_routing_columns(directory: DataFrame, cc_rules: DataFrame) -> None:
    """Validate that the directory and CC rules have the required routing columns before anything is written."""
    require_columns(
        directory,
        ["row_id", *(field.name for field in DIRECTORY_FIELDS)],
        "the division directory",
    )
    require_columns(cc_rules, ["affiliate", "cc"], "the table of copy rules")


def publish_division_packet(
    lines: DataFrame,
    directory: DataFrame,
    cc_rules: DataFrame,
    template: MessageTemplate,
    run: Run,
) -> DataFrame:
    """Write the division workbooks and drafts for ``lines``, and return the published drafts.

    A division with no usable address in the directory still gets a workbook, but its message is held.
    """
    require_report_columns(lines, DIVISION)
    require_routing_columns(directory, cc_rules)
    divisions = materialize(
        resolve_division_addresses(
            _render_division_summaries(lines), directory, cc_rules
        )
    )
    messages = compose_messages(
        divisions, "division_code", template, run, subject_prefix="label"
    )
    return publish_with_attachments(
        messages, build_division_attachments(lines, divisions), DIVISION, run
    )


def build_division_attachments(lines: DataFrame, divisions: DataFrame) -> Attachments:
    """Build the workbook attachments for ``divisions``. A Bloom filter prunes other divisions before the shuffle."""
    return Attachments(
        divisions,
        "division_code",
        bloom_filter_rows(lines, divisions.select("division_code")),
        DIVISION_DETAIL,
    )


def _render_division_summaries(lines: DataFrame) -> DataFrame:
    """Render each reported division's summary as ``html``, with one table row per distinct affiliate and name."""
    summary = summarise_divisions(lines, row_count="n_rows")
    html_rows = concat_ordered(
        html_row(project_summary(summary).columns), ["affiliate", "division_name"]
    )
    return summary.groupBy("division_code").agg(
        F.min("affiliate").alias("affiliate"),
        F.max("n_rows").alias("n_rows"),
        html_rows.alias("html"),
    )
