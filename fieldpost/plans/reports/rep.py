"""The rep digest: one message per rep with a table of all their request lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldpost.operators.groups import render_html_rows
from fieldpost.plans.reports.details import REP_DETAIL, REP_TABLE_HEADINGS
from fieldpost.plans.reports.messages import (
    MessageTemplate,
    compose_messages,
    load_report_inputs,
    publish_messages,
    publish_quarantine,
)
from fieldpost.plans.reports.recipients import rep_address, with_disposition
from fieldpost.schema import (
    REP,
    REQUEST_FIELDS,
    get_required_fields,
    require_report_columns,
)
from fieldpost.settings import Run
from fieldpost.sources.tables import read_table
from fieldpost.sources.workbooks import scan_workbooks

RESULT_COLUMNS = "report as_of group_key to_addr sender subject html_body n_rows disposition hold_reason".split()


def rep_digest(spark: SparkSession, tables: str, run: Run = Run()) -> DataFrame:
    """Publish one message per rep to the outbox, listing their lines from the master table."""
    template, lines = load_report_inputs(spark, tables, REP)
    return publish_rep_digest(lines, template, run).select(*RESULT_COLUMNS)


def rep_digest_from_workbooks(
    spark: SparkSession, extracts_path: str, tables: str, run: Run = Run()
) -> DataFrame:
    """Publish one message per rep to the outbox, listing their lines from a folder of workbook extracts."""
    run = run.placed(spark).for_workbooks()
    template = MessageTemplate.load(read_table(spark, tables, "report_templates"), REP)
    request_extracts = scan_workbooks(
        spark, extracts_path, REQUEST_FIELDS, get_required_fields(REP)
    )
    publish_quarantine(request_extracts.quarantine(), REP, run)
    return publish_rep_digest(request_extracts.ordered_lines(), template, run).select(
        *RESULT_COLUMNS
    )


def publish_rep_digest(
    lines: DataFrame, template: MessageTemplate, run: Run
) -> DataFrame:
    """Write the rep messages for ``lines`` to the outbox, and return the published messages."""
    return publish_messages(build_rep_messages(lines, template, run), REP, run)


def build_rep_messages(
    lines: DataFrame, template: MessageTemplate, run: Run
) -> DataFrame:
    """Build one message per rep, splitting it into parts only if ``run.message_rows`` is set and exceeded."""
    require_report_columns(lines, REP)
    cells = REP_DETAIL.shown(lines, REP_TABLE_HEADINGS, run.date_formats)
    message_parts = render_html_rows(
        lines, ["rep_code"], cells, ["row_id"], run.message_rows, also=[rep_address()]
    )
    return compose_messages(with_disposition(message_parts), "rep_code", template, run)
