"""Area packet report: one workbook and one message per area manager, with the zone manager on CC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldpost.plans.reports.details import AREA_DETAIL
from fieldpost.plans.reports.messages import (
    Attachments,
    MessageTemplate,
    compose_messages,
    load_report_inputs,
    publish_with_attachments,
    publish_quarantine,
)
from fieldpost.plans.reports.recipients import (
    filter_addressable_area_lines,
    get_area_recipients,
)
from fieldpost.schema import (
    AREA,
    REQUEST_FIELDS,
    get_required_fields,
    require_report_columns,
)
from fieldpost.settings import Run
from fieldpost.sources.tables import read_table
from fieldpost.sources.workbooks import scan_workbooks
from fieldpost.storage import materialize

RESULT_COLUMNS = "report as_of group_key to_addr cc_addr sender subject html_body attachment_path n_rows disposition".split()


def area_packet(spark: SparkSession, tables: str, run: Run = Run()) -> DataFrame:
    """Write each area manager's workbook from the master table and publish their message to the outbox."""
    template, lines = load_report_inputs(spark, tables, AREA)
    return publish_area_packet(lines, template, run).select(*RESULT_COLUMNS)


def area_packet_from_workbooks(
    spark: SparkSession, extracts: str, tables: str, run: Run = Run()
) -> DataFrame:
    """Write each area manager's workbook and message from a directory of source workbooks."""
    run = run.placed(spark).for_workbooks()
    template = MessageTemplate.load(read_table(spark, tables, "report_templates"), AREA)
    scan = scan_workbooks(spark, extracts, REQUEST_FIELDS, get_required_fields(AREA))
    publish_quarantine(scan.quarantine(), AREA, run)
    return publish_area_packet(scan.ordered_lines(), template, run).select(
        *RESULT_COLUMNS
    )


def publish_area_packet(
    lines: DataFrame, template: MessageTemplate, run: Run
) -> DataFrame:
    """Write the area workbooks and messages for ``lines``, and return the messages read back from the outbox."""
    workbooks = build_area_workbooks(lines, run)
    return publish_with_attachments(
        compose_messages(workbooks.owners, workbooks.key, template, run),
        workbooks,
        AREA,
        run,
    )


def build_area_workbooks(lines: DataFrame, run: Run) -> Attachments:
    """Build the attachment spec: the area manager recipients and the lines to include in their workbooks."""
    require_report_columns(lines, AREA)
    return Attachments(
        materialize(get_area_recipients(lines)),
        "area_mgr_code",
        filter_addressable_area_lines(lines),
        AREA_DETAIL,
    )
