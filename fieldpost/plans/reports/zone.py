"""The zone packet: each zone manager's status counts per area manager, and a workbook of the zone's lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fieldpost.functions.text import key_or_none
from fieldpost.operators.counts import count_measures
from fieldpost.operators.filters import filter_present, filter_valid_recipient
from fieldpost.operators.groups import first_row_per_group, render_html_rows
from fieldpost.plans.measures import MEASURE_HEADINGS, MEASURE_NAMES, status_measures
from fieldpost.plans.reports.details import AREA_DETAIL, AREA_SHEET_HEADINGS
from fieldpost.plans.reports.messages import (
    Attachments,
    MessageTemplate,
    compose_messages,
    publish_with_attachments,
)
from fieldpost.schema import AREA, ZONE, require_report_columns
from fieldpost.settings import Run
from fieldpost.sinks.outbox import SEND
from fieldpost.sources.tables import read_lines, read_table
from fieldpost.storage import materialize

_ZONE_KEY = "zone_mgr_code"
_INTRO = "These are the counts for your zone."
_TABLE_HEADINGS = {"area_key": "Area manager", "n_rows": "Lines", **MEASURE_HEADINGS}


def zone_packet(spark: SparkSession, tables: str, run: Run = Run()) -> DataFrame:
    """Publish a message for each zone manager with counts per area manager and a workbook; return the counts."""
    template = MessageTemplate.load(read_table(spark, tables, "report_templates"), AREA)
    return publish_zone_report(read_lines(spark, tables), template, run)


def publish_zone_report(
    lines: DataFrame, area_template: MessageTemplate, run: Run
) -> DataFrame:
    """Write the zone workbooks and messages, and return the summary rows included in the messages."""
    require_report_columns(
        lines,
        also=[
            _ZONE_KEY,
            "zone_mgr_email",
            "area_mgr_code",
            "rep_code",
            *AREA_SHEET_HEADINGS,
        ],
    )
    addressable_lines = filter_valid_recipient(
        filter_present(lines, _ZONE_KEY), "zone_mgr_email"
    )
    counts = count_measures(
        addressable_lines,
        [_ZONE_KEY, "area_mgr_code"],
        status_measures(),
        row_count="n_rows",
    )
    area_counts = materialize(
        counts.withColumn("area_key", key_or_none("area_mgr_code"))
    )
    zones = materialize(_get_zone_recipients(addressable_lines))

    template = MessageTemplate.plain(
        area_template.title, _INTRO, _TABLE_HEADINGS.values(), area_template.sender
    )
    message_parts = render_html_rows(
        area_counts,
        [_ZONE_KEY],
        list(_TABLE_HEADINGS),
        ["area_mgr_code"],
        run.message_rows,
    ).drop("n_rows")
    messages = compose_messages(
        message_parts.join(zones, _ZONE_KEY), _ZONE_KEY, template, run
    )
    publish_with_attachments(
        messages,
        Attachments(zones, _ZONE_KEY, addressable_lines, AREA_DETAIL),
        ZONE,
        run,
    )
    return area_counts.join(zones.select(_ZONE_KEY, "to_addr"), _ZONE_KEY).select(
        _ZONE_KEY, "area_key", "to_addr", "n_rows", *MEASURE_NAMES
    )


def _get_zone_recipients(addressable_lines: DataFrame) -> DataFrame:
    first_rows = first_row_per_group(
        addressable_lines, [_ZONE_KEY], ["zone_mgr_email"], "row_id"
    )
    return first_rows.select(
        _ZONE_KEY,
        col("zone_mgr_email").alias("to_addr"),
        lit("Zone").alias("label"),
        "n_rows",
        lit(SEND).alias("disposition"),
    )
