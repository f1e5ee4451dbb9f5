"""Restartable entry point for the three weekly reports."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, size

from fieldpost.concurrency import run_concurrently
from fieldpost.plans.reports.area import publish_area_packet
from fieldpost.plans.reports.division import (
    publish_division_packet,
    require_routing_columns,
)
from fieldpost.plans.reports.messages import MessageTemplate
from fieldpost.plans.reports.rep import publish_rep_digest
from fieldpost.schema import AREA, DIVISION, REP, REPORTS, require_report_columns
from fieldpost.settings import Run
from fieldpost.sinks.outbox import run_partition_path
from fieldpost.sources.tables import read_lines, read_table, table_path
from fieldpost.storage import HadoopPath, publish_table, read_published

_REPORT_INPUT_TABLES = {
    REP: ("request_lines", "report_templates"),
    AREA: ("request_lines", "report_templates"),
    DIVISION: ("request_lines", "report_templates", "division_directory", "cc_rules"),
}
_RUN_RECORD_SCHEMA = "disposition string, n_messages bigint, n_lines bigint, n_workbooks bigint, snapshot string"


def run_all_reports(
    spark: SparkSession, tables: str, run: Run = Run(), reports: Sequence[str] = REPORTS
) -> DataFrame:
    """Run the rep, area and division reports idempotently on one snapshot, and return the control totals.

    Each completed report is recorded in the ``runs`` table with a fingerprint of its inputs. A
    restart skips it unless the fingerprint has changed, so one run date never mixes two snapshots.
    """
    reports = list(dict.fromkeys(reports))
    if not reports or set(reports) - set(REPORTS):
        raise ValueError(f"choose one or more of {', '.join(REPORTS)}, not {reports}")
    run = run.placed(spark)
    snapshots = {
        report: _fingerprint_inputs(spark, tables, report, run) for report in reports
    }
    lines = read_lines(spark, tables)
    publishers = build_report_publishers(spark, tables, reports)
    require_report_columns(lines, *reports)
    publish_tasks = [
        partial(
            _publish_idempotently,
            spark,
            report,
            partial(publishers[report], lines),
            snapshots[report],
            run,
        )
        for report in reports
    ]
    return reduce(DataFrame.unionByName, run_concurrently(spark, *publish_tasks))


def compute_control_totals(messages: DataFrame) -> DataFrame:
    """Count messages, lines and workbooks per disposition for one run in the outbox."""
    return messages.groupBy("disposition").agg(
        count("*").alias("n_messages"),
        F.sum("n_rows").alias("n_lines"),
        F.sum(size("attachments")).alias("n_workbooks"),
    )


def build_report_publishers(
    spark: SparkSession, tables: str, reports: Sequence[str]
) -> dict[str, Callable[..., DataFrame]]:
    """Map each report to a publish function that takes ``lines`` and ``run``.

    The config tables are loaded and validated here, so invalid config fails the run before anything is written.
    """
    templates = read_table(spark, tables, "report_templates")
    publishers = {REP: publish_rep_digest, AREA: publish_area_packet}
    if DIVISION in reports:
        directory = read_table(spark, tables, "division_directory")
        cc_rules = read_table(spark, tables, "cc_rules")
        require_routing_columns(directory, cc_rules)
        publishers[DIVISION] = partial(
            publish_division_packet, directory=directory, cc_rules=cc_rules
        )
    return {
        report: partial(
            publishers[report], template=MessageTemplate.load(templates, report)
        )
        for report in reports
    }


def _fingerprint_inputs(spark: SparkSession, tables: str, report: str, run: Run) -> str:
    fingerprints = (
        HadoopPath(spark, table_path(tables, name)).fingerprint()
        for name in _REPORT_INPUT_TABLES[report]
    )
    return " ".join([*fingerprints, repr(run)])


def _publish_idempotently(
    spark: SparkSession,
    report: str,
    publish: Callable[..., DataFrame],
    snapshot: str,
    run: Run,
) -> DataFrame:
    record = run_partition_path(f"{run.out}/runs", report, run.as_of)
    if not _is_run_complete(spark, record, snapshot):
        publish_table(
            compute_control_totals(publish(run=run)).withColumn(
                "snapshot", lit(snapshot)
            ),
            record,
        )
    return (
        read_published(spark, record, _RUN_RECORD_SCHEMA)
        .drop("snapshot")
        .select(lit(report).alias("report"), "*")
    )


def _is_run_complete(spark: SparkSession, record: str, snapshot: str) -> bool:
    if not HadoopPath(spark, record).exists():
        return False
    return (
        not read_published(spark, record, _RUN_RECORD_SCHEMA)
        .filter(col("snapshot") == snapshot)
        .isEmpty()
    )
