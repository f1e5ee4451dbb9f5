"""Export messages as standard mail files with workbook attachments."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, size, when

from fieldpost.concurrency import run_concurrently
from fieldpost.functions.mail import parse_address_list
from fieldpost.guards import raise_on_violations
from fieldpost.operators.routing import NO_RECIPIENT
from fieldpost.plans.reports.area import area_packet
from fieldpost.plans.reports.division import division_packet
from fieldpost.plans.reports.rep import rep_digest
from fieldpost.schema import AREA, DIVISION, REP, REPORTS
from fieldpost.settings import Run
from fieldpost.sinks.mail_files import (
    find_missing_attachments,
    read_mail_files,
    write_mail_files,
)
from fieldpost.sinks.outbox import HOLD, outbox_path, read_run, run_partition_path
from fieldpost.storage import HadoopPath, publish_table

RESULT_COLUMNS = (
    "report group_key file_name sender to_addrs cc_addrs bcc_addrs subject html_body is_draft n_attachments "
    "n_attached_rows"
).split()


def export_run_as_mail(
    spark: SparkSession, outbox: str, run: Run = Run(), reports: Sequence[str] = REPORTS
) -> DataFrame:
    """Export the stored runs of ``reports`` as mail files, and return the parsed file contents.

    Reports are not rebuilt, and the outbox and its workbooks are not modified. Messages that are on hold or have no
    valid recipient address are skipped and recorded in the ``mail_skipped`` table with the reason.
    """
    run, workbook_root = run.placed(spark), str(HadoopPath(spark, outbox).parent)
    messages = {
        report: read_run(spark, outbox, report, run.as_of).withColumn(
            "reason", _skip_reason()
        )
        for report in reports
    }
    exportable = reduce(DataFrame.unionByName, messages.values()).filter(
        col("reason").isNull()
    )
    raise_on_violations(
        find_missing_attachments(exportable, workbook_root),
        f"attachments are missing from {workbook_root}",
        FileNotFoundError,
    )

    def export_report(report: str) -> DataFrame:
        skipped = (
            messages[report]
            .filter(col("reason").isNotNull())
            .select("group_key", "part_no", "to_addr", "reason")
        )
        publish_table(
            skipped, run_partition_path(f"{run.out}/mail_skipped", report, run.as_of)
        )
        write_mail_files(
            messages[report].filter(col("reason").isNull()),
            workbook_root,
            _mail_export_path(report, run),
        )
        return read_mail_files(spark, _mail_export_path(report, run)).withColumn(
            "report", lit(report)
        )

    exported = run_concurrently(
        spark, *(partial(export_report, report) for report in messages)
    )
    return reduce(DataFrame.unionByName, exported).select(*RESULT_COLUMNS)


def area_mail_files(spark: SparkSession, tables: str, run: Run = Run()) -> DataFrame:
    """Write each area message as a mail file with its workbooks attached, and return the file contents.

    Every manager gets a file. If their address is invalid, the file is written as an editable draft.
    """
    run = run.placed(spark)
    area_packet(spark, tables, run)
    write_mail_files(
        read_run(spark, outbox_path(run.out), AREA, run.as_of),
        run.out,
        _mail_export_path(AREA, run),
    )
    return read_mail_files(spark, _mail_export_path(AREA, run)).select(
        _group_key_as_code("area_mgr_code"),
        *(
            "file_name",
            "sender",
            "to_addr",
            "cc_addr",
            "subject",
            "html_body",
            "n_attachments",
        ),
        col("n_attached_rows").alias("n_rows"),
    )


def rep_mail_files(spark: SparkSession, tables: str, run: Run = Run()) -> DataFrame:
    """Write each sendable rep digest as a mail file, and return the file contents."""
    run = run.placed(spark)
    rep_digest(spark, tables, run)
    mail_files = export_run_as_mail(spark, outbox_path(run.out), run, [REP])
    return mail_files.select(
        _group_key_as_code("rep_code"),
        "file_name",
        "sender",
        "to_addrs",
        "subject",
        "html_body",
    )


def division_mail_files(
    spark: SparkSession, tables: str, run: Run = Run()
) -> DataFrame:
    """Write each division draft as an editable mail file, and return the file contents."""
    run = run.placed(spark)
    division_packet(spark, tables, run)
    mail_files = export_run_as_mail(spark, outbox_path(run.out), run, [DIVISION])
    return mail_files.select(_group_key_as_code("division_code"), "*").drop(
        "report", "group_key"
    )


def _skip_reason() -> Column:
    hold_reason = when(
        col("disposition") == HOLD, coalesce("hold_reason", "disposition")
    )
    return hold_reason.when(size(parse_address_list("to_addr")) == 0, NO_RECIPIENT)


def _mail_export_path(report: str, run: Run) -> str:
    return f"{run.out}/mail/{report}_{run.as_of.isoformat()}"


def _group_key_as_code(name: str) -> Column:
    return col("group_key").cast("bigint").alias(name)
