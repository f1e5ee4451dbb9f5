"""Shared report helpers: message templates, attachments and publishing to the outbox."""

from __future__ import annotations

import html
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    format_string,
    length,
    lit,
    transform,
    when,
)

from fieldpost.concurrency import run_concurrently
from fieldpost.functions.mail import (
    MAX_NAME_BYTES,
    attachment_folder,
    attachment_name,
    attachment_path,
    numbered_workbook_name,
    render_body,
    subject_line,
)
from fieldpost.functions.text import key_to_text
from fieldpost.guards import raise_on_violations
from fieldpost.operators.ordering import page_count, page_numbers
from fieldpost.plans.reports.details import DetailLayout
from fieldpost.settings import Run
from fieldpost.sinks.outbox import outbox_path, run_partition_path, write_outbox
from fieldpost.sinks.workbooks import export_workbooks
from fieldpost.sources.tables import read_table, table_path
from fieldpost.storage import HadoopPath, publish_table


@dataclass(frozen=True)
class MessageTemplate:
    """The static parts of a report's messages. Rendered rows go between ``html_head`` and ``html_tail``."""

    title: str
    sender: str | None = None
    bcc: str | None = None
    html_head: str = ""
    html_tail: str = ""

    @classmethod
    def load(cls, templates: DataFrame, report: str) -> MessageTemplate:
        """Load the template for ``report`` from the templates table."""
        row = templates.filter(col("report") == report).first()
        if row is None:
            raise ValueError(
                f"the templates table has no row for the report {report!r}"
            )
        return cls(
            row["title"], row["sender"], row["bcc"], row["html_head"], row["html_tail"]
        )

    @classmethod
    def plain(
        cls, title: str, intro: str, headings: Iterable[str], sender: str | None = None
    ) -> MessageTemplate:
        """Build a template with one paragraph and a table, for reports that are not in the templates table."""
        header_cells = "".join(
            f"<th>{html.escape(heading)}</th>" for heading in headings
        )
        head = f'<!DOCTYPE html><html><body><p>{html.escape(intro)}</p><table border="1"><tr>{header_cells}</tr>'
        return cls(title, sender, html_head=head, html_tail="</table></body></html>")


@dataclass(frozen=True)
class Attachments:
    """A report's workbook attachments. ``owners`` has one row per recipient, with ``key``, ``label`` and ``n_rows``."""

    owners: DataFrame
    key: str
    lines: DataFrame
    detail: DetailLayout

    def writer(self, run: Run) -> Callable[[str], DataFrame]:
        """Return a function that writes the workbooks to a folder. Raise if a label is too long for a file name."""
        longest_name = numbered_workbook_name(
            attachment_name("label", self.key), page_count("n_rows", run.sheet_rows)
        )
        violations = self.owners.filter(length(longest_name) > MAX_NAME_BYTES).select(
            self.key
        )
        raise_on_violations(
            violations,
            f"a workbook's name would be over {MAX_NAME_BYTES} bytes for {self.key}",
        )
        return partial(self.write, run=run)

    def write(self, folder: str, run: Run) -> DataFrame:
        with_file_names = self.owners.withColumn(
            "file_name", attachment_name("label", self.key)
        )
        detail_lines = self.lines.select(
            *dict.fromkeys(["row_id", self.key, *self.detail.headings])
        )
        cells = self.detail.cells(detail_lines, run.date_formats)
        return export_workbooks(
            detail_lines,
            with_file_names,
            self.key,
            cells,
            "row_id",
            folder,
            run.sheet_rows,
        )


def load_report_inputs(
    spark: SparkSession, tables: str, report: str, *extra_table_names: str
) -> list:
    """Load a report's template, the request lines and any extra tables concurrently, as each runs a small job."""
    return run_concurrently(
        spark,
        lambda: MessageTemplate.load(
            read_table(spark, tables, "report_templates"), report
        ),
        *(
            partial(read_table, spark, tables, name)
            for name in ("request_lines", *extra_table_names)
        ),
    )


def get_default_sender(spark: SparkSession, tables: str, report: str) -> str | None:
    """Return a standard report's sender for other messages to its recipients, or None without a templates table."""
    if not HadoopPath(spark, table_path(tables, "report_templates")).exists():
        return None
    return MessageTemplate.load(
        read_table(spark, tables, "report_templates"), report
    ).sender


def compose_messages(
    groups: DataFrame,
    key: str,
    template: MessageTemplate,
    run: Run,
    subject_prefix: str | None = None,
) -> DataFrame:
    """Build messages from one row per recipient, or per part of a long message.

    The ``html`` column, if present, is inserted into the body. If ``n_parts`` > 1, the subject gets a part number.
    """
    subject = subject_line(template.title, run.as_of, subject_prefix)
    if "n_parts" in groups.columns:
        part_suffix = format_string("(part %d of %d)", "part_no", "n_parts")
        subject = concat_ws(" ", subject, when(col("n_parts") > 1, part_suffix))
    html_column = "html" if "html" in groups.columns else None
    return groups.withColumns(
        {
            "group_key": key_to_text(key),
            "sender": lit(template.sender),
            "bcc_addr": lit(template.bcc),
            "subject": subject,
            "html_body": render_body(
                template.html_head, template.html_tail, html_column
            ),
        }
    )


def publish_messages(messages: DataFrame, report: str, run: Run) -> DataFrame:
    """Overwrite the outbox partition for this report and run date, and return the published messages."""
    return write_outbox(
        messages, outbox_path(run.placed(messages.sparkSession).out), report, run.as_of
    )


def publish_with_attachments(
    messages: DataFrame, attachments: Attachments, report: str, run: Run
) -> DataFrame:
    """Overwrite this report's workbooks and messages together, and return the published messages."""
    run = run.placed(messages.sparkSession)
    write_workbooks = attachments.writer(run)
    first_path = attachment_path(report, run.as_of, "label", attachments.key)
    workbook_paths = transform(
        page_numbers("n_rows", run.sheet_rows),
        lambda page_no: numbered_workbook_name(first_path, page_no),
    )
    with_paths = messages.withColumns(
        {"attachment_path": first_path, "attachments": workbook_paths}
    )
    folder = f"{run.out}/{attachment_folder(report, run.as_of)}"
    return write_outbox(
        with_paths, outbox_path(run.out), report, run.as_of, {folder: write_workbooks}
    )


def publish_quarantine(quarantine: DataFrame, report: str, run: Run) -> None:
    """Write a run's rejected input files and records, with their reasons, to the quarantine table."""
    publish_table(
        quarantine, run_partition_path(f"{run.out}/quarantine", report, run.as_of)
    )
