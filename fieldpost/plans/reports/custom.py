"""Reports whose text, fields, loops and conditionals are defined in HTML templates edited by business users."""

from __future__ import annotations

import html
from dataclasses import replace
from functools import cached_property, reduce
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from fieldpost.functions.mail import address_or_null
from fieldpost.functions.text import key_to_text
from fieldpost.operators.groups import first_row_per_group
from fieldpost.operators.templates import TemplateError, render_template
from fieldpost.plans.reports.area import build_area_workbooks
from fieldpost.plans.reports.division import build_division_attachments
from fieldpost.plans.reports.messages import (
    Attachments,
    MessageTemplate,
    compose_messages,
    publish_messages,
    publish_with_attachments,
)
from fieldpost.plans.reports.recipients import (
    filter_addressable_area_lines,
    get_division_recipients,
    with_disposition,
)
from fieldpost.plans.reports.summary import summarise_divisions
from fieldpost.schema import AREA, DIVISION, FIELD_STAFF_COLUMNS, REP, REPORTS, ZONE
from fieldpost.settings import Run
from fieldpost.sinks.outbox import MESSAGE_COLUMNS, DISPLAY_COLUMNS
from fieldpost.sources.tables import read_dated_lines, read_table
from fieldpost.storage import materialize, publish_table

AUDIENCES = (*REPORTS, ZONE)


def custom_template_reports(
    spark: SparkSession,
    tables: str,
    run: Run = Run(),
    page: str | None = None,
    audience: str = REP,
) -> DataFrame:
    """Render each recipient's rows with a custom HTML template and publish the messages to the outbox.

    ``page`` is the template path; see ``fieldpost.operators.templates`` for the syntax. It defaults to a template
    bundled with the package. Messages to area managers and divisions have their workbooks attached.
    """
    if page is None:
        filename = "division_letter.html" if audience == DIVISION else "follow_up.html"
        page_html = (
            resources.files(__package__).joinpath(filename).read_text(encoding="utf-8")
        )
    else:
        page_html = spark.read.text(page, wholetext=True).first()[0]
    return (
        PagePublisher(spark, tables, run)
        .publish(f"custom_{audience}", audience, page_html)
        .select(*DISPLAY_COLUMNS)
    )


def page_template_reports(
    spark: SparkSession, tables: str, run: Run = Run()
) -> DataFrame:
    """Publish a report for each template in the ``page_templates`` table, and return the messages and any errors.

    Reports are named by page ID, e.g. ``page_7``. An invalid template does not block the others, and its previous
    run stays in the outbox. It is recorded in ``faulty_pages`` and returned as one row with the error in ``fault``.
    """
    run = run.placed(spark)
    publisher = PagePublisher(spark, tables, run)
    reports = []
    errors = []
    for page in (
        read_table(spark, tables, "page_templates").orderBy("page_id").toLocalIterator()
    ):
        try:
            if page.audience not in REPORTS:
                raise TemplateError(
                    f"the audience must be one of {', '.join(REPORTS)}, not {page.audience!r}"
                )
            messages = publisher.publish(
                f"page_{page.page_id}".replace("-", "_"),
                page.audience,
                page.html,
                page.title,
            )
            reports.append(
                messages.withColumns(
                    {"page_id": lit(page.page_id), "audience": lit(page.audience)}
                )
            )
        except TemplateError as error:
            errors.append((page.page_id, page.audience, str(error)))
    errors_df = spark.createDataFrame(
        errors, "page_id bigint, audience string, fault string"
    ).coalesce(1)
    error_table = publish_table(
        errors_df, f"{run.out}/faulty_pages/as_of={run.as_of.isoformat()}"
    )
    null_columns = {
        name: lit(None).cast(dtype)
        for name, dtype in MESSAGE_COLUMNS.items()
        if name in DISPLAY_COLUMNS
    }
    dfs = [
        error_table.withColumns(null_columns),
        *(report.withColumn("fault", lit(None)) for report in reports),
    ]
    return reduce(
        DataFrame.union,
        (df.select("page_id", "audience", "fault", *null_columns) for df in dfs),
    )


class PagePublisher:
    """Renders and publishes HTML templates for the recipients of the standard reports.

    Field staff templates receive request lines with parsed dates; division templates receive summary rows.
    Templates can use ``as_of`` and ``group_key``, and include the audience's ``html_head``, ``html_tail`` and ``title``.
    """

    def __init__(self, spark: SparkSession, tables: str, run: Run):
        self._spark = spark
        self._tables = tables
        self._run = run
        self._lines = read_dated_lines(spark, tables, run)

    def publish(
        self, report: str, audience: str, page_html: str, title: str | None = None
    ) -> DataFrame:
        """Overwrite this run of ``report`` with the rendered messages, and return them read back from the outbox."""
        templates = read_table(self._spark, self._tables, "report_templates")
        base = MessageTemplate.load(templates, AREA if audience == ZONE else audience)
        template = replace(
            base,
            title=base.title if title is None else title,
            html_head="",
            html_tail="",
        )
        key, rows, recipients, workbooks = self._audience(audience)
        bodies = render_template(
            rows,
            key,
            "row_id",
            page_html,
            self._run.message_rows,
            snippets={
                "html_head": base.html_head,
                "html_tail": base.html_tail,
                "title": html.escape(template.title),
            },
            values={"as_of": lit(self._run.as_of), "group_key": key_to_text(key)},
        ).join(recipients.withColumnRenamed("n_rows", "n_lines"), key)
        messages = compose_messages(
            bodies, key, template, self._run, "label" if audience == DIVISION else None
        )
        if workbooks is None:
            return publish_messages(messages, report, self._run)
        return publish_with_attachments(
            messages.withColumn("n_rows", col("n_lines")), workbooks, report, self._run
        )

    def _audience(
        self, audience: str
    ) -> tuple[str, DataFrame, DataFrame, Attachments | None]:
        """Return the audience's grouping key, template input rows, recipients and attachments, if any."""
        if audience == AREA:
            return (
                self._areas.key,
                filter_addressable_area_lines(self._lines),
                self._areas.owners,
                self._areas,
            )
        if audience == DIVISION:
            return (
                self._divisions.key,
                self._summary,
                self._divisions.owners,
                self._divisions,
            )
        key, address_col = FIELD_STAFF_COLUMNS[audience]
        recipients = first_row_per_group(self._lines, [key], [address_col], "row_id")
        return (
            key,
            self._lines,
            with_disposition(
                recipients.withColumn("to_addr", address_or_null(address_col))
            ),
            None,
        )

    @cached_property
    def _areas(self) -> Attachments:
        return build_area_workbooks(self._lines, self._run)

    @cached_property
    def _divisions(self) -> Attachments:
        routing = (
            read_table(self._spark, self._tables, name)
            for name in ("division_directory", "cc_rules")
        )
        return build_division_attachments(
            self._lines, materialize(get_division_recipients(self._lines, *routing))
        )

    @cached_property
    def _summary(self) -> DataFrame:
        sort_key = struct("affiliate", "division_name")
        return materialize(summarise_divisions(self._lines)).withColumn(
            "row_id", sort_key
        )
