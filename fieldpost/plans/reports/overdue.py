"""The escalation digest: each area manager's oldest open requests."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_diff, desc, lit

from fieldpost.functions.lines import OPEN_STATUSES
from fieldpost.functions.text import html_row
from fieldpost.operators.filters import filter_in, filter_present
from fieldpost.operators.groups import concat_ordered, top_rows_per_group
from fieldpost.plans.reports.messages import (
    MessageTemplate,
    compose_messages,
    publish_messages,
    get_default_sender,
)
from fieldpost.plans.reports.recipients import (
    filter_addressable_area_lines,
    get_area_recipients,
    with_disposition,
)
from fieldpost.schema import AREA
from fieldpost.settings import Run
from fieldpost.sources.tables import read_dated_lines
from fieldpost.storage import materialize

OVERDUE = "overdue"
_TABLE_HEADINGS = {
    "position": "No.",
    "n_overdue": "Of",
    "request_id": "Request",
    "age_days": "Days open",
    "n_lines": "Lines",
}


def overdue_escalation_digest(
    spark: SparkSession, tables: str, run: Run = Run()
) -> DataFrame:
    """Publish a digest of each area manager's ten oldest requests open for over two weeks; return those requests."""
    oldest_requests = materialize(
        find_oldest_overdue_requests(read_dated_lines(spark, tables, run), run.as_of)
    )
    digests = oldest_requests.groupBy("area_mgr_code", "to_addr").agg(
        concat_ordered(html_row(_TABLE_HEADINGS), ["position"]).alias("html"),
        count("*").alias("n_rows"),
    )
    title = "Overdue sample requests on"
    intro = "These requests have waited longest."
    template = MessageTemplate.plain(
        title, intro, _TABLE_HEADINGS.values(), get_default_sender(spark, tables, AREA)
    )
    publish_messages(
        compose_messages(with_disposition(digests), "area_mgr_code", template, run),
        OVERDUE,
        run,
    )
    return oldest_requests


def find_oldest_overdue_requests(
    lines: DataFrame, as_of: date, grace_days: int = 14, max_per_manager: int = 10
) -> DataFrame:
    """Return each manager's oldest overdue requests. Requires parsed dates; ``n_overdue`` is the uncapped total."""
    open_lines = filter_in(
        filter_present(filter_addressable_area_lines(lines), "request_id"),
        "status",
        OPEN_STATUSES,
    )
    with_age = open_lines.withColumn("age_days", date_diff(lit(as_of), "request_date"))
    overdue_requests = (
        with_age.filter(col("age_days") > grace_days)
        .groupBy("area_mgr_code", "request_id")
        .agg(F.max("age_days").alias("age_days"), count("*").alias("n_lines"))
    )
    overdue_counts = overdue_requests.groupBy("area_mgr_code").agg(
        count("*").alias("n_overdue")
    )
    oldest_requests = top_rows_per_group(
        overdue_requests,
        ["area_mgr_code"],
        [desc("age_days"), "request_id"],
        max_per_manager,
    )
    return (
        oldest_requests.join(overdue_counts, "area_mgr_code")
        .join(get_area_recipients(lines), "area_mgr_code")
        .select(
            "area_mgr_code",
            "position",
            "to_addr",
            "request_id",
            "age_days",
            "n_lines",
            "n_overdue",
        )
    )
