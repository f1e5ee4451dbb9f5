"""The division summary: counts of requests raised, dispatched, delivered and returned (by reason) per division."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldpost.functions.lines import request_predicates
from fieldpost.operators.counts import conditional_distinct_counts, distinct_counts
from fieldpost.operators.routing import attach_measures
from fieldpost.operators.subtotals import (
    append_subtotals,
    order_with_subtotals,
    compute_subtotals,
)
from fieldpost.plans.measures import (
    MEASURE_HEADINGS,
    MEASURE_NAMES,
    PARTICIPATION_MEASURES,
)
from fieldpost.sources.tables import read_lines

_KEY_HEADINGS = {
    "affiliate": "Affiliate",
    "division_code": "Division",
    "division_name": "Name",
}
SUMMARY_KEYS = list(_KEY_HEADINGS)


def division_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Count reps, doctors and requests by status and return reason per division, with affiliate subtotals."""
    return project_summary(
        with_ordered_subtotals(summarise_divisions(read_lines(spark, tables)))
    )


def summarise_divisions(lines: DataFrame, row_count: str | None = None) -> DataFrame:
    """Compute the twelve measures per affiliate, division code and division name.

    Reps, doctors and raised requests are counted at that grain. The other nine measures are aggregated
    by division code alone, so a code with two names repeats them on both rows. If ``row_count`` is given,
    the line count per division code is added under that column name.
    """
    participation_counts = distinct_counts(lines, SUMMARY_KEYS, PARTICIPATION_MEASURES)
    request_counts = conditional_distinct_counts(
        lines, ["division_code"], "request_id", request_predicates(), row_count
    )
    return attach_measures(participation_counts, request_counts, ["division_code"])


def with_ordered_subtotals(summary: DataFrame) -> DataFrame:
    """Return the summary in display order, with a subtotal row after each affiliate."""
    measures = [name for name in summary.columns if name not in SUMMARY_KEYS]
    with_subtotals = append_subtotals(
        summary, compute_subtotals(summary, "affiliate", measures)
    )
    return order_with_subtotals(
        with_subtotals, "affiliate", ["division_code", "division_name"]
    )


def project_summary(summary: DataFrame, labelled: bool = False) -> DataFrame:
    """Select the summary columns in report order. If ``labelled``, rename them to their display headings."""
    column_order = ["position", *SUMMARY_KEYS, "is_total", *MEASURE_NAMES]
    projected = summary.select(
        *(name for name in column_order if name in summary.columns)
    )
    return (
        projected.withColumnsRenamed({**_KEY_HEADINGS, **MEASURE_HEADINGS})
        if labelled
        else projected
    )
