"""Aggregation steps that build the division summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldpost.functions.lines import request_predicates
from fieldpost.operators.counts import conditional_distinct_counts, distinct_counts
from fieldpost.operators.subtotals import append_subtotals, compute_subtotals
from fieldpost.plans.measures import MEASURE_NAMES, PARTICIPATION_MEASURES
from fieldpost.plans.reports.summary import (
    SUMMARY_KEYS,
    project_summary,
    summarise_divisions,
    with_ordered_subtotals,
)
from fieldpost.sources.tables import read_lines


def participation_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count distinct reps, doctors and requests per affiliate, division code and division name."""
    return distinct_counts(
        read_lines(spark, tables), SUMMARY_KEYS, PARTICIPATION_MEASURES
    )


def request_class_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count distinct requests per division code in each of the nine status and return reason categories."""
    return conditional_distinct_counts(
        read_lines(spark, tables), ["division_code"], "request_id", request_predicates()
    )


def division_measures(spark: SparkSession, tables: str) -> DataFrame:
    """Return the summary rows with both participation and request category counts, without subtotals."""
    return project_summary(summarise_divisions(read_lines(spark, tables)))


def affiliate_subtotals(spark: SparkSession, tables: str) -> DataFrame:
    """Sum the twelve measures per affiliate."""
    return compute_subtotals(
        summarise_divisions(read_lines(spark, tables)), "affiliate", MEASURE_NAMES
    )


def summary_with_subtotals(spark: SparkSession, tables: str) -> DataFrame:
    """Return the union of summary rows and subtotals with their raw keys, before ordering and labelling."""
    summary = summarise_divisions(read_lines(spark, tables))
    return project_summary(
        append_subtotals(
            summary, compute_subtotals(summary, "affiliate", MEASURE_NAMES)
        )
    )


def ordered_participation(spark: SparkSession, tables: str) -> DataFrame:
    """Return participation counts per division in display order, with a labelled subtotal after each affiliate."""
    return project_summary(with_ordered_subtotals(participation_counts(spark, tables)))


def labelled_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Return the summary rows with display labels as column names."""
    return project_summary(
        summarise_divisions(read_lines(spark, tables)), labelled=True
    )
