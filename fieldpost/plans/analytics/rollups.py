"""Rollups of the division summary's twelve status measures by field hierarchy, affiliate and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    add_months,
    col,
    explode,
    get,
    lag,
    lit,
    try_divide,
    when,
)

from fieldpost.functions.dates import truncate_to_month, period_label
from fieldpost.functions.text import ALL_KEYS, key_or_none
from fieldpost.operators.counts import (
    MEMBER_KEY,
    count_measures,
    count_members,
    find_members,
    merge_members,
)
from fieldpost.operators.filters import filter_present
from fieldpost.operators.subtotals import compute_subtotals
from fieldpost.plans.measures import MEASURE_NAMES, status_measures
from fieldpost.plans.reports.summary import summarise_divisions
from fieldpost.schema import AREA, REP, ZONE
from fieldpost.settings import Run
from fieldpost.sources.tables import read_dated_lines, read_lines

_LEVEL_COLUMNS = {ZONE: "zone_mgr_code", AREA: "area_mgr_code", REP: "rep_code"}


def field_hierarchy_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the status measures as exact distinct counts at rep, area, zone and company level."""
    return summarise_hierarchy(read_lines(spark, tables))


def summarise_hierarchy(lines: DataFrame) -> DataFrame:
    """Return one row per hierarchy node, rolling up members rather than counts to avoid double counting."""
    level_cols = list(_LEVEL_COLUMNS.values())
    measures = status_measures()
    members_by_depth = find_members(lines, level_cols, measures).withColumn(
        "depth", explode(lit([0, 1, 2, 3]))
    )
    depth = col("depth")
    path_cols = [
        when(depth >= level, col(column)).alias(column)
        for level, column in enumerate(level_cols, 1)
    ]
    # Ensure the company-level row exists even when the input is empty.
    company_row = lines.sparkSession.sql(
        "SELECT 0 AS depth, 0 AS member_kind, 0 AS member_rows"
    )
    members = merge_members(members_by_depth.groupBy("depth", *path_cols, *MEMBER_KEY))
    members = members.unionByName(company_row, allowMissingColumns=True)
    keys = [
        when(depth >= level, key_or_none(column))
        .otherwise(ALL_KEYS)
        .alias(f"{tier}_key")
        for level, (tier, column) in enumerate(_LEVEL_COLUMNS.items(), 1)
    ]
    return count_members(
        members, ["depth", *level_cols], measures, row_count="n_lines"
    ).select(
        get(lit([ALL_KEYS, *_LEVEL_COLUMNS]), depth).alias("tier"),
        *keys,
        "n_lines",
        *MEASURE_NAMES,
    )


def affiliate_true_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Compare the summary's additive affiliate subtotals with exact distinct counts."""
    return compare_subtotals(read_lines(spark, tables))


def compare_subtotals(lines: DataFrame) -> DataFrame:
    """Return the ``reported`` subtotal, ``actual`` distinct count and ``excess`` per affiliate and measure."""
    reported = _unpivot_measures(
        compute_subtotals(summarise_divisions(lines), "affiliate", MEASURE_NAMES),
        "reported",
    )
    actual = _unpivot_measures(
        count_measures(lines, ["affiliate"], status_measures()), "actual"
    )
    return reported.join(actual, ["affiliate", "measure"]).withColumn(
        "excess", col("reported") - col("actual")
    )


def _unpivot_measures(totals: DataFrame, value_col: str) -> DataFrame:
    return totals.unpivot("affiliate", MEASURE_NAMES, "measure", value_col)


def monthly_division_summary(
    spark: SparkSession, tables: str, run: Run = Run()
) -> DataFrame:
    """Compute the status measures per division and request month, with the month-over-month change."""
    return summarise_months(read_dated_lines(spark, tables, run))


def summarise_months(lines: DataFrame) -> DataFrame:
    """Return one row per division and month in ``lines``, plus one for any of the division's undated lines."""
    monthly = filter_present(lines, "division_code").withColumn(
        "month", truncate_to_month("request_date")
    )
    month_window = Window.partitionBy("division_code").orderBy("month")
    is_consecutive = lag("month").over(month_window) == add_months("month", -1)
    prev_month_raised = when(
        is_consecutive, lag("n_raised").over(month_window)
    ).otherwise(0)
    return count_measures(
        monthly, ["division_code", "month"], status_measures()
    ).select(
        "division_code",
        period_label("month").alias("period"),
        *MEASURE_NAMES,
        try_divide("n_delivered", "n_raised").alias("delivered_rate"),
        when(col("month").isNotNull(), col("n_raised") - prev_month_raised).alias(
            "raised_change"
        ),
    )
