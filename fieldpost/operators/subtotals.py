"""Subtotal rows for aggregated summary tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, row_number, when

from fieldpost.functions.text import fill_placeholder

TOTAL_SUFFIX = " Total"


def compute_subtotals(
    summary: DataFrame, group_col: str, measures: Sequence[str]
) -> DataFrame:
    """Sum ``measures`` by ``group_col``. Anything counted in two summary rows is double-counted."""
    return summary.groupBy(group_col).agg(
        *(F.sum(name).alias(name) for name in measures)
    )


def append_subtotals(summary: DataFrame, subtotals: DataFrame) -> DataFrame:
    """Union the summary with its subtotals, flagged by ``is_total``. Finer-grained keys are null on subtotals."""
    return summary.withColumn("is_total", lit(False)).unionByName(
        subtotals.withColumn("is_total", lit(True)), allowMissingColumns=True
    )


def order_with_subtotals(
    summary: DataFrame, group_col: str, keys: Sequence[str]
) -> DataFrame:
    """Add ``position``, ordering each subtotal after its detail rows, and then label the subtotals.

    Labels are applied last so they cannot affect the sort order. Numbering uses an unpartitioned window,
    intended for small, human-readable summaries; use ``number_groups`` for tables that grow with the data.
    """
    position = (
        row_number().over(Window.orderBy(group_col, "is_total", *keys)).cast("bigint")
    )
    label = when(col("is_total"), concat(group_col, lit(TOTAL_SUFFIX))).otherwise(
        col(group_col)
    )
    filled_keys = {key: fill_placeholder(key, "") for key in keys}
    return summary.withColumn("position", position).withColumns(
        {group_col: label, **filled_keys}
    )
