"""Helpers for passing input columns through an operator and computing running totals over skewed groups."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from fieldpost.functions.text import quoted_column
from fieldpost.operators.skew import HotGroups, get_shuffle_partitions
from fieldpost.storage import materialize

_RANDOM_BITS = 40


def passthrough_struct(df: DataFrame, exclude: Iterable[str] = ()) -> Column:
    """Pack the columns of ``df`` into a struct named ``row`` to avoid name collisions with intermediate columns.

    Use ``exclude`` to omit columns that the operator's output replaces. Select ``row.*`` to restore the rest.
    """
    excluded_names = {name.lower() for name in exclude}
    return struct(
        *(
            quoted_column(name)
            for name in df.columns
            if name.lower() not in excluded_names
        )
    ).alias("row")


def text_or_empty(col_name: str = "text") -> Column:
    return coalesce(col(col_name), lit("")).alias(col_name)


def deterministic_random(*key_cols: Column | str) -> Column:
    """Return a pseudo-random integer derived only from ``key_cols``, so results are reproducible across runs."""
    return shiftrightunsigned(xxhash64(*key_cols), 64 - _RANDOM_BITS).alias("draw")


class RunningTotals:
    """Computes running totals of ``amount`` within each ``group`` of ``rows``, ordered by the ``draw`` column.

    Skewed groups with more than one task's share of the rows are range-partitioned on ``draw``. Each range is summed
    independently and offset by the total of the preceding ranges, so results don't depend on the partitioning.
    Null keys form their own group.
    """

    def __init__(self, rows: DataFrame, group: str, amount: Column):
        self._group = group
        self._amount = amount
        self._columns = rows.columns
        hot_groups = HotGroups(
            rows,
            [group],
            max_rows=1 + rows.count() // get_shuffle_partitions(rows.sparkSession),
        )
        range_id = shiftright(
            col("draw") * (hot_groups.ways() if hot_groups else 1), _RANDOM_BITS
        )
        self._rows = rows.withColumn(
            "_range", struct(col(group).alias("group"), range_id.alias("part"))
        )
        self._sums = materialize(
            self._rows.groupBy("_range").agg(F.sum(amount).alias("amount"))
        )

    def totals(self, name: str) -> DataFrame:
        """Return one row per group, with its total amount in column ``name``."""
        return self._sums.groupBy(col("_range.group").alias(self._group)).agg(
            F.sum("amount").alias(name)
        )

    def amounts_before(self, name: str, tiebreakers: Sequence[str]) -> DataFrame:
        """Add each row's exclusive running total as column ``name``, ordering by ``draw`` and then ``tiebreakers``."""
        range_window = Window.partitionBy("_range.group").orderBy("_range.part")
        offsets = self._sums.select(
            "_range",
            (F.sum("amount").over(range_window) - col("amount")).alias("_shift"),
        )
        window = (
            Window.partitionBy("_range")
            .orderBy("draw", *tiebreakers)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        partials = self._rows.withColumn(
            "_within", F.sum(self._amount).over(window) - self._amount
        )
        return partials.join(offsets, "_range").select(
            *self._columns, (col("_shift") + col("_within")).alias(name)
        )
