"""Compute multiple exact distinct counts in a single scan.

With ``count(DISTINCT CASE ...)``, each measure adds another copy of the rows to the shuffle. Here each
counted value, called a *member*, is shuffled once per group with a bitmask of the measures it
satisfies. The shuffle key is the group and member, so even a hot group is spread across all tasks.
Member tables can be persisted and merged, which keeps counts exact across rollups and incremental loads.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, expr, lit, when

from fieldpost.operators.filters import filter_present
from fieldpost.operators.reshape import fan_out

MEMBER_KEY = ["member_kind", "member"]
MAX_MEASURES = 63


@dataclass(frozen=True, eq=False)
class Measure:
    """A distinct count of the non-null values of ``column`` over the rows that satisfy ``where``."""

    name: str
    column: str
    where: Column | None = None


def count_measures(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[Measure],
    row_count: str | None = None,
) -> DataFrame:
    """Return one row per group with each measure, preceded by a row count column named ``row_count`` if given."""
    return count_members(find_members(df, keys, measures), keys, measures, row_count)


def distinct_counts(
    df: DataFrame, keys: Sequence[str], columns: Mapping[str, str]
) -> DataFrame:
    """Count distinct values per group, dropping null keys. ``columns`` maps output names to input columns."""
    measures = [Measure(name, column) for name, column in columns.items()]
    return count_measures(filter_present(df, *keys), keys, measures)


def conditional_distinct_counts(
    df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    predicates: Mapping[str, Column],
    row_count: str | None = None,
) -> DataFrame:
    """For each predicate, count the distinct ids that have at least one row satisfying it."""
    measures = [
        Measure(name, id_col, predicate) for name, predicate in predicates.items()
    ]
    return count_measures(df, keys, measures, row_count)


def flag_members(
    df: DataFrame, passthrough_cols: Sequence[str], measures: Sequence[Measure]
) -> DataFrame:
    """Unpivot to one row per input row and counted column, with ``member_kind``, ``member`` and a ``flags`` bitmask."""
    if not 0 < len(measures) <= MAX_MEASURES:
        raise ValueError(
            f"between 1 and {MAX_MEASURES} measures can be counted at once, not {len(measures)}"
        )
    bits_by_column: dict[str, list[Column]] = {}
    for index, measure in enumerate(measures):
        bit = lit(1 << index).cast("bigint")
        bits_by_column.setdefault(measure.column, []).append(
            bit if measure.where is None else when(measure.where, bit).otherwise(0)
        )
    member_exprs = [
        [col(column).cast("string"), reduce(add, bits)]
        for column, bits in bits_by_column.items()
    ]
    return fan_out(
        df,
        "member_kind",
        ["member", "flags"],
        dict(enumerate(member_exprs)),
        passthrough_cols,
    )


def find_members(
    df: DataFrame, keys: Sequence[str], measures: Sequence[Measure]
) -> DataFrame:
    """Build the member table: one row per group and counted value, with its ``flags`` and ``member_rows``."""
    flagged_df = flag_members(df, keys, measures).withColumn("member_rows", lit(1))
    return merge_members(flagged_df.groupBy(*keys, *MEMBER_KEY))


def merge_members(grouped: GroupedData) -> DataFrame:
    """Merge the rows of a member table that has been grouped by new keys and ``MEMBER_KEY``."""
    return grouped.agg(
        bit_or("flags").alias("flags"), F.sum("member_rows").alias("member_rows")
    )


def count_members(
    members: DataFrame,
    keys: Sequence[str],
    measures: Sequence[Measure],
    row_count: str | None = None,
) -> DataFrame:
    """Aggregate a member table to one row per group. Null members preserve their group but add to no measure."""
    counts = [
        F.sum(measure_contribution(index)).alias(measure.name)
        for index, measure in enumerate(measures)
    ]
    if row_count:
        counts.insert(
            0, F.sum(when(col("member_kind") == 0, col("member_rows"))).alias(row_count)
        )
    return members.groupBy(*keys).agg(*counts)


def measure_contribution(index: int) -> Column:
    """Return 1 if a member row counts towards the measure at ``index``, otherwise 0."""
    return expr(f"if(member IS NULL, 0, getbit(flags, {index}))")
