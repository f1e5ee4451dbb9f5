"""Row numbering, lag/lead and pagination within ordered groups of any size.

A window function processes each group in a single task, so it is used only for regular groups. Hot groups
are range-partitioned across many tasks and numbered using the row counts of the preceding slices.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    from_json,
    lead,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from fieldpost.functions.arrays import count_below
from fieldpost.functions.text import ColumnOrName, as_column
from fieldpost.operators.skew import HotGroups, broadcast_if_small, get_max_group_rows
from fieldpost.storage import checkpoint, materialize

RANGE_ROWS = 25_000
_MAX_RANGES = 100_000
_SAMPLES_PER_RANGE = 8


def sequence_rows(
    df: DataFrame,
    hot: HotGroups,
    order_by: Sequence[str],
    previous: Mapping[str, str] | None = None,
    following: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add a 1-based ``position`` within each group of ``hot.keys``; ``order_by`` must have no ties.

    ``previous`` and ``following`` map new column names to the source columns to lag and lead by one row.
    The new columns are null at group boundaries.
    """
    columns_by_offset = {-1: previous or {}, 1: following or {}}
    if not hot:
        return _sequence_by_window(df, hot.keys, order_by, columns_by_offset)
    regular_df, hot_df = hot.split(df)
    return _sequence_by_window(
        regular_df, hot.keys, order_by, columns_by_offset
    ).unionByName(_sequence_across_tasks(hot_df, hot.keys, order_by, columns_by_offset))


def number_groups(
    groups: DataFrame, partition_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Number a table with one row per recipient, in ``order_by`` order within each ``partition_by`` group."""
    groups = materialize(groups)
    return sequence_rows(groups, HotGroups(groups, partition_by), order_by)


def paginate_rows(
    df: DataFrame, hot: HotGroups, order_by: Sequence[str], size: int, page_col: str
) -> DataFrame:
    """Add ``page_col``, the row's 1-based page number within its group at ``size`` rows per page.

    ``hot`` must include every multi-page group. Only hot groups are sorted; all other rows get page 1.
    """
    if hot.largest <= size:
        return df.withColumn(page_col, lit(1))
    regular_df, hot_df = hot.split(df)
    paged = number_by_ranges(hot_df, hot.keys, order_by).select(
        *df.columns, page_count("position", size).alias(page_col)
    )
    return regular_df.withColumn(page_col, lit(1)).unionByName(paged)


def page_count(n_rows: ColumnOrName, size: int) -> Column:
    """Return the number of pages needed for ``n_rows`` at ``size`` rows per page."""
    return call_function("div", as_column(n_rows) + (size - 1), lit(size)).cast("int")


def page_numbers(n_rows: ColumnOrName, size: int) -> Column:
    """Return the array of page numbers 1, 2, ... for a non-empty group."""
    return sequence(lit(1), page_count(n_rows, size))


def sort_range_id(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> Column:
    """Return the ID of the sort key range containing each row of ``df``. Each range fits in one task's memory.

    The range bounds are sampled from the key columns and embedded in the plan as a literal, so no rows are shuffled.
    """
    sort_key = struct(*dict.fromkeys([*keys, *order_by]))
    key_df = df.select(sort_key.alias("place"))
    range_rows = max(
        min(RANGE_ROWS, get_max_group_rows(df.sparkSession)),
        key_df.count() // _MAX_RANGES,
    )
    sample = key_df.filter(
        pmod(xxhash64("place"), lit(max(range_rows // _SAMPLES_PER_RANGE, 1))) == 0
    )
    bounds = F.filter(
        sort_array(collect_set("place")),
        lambda _, i: i % min(range_rows, _SAMPLES_PER_RANGE) == 0,
    )
    encoded, size = (
        sample.agg(bounds.alias("bounds"))
        .select(to_json("bounds"), F.size("bounds"))
        .first()
    )
    return count_below(
        sort_array(from_json(lit(encoded), ArrayType(key_df.schema[0].dataType))),
        size,
        sort_key,
    )


def number_by_ranges(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``position`` within groups of any size, for a materialized table whose key columns are cheap to rescan.

    Row counts per sort range are computed from the key columns. Full rows are then shuffled once, numbered
    within their range and offset by the preceding counts, with no intermediate materialization.
    """
    # Make the range non-nullable, or the null check for the join below would search the bounds a second time.
    rows = df.withColumns(
        {
            "_group": struct(*keys),
            "_range": coalesce(sort_range_id(df, keys, order_by), lit(0)),
        }
    )
    offset = F.sum("count").over(Window.partitionBy("_group").orderBy("_range")) - col(
        "count"
    )
    offsets = (
        rows.groupBy("_group", "_range")
        .count()
        .select("_group", "_range", offset.alias("_shift"))
    )
    ranked = rows.withColumn(
        "_within",
        row_number().over(Window.partitionBy("_group", "_range").orderBy(*order_by)),
    )
    position = col("_shift") + col("_within")
    return ranked.join(offsets, ["_group", "_range"]).select(
        *df.columns, position.alias("position")
    )


def number_slices(
    df: DataFrame, keys: Sequence[str], slice_id: Column, row_index: Column
) -> DataFrame:
    """Add ``position`` and ``group_size`` to presorted rows without shuffling them.

    Each group is stored as slices ordered by ``slice_id``. Within each group and slice, ``row_index``
    must increase in steps of 1. Both are checkpointed first, so a task retry cannot change them.
    """
    rows = checkpoint(
        df.withColumns(
            {"_group": struct(*keys), "_slice": slice_id, "_serial": row_index}
        )
    )
    slices = rows.groupBy("_group", "_slice").agg(
        count("*").alias("size"), F.max("_serial").alias("last")
    )
    window = Window.partitionBy("_group")
    offset = F.sum("size").over(window.orderBy("_slice")) - col("last")
    offsets = slices.select(
        "_group",
        "_slice",
        offset.alias("_shift"),
        F.sum("size").over(window).alias("group_size"),
    )
    joined = rows.join(broadcast_if_small(materialize(offsets)), ["_group", "_slice"])
    return joined.select(
        *df.columns, (col("_serial") + col("_shift")).alias("position"), "group_size"
    )


def number_across_tasks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``position`` and ``group_size`` within groups of any size, using a range-partitioned sort."""
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    return number_slices(
        sorted_df, keys, spark_partition_id(), monotonically_increasing_id()
    )


def _sequence_by_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns_by_offset: Mapping[int, Mapping[str, str]],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    new_columns = {"position": row_number().over(window).cast("bigint")}
    for offset, columns in columns_by_offset.items():
        new_columns.update(
            {
                name: lead(column, offset).over(window)
                for name, column in columns.items()
            }
        )
    return df.withColumns(new_columns)


def _sequence_across_tasks(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns_by_offset: Mapping[int, Mapping[str, str]],
) -> DataFrame:
    result = numbered = number_across_tasks(df, keys, order_by).withColumn(
        "_group", struct(*keys)
    )
    for offset, columns in columns_by_offset.items():
        if columns:
            new_columns = [col(column).alias(name) for name, column in columns.items()]
            shifted = numbered.select(
                "_group", (col("position") - offset).alias("position"), *new_columns
            )
            result = result.join(shifted, ["_group", "position"], "left")
    return result.drop("_group", "group_size")
