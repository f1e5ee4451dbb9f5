"""Exact quantiles from histograms, without collecting or sorting a group's raw values in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, explode, floor, sequence, shiftright, when

from fieldpost.operators.skew import broadcast_if_small
from fieldpost.storage import materialize


def histogram_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute ``n_values`` and the nearest-rank ``percentiles`` for each group.

    Each result is the smallest value whose cumulative count reaches the given percentage of the total.
    ``histogram`` has one row per group and distinct value, with its ``count``. Intended for
    low-cardinality values, such as whole days.
    """
    window = Window.partitionBy(*keys)
    cumulative = histogram.withColumns(
        {
            "_reached": F.sum("count").over(window.orderBy(value_col)),
            "_total": F.sum("count").over(window),
        }
    )
    percentile_exprs = [
        F.min(
            when(col("_reached") * 100 >= col("_total") * percent, col(value_col))
        ).alias(name)
        for name, percent in percentiles.items()
    ]
    return cumulative.groupBy(*keys).agg(
        F.sum("count").alias("n_values"), *percentile_exprs
    )


def histogram_median(
    histogram: DataFrame, keys: Sequence[str], value_col: str, bin_width: int
) -> DataFrame:
    """Compute the ``median`` per non-null key, averaging the two middle values when the count is even.

    Intended for high-cardinality integers. Counts per bin of ``bin_width`` first locate the
    middle ranks, and only the values in those bins are sorted.
    """
    binned = histogram.withColumn("_bin", floor(col(value_col) / bin_width))
    window = Window.partitionBy(*keys)
    count = col("count")
    total = F.sum(count).over(window)
    median_bins = (
        binned.groupBy(*keys, "_bin")
        .agg(F.sum(count).alias("count"))
        .withColumn("_before", F.sum(count).over(window.orderBy("_bin")) - count)
        .withColumn(
            "_ranks", sequence(shiftright(total + 1, 1), shiftright(total, 1) + 1)
        )
        .withColumn("_rank", explode("_ranks"))
        .filter((col("_rank") - col("_before")).between(1, count))
        .select(*keys, "_bin", "_before", "_rank")
    )
    cumulative_count = col("_before") + F.sum(count).over(
        Window.partitionBy(*keys, "_rank").orderBy(value_col)
    )
    return (
        binned.join(broadcast_if_small(materialize(median_bins)), [*keys, "_bin"])
        .withColumn("_reached", cumulative_count)
        .filter((col("_reached") - col("_rank")).between(0, count - 1))
        .groupBy(*keys)
        .agg(avg(value_col).alias("median"))
    )
