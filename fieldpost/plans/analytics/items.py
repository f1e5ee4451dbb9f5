"""Item demand and fulfilment metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    min_by,
    row_number,
    when,
    xxhash64,
)

from fieldpost.functions.dates import period_label, truncate_to_week
from fieldpost.functions.lines import (
    DELIVERED,
    OUT_OF_STOCK,
    has_status,
    positive_units,
)
from fieldpost.functions.text import ALL_KEYS, key_to_text
from fieldpost.operators.counts import distinct_counts
from fieldpost.operators.filters import filter_in, filter_present
from fieldpost.operators.groups import top_rows_per_group
from fieldpost.operators.skew import broadcast_if_small
from fieldpost.settings import Run
from fieldpost.sources.tables import read_dated_lines, read_lines
from fieldpost.storage import materialize, publish_table

# Sketches have 2^13 registers: at most about 8 kB each, for a standard error of 1.2%.
SKETCH_BITS = 13


def item_stock_out_spells(
    spark: SparkSession, tables: str, run: Run = Run()
) -> DataFrame:
    """Find each item's periods of consecutive stockout weeks and the unmet demand in each."""
    return find_stockout_periods(read_dated_lines(spark, tables, run))


def find_stockout_periods(lines: DataFrame) -> DataFrame:
    """Return one row per item and maximal run of consecutive stockout weeks.

    A stockout week is one in which at least a third of the item's lines were out of stock.
    """
    weekly = filter_present(lines, "item_code", "request_date").withColumn(
        "week", truncate_to_week("request_date")
    )
    is_out_of_stock = has_status(OUT_OF_STOCK)
    # Gaps and islands: the week minus its row number is constant across consecutive weeks.
    island_key = date_sub(
        "week", 7 * row_number().over(Window.partitionBy("item_code").orderBy("week"))
    )
    stockout_weeks = materialize(
        weekly.groupBy("item_code", "week")
        .agg(
            count("*").alias("n_all"),
            count_if(is_out_of_stock).alias("n_lines"),
            F.sum(when(is_out_of_stock, positive_units())).alias("units"),
        )
        .filter(3 * col("n_lines") >= col("n_all"))
        .withColumn("spell", island_key)
    )
    periods = stockout_weeks.groupBy("item_code", "spell").agg(
        F.min("week").alias("first_week"),
        F.max("week").alias("last_week"),
        count("*").alias("n_weeks"),
        F.sum("n_lines").alias("n_lines"),
        F.sum("units").alias("units"),
    )
    stockout_lines = filter_in(weekly, "status", [OUT_OF_STOCK]).join(
        broadcast_if_small(stockout_weeks), ["item_code", "week"]
    )
    count_cols = {"n_requests": "request_id", "n_divisions": "division_code"}
    period_counts = distinct_counts(stockout_lines, ["item_code", "spell"], count_cols)
    return periods.join(period_counts, ["item_code", "spell"]).select(
        "item_code",
        "first_week",
        "last_week",
        "n_weeks",
        "n_lines",
        "n_requests",
        "n_divisions",
        "units",
    )


def top_items_per_division(spark: SparkSession, tables: str) -> DataFrame:
    """Rank each division's ten most requested items, with their distinct doctor count and fill rate."""
    return rank_items(read_lines(spark, tables))


def rank_items(lines: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each division's top items by units. ``share`` is relative to the division's units across all items."""
    keys = ["division_code", "item_code"]
    valid_lines = filter_present(lines, *keys).filter(col("quantity") > 0)
    items = (
        valid_lines.groupBy(*keys, "sku_name")
        .agg(
            F.min("row_id").alias("row_id"),
            F.sum("quantity").alias("units"),
            F.sum(when(has_status(DELIVERED), col("quantity")).otherwise(0)).alias(
                "delivered"
            ),
        )
        .groupBy(*keys)
        .agg(
            min_by("sku_name", when(col("sku_name").isNotNull(), col("row_id"))).alias(
                "sku_name"
            ),
            F.sum("units").alias("units"),
            (F.sum("delivered") / F.sum("units")).alias("fill_rate"),
        )
        .withColumn(
            "share",
            col("units") / F.sum("units").over(Window.partitionBy("division_code")),
        )
    )
    top_items = top_rows_per_group(
        items, ["division_code"], [desc("units"), "item_code"], top_n
    )
    return top_items.join(
        distinct_counts(valid_lines, keys, {"n_doctors": "doctor_code"}), keys
    ).select(
        "division_code",
        "position",
        "item_code",
        "sku_name",
        "units",
        "n_doctors",
        "fill_rate",
        "share",
    )


def approx_doctor_reach(
    spark: SparkSession, tables: str, run: Run = Run()
) -> DataFrame:
    """Estimate each item's distinct doctor count by division, by month and overall, from persisted sketches."""
    sketches = build_doctor_sketches(read_dated_lines(spark, tables, run))
    return estimate_reach(
        publish_table(sketches, f"{run.placed(spark).out}/doctor_sketches")
    )


def build_doctor_sketches(lines: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of doctor codes per item, division and month from dated ``lines``."""
    division = key_to_text("division_code").alias("division_key")
    period = period_label("request_date").alias("period")
    return (
        filter_present(lines, "item_code", "division_code", "doctor_code").groupBy(
            "item_code", division, period
        )
        # Hash the codes first, because HLL sketches ignore empty strings.
        .agg(
            count("*").alias("n_lines"),
            hll_sketch_agg(xxhash64("doctor_code"), SKETCH_BITS).alias("doctors"),
        )
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct doctors per item, division and month, with rollups across divisions and months.

    ``sketches`` may contain sketches from multiple loads.
    """
    keys = ["item_code", "division_key", "period"]
    grouping_sets = [
        keys,
        ["item_code", "division_key"],
        ["item_code", "period"],
        ["item_code"],
    ]
    approx_doctors = hll_sketch_estimate(hll_union_agg("doctors")).alias(
        "approx_doctors"
    )
    totals = sketches.groupingSets(grouping_sets, *keys).agg(
        F.sum("n_lines").alias("n_lines"), approx_doctors
    )
    return totals.fillna(ALL_KEYS, ["division_key", "period"])
