"""Shipping metrics: carrier performance, return reasons and lead times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    btrim,
    coalesce,
    col,
    count_if,
    date_diff,
    explode,
    lit,
    lower,
    nullif,
    regexp_replace,
    try_divide,
    when,
)

from fieldpost.functions.dates import period_label
from fieldpost.functions.lines import (
    COUNTED_REASONS,
    RETURNED,
    carrier_name,
    has_reason,
    has_status,
)
from fieldpost.functions.text import ALL_KEYS, key_or_none
from fieldpost.operators.counts import conditional_distinct_counts, distinct_counts
from fieldpost.operators.filters import filter_present
from fieldpost.operators.quantiles import histogram_percentiles
from fieldpost.operators.reshape import fan_out
from fieldpost.operators.skew import broadcast_if_small
from fieldpost.settings import Run
from fieldpost.sources.tables import read_dated_lines, read_lines
from fieldpost.storage import materialize


def transporter_scorecard(
    spark: SparkSession, tables: str, run: Run = Run()
) -> DataFrame:
    """Compare carriers month by month on return rate and days in transit."""
    return score_carriers(read_dated_lines(spark, tables, run))


def score_carriers(lines: DataFrame) -> DataFrame:
    """Compute return and transit time metrics per carrier and dispatch month.

    Dated ``lines`` with the same carrier and docket number count as one parcel.
    """
    keys = ["carrier", "period"]
    count = col("count")
    parcels = (
        filter_present(lines, "transporter", "docket_no")
        .groupBy(carrier_name().alias("carrier"), "docket_no")
        .agg(
            F.min("dispatch_date").alias("left_on"),
            F.max("delivery_date").alias("arrived_on"),
            bool_or(has_status(RETURNED)).alias("returned"),
        )
    )
    transit = date_diff("arrived_on", "left_on")
    histogram = materialize(
        filter_present(parcels, "left_on")
        .groupBy(
            "carrier",
            period_label("left_on").alias("period"),
            when(transit >= 0, transit).alias("days"),
        )
        .agg(F.count("*").alias("count"), count_if("returned").alias("returned"))
    )
    n_timed = F.sum(when(col("days").isNotNull(), count).otherwise(0))
    totals = histogram.groupBy(*keys).agg(
        F.sum(count).alias("n_parcels"),
        F.sum("returned").alias("n_returned"),
        (F.sum("returned") / F.sum(count)).alias("return_rate"),
        n_timed.alias("n_timed"),
        try_divide(F.sum(col("days") * count), n_timed).alias("mean_days"),
    )
    percentiles = histogram_percentiles(
        filter_present(histogram, "days"),
        keys,
        "days",
        {"median_days": 50, "p90_days": 90},
    )
    return totals.join(percentiles.drop("n_values"), keys, "left")


def return_reason_breakdown(spark: SparkSession, tables: str) -> DataFrame:
    """Count normalised return reasons per division, alongside the exact matches that the summary counts."""
    return count_return_reasons(read_lines(spark, tables))


def count_return_reasons(lines: DataFrame) -> DataFrame:
    """Count distinct requests per division and normalised return reason.

    A request can have multiple reasons, so a division's shares sum to 1 or more.
    """
    valid_lines = filter_present(lines, "division_code", "request_id", "rto_reason")
    reasons = conditional_distinct_counts(
        valid_lines.withColumn("reason", _normalise_return_reason()),
        ["division_code", "reason"],
        "request_id",
        {"n_requests": lit(True), "n_exact": has_reason(*COUNTED_REASONS)},
    )
    totals = broadcast_if_small(
        materialize(
            distinct_counts(valid_lines, ["division_code"], {"n_all": "request_id"})
        )
    )
    return (
        reasons.join(totals, "division_code")
        .withColumn("share", col("n_requests") / col("n_all"))
        .drop("n_all")
    )


def _normalise_return_reason() -> Column:
    normalised = btrim(
        regexp_replace(lower("rto_reason"), r"[ \t\r\n]+", " "), lit(" -")
    )
    return coalesce(nullif(normalised, lit("")), lit("unspecified"))


def approx_lead_time_quantiles(
    spark: SparkSession, tables: str, run: Run = Run()
) -> DataFrame:
    """Compute percentiles of handling, transit and total lead time in days, per division and overall."""
    return compute_lead_time_percentiles(read_dated_lines(spark, tables, run))


def compute_lead_time_percentiles(lines: DataFrame) -> DataFrame:
    """Return lead time percentiles per division and stage.

    Uses a histogram of whole days, which is as compact and mergeable as a quantile sketch but exact.
    """
    stages = {
        "handling": [date_diff("dispatch_date", "request_date")],
        "transit": [date_diff("delivery_date", "dispatch_date")],
        "total": [date_diff("delivery_date", "request_date")],
    }
    histogram = (
        fan_out(lines, "stage", ["days"], stages, ["division_code"])
        .filter(col("days") >= 0)
        .groupBy("division_code", "stage", "days")
        .count()
        .withColumn(
            "division_key", explode(array(key_or_none("division_code"), lit(ALL_KEYS)))
        )
        .groupBy("division_key", "stage", "days")
        .agg(F.sum("count").alias("count"))
    )
    percentile_levels = {"p50_days": 50, "p90_days": 90, "p99_days": 99}
    percentiles = histogram_percentiles(
        histogram, ["division_key", "stage"], "days", percentile_levels
    )
    return percentiles.withColumnRenamed("n_values", "n_lines")
