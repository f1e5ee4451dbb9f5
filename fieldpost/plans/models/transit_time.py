"""Predict shipment transit time in days."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, date_diff, greatest, lit, when

from fieldpost.functions.dates import month_start
from fieldpost.functions.lines import DELIVERED, carrier_name, has_status
from fieldpost.operators.filters import filter_present
from fieldpost.operators.quantiles import histogram_percentiles
from fieldpost.operators.skew import broadcast_if_small
from fieldpost.settings import Run
from fieldpost.sources.tables import read_dated_lines
from fieldpost.storage import materialize, publish_table, read_published

MAX_TRANSIT_DAYS = 60

# Factors in fitting order, each mapped to the columns that define its levels.
FACTORS = {
    "overall": [],
    "carrier": ["carrier"],
    "town": ["rep_hq"],
    "lane": ["carrier", "rep_hq"],
}

# Minimum number of delivered lines required to estimate an effect for a factor level.
_MIN_LINES = {"overall": 1, "carrier": 5, "town": 5, "lane": 25}


def transit_time_model(
    spark: SparkSession, tables: str, run: Run = Run(), scored_months: int = 3
) -> DataFrame:
    """Train and save the transit time model, then score dispatches from recent calendar months (three by default)."""
    cutoff = month_start(run.as_of, 1 - scored_months)
    shipments = build_shipment_features(read_dated_lines(spark, tables, run))
    path = f"{run.placed(spark).out}/models/transit_time"
    model = TransitTimeModel.train(
        shipments.filter(col("delivery_date") < cutoff), path
    )
    predictions = model.predict(shipments.filter(col("dispatch_date") >= cutoff))
    return predictions.select(
        "row_id", "dispatch_date", "actual_days", "predicted_days"
    )


def build_shipment_features(lines: DataFrame) -> DataFrame:
    """Add ``carrier`` to date-parsed ``lines``, plus ``actual_days`` for deliveries with an in-range transit time."""
    days = date_diff("delivery_date", "dispatch_date")
    actual_days = when(has_status(DELIVERED) & days.between(0, MAX_TRANSIT_DAYS), days)
    return lines.withColumns({"carrier": carrier_name(), "actual_days": actual_days})


@dataclass(frozen=True)
class TransitTimeModel:
    """Median polish model: the overall median plus effects for carrier, town and their interaction.

    Medians minimise absolute error and are robust to occasional long delays. ``effects`` holds the
    effect in ``days`` for each ``factor`` and ``level``.
    """

    effects: DataFrame

    @classmethod
    def train(cls, shipments: DataFrame, path: str) -> TransitTimeModel:
        """Fit on shipment features and save the model to ``path``. The input is scanned once to build a histogram."""
        counts = shipments.groupBy(
            "carrier", "rep_hq", col("actual_days").alias("residual")
        ).count()
        residuals = filter_present(materialize(counts), "residual")
        effects = []
        for factor in FACTORS:
            effects.append(materialize(_median_residuals(residuals, factor)))
            with_effect = _with_factor_effect(residuals, effects[-1], factor)
            residuals = with_effect.withColumn(
                "residual", col("residual") - col("effect")
            )
        return cls(publish_table(reduce(DataFrame.unionByName, effects), path))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TransitTimeModel:
        return cls(read_published(spark, path))

    def predict(self, shipments: DataFrame) -> DataFrame:
        """Add ``predicted_days`` to the shipment features. Unseen factor levels have an effect of zero."""
        total = col("predicted_days")
        effects = broadcast_if_small(self.effects)
        result = shipments.withColumn("predicted_days", lit(0.0))
        for factor in FACTORS:
            result = _with_factor_effect(result, effects, factor).withColumn(
                "predicted_days", total + col("effect")
            )
        return result.select(
            *shipments.columns, greatest(total, lit(0.0)).alias("predicted_days")
        )


def _median_residuals(residuals: DataFrame, factor: str) -> DataFrame:
    histogram = (
        _with_factor_level(residuals, factor)
        .groupBy("level", "residual")
        .agg(F.sum("count").alias("count"))
    )
    medians = histogram_percentiles(histogram, ["level"], "residual", {"days": 50})
    return medians.filter(col("n_values") >= _MIN_LINES[factor]).withColumn(
        "factor", lit(factor)
    )


def _with_factor_level(df: DataFrame, factor: str) -> DataFrame:
    return df.withColumn("level", array(*FACTORS[factor]).cast("array<string>"))


def _with_factor_effect(df: DataFrame, effects: DataFrame, factor: str) -> DataFrame:
    factor_effects = effects.filter(col("factor") == factor).select("level", "days")
    joined = _with_factor_level(df, factor).join(factor_effects, "level", "left")
    return joined.withColumn("effect", coalesce("days", lit(0))).drop("level", "days")
