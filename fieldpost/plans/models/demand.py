"""Top-down forecast of weekly demand per item.

Item-level weekly demand is mostly noise, while aggregate demand has a clear trend and seasonality. The
total is therefore forecast first, then allocated to items by their recent share.
"""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    date_diff,
    floor,
    get,
    lit,
    posexplode,
    when,
)

from fieldpost.functions.arrays import nested_literal
from fieldpost.operators.filters import filter_present
from fieldpost.settings import Run
from fieldpost.sources.tables import read_dated_lines
from fieldpost.storage import materialize

HALF_LIFE_WEEKS = 26

# The baseline is estimated from recent weeks. Weeks with large residuals are then downweighted, which limits the
# influence of spikes and of spurious weeks that mistyped dates place before the business began.
_BASELINE_HALF_LIFE_WEEKS = 6
_OUTLIER_THRESHOLD = 3
_MIN_RELATIVE_SCALE = 0.05
_REFIT_ITERATIONS = 3

# Requests arrive late, so the run week and the previous week are too incomplete to evaluate against.
_INCOMPLETE_WEEKS = 1
_SEASONAL_PERIODS_WEEKS = range(4, 27)


def item_demand_forecast(
    spark: SparkSession,
    tables: str,
    run: Run = Run(),
    first_week: date | None = None,
    weeks: int = 4,
) -> DataFrame:
    """Return forecast and actual requested units per item and week, over four weeks by default.

    If ``first_week`` is omitted, backtest on the last complete weeks before the run date.
    """
    start = first_week or run.as_of - timedelta(weeks=weeks + _INCOMPLETE_WEEKS)
    return forecast_demand(
        read_dated_lines(spark, tables, run), start - timedelta(start.weekday()), weeks
    )


def forecast_demand(lines: DataFrame, first_week: date, weeks: int) -> DataFrame:
    """Return ``weeks`` forecast rows per item seen before ``first_week``, fitted only on lines dated before it."""
    week, units = col("week"), col("units")
    weekly = materialize(
        filter_present(lines, "item_code")
        .filter(col("quantity") > 0)
        .groupBy(
            "item_code",
            floor(date_diff("request_date", lit(first_week)) / 7)
            .cast("int")
            .alias("week"),
        )
        .agg(F.sum("quantity").alias("units"))
    )
    # Safe to collect: there is one row per week, so the size is bounded by the date range.
    units_by_week = dict(
        weekly.filter(week < 0).groupBy(week).agg(F.sum(units)).collect()
    )
    week_offsets = np.arange(min(units_by_week, default=-1), 0)
    totals = np.array(
        [units_by_week.get(offset, 0) for offset in week_offsets], dtype=float
    )
    forecast, fit_weights = _robust_fit(totals, weeks)

    # Integer weights keep the sums exact and independent of summation order. Clipping keeps every weight nonzero.
    weights = np.ceil(10_000 * fit_weights).astype(np.int64).clip(1)
    per_weighted_unit = forecast / max(weights @ totals, 1)
    weight = get(
        nested_literal(weights.tolist(), "array<decimal(5, 0)>"),
        week + len(week_offsets),
    )
    items = weekly.groupBy("item_code").agg(
        F.min(week).alias("first_seen"),
        coalesce(F.sum(units * weight), lit(0)).alias("weighted_units"),
        array(
            *(
                F.sum(when(week == offset, units).otherwise(0))
                for offset in range(weeks)
            )
        ).alias("actuals"),
    )
    exploded = items.filter(col("first_seen") < 0).select(
        "*", posexplode("actuals").alias("week", "actual_units")
    )
    return exploded.select(
        "item_code",
        date_add(lit(first_week), 7 * week).alias("week_start"),
        "actual_units",
        (col("weighted_units") * get(lit(per_weighted_unit.tolist()), week)).alias(
            "forecast_units"
        ),
    )


def forecast_total(totals: np.ndarray, weeks: int) -> np.ndarray:
    """Forecast a weekly series, using BIC to select a level, a trend, or a trend with one seasonal component.

    All weeks are included in the fit, with older weeks and outliers downweighted.
    """
    return _robust_fit(totals, weeks)[0]


def _robust_fit(totals: np.ndarray, weeks: int) -> tuple[np.ndarray, np.ndarray]:
    """Fit by iteratively reweighted least squares and return the forecast and each historical week's weight."""
    n = len(totals)
    ages = np.arange(len(totals))[::-1]
    recency_weights = 0.5 ** (ages / _BASELINE_HALF_LIFE_WEEKS)

    def weighted_median(values: np.ndarray) -> float:
        return np.quantile(values, 0.5, weights=recency_weights, method="inverted_cdf")

    fitted = np.full(n + weeks, weighted_median(totals))
    # For intermittent demand (zero median), widen the scale so nonzero weeks are not treated as outliers.
    min_scale = _MIN_RELATIVE_SCALE * fitted[0] or max(totals.max(), 1)
    for _ in range(_REFIT_ITERATIONS):
        abs_residuals = np.abs(totals - fitted[:n])
        threshold = _OUTLIER_THRESHOLD * max(
            1.48 * weighted_median(abs_residuals), min_scale
        )
        weights = 0.5 ** (ages / HALF_LIFE_WEEKS) * np.exp(
            -((abs_residuals / threshold) ** 2)
        )
        fitted = _fit_best_model(totals, weights, weeks)
    return np.maximum(fitted[n:], 0), weights


def _fit_best_model(totals: np.ndarray, weights: np.ndarray, weeks: int) -> np.ndarray:
    n = len(totals)
    n_effective = weights.sum() ** 2 / (weights**2).sum()
    time = np.arange(-n, weeks)
    designs = [[np.ones(n + weeks)]]
    if n_effective >= 2 * _SEASONAL_PERIODS_WEEKS.start:
        designs.append([*designs[0], time])
    for period in (
        period for period in _SEASONAL_PERIODS_WEEKS if n_effective >= 2 * period + 4
    ):
        designs.append(
            [
                *designs[1],
                np.sin(2 * np.pi * time / period),
                np.cos(2 * np.pi * time / period),
            ]
        )

    def fit_and_score(columns: list[np.ndarray]) -> tuple[float, np.ndarray]:
        design = np.column_stack(columns)
        sqrt_weights = np.sqrt(weights)
        fitted = (
            design
            @ np.linalg.lstsq(
                design[:n] * sqrt_weights[:, None], totals * sqrt_weights
            )[0]
        )
        mse = np.average((fitted[:n] - totals) ** 2, weights=weights)
        return (
            n_effective * np.log(mse + 1e-9) + len(columns) * np.log(n_effective),
            fitted,
        )

    return min(map(fit_and_score, designs), key=lambda fit: fit[0])[1]
