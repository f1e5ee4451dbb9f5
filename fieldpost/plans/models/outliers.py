"""Detect reps whose request activity is an outlier within their division."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    greatest,
    lit,
    log1p,
    struct,
    when,
    xxhash64,
)

from fieldpost.functions.lines import DELIVERED, RETURNED, has_status
from fieldpost.operators.filters import filter_present
from fieldpost.operators.ordering import number_groups
from fieldpost.operators.quantiles import histogram_percentiles
from fieldpost.operators.reshape import fan_out
from fieldpost.operators.skew import broadcast_if_small
from fieldpost.sources.tables import read_lines, read_table
from fieldpost.storage import materialize

OUTLIER_Z_THRESHOLD = 3.5

_REP_KEY = ["division_code", "rep_code"]
_QUARTILES = {"low": 25, "middle": 50, "high": 75}

# Quantise signals to hundredths to keep their histograms small.
_QUANTISATION_STEPS = 100

# Minimum scale per signal, so trivial deviations are not flagged in a division of near-identical reps.
_MIN_SCALE = {"volume": 0.3, "concentration": 0.08, "returns": 0.06}

# Pseudocount added to rate denominators, so reps with few requests do not get extreme rates.
_PRIOR_REQUESTS = 10

# Interquartile range of the standard normal distribution.
_STANDARD_NORMAL_IQR = 1.349


def unusual_rep_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Rank each division's reps by how far their volume, doctor concentration or return rate exceeds its median."""
    return rank_reps(read_lines(spark, tables))


def unusual_phone_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Rank each division's reps by their outlier score on phone requests, which do not appear in any report.

    ``reported_score`` is the rep's score in the master table. It is low for reps who are outliers only by phone.
    """
    reported = rank_reps(read_lines(spark, tables)).select(
        *_REP_KEY, col("score").alias("reported_score")
    )
    return rank_reps(read_table(spark, tables, "phone_request_lines")).join(
        reported, _REP_KEY, "left"
    )


def rank_reps(lines: DataFrame) -> DataFrame:
    """Return one ranked row per division and rep, with a robust z-score per signal.

    Z-scores use the division's median and interquartile range, which are robust to outliers.
    ``score`` is the highest z-score, ``main_signal`` names its signal, and ``is_unusual`` flags scores of 3.5 or more.
    """
    reps = materialize(_aggregate_rep_requests(lines))
    scores = {
        signal: _z_score(signal, value) for signal, value in _signal_columns().items()
    }
    top_score = greatest(
        *(
            struct(z.alias("score"), lit(signal).alias("signal"))
            for signal, z in scores.items()
        )
    )
    scored = reps.join(
        broadcast_if_small(materialize(_compute_division_quartiles(reps))),
        "division_code",
    ).select(
        *reps.columns,
        *(z.alias(f"{signal}_z") for signal, z in scores.items()),
        top_score["score"].alias("score"),
        top_score["signal"].alias("main_signal"),
        (top_score["score"] >= OUTLIER_Z_THRESHOLD).alias("is_unusual"),
        (-top_score["score"]).alias("_highest_first"),
    )
    return number_groups(
        scored, ["division_code"], ["_highest_first", "rep_code"]
    ).drop("_highest_first")


def _signal_columns() -> dict[str, Column]:
    return {
        "volume": log1p("n_requests"),
        "concentration": col("n_top_doctor") / (col("n_requests") + _PRIOR_REQUESTS),
        "returns": col("n_returned") / (col("n_ended") + _PRIOR_REQUESTS),
    }


def _compute_division_quartiles(reps: DataFrame) -> DataFrame:
    """Return one row per division, with a struct of quartiles (``low``, ``middle``, ``high``) for each signal."""
    keys = ["division_code", "signal"]
    bins = {
        signal: [F.round(value * _QUANTISATION_STEPS)]
        for signal, value in _signal_columns().items()
    }
    histogram = (
        fan_out(reps, "signal", ["step"], bins, ["division_code"])
        .groupBy(*keys, "step")
        .count()
    )
    quartiles = histogram_percentiles(histogram, keys, "step", _QUARTILES)
    pivot_exprs = [
        F.max(when(col("signal") == signal, struct(*_QUARTILES))).alias(signal)
        for signal in bins
    ]
    return quartiles.groupBy("division_code").agg(*pivot_exprs)


def _z_score(signal: str, value: Column) -> Column:
    q1, median, q3 = (col(signal)[name] / _QUANTISATION_STEPS for name in _QUARTILES)
    scale = greatest((q3 - q1) / _STANDARD_NORMAL_IQR, lit(_MIN_SCALE[signal]))
    return (value - median) / scale


def _aggregate_rep_requests(lines: DataFrame) -> DataFrame:
    """Count each rep's requests: total, for their top doctor, completed (delivered or returned), and returned."""
    return (
        filter_present(lines, *_REP_KEY, "request_id")
        .groupBy(*_REP_KEY, "request_id")
        .agg(
            F.min(when(col("doctor_code").isNotNull(), xxhash64("doctor_code"))).alias(
                "doctor"
            ),
            bool_or(has_status(DELIVERED, RETURNED)).alias("ended"),
            bool_or(has_status(RETURNED)).alias("returned"),
        )
        .groupBy(*_REP_KEY, "doctor")
        .agg(
            count("*").alias("n"),
            count_if("ended").alias("ended"),
            count_if("returned").alias("returned"),
        )
        .groupBy(*_REP_KEY)
        .agg(
            F.sum("n").alias("n_requests"),
            F.max(when(col("doctor").isNotNull(), col("n")).otherwise(0)).alias(
                "n_top_doctor"
            ),
            F.sum("ended").alias("n_ended"),
            F.sum("returned").alias("n_returned"),
        )
    )
