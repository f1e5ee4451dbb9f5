"""Predict the probability that a request is returned undelivered."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial, reduce
from operator import add

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    exp,
    get,
    lit,
    log,
    pmod,
    when,
)

from fieldpost.concurrency import run_concurrently
from fieldpost.functions.dates import month_start
from fieldpost.functions.lines import DELIVERED, RETURNED, carrier_name, has_status
from fieldpost.operators.filters import filter_present
from fieldpost.operators.reshape import fan_out
from fieldpost.operators.skew import HotGroups, salted_join
from fieldpost.settings import Run
from fieldpost.sources.tables import read_dated_lines
from fieldpost.storage import materialize, atomic_publish

# Smoothing per feature: the request count at which a value's own return rate and the base rate have equal weight.
FEATURE_SMOOTHING = {
    "carrier": 20,
    "rep_hq": 60,
    "division_code": 200,
    "rep_code": 60,
    "doctor_code": 10,
}

_NUM_FOLDS = 5
_DECIMALS = 5
_TARGET_STATS_SCHEMA = (
    "value string, requests array<bigint>, returns array<bigint>, feature string"
)


def return_risk_model(
    spark: SparkSession, tables: str, run: Run = Run(), scored_months: int = 3
) -> DataFrame:
    """Train and save the return risk model, then score requests from recent calendar months (three by default)."""
    cutoff = month_start(run.as_of, 1 - scored_months)
    requests = materialize(build_request_features(read_dated_lines(spark, tables, run)))
    path = f"{run.placed(spark).out}/models/return_risk"
    model = ReturnRiskModel.train(requests.filter(col("request_date") < cutoff), path)
    scored = model.score(requests.filter(col("request_date") >= cutoff))
    return scored.select("request_id", "request_date", "returned", "risk")


def build_request_features(lines: DataFrame) -> DataFrame:
    """Aggregate date-parsed ``lines`` to each request's date, features and ``returned`` label (null while open)."""
    returned = when(bool_or(has_status(RETURNED)), True).when(
        bool_or(has_status(DELIVERED)), False
    )
    return (
        filter_present(lines, "request_id")
        .withColumn("carrier", carrier_name())
        .groupBy("request_id")
        .agg(
            returned.alias("returned"),
            *(F.min(name).alias(name) for name in ["request_date", *FEATURE_SMOOTHING]),
        )
    )


@dataclass(frozen=True)
class ReturnRiskModel:
    """Logistic regression on the historical return rates of a request's carrier, town, division, rep and doctor.

    The target statistics are kept in a DataFrame and joined, since doctor and rep cardinality grows with the data.
    """

    history: DataFrame
    base_rate: float
    weights: dict[str, float]

    @classmethod
    def train(cls, requests: DataFrame, path: str) -> ReturnRiskModel:
        """Fit on the labelled rows from ``build_request_features`` and save the model to ``path``."""
        spark = requests.sparkSession
        train_df = filter_present(requests, "returned").withColumn(
            "fold", pmod(F.hash("request_id"), lit(_NUM_FOLDS))
        )
        n, n_returned = train_df.agg(count("*"), count_if("returned")).first()
        base_rate = (n_returned + 0.5) / (n + 1)
        with atomic_publish(spark, path) as staging_path:
            _compute_target_stats(train_df).write.parquet(
                f"{staging_path}/history", partitionBy="feature"
            )
            stats = spark.read.schema(_TARGET_STATS_SCHEMA).parquet(
                f"{staging_path}/history"
            )
            weights = {
                "intercept": _log_odds(base_rate),
                **dict.fromkeys(FEATURE_SMOOTHING, 0.0),
            }
            if 0 < n_returned < n:
                weights = _fit_logistic_regression(
                    _with_weight_of_evidence(train_df, stats, base_rate, col("fold"))
                )
            params = {"base_rate": base_rate, **weights}
            params_df = spark.range(0, 1, 1, 1).select(
                *(lit(value).alias(name) for name, value in params.items())
            )
            params_df.write.parquet(f"{staging_path}/weights")
        return cls.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ReturnRiskModel:
        weights = spark.read.parquet(f"{path}/weights").first().asDict()
        return cls(
            spark.read.schema(_TARGET_STATS_SCHEMA).parquet(f"{path}/history"),
            weights.pop("base_rate"),
            weights,
        )

    def score(self, requests: DataFrame) -> DataFrame:
        """Add ``risk`` to the request features. Unseen or null feature values fall back to the base rate."""
        terms = [
            col(f"{name}_evidence") * self.weights[name] for name in FEATURE_SMOOTHING
        ]
        risk = 1 / (1 + exp(-reduce(add, terms, lit(self.weights["intercept"]))))
        encoded = _with_weight_of_evidence(
            requests, self.history, self.base_rate, lit(_NUM_FOLDS)
        )
        return encoded.select(*requests.columns, risk.alias("risk"))


def _compute_target_stats(train_df: DataFrame) -> DataFrame:
    """Count ``requests`` and ``returns`` per feature value, as arrays of out-of-fold counts followed by the total."""
    string_columns = {name: [col(name).cast("string")] for name in FEATURE_SMOOTHING}
    unpivoted = fan_out(
        train_df, "feature", ["value"], string_columns, ["fold", "returned"]
    )
    out_of_fold = [col("fold") != fold for fold in range(_NUM_FOLDS + 1)]
    return (
        filter_present(unpivoted, "value")
        .groupBy("feature", "value")
        .agg(
            array(*map(count_if, out_of_fold)).alias("requests"),
            array(
                *(count_if(condition & col("returned")) for condition in out_of_fold)
            ).alias("returns"),
        )
    )


def _with_weight_of_evidence(
    requests: DataFrame, stats: DataFrame, base_rate: float, holdout_fold: Column
) -> DataFrame:
    """Add each feature's smoothed log odds ratio. Excluding a training row's own fold prevents target leakage."""
    hot_groups = run_concurrently(
        requests.sparkSession,
        *(partial(HotGroups, requests, [name]) for name in FEATURE_SMOOTHING),
    )
    result = requests
    for (name, smoothing), hot_keys in zip(FEATURE_SMOOTHING.items(), hot_groups):
        join_key = col("value").try_cast(requests.schema[name].dataType).alias(name)
        counts = stats.filter(col("feature") == name).select(
            join_key, "requests", "returns"
        )
        rate = (get("returns", holdout_fold) + smoothing * base_rate) / (
            get("requests", holdout_fold) + smoothing
        )
        evidence = coalesce(log(rate / (1 - rate)) - _log_odds(base_rate), lit(0.0))
        joined = salted_join(result, counts, hot_keys, ["request_id"])
        result = joined.withColumn(f"{name}_evidence", evidence).drop(
            "requests", "returns"
        )
    return result


def _fit_logistic_regression(train_df: DataFrame) -> dict[str, float]:
    """Fit the regression and return its weights, rounded to remove floating-point noise from task completion order.

    Rows with the same label and features, rounded to one decimal, are aggregated into one weighted row,
    so each solver iteration scans a small table instead of every request.
    """
    bins = [F.round(f"{name}_evidence", 1).alias(name) for name in FEATURE_SMOOTHING]
    bin_counts = materialize(
        train_df.groupBy(*bins, col("returned").cast("double").alias("label")).count()
    )
    assembled = VectorAssembler(
        inputCols=list(FEATURE_SMOOTHING), outputCol="features"
    ).transform(bin_counts)
    model = LogisticRegression(weightCol="count", regParam=0.001, tol=1e-4).fit(
        assembled
    )
    weights = {
        "intercept": model.intercept,
        **dict(zip(FEATURE_SMOOTHING, model.coefficients)),
    }
    return {name: round(float(weight), _DECIMALS) for name, weight in weights.items()}


def _log_odds(rate: float) -> float:
    return math.log(rate / (1 - rate))
