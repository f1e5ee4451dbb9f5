"""Reproducible stratified sampling for test runs and manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, xxhash64

from fieldpost.operators.filters import filter_present
from fieldpost.operators.groups import top_rows_per_group
from fieldpost.operators.skew import broadcast_if_small
from fieldpost.settings import Run
from fieldpost.sources.tables import read_lines
from fieldpost.storage import materialize, publish_table

_REQUEST_KEY = ["division_code", "request_id"]


def review_sample(
    spark: SparkSession,
    tables: str,
    run: Run = Run(),
    n_per_division: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Randomly sample requests from each division, write all their lines as an extract, and return the sample."""
    lines = read_lines(spark, tables)
    sampled = materialize(sample_requests(lines, n_per_division, seed))
    extract = lines.join(broadcast_if_small(sampled), _REQUEST_KEY, "left_semi").select(
        *lines.columns
    )
    publish_table(extract, f"{run.placed(spark).out}/sampled_lines")
    return sampled


def sample_requests(lines: DataFrame, n_per_division: int, seed: int) -> DataFrame:
    """Select the requests with the lowest seeded hashes in each division.

    The sample is uniform within a division and deterministic regardless of row order or task retries.
    """
    requests = (
        filter_present(lines, *_REQUEST_KEY)
        .groupBy(*_REQUEST_KEY)
        .agg(count("*").alias("n_lines"))
    )
    # Count via n_lines so both uses of `requests` have the same subplan and share one scan and shuffle.
    population_sizes = requests.groupBy("division_code").agg(
        count_if(col("n_lines") > 0).alias("n_population")
    )
    request_hash = xxhash64(lit(seed), *_REQUEST_KEY)
    sampled = top_rows_per_group(
        requests, ["division_code"], [request_hash, "request_id"], n_per_division
    )
    return sampled.join(population_sizes, "division_code").select(
        "division_code",
        col("position").alias("draw_no"),
        "request_id",
        "n_lines",
        "n_population",
    )
