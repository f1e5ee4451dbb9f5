"""Doctor overlap between divisions and monthly doctor participation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lag,
    posexplode,
    size,
    sort_array,
)

from fieldpost.functions.dates import truncate_to_month, period_label
from fieldpost.operators.filters import filter_present
from fieldpost.settings import Run
from fieldpost.sources.tables import read_dated_lines, read_lines
from fieldpost.storage import materialize


def division_doctor_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """For each pair of divisions, count the doctors that both send samples to."""
    return count_shared_doctors(read_lines(spark, tables))


def count_shared_doctors(lines: DataFrame) -> DataFrame:
    """Return doctor counts and Jaccard similarity for each pair of divisions that share a doctor.

    To avoid a self-join on lines, doctors are counted per distinct set of divisions, and each set is then
    exploded into pairs. The sets stay small because there are few divisions. Pairing a division with
    itself gives its total doctor count.
    """
    division_sets = (
        filter_present(lines, "doctor_code", "division_code")
        .select("doctor_code", "division_code")
        .distinct()
        .groupBy("doctor_code")
        .agg(sort_array(collect_list("division_code")).alias("divisions"))
        .groupBy("divisions")
        .count()
    )
    pair_counts = materialize(
        division_sets.select("*", posexplode("divisions").alias("index", "division_a"))
        .withColumn(
            "division_b",
            explode(F.slice("divisions", col("index") + 1, size("divisions"))),
        )
        .groupBy("division_a", "division_b")
        .agg(F.sum("count").alias("n_shared"))
    )
    doctor_counts = pair_counts.filter(col("division_a") == col("division_b")).drop(
        "division_b"
    )
    union_size = col("n_doctors_a") + col("n_doctors_b") - col("n_shared")
    return (
        pair_counts.filter(col("division_a") < col("division_b"))
        .join(doctor_counts.toDF("division_a", "n_doctors_a"), "division_a")
        .join(doctor_counts.toDF("division_b", "n_doctors_b"), "division_b")
        .select("division_a", "division_b", "n_doctors_a", "n_doctors_b", "n_shared")
        .withColumn("jaccard", col("n_shared") / union_size)
    )


def doctor_participation_by_month(
    spark: SparkSession, tables: str, run: Run = Run()
) -> DataFrame:
    """Count new, retained and reactivated doctors per division and month."""
    return compute_monthly_participation(read_dated_lines(spark, tables, run))


def compute_monthly_participation(lines: DataFrame) -> DataFrame:
    """Count doctors per division and month from ``lines`` with parsed dates.

    Both windows have at most one row per month in each partition, so the partitions stay small.
    """
    doctor_window = Window.partitionBy("division_code", "doctor_code").orderBy("month")
    last_active_month = col("seen_before")
    previous_month = add_months("month", -1)
    return (
        filter_present(lines, "division_code", "doctor_code", "request_date")
        .select(
            "division_code",
            "doctor_code",
            truncate_to_month("request_date").alias("month"),
        )
        .distinct()
        .withColumn("seen_before", lag("month").over(doctor_window))
        .groupBy("division_code", period_label("month").alias("period"))
        .agg(
            count("*").alias("n_doctors"),
            count_if(last_active_month.isNull()).alias("n_new"),
            count_if(last_active_month == previous_month).alias("n_retained"),
            count_if(last_active_month < previous_month).alias("n_reactivated"),
        )
        .withColumn(
            "n_cumulative",
            F.sum("n_new").over(Window.partitionBy("division_code").orderBy("period")),
        )
    )
