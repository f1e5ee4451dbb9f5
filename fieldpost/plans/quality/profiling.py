"""Profile supplier data to surface quality issues before any email is sent."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, min_by, struct, when

from fieldpost.functions.dates import (
    DAY_FIRST,
    ISO_DATE,
    ISO_DATE_TIME,
    MONTH_FIRST,
    MONTH_NAME,
    parse_date,
)
from fieldpost.functions.text import key_or_none
from fieldpost.operators.reshape import fan_out
from fieldpost.schema import DATE_COLUMNS, REQUEST_COLUMNS
from fieldpost.sources.tables import read_lines


def column_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Count null, placeholder, space-padded and distinct values in every source column, and find its mode."""
    return profile_columns(read_lines(spark, tables), REQUEST_COLUMNS)


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row of exact statistics per column, derived from a single count of its values cast to string."""
    value, count = col("value"), col("count")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, count).otherwise(0))

    unpivoted = fan_out(
        df,
        "column_name",
        ["value"],
        {name: [col(name).cast("string")] for name in columns},
    )
    most_frequent = F.min(
        when(value.isNotNull(), struct((-count).alias("rank"), value, count))
    )
    return (
        unpivoted.groupBy("column_name", "value")
        .count()
        .groupBy("column_name")
        .agg(
            count_rows_where(value.isNull()).alias("n_null"),
            count_rows_where(value == "0").alias("n_zero"),
            count_rows_where(value.startswith(" ") | value.endswith(" ")).alias(
                "n_padded"
            ),
            F.count(value).alias("n_distinct"),
            F.max(length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            coalesce(most_frequent["count"], lit(0)).alias("n_top"),
        )
    )


def date_format_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Report the date formats each division uses, and how many dates are missing, unparseable or ambiguous."""
    return count_date_formats(read_lines(spark, tables))


def count_date_formats(lines: DataFrame) -> DataFrame:
    """Count lines per division, date column and format, with the first example. Repeated values are classified once."""
    id_columns = [key_or_none("division_code").alias("division_key"), "row_id"]
    unpivoted = fan_out(
        lines,
        "column_name",
        ["text"],
        {name: [name] for name in DATE_COLUMNS},
        id_columns,
    )
    return (
        unpivoted.groupBy("division_key", "column_name", "text")
        .agg(F.count("*").alias("n_lines"), F.min("row_id").alias("row_id"))
        .groupBy(
            "division_key",
            "column_name",
            classify_date_format(col("text")).alias("date_form"),
        )
        .agg(
            F.sum("n_lines").alias("n_lines"), min_by("text", "row_id").alias("example")
        )
    )


def classify_date_format(text: Column) -> Column:
    """Return a date string's format name, or ``ambiguous`` if swapping day and month gives a different valid date."""
    month_first = parse_date(text, [MONTH_FIRST])
    day_first = parse_date(text, [DAY_FIRST])
    return (
        when(text.isNull(), "missing")
        .when(parse_date(text, [ISO_DATE]).isNotNull(), "iso")
        .when(parse_date(text, [ISO_DATE_TIME]).isNotNull(), "iso_time")
        .when(parse_date(text, [MONTH_NAME]).isNotNull(), "month_name")
        .when(month_first != day_first, "ambiguous")
        .when(month_first.isNotNull(), "month_first")
        .when(day_first.isNotNull(), "day_first")
        .otherwise("unreadable")
    )
