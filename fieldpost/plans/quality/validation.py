"""Validation rules for request lines."""

from __future__ import annotations

from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    greatest,
    isnull,
    size,
    when,
)

from fieldpost.functions.dates import parse_date
from fieldpost.functions.lines import (
    DELIVERED,
    IN_TRANSIT,
    KNOWN_STATUSES,
    RETURNED,
    has_status,
)
from fieldpost.schema import DATE_COLUMNS, LINE_KEY
from fieldpost.settings import Run
from fieldpost.sources.tables import read_lines
from fieldpost.storage import publish_table, concurrent_partition_writes

ACCEPTED, QUARANTINED = "accepted", "quarantined"
_PARSED_DATE_COLUMNS = ("requested", "dispatched", "delivered")


def line_validation(spark: SparkSession, tables: str, run: Run = Run()) -> DataFrame:
    """Publish each line as accepted or quarantined, and return one row per rule violation.

    Lines are written to the ``verdict=accepted`` and ``verdict=quarantined`` partitions of ``validated_lines``.
    Both are written in one pass and published together, so every line is always in exactly one partition.
    """
    path = f"{run.placed(spark).out}/validated_lines"
    with concurrent_partition_writes(spark, n_folders=2):
        table = publish_table(
            validate_lines(read_lines(spark, tables), run),
            path,
            partition_by=["verdict"],
        )
    quarantined = table.filter(col("verdict") == QUARANTINED)
    return quarantined.select(
        "row_id", explode("broken_rules").alias("rule_name"), "request_id"
    )


def validate_lines(lines: DataFrame, run: Run) -> DataFrame:
    """Add ``broken_rules`` (the names of violated rules) and ``verdict``, leaving the input columns unchanged."""
    parsed_dates = {
        name: parse_date(raw, run.date_formats)
        for name, raw in zip(_PARSED_DATE_COLUMNS, DATE_COLUMNS)
    }
    violations = array_compact(
        array(
            *(
                when(cond, name)
                for name, cond in _violation_conditions(run.as_of).items()
            )
        )
    )
    validated = (
        lines.withColumns(parsed_dates)
        .withColumn("broken_rules", violations)
        .drop(*_PARSED_DATE_COLUMNS)
    )
    return validated.withColumn(
        "verdict", when(size("broken_rules") > 0, QUARANTINED).otherwise(ACCEPTED)
    )


def _violation_conditions(as_of: date) -> dict[str, Column]:
    """Map each rule to its violation condition. Comparing an unparseable date yields null, which is not a violation."""
    requested, dispatched, delivered = map(col, _PARSED_DATE_COLUMNS)
    return {
        "missing_key": reduce(
            or_, map(isnull, [*LINE_KEY, "rep_code", "division_code"])
        ),
        "bad_quantity": isnull("quantity") | (col("quantity") < 1),
        "bad_request_date": requested.isNull(),
        "future_date": greatest(*_PARSED_DATE_COLUMNS) > as_of,
        "date_order": (dispatched < requested)
        | (delivered < greatest(requested, dispatched)),
        "unknown_status": ~has_status(*KNOWN_STATUSES),
        "delivered_undated": has_status(DELIVERED) & delivered.isNull(),
        "return_unexplained": has_status(RETURNED) & isnull("rto_reason"),
        "untraceable": has_status(IN_TRANSIT)
        & (isnull("docket_no") | isnull("transporter")),
    }
