"""Fail-fast validation that aborts a job before it writes anything and reports the violating rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws

MAX_REPORTED_VIOLATIONS = 10_000


def raise_on_violations(
    violations: DataFrame, message: str, error_type: type[Exception] = ValueError
) -> None:
    """Raise ``error_type`` if ``violations`` has rows, listing the values of up to 10,000 and counting the rest."""
    name = concat_ws(
        "/", *(col(column).cast("string") for column in violations.columns)
    ).alias("name")
    names = [
        row.name
        for row in violations.select(name).orderBy("name").take(MAX_REPORTED_VIOLATIONS)
    ]
    if names:
        suffix = (
            f" and {violations.count() - MAX_REPORTED_VIOLATIONS} more"
            if len(names) == MAX_REPORTED_VIOLATIONS
            else ""
        )
        raise error_type(f"{message}: {', '.join(names)}{suffix}")
