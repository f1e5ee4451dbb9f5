"""Row filters. Each uses simple comparisons to allow predicate pushdown."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fieldpost.functions.mail import NO_ADDRESS


def filter_present(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all of ``columns`` are non-null."""
    return df.filter(reduce(and_, (col(column).isNotNull() for column in columns)))


def filter_valid_recipient(df: DataFrame, column: str) -> DataFrame:
    """Keep rows whose address is neither null nor the ``NO_ADDRESS`` placeholder."""
    return filter_not_in(df, column, [NO_ADDRESS])


def filter_in(df: DataFrame, column: str, values: Iterable[object]) -> DataFrame:
    """Keep rows where ``column`` exactly matches one of ``values``."""
    return df.filter(col(column).isin(*values))


def filter_not_in(df: DataFrame, column: str, values: Iterable[object]) -> DataFrame:
    """Keep rows where ``column`` is non-null and not in ``values``."""
    excluded = [value for value in values if value is not None]
    return filter_present(df, column).filter(~col(column).isin(*excluded))
