"""Worksheet layout for each group: table range and column widths."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain, islice, product
from string import ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat, count, greatest, lit
from pyspark.sql.types import NumericType

from fieldpost.functions.text import ColumnOrName, as_column

COLUMN_PADDING = 2


def sheet_layout(
    df: DataFrame, keys: Sequence[str], columns: Mapping[str, ColumnOrName]
) -> DataFrame:
    """Compute ``n_rows``, ``table_range`` and the ``widths`` array per group. ``columns`` maps headers to values.

    A column's width is the length of its longest string, including the header, plus padding. Numeric values
    do not affect the width.
    """
    widths = []
    for (header, value), is_numeric in zip(
        columns.items(), numeric_columns(df, columns)
    ):
        max_length = (
            lit(0) if is_numeric else F.max(F.length(as_column(value).cast("string")))
        )
        widths.append(greatest(lit(len(header)), max_length) + COLUMN_PADDING)
    n_rows = count("*")
    return df.groupBy(*keys).agg(
        n_rows.alias("n_rows"),
        table_range(len(columns), n_rows).alias("table_range"),
        array(*widths).alias("widths"),
    )


def table_range(n_columns: int, n_rows: ColumnOrName) -> Column:
    """Return the cell range covering the header and ``n_rows`` rows, such as ``A1:S13``."""
    return concat(
        lit(f"A1:{column_letters(n_columns)[-1]}"),
        (as_column(n_rows) + 1).cast("string"),
    )


def column_letters(n_columns: int) -> list[str]:
    """Return the first ``n_columns`` spreadsheet column labels: A to Z, then AA, AB and so on."""
    labels = chain.from_iterable(
        product(ascii_uppercase, repeat=length) for length in (1, 2, 3)
    )
    return ["".join(letters) for letters in islice(labels, n_columns)]


def numeric_columns(df: DataFrame, columns: Mapping[str, ColumnOrName]) -> list[bool]:
    """Return whether each sheet column has a numeric type."""
    return [
        isinstance(field.dataType, NumericType)
        for field in df.select(*columns.values()).schema
    ]
