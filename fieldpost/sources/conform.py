"""Conform source headers and raw string values to the declared column names and types."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_except, coalesce, lit, substring_index, when

from fieldpost.functions.text import quoted_column
from fieldpost.schema import INTEGER, Field, require_columns

# Placeholders that export tools write for missing values. Only exact matches are treated as null.
NULL_TOKENS = ("", "NA", "N/A", "#N/A", "NULL", "NaN")


def conform_columns(
    df: DataFrame,
    fields: Sequence[Field],
    required: Sequence[Field] = (),
    passthrough: Sequence[str] = ("row_id",),
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Rename and cast source columns to match ``fields``.

    All missing ``required`` headers are reported in one error. Other missing fields are set to null, and
    columns that are neither declared nor in ``passthrough`` are dropped.
    """
    require_columns(df, [field.header for field in required], "the extract")
    raw_columns = [
        quoted_column(field.header) if field.header in df.columns else lit(None)
        for field in fields
    ]
    return df.select(
        *passthrough,
        *conform_values(
            [column.cast("string") for column in raw_columns], fields, null_tokens
        ),
    )


def conform_values(
    raw_columns: Sequence[Column],
    fields: Sequence[Field],
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> list[Column]:
    """Return a typed column per field. Strings are not trimmed. Integers may end in ``.0`` and are null if invalid."""
    null_literals = [lit(token) for token in null_tokens]
    values = []
    for column, field in zip(raw_columns, fields):
        if field.kind == INTEGER:
            value = when(
                column.rlike(r"\A-?\d+(?:\.0)?\z"),
                substring_index(column, ".", 1).try_cast("bigint"),
            )
        else:
            value = when(~column.isin(null_literals), column)
        values.append(value.alias(field.name))
    return values


def sorted_headers(fields: Sequence[Field]) -> Column:
    """Return the headers of ``fields`` as an array sorted by code point."""
    return lit(sorted(field.header for field in fields)).cast("array<string>")


def missing_headers(header_row: Column, fields: Sequence[Field]) -> Column:
    """Return the headers of ``fields`` that are missing from ``header_row``, or all of them if it is null."""
    return coalesce(
        array_except(sorted_headers(fields), header_row), sorted_headers(fields)
    )
