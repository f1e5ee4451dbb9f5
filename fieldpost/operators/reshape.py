"""Unpivoting each row into multiple variants in a single table scan."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, stack

from fieldpost.functions.text import ColumnOrName


def fan_out(
    df: DataFrame,
    label_col: str,
    value_cols: Sequence[str],
    variants: Mapping[object, Sequence[ColumnOrName]],
    id_cols: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Unpivot ``df`` to one row per input row and variant.

    Each output row has ``id_cols``, the variant's key in ``label_col`` and its values in ``value_cols``.
    """
    stack_exprs = [
        expr for key, values in variants.items() for expr in (lit(key), *values)
    ]
    return df.select(
        *id_cols, stack(lit(len(variants)), *stack_exprs).alias(label_col, *value_cols)
    )
