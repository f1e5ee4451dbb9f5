"""Array literals and binary search over array columns."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, from_json, get, lit, when


def nested_literal(value: Sequence, data_type: str) -> Column:
    """Build a nested literal from JSON. ``F.lit`` would make one JVM call per element."""
    return from_json(lit(json.dumps(value)), data_type)


def count_below(sorted_array: Column, size: int, value: Column) -> Column:
    """Count the elements less than ``value`` in a sorted array of length ``size``, using binary search."""

    def search_step(count: Column, step: Column) -> Column:
        return when(
            get(sorted_array, count + step - 1) < value, count + step
        ).otherwise(count)

    steps = [1 << power for power in reversed(range(size.bit_length()))]
    return aggregate(nested_literal(steps, "array<int>"), lit(0), search_step)
