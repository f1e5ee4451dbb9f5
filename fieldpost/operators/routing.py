"""Joins that match each group to its measures, detail rows and recipients."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from fieldpost.operators.groups import first_row_per_group, build_recipient_list
from fieldpost.operators.skew import broadcast_if_small
from fieldpost.storage import materialize

NOT_IN_DIRECTORY = "not_in_directory"
NO_RECIPIENT = "no_recipient"


def attach_measures(
    base: DataFrame, measures: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left join the counts in ``measures`` to ``base``, filling missing counts with zero."""
    zero_filled = {
        name: coalesce(name, lit(0)) for name in measures.columns if name not in on
    }
    return base.join(measures, list(on), "left").withColumns(zero_filled)


def semi_join_groups(df: DataFrame, groups: DataFrame, on: Sequence[str]) -> DataFrame:
    """Keep the rows of ``df`` whose join key exists in ``groups``.

    The keys are materialized first and broadcast if small enough, which avoids shuffling ``df``.
    """
    keys = materialize(groups.select(*on).distinct())
    return df.join(broadcast_if_small(keys), list(on), "left_semi")


def route_by_directory(groups: DataFrame, directory: DataFrame, on: str) -> DataFrame:
    """Add ``directory_name``, ``to_addr`` and ``hold_reason`` from a directory with multiple rows per key.

    The name comes from the key's first directory row, and the recipients are all of the key's non-null addresses.
    Groups that cannot be routed are kept, with a ``hold_reason``.
    """
    names = first_row_per_group(directory, [on], ["directory_name"], "row_id").drop(
        "n_rows"
    )
    entries = names.join(build_recipient_list(directory, [on], "email", "row_id"), on)
    n_recipients = col("n_recipients")
    return groups.join(entries, on, "left").select(
        *groups.columns,
        "directory_name",
        when(n_recipients > 0, col("recipients")).alias("to_addr"),
        when(n_recipients.isNull(), NOT_IN_DIRECTORY)
        .when(n_recipients == 0, NO_RECIPIENT)
        .alias("hold_reason"),
    )


def route_cc_rules(groups: DataFrame, rules: DataFrame, on: str) -> DataFrame:
    """Add ``cc_addr`` from a table with at most one ``cc`` list per key. Unmatched groups get null."""
    return groups.join(rules.select(on, col("cc").alias("cc_addr")), on, "left")
