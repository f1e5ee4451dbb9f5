"""Versioned (slowly changing dimension) tables, where each version of a record has an effective date."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, collect_list, struct

from fieldpost.operators.groups import last_row_per_group
from fieldpost.operators.skew import HotGroups, salted_join


@dataclass(frozen=True)
class VersionedTable:
    """An effective-dated table that supports point-in-time lookups.

    The version in effect on a date has the latest ``valid_from`` on or before that date. Ties are
    broken by the highest ``entry_order``.
    """

    rows: DataFrame
    key: str
    valid_from: str
    entry_order: str

    def on(self, as_of: date, *columns: str) -> DataFrame:
        """Return the key and ``columns`` of each record's version in effect on ``as_of``."""
        candidates = self.rows.filter(col(self.valid_from) <= as_of)
        return last_row_per_group(
            candidates, [self.key], columns, [self.valid_from, self.entry_order]
        )

    def attach(
        self,
        facts: DataFrame,
        hot_groups: HotGroups,
        date_col: str,
        columns: Mapping[str, str],
        salt_col: str,
    ) -> DataFrame:
        """As-of join each fact to the version in effect on its ``date_col``, with nulls if there is none.

        ``hot_groups`` supplies the join key of ``facts``, and ``columns`` maps output names to source columns.
        """
        if not hot_groups:
            return self._search(facts, hot_groups.keys, date_col, columns)
        # For hot keys, look up the version once per distinct date rather than once per fact.
        regular_facts, hot_facts = hot_groups.split(facts)
        lookup = self._search(
            hot_facts.select(*hot_groups.keys, date_col).distinct(),
            hot_groups.keys,
            date_col,
            columns,
        )
        hot_joined = salted_join(
            hot_facts, lookup, hot_groups, [salt_col], on=[*hot_groups.keys, date_col]
        )
        return self._search(
            regular_facts, hot_groups.keys, date_col, columns
        ).unionByName(hot_joined)

    def _search(
        self,
        facts: DataFrame,
        join_keys: list[str],
        date_col: str,
        columns: Mapping[str, str],
    ) -> DataFrame:
        """Look up the effective version for each fact.

        Versions are deduplicated to one per day and collected into an array per key, so the join does not fan out.
        """
        value_cols = list(columns.values())
        daily = last_row_per_group(
            self.rows, [self.key, self.valid_from], value_cols, [self.entry_order]
        )
        history = collect_list(struct(self.valid_from, *value_cols))
        effective = array_max(
            F.filter(
                "_history", lambda version: version[self.valid_from] <= col(date_col)
            )
        )
        return facts.join(
            daily.groupBy(self.key).agg(history).toDF(*join_keys, "_history"),
            join_keys,
            "left",
        ).select(
            *facts.columns,
            *(effective[column].alias(name) for name, column in columns.items()),
        )
