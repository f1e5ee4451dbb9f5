"""Exact distinct counts per division, updated incrementally without reprocessing earlier loads."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, months_between, when

from fieldpost.functions.dates import truncate_to_month
from fieldpost.operators.counts import MEMBER_KEY, measure_contribution, find_members
from fieldpost.operators.filters import filter_present
from fieldpost.operators.skew import bloom_filter_rows
from fieldpost.operators.subtotals import compute_subtotals
from fieldpost.plans.measures import MEASURE_NAMES, status_measures
from fieldpost.settings import Run
from fieldpost.sinks.batches import BatchTable
from fieldpost.sources.tables import read_dated_lines
from fieldpost.storage import materialize

MONTHS = 12
_MEMBERS, _SUMMARY = "members", "summary"
_DIVISION_MEMBER_KEY = ["division_code", *MEMBER_KEY]


def incremental_division_summary(
    spark: SparkSession, tables: str, run: Run = Run()
) -> DataFrame:
    """Build the running summary from the master table in monthly loads and return a snapshot per load.

    The twelve months up to the run date are loads 1 to 12; all other lines form load 13.
    """
    summary = IncrementalSummary(spark, f"{run.placed(spark).out}/running_summary")
    lines = read_dated_lines(spark, tables, run).withColumn(
        "load_no", _load_number(run.as_of)
    )
    members = materialize(
        summary.members_of(lines, "load_no").hint("rebalance", "load_no"),
        partition_by=["load_no"],
    )
    for load_no in range(1, MONTHS + 2):
        summary.apply_members(load_no, members.filter(col("load_no") == load_no))
    return summary.history()


class IncrementalSummary:
    """A persisted summary, along with the members (reps, doctors and requests) already counted by each measure.

    Each load commits its newly counted members and the updated summary atomically. A failed load
    leaves no partial state, and a restart resumes after the last committed load.
    """

    def __init__(self, spark: SparkSession, path: str):
        measures_ddl = ", ".join(f"{name} bigint" for name in MEASURE_NAMES)
        schema = f"division_code bigint, member_kind int, member string, flags bigint, {measures_ddl}, part string"
        self._loads = BatchTable(spark, path, schema, partition_by=["part"])
        self._additions = [
            measure_contribution(index).alias(name)
            for index, name in enumerate(MEASURE_NAMES)
        ]

    def apply(self, load_no: int, lines: DataFrame) -> None:
        """Apply one load of request lines. Idempotent: an already committed load is skipped."""
        self.apply_members(load_no, self.members_of(lines))

    @staticmethod
    def members_of(lines: DataFrame, *extra_keys: str) -> DataFrame:
        """Reduce ``lines`` to distinct members and their measure flags, per division and ``extra_keys``."""
        return find_members(
            filter_present(lines, "division_code"),
            [*extra_keys, "division_code"],
            status_measures(),
        )

    def apply_members(self, load_no: int, members: DataFrame) -> None:
        committed = self._loads.batches()
        if load_no in committed:
            return
        if committed and load_no < committed[-1]:
            raise ValueError(
                f"load {load_no} is out of turn: load {committed[-1]} is finished already"
            )
        delta = self._uncounted(members)
        previous = (
            self._loads.read_last()
            .filter(col("part") == _SUMMARY)
            .select("division_code", *MEASURE_NAMES)
        )
        updated = compute_subtotals(
            delta.select("division_code", *self._additions).union(previous),
            "division_code",
            MEASURE_NAMES,
        )
        partitions = delta.withColumn("part", lit(_MEMBERS)), updated.withColumn(
            "part", lit(_SUMMARY)
        )
        self._loads.write(
            load_no, DataFrame.unionByName(*partitions, allowMissingColumns=True)
        )

    def history(self) -> DataFrame:
        """Return the summary snapshot for each committed load."""
        summaries = self._loads.read().filter(col("part") == _SUMMARY)
        return summaries.select(
            col("batch").cast("int").alias("load_no"), "division_code", *MEASURE_NAMES
        )

    def _uncounted(self, members: DataFrame) -> DataFrame:
        """Return a load's uncounted members, with flag bits set only for measures that have yet to count them.

        A Bloom filter prunes stored members during the scan, so the shuffle scales with the size of the load.
        """
        stored = bloom_filter_rows(
            self._loads.read().filter(col("part") == _MEMBERS),
            members.select(*_DIVISION_MEMBER_KEY),
        )
        return (
            members.selectExpr(
                *_DIVISION_MEMBER_KEY, "flags AS offered", "0 AS counted"
            )
            .union(stored.selectExpr(*_DIVISION_MEMBER_KEY, "0", "flags"))
            .groupBy(*_DIVISION_MEMBER_KEY)
            .agg(expr("bit_or(offered) & ~bit_or(counted) AS flags"))
            .filter("flags != 0")
        )


def _load_number(as_of: date) -> Column:
    month_no = MONTHS - months_between(
        truncate_to_month(lit(as_of)), truncate_to_month("request_date")
    ).cast("int")
    return when(month_no.between(1, MONTHS), month_no).otherwise(MONTHS + 1)
