"""Traversal of parent-child hierarchies of arbitrary depth, which may contain cycles.

Ancestors are resolved by pointer jumping: each iteration self-joins the pointers to double their distance.
The number of iterations is logarithmic in the depth, and each holds one row per node. Every iteration is
materialized to shared storage, which truncates lineage and limits recomputation after executor loss.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, count, count_if, explode, lit

from fieldpost.concurrency import run_concurrently
from fieldpost.operators.filters import filter_present
from fieldpost.operators.skew import HotGroups, salted_join
from fieldpost.operators.subtotals import compute_subtotals
from fieldpost.storage import materialize


class Hierarchy:
    """A hierarchy built from one ``(node, parent)`` row per node.

    An ancestor chain ends before a parent that is null, has no row or was already visited. All members of
    a cycle have the same descendants, so their totals are aggregated at one representative, the ``head``.
    """

    def __init__(self, parents: DataFrame):
        self._nodes = parents.select("node")
        edges = filter_present(parents, "parent").select(
            "node", col("parent").alias("target")
        )
        valid = salted_join(
            edges,
            self._nodes.toDF("target"),
            HotGroups(edges, ["target"]),
            ["node"],
            "left_semi",
        )
        self._links = materialize(valid.select("node", "target"))
        self._loops = _find_cycle_members(self._links)
        self._climbed, self._jumps = _find_roots_by_pointer_jumping(
            self._links.join(self._loops, "node", "left_anti")
        )
        self._jumps.append(self._loops.filter("node != head").toDF("node", "target"))

    def places(self) -> DataFrame:
        """Return each node's ``depth``, ``top`` ancestor, ``head`` and whether it reaches a cycle (``in_loop``)."""
        cycle_edges = self._loops.join(self._links, "node")
        cycle_sizes = self._loops.groupBy("head").count()
        # A chain that enters a cycle traverses all of it and ends at the member preceding its entry point.
        cycle_entries = cycle_edges.join(cycle_sizes, "head").select(
            "target", col("node").alias("last"), "count"
        )
        non_roots = salted_join(
            self._climbed, cycle_entries, HotGroups(self._climbed, ["target"]), ["node"]
        )
        roots = self._nodes.join(self._climbed, "node", "left_anti").selectExpr(
            "node", "node AS target", "0 AS hops"
        )
        return (
            non_roots.unionByName(roots.join(cycle_entries, "target", "left"))
            .join(self._loops, "node", "left")
            .select(
                "node",
                (col("hops") + coalesce(col("count") - 1, lit(0)))
                .cast("int")
                .alias("depth"),
                coalesce("last", "target").alias("top"),
                col("last").isNotNull().alias("in_loop"),
                coalesce("head", "node").alias("head"),
            )
        )

    def sum_up(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Roll up ``columns``, keyed by ``node``, into sums over each head and all its descendants."""
        totals = compute_subtotals(df, "node", columns)
        for jump in self._jumps:
            totals = compute_subtotals(
                _propagate_along_jump(totals, jump), "node", columns
            )
        return totals

    def copy_up(self, df: DataFrame) -> DataFrame:
        """Emit each row once for its own ``node`` and once for every ancestor head."""
        for jump in self._jumps:
            df = _propagate_along_jump(df, jump)
        return df


def _propagate_along_jump(df: DataFrame, jump: DataFrame) -> DataFrame:
    """Emit each row for its own node and for that node's jump target, if any.

    Every distance is a unique sum of distinct powers of two, so applying all jumps reaches each ancestor exactly once.
    """
    exploded = df.join(jump, "node", "left").withColumn(
        "node", explode(array("node", "target"))
    )
    return filter_present(exploded, "node").drop("target")


def _find_cycle_members(edges: DataFrame) -> DataFrame:
    """Return the nodes that belong to a cycle, each with the cycle's smallest node as ``head``.

    Each iteration prunes the nodes that jump past the end of their chain and those with no incoming pointer.
    """
    jumps = edges.selectExpr("node", "target", "node AS head", "true AS changed")
    prev_count = None
    while True:
        get_counts = jumps.agg(count("*"), count_if("changed")).first
        (n, n_changed), hot = run_concurrently(
            edges.sparkSession, get_counts, partial(HotGroups, jumps, ["target"])
        )
        if n == 0 or (n == prev_count and n_changed == 0):
            return jumps.select("node", "head")
        next_jumps = jumps.selectExpr(
            "node AS target", "target AS further", "head AS head_ahead"
        )
        doubled = salted_join(jumps, next_jumps, hot, ["node"], "inner").selectExpr(
            "node",
            "further AS target",
            "least(head, head_ahead) AS head",
            "head_ahead < head AS changed",
        )
        targets = doubled.selectExpr("target AS node").distinct()
        jumps = materialize(doubled.join(targets, "node", "left_semi"))
        prev_count = n


def _find_roots_by_pointer_jumping(
    edges: DataFrame,
) -> tuple[DataFrame, list[DataFrame]]:
    """Return each node's root (``target``) and distance to it (``hops``), plus the jump tables for 1, 2, 4, ... hops.

    ``edges`` must be acyclic.
    """
    pointers = materialize(edges.withColumn("hops", lit(1)))
    jumps = []
    while True:
        is_active = col("hops") == 2 ** len(jumps)
        active = pointers.filter(is_active)
        converged, hot = run_concurrently(
            edges.sparkSession, active.isEmpty, partial(HotGroups, active, ["target"])
        )
        if converged:
            return pointers, jumps
        jumps.append(active.select("node", "target"))
        next_jumps = pointers.selectExpr(
            "node AS target", "target AS further", "hops AS more"
        )
        advanced = salted_join(active, next_jumps, hot, ["node"]).selectExpr(
            "node",
            "coalesce(further, target) AS target",
            "hops + coalesce(more, 0) AS hops",
        )
        pointers = materialize(
            pointers.filter(~is_active).unionByName(advanced).hint("rebalance")
        )
