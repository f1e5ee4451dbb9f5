"""Jobs that traverse the management hierarchy, supporting arbitrary depth and cycles."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from fieldpost.concurrency import run_concurrently
from fieldpost.functions.lines import DELIVERED, RETURNED, has_status
from fieldpost.functions.mail import address_or_null
from fieldpost.operators.counts import (
    MEMBER_KEY,
    Measure,
    count_members,
    find_members,
    merge_members,
)
from fieldpost.operators.filters import filter_present
from fieldpost.operators.hierarchy import Hierarchy
from fieldpost.operators.skew import HotGroups, salted_join
from fieldpost.operators.subtotals import compute_subtotals
from fieldpost.operators.versions import VersionedTable
from fieldpost.plans.reports.recipients import get_rep_recipients
from fieldpost.settings import Run
from fieldpost.sources.tables import read_lines, read_roster
from fieldpost.storage import materialize


def management_chain_totals(
    spark: SparkSession, tables: str, run: Run = Run()
) -> DataFrame:
    """Roll up request counts for every employee across all levels of the management hierarchy."""
    return compute_hierarchy_totals(
        read_lines(spark, tables), read_roster(spark, tables), run.as_of
    )


def compute_hierarchy_totals(
    lines: DataFrame, roster: VersionedTable, as_of: date
) -> DataFrame:
    """Return each employee's hierarchy position and distinct request counts for them and all their descendants."""
    measures = [
        Measure("n_raised", "request_id"),
        Measure("n_delivered", "request_id", has_status(DELIVERED)),
        Measure("n_returned", "request_id", has_status(RETURNED)),
    ]
    parents = materialize(roster.on(as_of, "manager_code").toDF("node", "parent"))
    hierarchy, (exclusive, shared) = run_concurrently(
        lines.sparkSession,
        partial(Hierarchy, parents),
        partial(_split_exclusive_and_shared_requests, lines, measures),
    )

    # Single-rep requests roll up as pre-aggregated counts. Only shared requests are propagated individually.
    count_cols = ["n_staff", *(measure.name for measure in measures)]
    staff = parents.select("node", lit(1).alias("n_staff"))
    additive_counts = staff.unionByName(
        count_members(exclusive, ["node"], measures), allowMissingColumns=True
    )
    additive_totals = hierarchy.sum_up(additive_counts, count_cols)
    shared_totals = count_members(
        _roll_up_to_ancestors(shared, hierarchy), ["node"], measures
    )
    totals = compute_subtotals(
        additive_totals.unionByName(shared_totals, allowMissingColumns=True),
        "node",
        count_cols,
    ).fillna(0, count_cols)
    return (
        hierarchy.places()
        .join(totals.withColumnRenamed("node", "head"), "head")
        .selectExpr(
            "node AS emp_code",
            "depth",
            "top AS top_code",
            "in_loop",
            "n_staff - 1 AS n_below",
            *count_cols[1:],
        )
    )


def _split_exclusive_and_shared_requests(
    lines: DataFrame, measures: list[Measure]
) -> tuple[DataFrame, DataFrame]:
    """Return two member tables keyed by rep (``node``): single-rep requests and requests shared by several reps."""
    keyed_lines = filter_present(lines, "rep_code", "request_id").withColumnRenamed(
        "rep_code", "node"
    )
    members = materialize(find_members(keyed_lines, ["node"], measures))
    shared = materialize(
        members.groupBy("member").count().filter(col("count") > 1).select("member")
    )
    hot_groups = HotGroups(members, ["member"])
    return tuple(
        salted_join(members, shared, hot_groups, ["node"], how)
        for how in ("left_anti", "left_semi")
    )


def _roll_up_to_ancestors(members: DataFrame, hierarchy: Hierarchy) -> DataFrame:
    """Return a member table in which each employee also has the members of all their descendants."""
    chains = hierarchy.copy_up(members.selectExpr("node", "node AS rep").distinct())
    ancestors = chains.selectExpr("rep AS node", "node AS above")
    ancestor_members = salted_join(
        members, ancestors, HotGroups(members, ["node"]), ["member"], "inner"
    )
    return merge_members(
        ancestor_members.groupBy(col("above").alias("node"), *MEMBER_KEY)
    )


def escalate_held_digests(
    spark: SparkSession, tables: str, run: Run = Run()
) -> DataFrame:
    """Find a recipient for each held rep digest: the rep's roster address, or the nearest manager who has one."""
    return find_escalation_addresses(
        read_lines(spark, tables), read_roster(spark, tables), run.as_of
    )


def find_escalation_addresses(
    lines: DataFrame, roster: VersionedTable, as_of: date
) -> DataFrame:
    """Return one row per held rep with the nearest employee in their chain with a valid address, or nulls if none."""
    staff = materialize(
        roster.on(as_of, "manager_code", "email").withColumn(
            "to_addr", address_or_null("email")
        )
    )
    # Null out the parent of every employee with an address, so the nearest one becomes the root of each chain.
    parents = staff.select(
        "emp_code", when(col("to_addr").isNull(), col("manager_code"))
    ).toDF("node", "parent")
    addressable = filter_present(staff, "to_addr").select(
        col("emp_code").alias("recipient_code"), "to_addr"
    )
    roots = (
        Hierarchy(parents)
        .places()
        .select("node", "top", "depth")
        .toDF("rep_code", "recipient_code", "hops")
    )
    recipients = salted_join(
        roots, addressable, HotGroups(roots, ["recipient_code"]), ["rep_code"], "inner"
    )
    held_reps = (
        get_rep_recipients(lines)
        .filter(col("to_addr").isNull())
        .select("rep_code", "n_rows")
    )
    return held_reps.join(recipients, "rep_code", "left").select(
        "rep_code", "n_rows", "recipient_code", "to_addr", "hops"
    )
