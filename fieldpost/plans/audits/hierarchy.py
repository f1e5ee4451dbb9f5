"""Consistency audit of the parent-child relationships in the request lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from fieldpost.functions.text import key_to_text
from fieldpost.operators.filters import filter_present
from fieldpost.operators.reshape import fan_out
from fieldpost.operators.skew import HotGroups, salted_join
from fieldpost.sources.tables import read_lines
from fieldpost.storage import materialize

# (child, parent) column pairs. Each child value should map to a single parent value.
RELATIONS = {
    "rep_area": ("rep_code", "area_mgr_code"),
    "area_zone": ("area_mgr_code", "zone_mgr_code"),
    "territory_manager": ("area_code", "area_mgr_code"),
    "division_affiliate": ("division_code", "affiliate"),
    "division_name": ("division_code", "division_name"),
}


def hierarchy_conflict_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Find codes with multiple parents, which can split reports, double count subtotals or mislabel attachments."""
    return find_hierarchy_conflicts(read_lines(spark, tables))


def find_hierarchy_conflicts(lines: DataFrame) -> DataFrame:
    """Return each child-parent pair whose child has multiple parents, flagging the first and last parent seen."""
    relation_cols = {
        name: [key_to_text(column) for column in columns]
        for name, columns in RELATIONS.items()
    }
    edges = filter_present(
        fan_out(lines, "relation", ["child", "parent"], relation_cols, ["row_id"]),
        "child",
        "parent",
    )
    pairs = materialize(
        edges.groupBy("relation", "child", "parent").agg(
            count("*").alias("n_lines"),
            F.min("row_id").alias("first_row"),
            F.max("row_id").alias("last_row"),
        )
    )
    children = pairs.groupBy("relation", "child").agg(
        count("*").alias("n_parents"),
        F.min("first_row").alias("child_first"),
        F.max("last_row").alias("child_last"),
    )
    conflicts = children.filter(col("n_parents") > 1)
    return salted_join(
        pairs, conflicts, HotGroups(pairs, ["relation", "child"]), ["parent"], "inner"
    ).select(
        "relation",
        "child",
        "parent",
        "n_parents",
        "n_lines",
        (col("first_row") == col("child_first")).alias("is_first"),
        (col("last_row") == col("child_last")).alias("is_last"),
    )
