"""Connected components, computed in a number of iterations logarithmic in the component size.

Each iteration is materialized to shared storage, which truncates lineage and limits the cost of a lost executor to
one iteration.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from fieldpost.concurrency import run_concurrently
from fieldpost.operators.reshape import fan_out
from fieldpost.operators.skew import HotGroups, salted_join
from fieldpost.storage import materialize


def connected_components(df: DataFrame) -> DataFrame:
    """Map undirected edges ``(node, other)`` to ``(node, root)``, where ``root`` is the component's smallest node.

    Roots and isolated nodes have no output row. This alternates the large-star and small-star steps
    of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    """
    node, other = col("node"), col("other")
    oriented_df = (
        df.filter(node != other)
        .select(greatest(node, other), least(node, other))
        .toDF("node", "other")
    )
    edges = materialize(oriented_df.distinct())
    while True:
        degrees = _degrees(edges)
        unconverged_df = degrees.filter(col("has_smaller") & (col("degree") > 1))
        find_hot_nodes = partial(HotGroups, degrees, ["node"], size="degree")
        has_converged, hot_nodes = run_concurrently(
            edges.sparkSession, unconverged_df.isEmpty, find_hot_nodes
        )
        if has_converged:
            return edges.withColumnRenamed("other", "root")
        edges = materialize(_small_star(_large_star(edges, hot_nodes), hot_nodes))


def _degrees(edges: DataFrame) -> DataFrame:
    """Return each node's degree and whether it has a smaller neighbour.

    Edges point from the larger node to the smaller. They form stars once every node with a smaller neighbour has
    degree 1.
    """
    endpoints = fan_out(
        edges, "has_smaller", ["node"], {True: ["node"], False: ["other"]}
    )
    return endpoints.groupBy("node").agg(
        count("*").alias("degree"), bool_or("has_smaller").alias("has_smaller")
    )


def _large_star(edges: DataFrame, hot_nodes: HotGroups) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    reversed_df = edges.select(col("other").alias("node"), col("node").alias("larger"))
    joined_df = salted_join(
        reversed_df, _smallest_neighbours(edges), hot_nodes, ["larger"]
    )
    return joined_df.select(col("larger"), coalesce("smallest", "node")).toDF(
        "node", "other"
    )


def _small_star(edges: DataFrame, hot_nodes: HotGroups) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = salted_join(
        edges, _smallest_neighbours(edges), hot_nodes, ["other"], "inner"
    )
    source = when(col("other") == col("smallest"), col("node")).otherwise(col("other"))
    return joined_df.select(source, "smallest").toDF("node", "other").distinct()


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("smallest"))
