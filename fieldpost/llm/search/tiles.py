"""Distributed top-k search over tiles, each pairing one shard of rows with one block of queries.

The first pass searches a single shard per query. The second pass searches the remaining shards, using the first pass's
kth score as a threshold to prune from the root. Each tile returns at most k rows per query, and Spark merges them.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from fieldpost.llm.search.traversal import TopKCandidates, SearchTree, search_best_first
from fieldpost.operators.skew import get_shuffle_partitions
from fieldpost.storage import materialize

SHARD_ROWS = 32_768
BLOCK_QUERIES = 2_048
LEAF_SIZE = 256


def search_shards(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    build_tree: Callable[[np.ndarray], SearchTree],
    shard_rows: int = SHARD_ROWS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return the top ``k`` inner products found per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Scores are integers if both inputs have
    integer vectors, and doubles otherwise. Ties go to the smaller id, and a query never matches a row with its own id.

    Rows with a null id, a null vector or a null or non-finite component are dropped. Shorter vectors are zero-padded.
    Duplicate rows remain separate candidates, but queries are deduplicated; distinct queries sharing an id are ranked
    separately. A query with fewer than ``k`` candidates returns all of them, or no rows if there are none.
    """
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")
    is_integral = all(
        isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
        for df in (rows, queries)
    )
    # Salt the hash with the input partition id so duplicate rows are also spread across shards. Materialize the
    # result because both passes must see the same shard assignment.
    shard_hash = xxhash64("vec_id", spark_partition_id())
    rows = materialize(
        _filter_valid_vectors(rows)
        .toDF("vec_id", "vector")
        .withColumn("shard", shard_hash)
    )
    queries = _filter_valid_vectors(queries).toDF("query_id", "query").distinct()
    queries = materialize(queries.withColumn("variant", xxhash64("query")))
    n_shards = max(math.ceil(rows.count() / shard_rows), 1)
    n_queries = queries.count()
    sharded_df = rows.withColumn("shard", pmod("shard", lit(n_shards)))

    def search(routed_queries: DataFrame, queries_per_shard: float) -> DataFrame:
        n_blocks = max(math.ceil(queries_per_shard / block_queries), 1)
        n_partitions = min(
            n_shards * n_blocks * 2, get_shuffle_partitions(rows.sparkSession)
        )
        tiled_dfs = (
            sharded_df.withColumn(
                "block", explode(sequence(lit(0), lit(n_blocks - 1)))
            ),
            routed_queries.withColumn(
                "block", pmod(F.hash("query_id", "variant"), lit(n_blocks))
            ),
        )
        left, right = (
            df.repartition(n_partitions, "shard", "block").groupBy("shard", "block")
            for df in tiled_dfs
        )
        return left.cogroup(right).applyInArrow(
            lambda shard, block: _search_tile(
                shard, block, k, build_tree, np.int64 if is_integral else np.float64
            ),
            f"query_id bigint, variant bigint, vec_id bigint, score {'bigint' if is_integral else 'double'}",
        )

    keys = ["query_id", "variant"]
    initial_shard = pmod(xxhash64(*keys), lit(n_shards))
    hits = search(
        queries.withColumns({"shard": initial_shard, "floor": lit(-math.inf)}),
        n_queries / n_shards,
    )
    if n_shards > 1:
        hits = materialize(hits)
        cutoffs = hits.groupBy(keys).agg(
            when(count("*") == k, F.min("score")).cast("double").alias("floor")
        )
        other_shards = explode(
            array_remove(
                sequence(lit(0), lit(n_shards - 1).cast("bigint")), initial_shard
            )
        )
        hits = hits.unionByName(
            search(
                queries.join(cutoffs, keys, "left").withColumn("shard", other_shards),
                n_queries,
            )
        )
    rank = row_number().over(Window.partitionBy(keys).orderBy(desc("score"), "vec_id"))
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def brute_force_top_k(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Run ``search_shards`` without pruning to produce the ground truth for ``recall``."""
    return search_shards(rows, queries, k, lambda points: SearchTree(points, LEAF_SIZE))


def recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of true neighbours present in ``results``, or 1 if ``ground_truth`` is empty."""
    join_keys = ["query_id", "vec_id"]
    joined_df = ground_truth.join(
        results.select(*join_keys, lit(1).alias("hit")).distinct(), join_keys, "left"
    )
    return joined_df.agg(coalesce(avg(coalesce("hit", lit(0))), lit(1.0))).first()[0]


def is_finite(component: Column) -> Column:
    """Check that a value is neither NaN nor infinite. Spark orders NaN above infinity, so one comparison suffices."""
    return F.abs(component.cast("double")) < math.inf


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    valid_df = df.filter(col("vec_id").isNotNull() & forall("embedding", is_finite))
    return valid_df.select(col("vec_id").cast("bigint"), "embedding")


def _search_tile(
    shard: pa.Table,
    block: pa.Table,
    k: int,
    build_tree: Callable[[np.ndarray], SearchTree],
    dtype: type,
) -> pa.Table:
    query_idx = np.zeros(0, np.int64)
    ids = np.zeros(0, np.int64)
    scores = np.zeros(0, dtype)
    if shard.num_rows and block.num_rows:
        vectors, queries = _to_padded_matrices(
            dtype, shard["vector"].combine_chunks(), block["query"].combine_chunks()
        )
        points = vectors.astype(np.float64, copy=False)
        cutoffs = block["floor"].fill_null(-math.inf).to_numpy()
        top_k = TopKCandidates(
            block["query_id"].to_numpy(),
            queries,
            cutoffs,
            k,
            np.linalg.norm(points, axis=1).max(),
        )
        search_best_first(
            build_tree(points), shard["vec_id"].to_numpy(), vectors, top_k
        )
        query_idx = np.nonzero(top_k.filled)[0]
        ids = top_k.ids[top_k.filled]
        scores = top_k.scores[top_k.filled]
    query_keys = block.select(["query_id", "variant"]).take(query_idx)
    return query_keys.append_column("vec_id", pa.array(ids)).append_column(
        "score", pa.array(scores)
    )


def _to_padded_matrices(dtype: type, *columns: pa.Array) -> list[np.ndarray]:
    """Convert each vector column to a matrix, zero-padding all of them to the same width."""
    lengths_by_column = [column.value_lengths().to_numpy() for column in columns]
    width = max(1, *(lengths.max() for lengths in lengths_by_column))
    matrices = [np.zeros((len(column), width), dtype) for column in columns]
    for matrix, column, lengths in zip(matrices, columns, lengths_by_column):
        matrix[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return matrices
