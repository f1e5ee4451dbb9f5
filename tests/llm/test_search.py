import math

import numpy as np
import pyarrow as pa
import pytest

from fieldpost.definitions import load_sql_definition
from fieldpost.llm.queries import approximate_neighbours, exact_neighbours
from fieldpost.llm.search import (
    approximate_top_k,
    brute_force_top_k,
    exact_top_k,
    recall,
)
from fieldpost.llm.search.kd_tree import KdTree
from fieldpost.llm.search.traversal import TopKCandidates, search_best_first
from fieldpost.llm.search.vp_tree import VantagePointTree
from fieldpost.sources.tables import read_table
from tests.llm.support import with_conflicting_columns
from tests.support import assert_matches_sql, collect_sorted_rows

SMALL_TILES = {"leaf_size": 8, "shard_rows": 250, "block_queries": 16}


def vectors(spark, rows):
    ids, embeddings = zip(*rows) if rows else ((), ())
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(embeddings, pa.list_(pa.float64())),
    }
    return with_conflicting_columns(spark, pa.table(columns))


def reference_top_k(rows, queries, k):
    neighbours = []
    for query_id, query in queries:
        scores = [
            (np.cumsum([0, *map(math.prod, zip(query, vector))])[-1], vec_id)
            for vec_id, vector in rows
        ]
        top_k = sorted(
            (-score, vec_id) for score, vec_id in scores if vec_id != query_id
        )[:k]
        neighbours += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return sorted(neighbours)


def top_k_without_relaxation(rows, queries, k, **sizes):
    return approximate_top_k(rows, queries, k, relaxation=1, **sizes)


def test_exact_neighbours_match_sql_definition(spark, tables):
    assert_matches_sql(
        exact_neighbours(spark, tables), tables, load_sql_definition("exact_neighbours")
    )


def test_approximate_neighbours_meet_recall_target(spark, large_tables):
    embeddings_df = read_table(spark, large_tables, "embeddings")
    ground_truth = brute_force_top_k(
        embeddings_df, embeddings_df.filter("vec_id % 20 = 0"), 20
    )
    assert recall(approximate_neighbours(spark, large_tables), ground_truth) >= 0.9


@pytest.mark.parametrize("shards", [1, 3])
@pytest.mark.parametrize("lengths", ["one long", "heavy tail", "long cluster"])
def test_recall_target_is_met_with_unequal_vector_norms(spark, lengths, shards):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(12_000, 64))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    if lengths == "one long":
        points[1] *= 3
    elif lengths == "heavy tail":
        points *= 1 + rng.pareto(3, (len(points), 1))
    else:
        points[1::2] = 10 * points[1] + points[1::2]
    rows = list(enumerate(points.tolist()))
    embeddings_df = vectors(spark, rows)
    queries = vectors(spark, rows[::200])
    actual = approximate_top_k(
        embeddings_df, queries, 20, shard_rows=len(rows) // shards
    )
    assert recall(actual, brute_force_top_k(embeddings_df, queries, 20)) >= 0.9


@pytest.mark.parametrize("search", [exact_top_k, top_k_without_relaxation])
@pytest.mark.parametrize("dimensions", [1, 3, 40])
def test_search_is_exact_across_shards_with_duplicate_vectors(
    spark, search, dimensions
):
    rng = np.random.default_rng(dimensions)
    points = rng.normal(size=(900, dimensions)) * rng.uniform(0.1, 3, (900, 1))
    points[::3] = 4 * points[1]
    rows = list(enumerate(points.tolist()))
    actual = search(vectors(spark, rows), vectors(spark, rows[::20]), 6, **SMALL_TILES)
    assert collect_sorted_rows(actual) == reference_top_k(rows, rows[::20], 6)


def test_trees_prune_and_relaxation_prunes_more_with_small_recall_loss():
    points = np.random.default_rng(0).normal(size=(16_000, 5))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    ids = np.arange(len(points))

    class CountingCandidates(TopKCandidates):
        products = 0

        def offer(self, active, ids, vectors):
            self.products += len(active) * len(ids)
            super().offer(active, ids, vectors)

    def search_tree(tree):
        candidates = CountingCandidates(
            ids[:100], points[:100], np.full(100, -np.inf), 20, 1.0
        )
        search_best_first(tree, ids, points, candidates)
        return candidates

    kd_exact, vp_exact, vp_relaxed = map(
        search_tree,
        [
            KdTree(points, 64),
            *(VantagePointTree(points, 256, relaxation) for relaxation in (1, 2)),
        ],
    )
    assert np.array_equal(kd_exact.ids, vp_exact.ids)
    assert kd_exact.products < 0.3 * 100 * len(points)
    assert vp_relaxed.products < vp_exact.products < 0.3 * 100 * len(points)
    assert (
        np.mean(
            [
                np.isin(expected, actual)
                for expected, actual in zip(vp_exact.ids, vp_relaxed.ids)
            ]
        )
        >= 0.9
    )


@pytest.mark.parametrize("search", [exact_top_k, top_k_without_relaxation])
def test_edge_case_rows(spark, search):
    valid = [
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (3, [1.0, 2.0, -9.0]),
        (3, [1.0, 2.0, -9.0]),
        (3, [-1.0, 0.5]),
    ]
    zero_norm = [(4, [0.0, 0.0]), (5, [])]
    invalid = [
        (None, [1.0, 1.0]),
        (6, None),
        (7, [1.0, None]),
        (8, [math.nan, 1.0]),
        (9, [-math.inf, 1.0]),
    ]
    embeddings_df = vectors(spark, valid + zero_norm + invalid)
    searchable = valid + zero_norm * (search is exact_top_k)
    actual = sorted(map(tuple, search(embeddings_df, embeddings_df, 10).collect()))
    assert actual == reference_top_k(searchable, searchable[:2] + searchable[3:], 10)


@pytest.mark.parametrize("search", [exact_top_k, approximate_top_k])
def test_no_queries_or_no_candidates(spark, search):
    empty = vectors(spark, [])
    single = vectors(spark, [(1, [1.0])])
    assert [
        search(rows, queries, 3).count()
        for rows, queries in ((empty, single), (single, empty), (single, single))
    ] == [0, 0, 0]
