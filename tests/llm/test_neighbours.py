import math

import numpy as np
import pytest

from coinweir.llm import queries
from coinweir.llm.forest import HASH_BITS, LSHForest
from coinweir.llm.neighbours import Top, VectorIndex
from tests.builders import make_df
from tests.compare import collect_tuples
from tests.llm.corpus import stored

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def clustered(count: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(count // 40, 24)).repeat(40, axis=0) + 0.2 * rng.normal(
        size=(count, 24)
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def of_uneven_length(count: int) -> np.ndarray:
    rng = np.random.default_rng(2)
    return rng.normal(size=(count, 24)) * rng.lognormal(size=(count, 1))


def a_third_alike(count: int) -> np.ndarray:
    vectors = np.random.default_rng(3).normal(size=(count, 24))
    vectors[::3] = vectors[0]
    return vectors


def compute_recall(results: list[tuple], vectors: np.ndarray, count: int) -> float:
    """Validate ranks and scores for query IDs 0, 20, 40, ... and return recall against brute-force search."""
    hits, query_ids = 0, range(0, len(vectors), 20)
    for query_id in query_ids:
        dot_products = (vectors * vectors[query_id]).sum(axis=1)
        _, ranks, ids, scores = zip(
            *sorted(row for row in results if row[0] == query_id)
        )
        assert ranks == tuple(range(1, count + 1)) and query_id not in ids
        assert scores == pytest.approx(dot_products[list(ids)], rel=1e-12)
        assert [vec_id for _, vec_id in sorted(zip(np.negative(scores), ids))] == list(
            ids
        )
        dot_products[query_id] = -math.inf
        hits += len(set(ids) & set(np.argsort(-dot_products, kind="stable")[:count]))
    return hits / count / len(query_ids)


@pytest.mark.parametrize("budget", [1, 50, 400, 10**6])
def test_candidates_are_longest_prefix_matches_across_trees(budget):
    vectors = clustered(400)
    forest = LSHForest(vectors, trees=6, seed=1)
    query_hashes = [
        [f"{key % 2**HASH_BITS:048b}" for key in keys]
        for keys in forest._query_keys(vectors[:5])
    ]
    row_key_pairs = zip(forest._rows[1:-1], forest._keys[1:-1])
    entries = [
        (row, key >> HASH_BITS, f"{key % 2**HASH_BITS:048b}")
        for row, key in row_key_pairs
    ]
    for query_bits, candidates in zip(
        query_hashes, forest.candidates(vectors[:5], budget)
    ):
        for prefix_len in range(HASH_BITS, -1, -1):
            matches = [
                row
                for row, tree, bits in entries
                if bits[:prefix_len] == query_bits[tree - 1][:prefix_len]
            ]
            if len(matches) >= budget:
                break
        assert candidates.tolist() == sorted(set(matches))


def test_budgets_to_reach_returns_minimum_budget_per_row():
    vectors = clustered(400)
    rows = np.array([1, 30, 200, 399])
    forest = LSHForest(vectors, trees=6, seed=1)
    for row, budget in zip(rows, forest.budgets_to_reach(vectors[[0] * 4], rows)):
        assert row in next(forest.candidates(vectors[:1], budget))
        assert row not in next(forest.candidates(vectors[:1], budget - 1))


def test_small_candidate_set_contains_nearest_neighbours():
    vectors = clustered(8000)
    for query_id, candidates in zip(
        range(0, 8000, 400),
        LSHForest(vectors, 16, seed=1).candidates(vectors[::400], 700),
    ):
        # The last level of the bottom-up search can double the number of entries.
        assert len(candidates) < 2 * 700
        assert set(np.argsort(-vectors @ vectors[query_id])[:10]) <= set(candidates)


@pytest.mark.parametrize("make", [clustered, of_uneven_length, a_third_alike])
def test_recall_across_multiple_shards_and_blocks(spark, make):
    vectors = make(4000)
    vectors_df = make_df(spark, VECTORS_SCHEMA, list(enumerate(vectors.tolist())))
    index = VectorIndex.build(vectors_df, trees=8, shard_bytes=100_000)
    assert index.shards > 10
    assert (
        compute_recall(
            collect_tuples(
                index.nearest(
                    vectors_df.filter("vec_id % 20 = 0"), 10, tuning_queries=50
                )
            ),
            vectors,
            10,
        )
        >= 0.9
    )


def test_query_probes_fewer_shards_as_similarity_increases():
    routing_plans = [
        Top.cheapest(np.array([cosine]), shards=40_000, recall=0.98)
        for cosine in (0, 0.7, 0.95, 1)
    ]
    shards_probed = [40_000 * plan.trees / 2**plan.bits for plan in routing_plans]
    assert routing_plans[0] == Top() and shards_probed == sorted(
        shards_probed, reverse=True
    )
    assert shards_probed[2] < 30 and shards_probed[3] < 2


def test_routes_queries_to_tight_clusters_and_falls_back_to_root_for_empty_cells(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(40, 24)).repeat(100, axis=0) + 0.02 * rng.normal(
        size=(4000, 24)
    )
    vectors_df = make_df(spark, VECTORS_SCHEMA, list(enumerate(vectors.tolist())))
    index = VectorIndex.build(vectors_df, trees=8, shard_bytes=15_000)
    routing_plan, budget = index.tune(
        vectors_df.filter("vec_id % 20 = 0"), 10, tuning_queries=30
    )
    assert routing_plan.trees / 2**routing_plan.bits < 0.1

    class PretunedIndex(VectorIndex):
        def tune(self, *args):
            return routing_plan._replace(bits=12), budget

    outliers_df = make_df(
        spark, VECTORS_SCHEMA, list(enumerate(rng.normal(size=(5, 24)).tolist(), 9000))
    )
    results = collect_tuples(
        PretunedIndex(**vars(index)).nearest(
            vectors_df.filter("vec_id % 20 = 0").union(outliers_df), 10
        )
    )
    assert len(results) == 205 * 10
    assert compute_recall(results, vectors, 10) >= 0.9


def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1, 0]),
        (1, [2, 5]),
        (1, [2, 5]),
        (2, [2, -1]),
        (3, [-1, 0]),
        (4, [0, 1]),
        (4, [3, 0]),
    ]
    invalid_rows = [
        (5, None),
        (6, []),
        (7, [0, -0.0]),
        (8, [1, None]),
        (9, [1, math.nan]),
        (10, [-math.inf, 1]),
    ]
    vectors_df = make_df(
        spark,
        VECTORS_SCHEMA,
        [*valid_rows, *invalid_rows, (None, [9, 9]), (11, [9, 9, 9])],
    )
    result_df = VectorIndex.build(vectors_df).nearest(
        vectors_df.filter("vec_id = 0 OR vec_id > 4"), 20
    )
    assert sorted(collect_tuples(result_df)) == [
        (0, 1, 4, 3.0),
        (0, 2, 1, 2.0),
        (0, 3, 2, 2.0),
        (0, 4, 3, -1.0),
    ]


def test_recall_on_stored_embeddings(spark, data_dir):
    vectors = np.array(
        [
            vector
            for _, vector in sorted(
                stored(data_dir, "embeddings", "vec_id", "embedding")
            )
        ]
    )
    assert (
        compute_recall(
            collect_tuples(queries.nearest_embeddings(spark, data_dir)), vectors, 20
        )
        >= 0.9
    )
