"""Compare the distributed algorithms with brute-force reference results."""

import random
from bisect import bisect
from collections import Counter, defaultdict
from itertools import combinations, permutations

import pytest
from pyspark.sql import functions as F

from coinweir.analytics.index import compute_monthly_weights
from coinweir.operators import graph, selection
from tests.builders import make_df
from tests.compare import assert_rows_equal, to_multiset, collect_tuples


def test_pagination_preserves_global_row_numbers(spark):
    assert collect_tuples(
        selection.page(spark.range(10), [F.desc("id")], start=9, limit=5)
    ) == [(9, 1), (10, 0)]
    with pytest.raises(ValueError):
        selection.page(spark.range(10), [F.desc("id")], start=0, limit=5)


def test_co_occurrences_count_all_pairs_in_large_baskets(spark):
    baskets = [
        (list(range(size)), weight)
        for size, weight in [
            (0, 1),
            (1, 1),
            (2, 5),
            (32, 1),
            (33, 2),
            (33, 3),
            (34, 1),
            (150, 1),
        ]
    ]
    expected = Counter()
    for items, weight in baskets:
        expected.update(dict.fromkeys(combinations(items, 2), weight))
    pair_counts_df = graph.co_occurrences(
        make_df(spark, "items array<int>, weight int", [*baskets, (None, 1)])
    )
    assert {
        (a, b): weight for a, b, weight in collect_tuples(pair_counts_df)
    } == expected


def test_find_roots_resolves_long_chains_and_returns_null_for_cycles(spark):
    chain = [(0, None), *((node, node - 1) for node in range(1, 300))]
    cycles = [(1000 + i, 1000 + (i + 1) % 7) for i in range(7)] + [
        (2000, 1003),
        (2001, 2000),
        (3000, 3000),
    ]
    roots_df = graph.find_roots(
        make_df(spark, "id bigint, parent bigint", chain + cycles)
    )
    assert to_multiset(roots_df) == to_multiset(
        [(node, 0, node) for node, _ in chain]
        + [(node, None, None) for node, _ in cycles]
    )


def test_connected_components_on_shuffled_path_sorted_path_and_star(spark):
    shuffled = random.Random(3).sample(range(100), 100)
    edges = [
        *zip(shuffled, shuffled[1:]),
        *((node, node + 1) for node in range(200, 299)),
    ]
    edges += [*((999, node) for node in range(500, 700)), (7, 7)]
    expected = (
        dict.fromkeys(range(1, 100), 0)
        | dict.fromkeys(range(201, 300), 200)
        | dict.fromkeys([*range(501, 700), 999], 500)
    )
    assert to_multiset(
        graph.connected_components(make_df(spark, "a bigint, b bigint", edges))
    ) == to_multiset(list(expected.items()))


def test_page_rank_matches_brute_force_over_all_edges(spark):
    rng = random.Random(3)
    baskets = [
        (sorted(rng.sample(range(40), rng.randint(0, 6))), rng.randint(1, 3))
        for _ in range(25)
    ]
    baskets += [baskets[0], (list(range(30, 60)), 1), (list(range(45, 75)), 2)]
    adjacency = defaultdict(Counter)
    for items, weight in baskets:
        for node, neighbour in permutations(items, 2):
            adjacency[node][neighbour] += weight
    scores = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(5):
        contributions = {
            node: sum(scores[n] * w / adjacency[n].total() for n, w in edges.items())
            for node, edges in adjacency.items()
        }
        scores = {
            node: 0.15 / len(adjacency) + 0.85 * contributions[node]
            for node in adjacency
        }

    ranks_df = graph.page_rank(
        make_df(spark, "items array<int>, weight bigint", baskets),
        iterations=5,
        damping=0.85,
    )

    assert_rows_equal(
        collect_tuples(ranks_df),
        [
            (node, len(edges), edges.total(), scores[node])
            for node, edges in adjacency.items()
        ],
    )


def test_page_rank_counts_all_edges_in_large_basket_with_external_neighbours(spark):
    baskets = [
        (list(range(20_000)), 1),
        *(([item, item + 20_000], 1) for item in range(20_000)),
    ]
    ranks_df = graph.page_rank(
        make_df(spark, "items array<int>, weight bigint", baskets),
        iterations=2,
        damping=0.85,
    )
    assert to_multiset(ranks_df.select("neighbour_count", "link_weight")) == {
        (20_000, 20_000): 20_000,
        (1, 1): 20_000,
    }
    assert ranks_df.groupBy().sum("score").first()[0] == pytest.approx(1)


def test_ranks_in_large_constituent_list_count_only_strictly_greater_weights(spark):
    coins = [
        {"id": coin, "weight": coin // 3 if coin % 10 else None}
        for coin in range(30_000)
    ]
    snapshots_df = make_df(
        spark,
        "index_snapshots",
        [{"last_update": "20250101T000000", "constituents": coins}],
    )
    weights = sorted(coin["weight"] for coin in coins if coin["weight"] is not None)
    expected = {
        coin: 1 + len(weights) - bisect(weights, coin // 3)
        for coin in range(30_000)
        if coin % 10
    }
    assert (
        dict(
            collect_tuples(
                compute_monthly_weights(snapshots_df).select("coin_id", "best_rank")
            )
        )
        == expected
    )
