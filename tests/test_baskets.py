"""Test pair counting, graph algorithms and set similarity against brute-force implementations."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from orderlens.baskets import queries
from orderlens.operators import graph, pairs
from orderlens.operators.graph import connected_components, page_rank
from orderlens.operators.itemsets import find_frequent_itemsets
from orderlens.sources.scratch import materialize
from tests.compare import rows, sorted_rows


@pytest.fixture(params=["small_data", "awkward_data"])
def data(request):
    return request.getfixturevalue(request.param)


def table(spark, records, schema):
    return materialize(spark.createDataFrame(records, schema), "input")


def random_sets(seed, count, sizes, items):
    rng = random.Random(seed)
    popularity = [1 / rank for rank in range(1, items + 1)]
    return {
        set_id: set(rng.choices(range(items), popularity, k=rng.choice(sizes)))
        for set_id in range(count)
    }


def make_membership_df(spark, sets, id_col):
    return table(
        spark,
        [(set_id, item) for set_id, items in sets.items() for item in items],
        f"{id_col} long, item long",
    )


@pytest.mark.parametrize("min_baskets, wide_basket", [(3, 100), (3, 4), (1, 4), (4, 0)])
def test_pair_counts_are_exact_for_any_wide_basket_threshold(
    spark, monkeypatch, min_baskets, wide_basket
):
    monkeypatch.setattr(pairs, "BLOCK_SIZE", 5)
    baskets = random_sets(1, 80, [1, 2, 3, 5, 9, 40], items=50)
    counts = Counter(
        pair for items in baskets.values() for pair in combinations(sorted(items), 2)
    )
    pairs_df = pairs.frequent_pairs(
        make_membership_df(spark, baskets, "basket"), min_baskets, wide_basket
    )
    assert sorted_rows(pairs_df) == sorted(
        (*pair, count) for pair, count in counts.items() if count >= min_baskets
    )


def test_wide_baskets_are_counted_without_pair_explosion(spark):
    wide_df = spark.range(300_000).selectExpr(
        "explode(array(-1L, -2L)) AS basket", "id AS item"
    )
    membership_df = materialize(
        wide_df.union(make_membership_df(spark, {1: {5, 6}, 2: {5, 6, -9}}, "basket")),
        "input",
    )
    assert rows(pairs.frequent_pairs(membership_df, 3)) == [(5, 6, 4)]


def test_frequent_itemsets_match_brute_force(spark):
    baskets = random_sets(4, 60, [2, 4, 9], items=12)
    subsets = [
        subset
        for items in baskets.values()
        for n in range(1, 10)
        for subset in combinations(sorted(items), n)
    ]
    all_items_basket = {-1: range(20_000)}
    expected = sorted(
        (list(subset), count + 1)
        for subset, count in Counter(subsets).items()
        if count + 1 >= 3
    )
    assert max(len(subset) for subset, _ in expected) >= 5
    assert (
        sorted_rows(
            find_frequent_itemsets(
                make_membership_df(spark, baskets | all_items_basket, "basket"), 3
            )
        )
        == expected
    )


def test_frequent_itemsets_handle_basket_with_thousands_of_frequent_items(spark):
    baskets = {basket_id: {basket_id // 2} for basket_id in range(10_000)} | {
        -1: range(5000)
    }
    assert sorted_rows(
        find_frequent_itemsets(make_membership_df(spark, baskets, "basket"), 3)
    ) == [([item], 3) for item in range(5000)]


def test_connected_components_handle_long_chains(spark):
    chain = range(600)
    star = range(1000, 1200)
    pair = [-5, -4]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star[1:]),
        tuple(pair),
    ]
    nodes_by_component = {}
    for node, component in rows(
        connected_components(table(spark, edges, "a long, b long"))
    ):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        pair,
        list(chain),
        list(star),
    ]


def assert_matches_pagerank(result_df, edges):
    nodes = sorted({node for a, b, _ in edges for node in (a, b)})
    weights = np.zeros((len(nodes), len(nodes)))
    for a, b, weight in edges:
        weights[nodes.index(a), nodes.index(b)] = weights[
            nodes.index(b), nodes.index(a)
        ] = weight
    restart = np.full(len(nodes), 0.15 / len(nodes))
    expected_scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * weights / weights.sum(0), restart
    )
    actual_nodes, degrees, scores = zip(*sorted_rows(result_df))
    assert list(actual_nodes) == nodes and list(degrees) == list((weights > 0).sum(0))
    assert scores == pytest.approx(expected_scores, rel=0.001) and sum(
        scores
    ) == pytest.approx(1)


def test_pagerank_is_accurate_on_slowly_converging_graphs(spark, monkeypatch):
    monkeypatch.setattr(graph, "PATHS_PER_LANE", 20)
    edges = [(0, leaf, 1 + leaf**2) for leaf in range(1, 150)] + [
        (node, node + 1, 3) for node in range(200, 260)
    ]
    assert_matches_pagerank(
        page_rank(table(spark, edges, "a long, b long, weight long")), edges
    )


def test_product_centrality_matches_pagerank_of_frequent_pairs(spark, data):
    edges = [row[:3] for row in rows(queries.product_pair_affinity(spark, data))]
    assert_matches_pagerank(queries.product_centrality(spark, data), edges)


def assert_high_match_recall(result_df, sets, threshold):
    def jaccard(left_id, right_id):
        return Fraction(
            len(sets[left_id] & sets[right_id]), len(sets[left_id] | sets[right_id])
        )

    matches = rows(result_df)
    matchable_ids = {
        set_id
        for pair in combinations(sets, 2)
        if jaccard(*pair) >= threshold
        for set_id in pair
    }
    assert matchable_ids and len(matches) == len(
        {row[0] for row in matches}
    ) >= 0.97 * len(matchable_ids)
    for set_id, match_id, shared_count, score in matches:
        assert set_id != match_id and shared_count == len(sets[set_id] & sets[match_id])
        assert (
            score == float(jaccard(set_id, match_id))
            and jaccard(set_id, match_id) >= threshold
        )
