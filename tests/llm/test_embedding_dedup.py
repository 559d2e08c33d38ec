from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest

from orderlens.llm.embedding_dedup import HyperplaneLSH, find_similar_vectors
from orderlens.llm.linking import assign_comparison_tiles
from tests.llm.corpora import components, rank, count_by_columns, with_extra_columns

NAN, INF = float("nan"), float("inf")


def run_embedding_dedup(spark, vectors, element_type="double", **options):
    vectors_df = spark.createDataFrame(
        vectors, f"vec_id long, embedding array<{element_type}>"
    )
    result = find_similar_vectors(with_extra_columns(vectors_df, "n_links"), **options)
    return count_by_columns(result, "vec_id", "n_links", "component_id", "kept")


def test_dense_and_sparse_clusters_match_brute_force(spark):
    rng = np.random.default_rng(1)
    centroid_a, centroid_b = rng.normal(size=(2, 16))
    angles = np.arange(0, 3, 0.25)[:, None]
    matrix = np.vstack(
        [
            centroid_a + rng.normal(size=(150, 16)) * rng.uniform(0.01, 0.4, (150, 1)),
            centroid_b + rng.normal(size=(60, 16)) * 0.25,
            np.tile(centroid_a, (20, 1)),
            np.cos(angles) * np.eye(16)[0] + np.sin(angles) * np.eye(16)[1],
            rng.normal(size=(300, 16)),
        ]
    ).astype(np.float32)
    matrix = rng.permutation(matrix).astype(float)
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    leaders = map(min, components(len(matrix), lambda i, j: adjacency[i, j]))
    expected = Counter(
        (row, adjacency[row].sum() - 1, leader, row == leader)
        for row, leader in enumerate(leaders)
    )
    assert (
        run_embedding_dedup(
            spark, list(enumerate(matrix.tolist())), "float", block_size=40
        )
        == expected
    )


def test_edge_case_vectors(spark):
    singletons = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, NAN],
        [1.0, NAN],
        [INF, 1.0],
        [1.0],
        [-1.0, -1.0],
    ]
    parallel = [
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (None, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
    ]
    at_threshold = [(30, [19.0, 5.0, 3.0, 2.0, 1.0]), (31, [1.0, 0.0, 0.0, 0.0, 0.0])]
    high_dimensional = [(40, [1.0] * 20_000), (41, [2.0] * 20_000)]
    expected = Counter((vec_id, 0, vec_id, True) for vec_id in range(len(singletons)))
    for group in (parallel, at_threshold, high_dimensional):
        leader = min((vec_id for vec_id, _ in group), key=rank)
        expected.update(
            (vec_id, len(group) - 1, leader, vec_id == leader) for vec_id, _ in group
        )
    assert (
        run_embedding_dedup(
            spark, [*enumerate(singletons), *parallel, *at_threshold, *high_dimensional]
        )
        == expected
    )


@pytest.mark.parametrize("corpus_size", [10**3, 10**6, 10**10])
def test_recall_at_threshold_holds_for_any_corpus_size(corpus_size):
    bases = np.linalg.qr(np.random.default_rng(1).normal(size=(2000, 64, 2)))[0]
    left = bases[..., 0]
    right = bases @ [0.95, (1 - 0.95**2) ** 0.5]
    lsh = HyperplaneLSH.sized_for(corpus_size, threshold=0.95, miss_rate=0.01)
    assert (lsh.buckets(left) == lsh.buckets(right)).any(axis=1).mean() >= 0.98


def test_pairs_are_compared_in_exactly_one_tile_unless_both_are_settled(spark):
    members = spark.createDataFrame(
        [(1, node, node >= 10) for node in range(60)], ["bucket", "node", "settled"]
    )
    assignments = assign_comparison_tiles(members, block_size=4).collect()
    pair_counts = Counter(
        (left.node, right.node)
        for left, right in product(assignments, assignments)
        if left.tile == right.tile
        and left.node < right.node
        and left.side + right.side in (0, 3)
    )
    assert pair_counts == Counter(
        pair for pair in combinations(range(60), 2) if pair[0] < 10
    )


def test_empty_table(spark):
    assert not run_embedding_dedup(spark, [])
