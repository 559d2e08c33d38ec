"""Test connected components and salted joins for correctness and for partition balance under key skew."""

import random

import pytest
from pyspark.sql import functions as F

from orderlens.operators.graph import (
    ContractionStep,
    connected_components,
    join_edge_endpoints,
)
from orderlens.operators.salting import salted_join
from orderlens.sources.scratch import materialize
from tests.compare import rows

ROW_COUNT = 24_000


def materialize_edges(spark, edges, node_type="long"):
    return materialize(
        spark.createDataFrame(edges, f"a {node_type}, b {node_type}"), "input"
    )


def partition_sizes(df):
    return [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]


@pytest.fixture
def star(spark):
    """Return a single-partition star graph whose hub alternates between the two endpoint columns."""
    leaves_df = spark.range(1, ROW_COUNT + 1, numPartitions=1)
    return materialize(
        leaves_df.selectExpr("id * (id % 2) AS a", "id * (1 - id % 2) AS b"), "star"
    )


@pytest.mark.parametrize(
    ("node_type", "as_node"), [("long", int), ("binary", lambda number: b"%d" % number)]
)
def test_components_match_brute_force_with_self_loops_and_duplicate_edges(
    spark, node_type, as_node
):
    rng = random.Random(1)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)]
    edges += [
        (500, 500),
        (501, 502),
        (502, 501),
        (501, 502),
        (503, 503),
        (503, 504),
        *edges[:20],
    ]
    edges = [(as_node(a), as_node(b)) for a, b in edges]
    expected = {}
    for a, b in edges:
        merged = expected.get(a, frozenset([a])) | expected.get(b, frozenset([b]))
        expected |= dict.fromkeys(merged, merged)

    actual = rows(connected_components(materialize_edges(spark, edges, node_type)))
    assert sorted(node for node, _ in actual) == sorted(expected)
    assert all(component in expected[node] for node, component in actual)
    assert len({component for _, component in actual}) == len(set(expected.values()))


def test_empty_graph_has_no_components(spark):
    assert connected_components(materialize_edges(spark, [])).collect() == []


def test_star_graph_contracts_in_one_step_without_partition_skew(static_plans, star):
    step = ContractionStep.of(star, seed=0)
    assert step.links.isEmpty()
    assert rows(step.merges.agg(F.count("*"), F.count_distinct("component"))) == [
        (ROW_COUNT + 1, 1)
    ]
    sizes = partition_sizes(join_edge_endpoints(star, step.nodes))
    assert sum(sizes) == ROW_COUNT and max(sizes) < ROW_COUNT / 8


def test_large_component_is_labelled_without_partition_skew(spark, static_plans, star):
    chain_df = materialize_edges(spark, [(-i, -i - 1) for i in range(8)])
    sizes = partition_sizes(connected_components(star.union(chain_df)))
    assert sum(sizes) == ROW_COUNT + 9 and max(sizes) < ROW_COUNT / 5


@pytest.mark.parametrize(("tasks", "spread_by"), [(24, []), (1, ["id"])])
def test_salted_join_distributes_hot_key_across_partitions(
    spark, static_plans, tasks, spread_by
):
    skewed_df = spark.range(0, ROW_COUNT, numPartitions=tasks).selectExpr(
        "id", "id * sign(id % 3) AS key"
    )
    sizes = partition_sizes(
        salted_join(
            skewed_df,
            skewed_df.groupBy("key").count(),
            ["key"],
            F.col("count"),
            spread_by=spread_by,
        )
    )
    assert sum(sizes) == ROW_COUNT and max(sizes) < ROW_COUNT / 8
