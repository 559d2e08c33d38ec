"""Algorithms on an undirected graph, given as a stored or materialized edge list with columns ``a, b``.

Intermediate results are checkpointed to scratch space, which truncates lineage and lets a job survive executor loss.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.operators.frames import union_by_name
from orderlens.operators.salting import salted_join, get_shuffle_partitions
from orderlens.sources.scratch import drop_materialized, materialize

STEPS_PER_CHECKPOINT = 4
PATHS_PER_LANE = 100_000


def symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    """Return each edge in both directions, as ``node, neighbour`` plus the edge's other columns."""
    directions = [
        F.struct(F.col(src).alias("node"), F.col(dst).alias("neighbour"))
        for src, dst in ("ab", "ba")
    ]
    return edges_df.select(
        F.inline(F.array(*directions)), *edges_df.drop("a", "b").columns
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list with its ``component``, identified by one of the component's node ids.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the member of
    its neighbourhood with the smallest hash. The graph shrinks by a constant factor per step, so even a
    long chain takes a logarithmic number of steps, each smaller than the last. A leaf (a node with one
    neighbour) merges into its neighbour's target, so a star of any size contracts in a single step.

    All joins are salted, so neither high-degree nodes nor large components cause task skew.
    """
    steps = []
    for iteration in count():
        steps.append(ContractionStep.of(edges_df, seed=iteration))
        edges_df = steps[-1].links
        if edges_df.isEmpty():
            break

    labels_df = steps[-1].merges
    tables_to_drop = steps[-1].tables
    for step in reversed(steps[:-1]):
        sizes_df = step.merges.groupBy("component").count()
        final_labels_df = materialize(
            sizes_df.join(labels_df.toDF("component", "final"), "component", "left"),
            "labels",
        )
        drop_materialized(*tables_to_drop)
        joined_df = salted_join(
            step.merges,
            final_labels_df,
            ["component"],
            F.col("count"),
            spread_by=["node"],
        )
        labels_df = joined_df.select(
            "node", F.coalesce("final", "component").alias("component")
        )
        tables_to_drop = (*step.tables, final_labels_df)
    return labels_df


@dataclass(frozen=True)
class ContractionStep:
    """One contraction step of ``connected_components``, held as two materialized tables.

    ``nodes`` has each node's merge ``target``, ``degree`` and ``leaf`` flag. Each row ``a, b`` of ``moves`` is an
    edge between two targets or, if ``leaf`` is set, a mapping from a leaf to its neighbour's target.
    """

    nodes: DataFrame
    moves: DataFrame

    @classmethod
    def of(cls, edges_df: DataFrame, seed: int) -> ContractionStep:
        nodes_df = materialize(_pick_contraction_targets(edges_df, seed), "targets")
        return cls(
            nodes_df,
            materialize(
                _build_contraction_moves(join_edge_endpoints(edges_df, nodes_df)),
                "moves",
            ),
        )

    @property
    def tables(self) -> tuple[DataFrame, ...]:
        return self.nodes, self.moves

    @property
    def links(self) -> DataFrame:
        """The edges of the contracted graph."""
        return self.moves.filter("NOT leaf").select("a", "b")

    @property
    def merges(self) -> DataFrame:
        """The mapping from each ``node`` to the ``component`` that represents it in the contracted graph."""
        non_leaf_df = self.nodes.filter("NOT leaf").select("node", "target")
        return non_leaf_df.union(self.moves.filter("leaf").select("a", "b")).toDF(
            "node", "component"
        )


def join_edge_endpoints(edges_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Join each edge to its endpoints' rows in ``nodes_df``, as the structs ``of_a`` and ``of_b``.

    ``nodes_df`` must be a stored table with ``node`` and ``degree`` columns.
    """
    triplets_df = edges_df.select("a", "b")
    for endpoint, other_endpoint in ("ab", "ba"):
        attributes_df = nodes_df.select(
            F.col("node").alias(endpoint), F.struct("*").alias(f"of_{endpoint}")
        )
        triplets_df = salted_join(
            triplets_df,
            attributes_df,
            [endpoint],
            F.col(f"of_{endpoint}.degree"),
            spread_by=[other_endpoint],
        )
    return triplets_df


def _pick_contraction_targets(edges_df: DataFrame, seed: int) -> DataFrame:
    def hash_node(column: str) -> Column:
        return F.xxhash64(F.lit(seed), column)

    neighbourhoods = symmetrize_edges(edges_df).groupBy("node")
    candidates_df = neighbourhoods.agg(
        F.min_by("neighbour", hash_node("neighbour")).alias("pick"),
        F.count("*").alias("degree"),
        (F.min("neighbour") == F.max("neighbour")).alias("leaf"),
    )
    # Break hash ties by id, since two adjacent leaves must pick the same target.
    min_hash_node = F.least(
        *(
            F.struct(hash_node(column).alias("lot"), F.col(column).alias("id"))
            for column in ("node", "pick")
        )
    )
    return candidates_df.select(
        "node", min_hash_node["id"].alias("target"), "degree", "leaf"
    )


def _build_contraction_moves(triplets_df: DataFrame) -> DataFrame:
    def build_move(condition: Column, a: Column, b: Column, leaf: bool) -> Column:
        return F.struct(
            condition.alias("wanted"),
            a.alias("a"),
            b.alias("b"),
            F.lit(leaf).alias("leaf"),
        )

    node_a, node_b = F.col("of_a"), F.col("of_b")
    keep_edge = (
        ~node_a["leaf"] & ~node_b["leaf"] & (node_a["target"] != node_b["target"])
    )
    moves = F.array(
        build_move(node_a["leaf"], node_a["node"], node_b["target"], leaf=True),
        build_move(node_b["leaf"], node_b["node"], node_a["target"], leaf=True),
        build_move(
            keep_edge,
            F.least(node_a["target"], node_b["target"]),
            F.greatest(node_a["target"], node_b["target"]),
            leaf=False,
        ),
    )
    return (
        triplets_df.select(F.inline(moves)).filter("wanted").drop("wanted").distinct()
    )


def page_rank(
    edges_df: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute the degree (``neighbours``) and PageRank ``score`` of each ``node``, weighting edges by ``weight``.

    Scores sum to 1, and each is within the relative ``tolerance`` of the exact solution. An undirected
    graph has real eigenvalues, so Chebyshev acceleration applies; it needs about a quarter of the iterations
    that plain power iteration can take.

    Edges are shuffled and sorted once, with those of high-degree nodes salted across several buckets (``lanes``).
    After that, only the scores are shuffled.
    """
    directed_edges_df = symmetrize_edges(edges_df)
    nodes_df = directed_edges_df.groupBy("node").agg(
        F.count("*").alias("neighbours"), F.sum("weight").alias("strength")
    )
    nodes_df = materialize(
        nodes_df.withColumn("lanes", F.ceil(F.col("neighbours") / PATHS_PER_LANE)),
        "nodes",
    )
    salted_edges_df = partition_edges(directed_edges_df, nodes_df).persist()
    try:
        salted_edges_df.count()
        node_count, state = _iterate_until_converged(
            salted_edges_df, nodes_df, damping, tolerance
        )
    finally:
        salted_edges_df.unpersist()
    return nodes_df.join(state, "node").select(
        "node", "neighbours", (F.col("last_score") / node_count).alias("score")
    )


def partition_edges(edges_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Salt, repartition and sort the edges for joins on ``node, lane``, where ``lane`` is the salt."""
    # A zero-weight self-loop carries each node's own state through an iteration, so the state is read only once.
    all_edges_df = union_by_name(
        [
            edges_df,
            nodes_df.select(
                "node", F.col("node").alias("neighbour"), F.lit(0).alias("weight")
            ),
        ]
    )
    hubs_df = materialize(nodes_df.filter("lanes > 1").select("node", "lanes"), "hubs")
    salt = F.zeroifnull(F.pmod(F.xxhash64("neighbour"), "lanes"))
    salted_edges_df = all_edges_df.join(hubs_df, "node", "left").select(
        *all_edges_df.columns, salt.alias("lane")
    )
    return salted_edges_df.repartition(
        get_shuffle_partitions(edges_df), "node", "lane"
    ).sortWithinPartitions("node", "lane")


def _iterate_until_converged(
    salted_edges_df: DataFrame, nodes_df: DataFrame, damping: float, tolerance: float
) -> tuple[int, DataFrame]:
    # Residuals of at most c * strength imply errors of at most c * strength / (1 - damping).
    error_bound = F.max(F.col("last_residual") / F.col("strength")) / (1 - damping)
    convergence_check = error_bound * (1 + tolerance) <= tolerance * F.min(
        F.col("last_score") / F.col("strength")
    )

    state = materialize(
        nodes_df.withColumns({"score": F.lit(1.0), "last_score": F.lit(1.0)}), "scores"
    )
    momenta = _chebyshev_momenta(damping)
    while True:
        previous_checkpoint = state
        for momentum in islice(momenta, STEPS_PER_CHECKPOINT):
            state = page_rank_step(salted_edges_df, state, damping, momentum)
        state = materialize(state, "scores")
        drop_materialized(previous_checkpoint)
        node_count, has_converged = state.agg(F.count("*"), convergence_check).first()
        if has_converged or not node_count:
            return node_count, state


def page_rank_step(
    salted_edges_df: DataFrame, state: DataFrame, damping: float, momentum: float
) -> DataFrame:
    """Run one PageRank iteration, propagating scores (scaled to a mean of 1) along the edges."""

    def self_loop_value(column: str) -> Column:
        return F.max(F.when(F.col("node") == F.col("neighbour"), F.col(column)))

    propagated_score = (
        1
        - damping
        + damping * F.sum(F.col("score") * F.col("weight") / F.col("strength"))
    )
    replicated_state_df = state.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
    )
    return (
        salted_edges_df.join(replicated_state_df, ["node", "lane"])
        .groupBy("neighbour")
        .agg(
            self_loop_value("lanes").alias("lanes"),
            self_loop_value("strength").alias("strength"),
            (
                self_loop_value("last_score")
                + momentum * (propagated_score - self_loop_value("last_score"))
            ).alias("score"),
            self_loop_value("score").alias("last_score"),
            F.abs(propagated_score - self_loop_value("score")).alias("last_residual"),
        )
        .withColumnRenamed("neighbour", "node")
    )


def _chebyshev_momenta(spectral_radius: float) -> Iterator[float]:
    yield 1.0
    momentum = 2.0
    while True:
        momentum = 1 / (1 - spectral_radius**2 * momentum / 4)
        yield momentum
