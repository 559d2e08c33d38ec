"""Group near duplicates from hash buckets, scaling to any bucket or group size.

Each bucket is split into blocks, and each pair of blocks forms a tile that one task compares in bounded memory. A tile
emits at most one row per member, which is enough for connected components. Pairs are never materialized as rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.batches import (
    Batches,
    numbers,
    find_run_boundaries,
    rebatch_by_group,
)
from orderlens.operators.graph import connected_components
from orderlens.operators.salting import salted_join, get_shuffle_partitions
from orderlens.sources.scratch import materialize

BLOCK_SIZE = 1024

# Takes a batch of members and returns a function that computes the adjacency matrix between two slices of its rows.
Comparator = Callable[[pa.RecordBatch], Callable[[slice, slice], np.ndarray]]


def assign_comparison_tiles(
    members: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Explode each member row (``bucket, node, settled``) into one row per ``tile`` that it belongs to.

    Settled members of a bucket are already connected, so they are compared only with unsettled members. Every other
    pair in a bucket appears in exactly one tile. ``side`` is 0 in a single-block tile, and 1 or 2 otherwise.
    """
    unsettled_count = F.count_if(~F.col("settled"))
    settled_count = F.count_if("settled")
    bucket_counts = materialize(
        members.groupBy("bucket")
        .agg(unsettled_count.alias("n_loose"), settled_count.alias("n_settled"))
        .filter("n_loose > 0 AND n_loose + n_settled > 1"),
        "buckets",
    )
    unsettled_blocks, settled_blocks = (
        F.ceil(F.col(name) / block_size) for name in ("n_loose", "n_settled")
    )
    member_hash = F.xxhash64("bucket", "node")
    block, partner = F.col("block"), F.col("partner")
    settled_block_id = F.when(
        F.col("settled"), unsettled_blocks + F.pmod(member_hash, settled_blocks)
    )
    num_partners = unsettled_blocks + F.when(F.col("settled"), 0).otherwise(
        settled_blocks
    )
    return (
        salted_join(
            members, bucket_counts, ["bucket"], F.col("n_loose") + F.col("n_settled")
        )
        .withColumn(
            "block", settled_block_id.otherwise(F.pmod(member_hash, unsettled_blocks))
        )
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_partners - 1)))
        .select(
            *members.drop("settled").columns,
            (
                F.greatest(block, partner) * unsettled_blocks + F.least(block, partner)
            ).alias("tile"),
            F.when(block == partner, 0)
            .when(block < partner, 1)
            .otherwise(2)
            .alias("side"),
        )
    )


def compare_tiles(tiled: DataFrame, comparator: Comparator) -> DataFrame:
    """Return, per tile and linked ``node``, its component's ``root`` and the total ``weight`` of its neighbours."""

    def compare_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "bucket", "tile"):
            yield _compare_batch(batch, comparator(batch))

    node_type = tiled.schema["node"].dataType.simpleString()
    # Tiles are small but CPU-heavy, so set the partition count explicitly to stop AQE from coalescing by size.
    num_partitions = get_shuffle_partitions(tiled)
    # Also sort by node so that a retried task picks the same roots.
    sorted_df = tiled.repartition(
        num_partitions, "bucket", "tile"
    ).sortWithinPartitions("bucket", "tile", "side", "node")
    return sorted_df.mapInArrow(
        compare_partition, f"node {node_type}, root {node_type}, weight long"
    )


def add_component_leader(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``leader``, the minimum ``first`` in each node's connected component.

    ``nodes`` has one row per ``node``, and ``links`` is an edge list with columns ``node, root``.
    """
    edges = (
        links.filter("node != root")
        .select(F.col("node").alias("a"), F.col("root").alias("b"))
        .distinct()
    )
    components = connected_components(materialize(edges, "links"))
    linked = materialize(
        nodes.select("node", "first").join(components, "node"), "components"
    )
    leaders = linked.groupBy("component").agg(
        F.min("first").alias("leader"), F.count("*").alias("nodes")
    )
    node_leaders = salted_join(
        linked, materialize(leaders, "leaders"), ["component"], F.col("nodes")
    ).select("node", "leader")
    return nodes.join(node_leaders, "node", "left").withColumn(
        "leader", F.coalesce("leader", "first")
    )


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's connected component, given undirected edges ``src``-``dst``."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots


def _compare_batch(
    batch: pa.RecordBatch, compute_adjacency: Callable[[slice, slice], np.ndarray]
) -> pa.RecordBatch:
    sides = numbers(batch, "side")
    weights = numbers(batch, "weight")
    roots = np.arange(len(batch))
    neighbour_weights = np.zeros(len(batch), np.int64)
    for start, end in pairwise(
        find_run_boundaries(numbers(batch, "bucket"), numbers(batch, "tile")).tolist()
    ):
        left = right = slice(start, end)
        if sides[start]:
            split = start + int(np.searchsorted(sides[start:end], 2))
            left = slice(start, split)
            right = slice(split, end)
            if split in (start, end):
                continue
        src, dst = np.nonzero(compute_adjacency(left, right))
        dst += right.start - start
        src, dst = src[src < dst], dst[src < dst]
        if len(src):
            np.add.at(neighbour_weights, start + src, weights[start + dst])
            np.add.at(neighbour_weights, start + dst, weights[start + src])
            roots[start:end] = start + find_component_roots(end - start, src, dst)

    linked = np.flatnonzero(neighbour_weights)
    nodes = batch["node"]
    columns = {
        "node": nodes.take(linked),
        "root": nodes.take(roots[linked]),
        "weight": neighbour_weights[linked],
    }
    return pa.record_batch(columns)
