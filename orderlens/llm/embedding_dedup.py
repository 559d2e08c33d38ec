"""Near-duplicate detection for embeddings: random-hyperplane LSH, exact cosine similarity and connected components.

Two optimizations avoid quadratic cost on large duplicate clusters. Identical vectors are deduplicated into one node.
In oversized buckets, vectors within half the threshold angle of a shared centroid form a clique: by the triangle
inequality they are all linked, so they are compared only with vectors outside the clique.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import acos, ceil, cos, log, log1p, log2, pi

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.batches import Batches
from orderlens.llm.joins import annotate_from_lookup
from orderlens.llm.linking import (
    BLOCK_SIZE,
    Comparator,
    compare_tiles,
    assign_comparison_tiles,
    add_component_leader,
)
from orderlens.operators.frames import union_by_name
from orderlens.operators.salting import salted_join
from orderlens.sources.scratch import materialize

# Target number of unrelated vectors per LSH bucket.
BUCKET_SIZE = 128
# Well above the floating-point error of a cosine, so that no pair in a clique can fall below the threshold.
CLIQUE_MARGIN = 1e-9
HASH_BATCH_ROWS = 1024


@dataclass(frozen=True)
class HyperplaneLSH:
    """Locality-sensitive hashing with ``tables`` hash tables, each keyed by the signs of ``bits`` random projections."""

    bits: int
    tables: int
    seed: int = 0

    @classmethod
    def sized_for(
        cls, num_vectors: int, threshold: float, miss_rate: float, seed: int = 0
    ) -> HyperplaneLSH:
        """Choose enough bits to keep buckets small and enough tables to meet ``miss_rate`` at the threshold."""
        bits = max(ceil(log2(max(num_vectors, 1) / BUCKET_SIZE)), 1)
        collision_prob = (1 - acos(threshold) / pi) ** bits
        return cls(bits, ceil(log(miss_rate) / log1p(-collision_prob)), seed)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each row vector's bucket id in each table. Ids are distinct across tables and vector dimensions."""
        num_vectors, dimensions = vectors.shape
        normals = np.random.default_rng(self.seed).standard_normal(
            (dimensions, self.tables * self.bits)
        )
        sign_bits = (vectors @ normals > 0).reshape(num_vectors, self.tables, self.bits)
        return (
            dimensions * self.tables + np.arange(self.tables)
        ) << self.bits | sign_bits @ (1 << np.arange(self.bits))


def find_similar_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    miss_rate: float = 1e-6,
    seed: int = 0,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Annotate rows that have a ``vec_id`` and an ``embedding`` with ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if their double-precision cosine similarity is at least ``threshold``. There are no false
    positives. A pair exactly at the threshold is missed with probability ``miss_rate``, and more similar pairs far
    less often. ``n_links`` counts directly linked rows, ``component_id`` is the smallest id in the connected
    component, and ``kept`` marks the row with that id.

    Vectors that are null, empty or all zeros, or contain a null or non-finite value, are never linked. Neither are
    vectors of different dimensions. Duplicate rows are linked to each other and share the same ``kept`` value. A null
    id represents a component only if the component has no other id. Result columns overwrite input columns of the
    same name, all others pass through, and empty input produces no rows.
    """
    if not (0 < threshold < 1 and 0 < miss_rate < 1):
        raise ValueError("threshold and miss_rate must lie between 0 and 1")
    nodes = materialize(_deduplicate_vectors(vectors), "vectors")
    hashed = materialize(
        _add_lsh_buckets(
            nodes, HyperplaneLSH.sized_for(nodes.count(), threshold, miss_rate, seed)
        ),
        "hashed",
    )
    cliques = materialize(_find_cliques(hashed, threshold, block_size), "cliques")

    # Assign tiles using ids only, and join the embeddings back just before the final shuffle.
    payload = hashed.join(cliques.select("node", "clique"), "node", "left")
    tiled = assign_comparison_tiles(
        _explode_buckets_with_settled_flag(hashed, cliques), block_size
    ).join(payload, "node")
    tiled = tiled.withColumn("buckets", F.slice("buckets", 1, F.col("table"))).drop(
        "table"
    )
    links = materialize(
        union_by_name(
            [
                compare_tiles(tiled, _make_cosine_comparator(threshold)),
                _build_clique_links(cliques),
            ]
        ),
        "links",
    )

    neighbor_counts = links.groupBy("node").agg(F.sum("weight").alias("partners"))
    components = add_component_leader(nodes.drop("embedding"), links).join(
        neighbor_counts, "node", "left"
    )

    def build_result_columns(match: Column) -> dict[str, Column]:
        component_id = F.coalesce(match["leader"], F.col("vec_id"))
        return {
            "n_links": F.coalesce(match["weight"] - 1, F.lit(0))
            + F.coalesce(match["partners"], F.lit(0)),
            "component_id": component_id,
            "kept": component_id.eqNullSafe(F.col("vec_id")),
        }

    # Give invalid embeddings a per-partition join key that matches nothing, to avoid skew from null keys.
    join_key = F.coalesce(
        _embedding_digest(), F.spark_partition_id().cast("string").cast("binary")
    )
    return annotate_from_lookup(
        vectors,
        {"node": join_key},
        materialize(components, "similar-vectors"),
        build_result_columns,
        size="weight",
    )


def _embedding_digest() -> Column:
    """Return a 128-bit digest of the embedding, or null unless it is a finite, non-zero vector."""
    is_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))
    is_valid = is_finite & F.exists("embedding", lambda x: x != 0)
    return F.when(is_valid, F.unhex(F.md5(F.col("embedding").cast("string"))))


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    is_float32 = vectors.select("embedding").dtypes[0][1] == "array<float>"
    embedding = (
        F.col("embedding")
        .cast("array<float>" if is_float32 else "array<double>")
        .alias("embedding")
    )
    return (
        vectors.select(_embedding_digest().alias("node"), "vec_id", embedding)
        .filter("node IS NOT NULL")
        .groupBy("node")
        .agg(
            F.min("vec_id").alias("first"),
            F.count("*").alias("weight"),
            F.first("embedding").alias("embedding"),
        )
    )


def _add_lsh_buckets(nodes: DataFrame, lsh: HyperplaneLSH) -> DataFrame:
    """Add each node's LSH ``buckets``, and scale its vector by a power of two to prevent overflow in products."""

    def hash_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch.slice(start, HASH_BATCH_ROWS)
            for batch in batches
            for start in range(0, len(batch), HASH_BATCH_ROWS)
        ):
            dimensions = pc.list_value_length(chunk["embedding"])
            for same_dim_rows in (
                chunk.filter(pc.equal(dimensions, dim)) for dim in dimensions.unique()
            ):
                matrix = _list_array_to_matrix(same_dim_rows["embedding"])
                scaled = np.ldexp(
                    matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
                )
                columns = {
                    "embedding": _matrix_to_list_array(scaled),
                    "buckets": _matrix_to_list_array(lsh.buckets(scaled)),
                }
                yield pa.record_batch(
                    {
                        "node": same_dim_rows["node"],
                        "weight": same_dim_rows["weight"],
                        **columns,
                    }
                )

    input_df = nodes.select("node", "weight", "embedding")
    return input_df.mapInArrow(
        hash_batches, f"{input_df.schema.toDDL()}, buckets array<long>"
    )


def _find_cliques(
    hashed: DataFrame, threshold: float, max_bucket_size: int
) -> DataFrame:
    """Group vectors by their largest oversized bucket and return ``node, weight, clique`` for those near the centroid."""
    members = hashed.select("node", F.explode("buckets").alias("bucket"))
    oversized_buckets = materialize(
        members.groupBy("bucket").count().filter(F.col("count") > max_bucket_size),
        "crowded",
    )
    oversized_members = salted_join(
        members, oversized_buckets, ["bucket"], F.col("count")
    )
    largest_buckets = oversized_members.groupBy("node").agg(
        F.max(F.struct("count", "bucket")).alias("home")
    )
    candidates = hashed.join(largest_buckets, "node").select(
        "node", "weight", "embedding", F.col("home.bucket").alias("clique")
    )
    candidates = materialize(candidates, "residents")
    centroids = (
        candidates.select("clique", F.posexplode("embedding").alias("axis", "number"))
        .groupBy("clique", "axis")
        .agg(F.avg("number").alias("mean"), F.count("*").alias("residents"))
        .groupBy("clique", "residents")
        .agg(
            F.sort_array(F.collect_list(F.struct("axis", "mean")))["mean"].alias(
                "centre"
            )
        )
    )
    norm_product = F.sqrt(
        _dot_product("embedding", "embedding") * _dot_product("centre", "centre")
    )
    is_near_centroid = (
        F.try_divide(_dot_product("embedding", "centre"), norm_product)
        >= cos(acos(threshold) / 2) + CLIQUE_MARGIN
    )
    with_centroids = salted_join(
        candidates, materialize(centroids, "centres"), ["clique"], F.col("residents")
    )
    return with_centroids.filter(is_near_centroid).select("node", "weight", "clique")


def _build_clique_links(cliques: DataFrame) -> DataFrame:
    totals = cliques.groupBy("clique").agg(F.min("node"), F.sum("weight"), F.count("*"))
    totals = materialize(
        totals.toDF("clique", "root", "total", "nodes"), "clique-totals"
    )
    joined = salted_join(cliques, totals, ["clique"], F.col("nodes"))
    return joined.select(
        "node", "root", (F.col("total") - F.col("weight")).alias("weight")
    )


def _explode_buckets_with_settled_flag(
    hashed: DataFrame, cliques: DataFrame
) -> DataFrame:
    """Materialize one row per node and hash table, flagged ``settled`` if the node is in its bucket's largest clique."""
    members = hashed.join(cliques, "node", "left").select(
        "node", "clique", F.posexplode("buckets").alias("table", "bucket")
    )
    bucket_stats = (
        members.filter("clique IS NOT NULL")
        .groupBy("bucket")
        .agg(F.mode("clique"), F.count("*"))
    )
    largest_cliques = materialize(
        bucket_stats.toDF("bucket", "largest", "nodes"), "largest-cliques"
    )
    members = salted_join(members, largest_cliques, ["bucket"], F.col("nodes"), "left")
    in_largest_clique = F.coalesce(
        F.col("clique") == F.col("largest"), F.lit(False)
    ).alias("settled")
    return materialize(
        members.select("bucket", "table", "node", in_largest_clique), "members"
    )


def _make_cosine_comparator(threshold: float) -> Comparator:
    """Build a comparator that counts each pair once, skipping pairs in the same clique or colliding in an earlier table."""

    def comparator(batch: pa.RecordBatch) -> Callable[[slice, slice], np.ndarray]:
        embeddings = batch["embedding"]
        earlier_buckets = batch["buckets"]
        clique_ids = batch["clique"].fill_null(-1).to_numpy()
        clique_ids = np.where(clique_ids < 0, ~np.arange(len(batch)), clique_ids)

        def compare_blocks(left: slice, right: slice) -> np.ndarray:
            left_vectors, right_vectors = (
                _list_array_to_matrix(embeddings[block]).astype(np.float64)
                for block in (left, right)
            )
            similarities = (
                left_vectors
                @ right_vectors.T
                / np.outer(
                    np.linalg.norm(left_vectors, axis=1),
                    np.linalg.norm(right_vectors, axis=1),
                )
            )
            is_linked = (similarities >= threshold) & (
                clique_ids[left, None] != clique_ids[right]
            )
            for left_buckets, right_buckets in zip(
                _list_array_to_matrix(earlier_buckets[left]).T,
                _list_array_to_matrix(earlier_buckets[right]).T,
            ):
                if not is_linked.any():
                    break
                is_linked &= left_buckets[:, None] != right_buckets
            return is_linked

        return compare_blocks

    return comparator


def _dot_product(left_col: str, right_col: str) -> Column:
    products = F.zip_with(left_col, right_col, lambda a, b: a.cast("double") * b)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def _list_array_to_matrix(list_array: pa.ListArray) -> np.ndarray:
    values = list_array.flatten().to_numpy()
    return values.reshape(len(list_array), len(values) // len(list_array))


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )
