"""Near-duplicate detection using SimHash and covering locality-sensitive hashing (Pagh, 2016).

Unlike random bit sampling, covering masks guarantee that every pair within the Hamming radius shares a bucket.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from orderlens.llm.batches import Batches, iter_texts, numbers
from orderlens.llm.documents import (
    DOC_KEY_COLUMNS,
    document_key,
    select_with_doc_key,
    select_one_row_per_key,
    text_bytes,
)
from orderlens.llm.joins import annotate_from_lookup
from orderlens.llm.linking import (
    BLOCK_SIZE,
    compare_tiles,
    assign_comparison_tiles,
    add_component_leader,
)
from orderlens.operators.frames import union_by_name
from orderlens.operators.salting import salted_join
from orderlens.sources.scratch import materialize

FINGERPRINT_BITS = 64
SHINGLE_SEED = 42
# The number of hash tables doubles with each additional bit of Hamming distance.
MAX_DISTANCE = 8
# Matches about 1 MB of text, extended to the end of the current word.
TEXT_CHUNK_PATTERN = re.compile(rb".{1,1000000}\S*", re.DOTALL)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Annotate documents with ``fingerprint``, ``component_id`` (the smallest id in their group) and ``kept``.

    Fingerprints within Hamming distance ``max_distance`` are linked, and each connected component is a group. Texts
    with no words, including nulls, have fingerprint 0 and are linked like any other. Duplicate rows share the same
    ``kept`` value. Texts are never truncated, and a null id represents a group only if the group has no other id.
    Output columns overwrite input columns of the same name, all others pass through, and empty input returns no rows.
    """

    def build_output_columns(match: Column) -> dict[str, Column]:
        return {
            "fingerprint": match["node"],
            "component_id": match["leader"]["doc_id"],
            "kept": match["kept"],
        }

    groups = _assign_duplicate_groups(
        docs, shingle_words, max_distance, block_size
    ).dropDuplicates(list(DOC_KEY_COLUMNS))
    return annotate_from_lookup(docs, document_key(), groups, build_output_columns)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return one unchanged row per ``find_near_duplicates`` group, even if the kept row is itself duplicated."""
    return select_one_row_per_key(
        docs,
        _assign_duplicate_groups(docs, shingle_words, max_distance, BLOCK_SIZE).filter(
            "kept"
        ),
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash as a signed integer: the bits set in more than half of the word shingles' XXH64 hashes."""
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), ">u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def build_covering_masks(
    radius: int, bit_order: Sequence[int] = range(FINGERPRINT_BITS)
) -> list[int]:
    """Return bit masks, as signed integers, such that any ``radius`` bits are all excluded by at least one mask.

    Each bit is assigned a non-zero binary vector of length ``radius + 1``. Every such vector defines a mask, made of
    the bits whose vectors have an odd dot product with it. The vectors of ``radius`` bits cannot span the space, so
    some vector has an even dot product with all of them. This holds for any ``bit_order``, and each order yields a
    different mask family.
    """
    vectors = range(1, 2 ** (radius + 1))
    parities = [
        [(vector & vectors[bit % len(vectors)]).bit_count() % 2 for bit in bit_order]
        for vector in vectors
    ]
    return (
        np.packbits(np.array(parities, np.uint8), axis=1).view(">i8").ravel().tolist()
    )


def link_fingerprints(
    nodes: DataFrame, max_distance: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return ``node, root`` edges connecting all fingerprints within ``max_distance``, given ``node, documents`` rows.

    A skewed bucket consists mostly of near duplicates of its most frequent fingerprint. Members within range of that
    fingerprint are connected through it, and are compared only with the remaining members.
    """

    def hamming_comparator(
        batch: pa.RecordBatch,
    ) -> Callable[[slice, slice], np.ndarray]:
        fingerprints = numbers(batch, "node").view(np.uint64)
        return (
            lambda left, right: np.bitwise_count(
                fingerprints[left, None] ^ fingerprints[right]
            )
            <= max_distance
        )

    members = _rebucket_by_masks(
        nodes.select(F.lit(0).alias("bucket"), "node", "documents"),
        _long_array_literal(build_covering_masks(max_distance)),
    )
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("members"), F.max_by("node", "documents").alias("root")
    )
    skewed_buckets = materialize(
        buckets.filter(F.col("members") > block_size), "crowded"
    )
    is_near_root = F.bit_count(F.col("node").bitwiseXOR(F.col("root"))) <= max_distance
    members = salted_join(members, skewed_buckets, ["bucket"], F.col("members"), "left")

    rebucketed = split_oversized_buckets(
        members.withColumn("settled", is_near_root.eqNullSafe(True)),
        max_distance,
        block_size,
    )
    tiled = assign_comparison_tiles(
        rebucketed.select("bucket", "node", "settled"), block_size
    )
    tile_links = compare_tiles(tiled.withColumn("weight", F.lit(1)), hamming_comparator)
    return union_by_name(
        links.select("node", "root")
        for links in (members.filter(is_near_root), tile_links)
    )


def split_oversized_buckets(
    members: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    """Split the largest buckets with a second mask family. The ``members`` column is each ``bucket``'s row count.

    Every pair within the distance still shares a bucket, but in a diffuse cluster of near duplicates few other pairs
    do. A bucket is split only if that replicates its rows less than tiling would. The links found are the same
    either way.
    """
    masks = build_covering_masks(
        max_distance, np.random.default_rng(0).permutation(FINGERPRINT_BITS)
    )
    is_oversized = F.col("members") > block_size * len(masks)
    return _rebucket_by_masks(
        members,
        F.when(is_oversized, _long_array_literal(masks)).otherwise(
            _long_array_literal([0])
        ),
    )


def _rebucket_by_masks(members: DataFrame, masks: Column) -> DataFrame:
    """Explode each row once per mask, and subdivide its ``bucket`` by the masked ``node`` value."""
    sub_bucket = F.xxhash64("bucket", "mask", F.col("node").bitwiseAND(F.col("mask")))
    return (
        members.withColumn("mask", F.explode(masks))
        .withColumn("bucket", sub_bucket)
        .drop("mask")
    )


def _long_array_literal(values: list[int]) -> Column:
    return F.array(*(F.lit(value).cast("long") for value in values))


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, block_size: int
) -> DataFrame:
    """Return each row's document key, fingerprint (as ``node``), group ``leader`` and ``kept`` flag."""
    if shingle_words < 1 or not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"shingles need at least one word, and the distance must be from 0 to {MAX_DISTANCE}"
        )

    def compute_fingerprints(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = pa.array(
                [fingerprint(text, shingle_words) for text in iter_texts(batch)],
                pa.int64(),
            )
            yield batch.drop_columns("text").append_column("node", fingerprints)

    texts = select_with_doc_key(
        docs, doc_id=F.col("doc_id").cast("long"), text=text_bytes()
    )
    fingerprinted = materialize(
        texts.mapInArrow(
            compute_fingerprints, "doc long, variant long, doc_id long, node long"
        ),
        "prints",
    )

    # Collapse identical fingerprints into a single node before bucketing.
    doc_identity = F.struct(*DOC_KEY_COLUMNS, "doc_id")
    nodes = fingerprinted.groupBy("node").agg(
        F.min(doc_identity).alias("first"), F.count("*").alias("documents")
    )
    nodes = materialize(nodes, "distinct-fingerprints")
    node_leaders = materialize(
        add_component_leader(nodes, link_fingerprints(nodes, max_distance, block_size)),
        "groups",
    )
    grouped = salted_join(fingerprinted, node_leaders, ["node"], F.col("documents"))
    return grouped.select(
        *DOC_KEY_COLUMNS,
        "node",
        "leader",
        (F.col("leader") == doc_identity).alias("kept"),
    )


def _iter_shingles(text: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    """Yield an iterator of shingles per text chunk. A text with too few words yields one shingle of all its words."""
    words, has_full_shingle = [], False
    for chunk in TEXT_CHUNK_PATTERN.finditer(text):
        words = (
            words[max(len(words) - shingle_words + 1, 0) :] + chunk[0].lower().split()
        )
        has_full_shingle = has_full_shingle or len(words) >= shingle_words
        yield map(b" ".join, zip(*(words[offset:] for offset in range(shingle_words))))
    if words and not has_full_shingle:
        yield iter([b" ".join(words)])
