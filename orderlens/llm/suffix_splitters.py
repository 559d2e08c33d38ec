"""Range-partition suffixes into evenly sized buckets using sampled splitters.

Bucket ``n`` holds the sort keys greater than splitter ``n``, up to and including splitter ``n + 1``. The number of
splitters grows with the corpus, so only every ``stride``-th one is broadcast, which routes a suffix to a *range* of
``stride`` buckets. Every splitter is shuffled with the suffixes as a boundary row (*fence*) of its two adjacent
buckets. After the shuffle, these rows are used to split each range into its buckets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.batches import Batches, numbers, find_run_boundaries
from orderlens.llm.suffix_anchors import (
    SUFFIX_SCHEMA,
    iter_anchored_suffixes,
    rebuild_sort_keys,
)
from orderlens.operators.frames import union_by_name
from orderlens.operators.ordered import place, with_running_columns
from orderlens.operators.salting import get_shuffle_partitions
from orderlens.sources.scratch import drop_materialized, materialize

SAMPLES_PER_BUCKET = 64
# Exclusive upper bound on the splitters broadcast per pass, which is 29 MB with 100-byte windows.
MAX_BROADCAST = 1 << 18

BUCKETED_SUFFIX_SCHEMA = f"{SUFFIX_SCHEMA}, bucket long"
# A boundary row has one of these sentinels in ``lead``, its sort key in ``context``, and a null ``doc``.
LOWER_FENCE, UPPER_FENCE = -1, -2


def sample_splitters(
    texts: DataFrame, window: int, passes: int, bucket_size: int
) -> DataFrame:
    """Materialize ``sweep, number, key`` rows that split each pass into buckets of about ``bucket_size`` suffixes."""
    sample_step = min(SAMPLES_PER_BUCKET, bucket_size)
    hash_threshold = np.uint64((2**64 - 1) * sample_step // bucket_size)

    def sample_sort_keys(batches: Batches) -> Iterator[pa.RecordBatch]:
        for suffixes in iter_anchored_suffixes(batches, window, passes):
            deduped, _, _ = suffixes.combined()
            # Byte-swap the scatter hash so that the sample still covers its full range of values.
            sampled = deduped[deduped.scatter().byteswap() <= hash_threshold]
            keys = sampled.sort_keys(window)
            key_bytes = keys.view(f"V{keys.itemsize}").tolist()
            yield pa.record_batch(
                {"sweep": sampled.passes, "key": pa.array(key_bytes, pa.binary())}
            )

    samples = materialize(
        texts.mapInArrow(sample_sort_keys, "sweep int, key binary"), "suffix-sample"
    )
    quantiles = with_running_columns(samples, ["key"], ["sweep"], place=place()).filter(
        F.col("place") % sample_step == 0
    )
    splitters = materialize(
        quantiles.selectExpr("sweep", f"place div {sample_step} AS number", "key"),
        "splitters",
    )
    drop_materialized(samples)
    return splitters


def partition_suffixes(
    texts: DataFrame, splitters: DataFrame, window: int, sweep: int, passes: int
) -> DataFrame:
    """Cluster the suffixes, known spans and boundary rows of pass ``sweep`` by ``bucket`` in a single shuffle."""
    pass_splitters = splitters.filter(F.col("sweep") == sweep)
    n_buckets = pass_splitters.count() + 1
    stride = ceil(n_buckets / MAX_BROADCAST)
    keys = pass_splitters.filter(F.col("number") % stride == 0).select("key").collect()
    bounds_bc = texts.sparkSession.sparkContext.broadcast(
        np.sort(np.array([bytes(row.key) for row in keys], "S"))
    )

    def route_suffixes(batches: Batches) -> Iterator[pa.RecordBatch]:
        for suffixes in iter_anchored_suffixes(batches, window, passes):
            deduped, rows, known_spans = suffixes[suffixes.passes == sweep].combined()
            yield rows.append_column(
                "bucket",
                pa.array(
                    np.searchsorted(bounds_bc.value, deduped.sort_keys(window)) * stride
                ),
            )
            yield known_spans.append_column(
                "bucket", pa.array(numbers(known_spans, "doc") % n_buckets)
            )

    boundary_expr = (
        f"stack(2, {UPPER_FENCE}, number - 1, {LOWER_FENCE}, number) AS (lead, bucket)"
    )
    routed = union_by_name(
        [
            texts.mapInArrow(route_suffixes, BUCKETED_SUFFIX_SCHEMA),
            pass_splitters.selectExpr("key AS context", boundary_expr),
        ]
    )
    range_id = F.expr(f"int(bucket div {stride})")
    routed = routed.repartitionById(
        min(len(keys) + 1, get_shuffle_partitions(texts)), range_id
    )
    if stride > 1:
        boundaries_first = routed.sortWithinPartitions(
            range_id, F.col("doc").isNotNull(), "bucket"
        )
        routed = boundaries_first.mapInArrow(
            lambda batches: _distribute_to_buckets(batches, stride, window),
            BUCKETED_SUFFIX_SCHEMA,
        )
    return routed.sortWithinPartitions("bucket")


def extract_bucket_boundaries(rows: pa.RecordBatch) -> list[np.ndarray]:
    """Return the sort key of each boundary row in a bucket as a byte array."""
    return [
        np.frombuffer(key, np.uint8)
        for key in rows["context"].filter(rows["doc"].is_null()).to_pylist()
    ]


def _distribute_to_buckets(
    batches: Batches, stride: int, window: int
) -> Iterator[pa.RecordBatch]:
    """Reassign each suffix from the first bucket of its range to its final bucket.

    Each range's boundary rows must come first, in sorted order.
    """
    current_range, upper_bounds = None, []
    for batch in filter(len, batches):
        range_ids = numbers(batch, "bucket") // stride
        for start, end in pairwise(find_run_boundaries(range_ids)):
            if range_ids[start] != current_range:
                current_range, upper_bounds = range_ids[start], []
            rows = batch[start:end]
            upper_bounds += (
                rows["context"].filter(pc.equal(rows["lead"], UPPER_FENCE)).to_pylist()
            )
            yield rows.filter(pc.or_(rows["doc"].is_null(), rows["context"].is_null()))
            if suffixes := rows.drop_null():
                bucket_ids = current_range * stride + np.searchsorted(
                    np.array(upper_bounds, "S"), rebuild_sort_keys(suffixes, window)
                )
                yield suffixes.drop_columns("bucket").append_column(
                    "bucket", pa.array(bucket_ids)
                )
