"""Helpers for Python tasks: Arrow rebatching, NumPy column access and broadcast variables."""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

Batches = Iterable[pa.RecordBatch]
Value = TypeVar("Value")

# Larger batches would only increase buffer memory in both the JVM and the Python worker.
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}
# Fibonacci hashing constant (2**64 / golden ratio): multiplying by it mixes all input bits into the high bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def numbers(batch: pa.RecordBatch, col_name: str) -> np.ndarray:
    return batch[col_name].to_numpy(zero_copy_only=False)


def iter_texts(batch: pa.RecordBatch) -> Iterator[bytes]:
    """Iterate over the values of the binary ``text`` column."""
    return (text.as_py() for text in batch["text"])


def find_run_boundaries(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows, followed by the row count."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def rebatch_by_group(batches: Batches, *key_columns: str) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no group spans two batches. The input must be sorted by the integer ``key_columns``."""
    pending, last_key = [], None
    for batch in filter(len, batches):
        key_arrays = [numbers(batch, name) for name in key_columns]
        last_group_start = find_run_boundaries(*key_arrays)[-2]
        if (
            last_group_start
            or pending
            and last_key != [array[0] for array in key_arrays]
        ):
            complete_groups = pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
            yield complete_groups
        pending.append(batch[last_group_start:])
        last_key = [array[-1] for array in key_arrays]
    if pending:
        complete_groups = pa.concat_batches(pending)
        pending = []
        yield complete_groups


def rebatch_by_text_size(
    batches: Batches, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most ``target_bytes`` of ``text``, plus one row that may exceed the limit."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).to_numpy()
        for start, end in pairwise(
            find_run_boundaries((np.cumsum(lengths) - lengths) // target_bytes)
        ):
            yield batch[start:end]


def broadcast(spark: SparkSession, value: Value) -> Broadcast[Value]:
    """Broadcast an object using cloudpickle, so each Python worker receives it once along with its class definition."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())
