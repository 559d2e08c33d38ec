"""Sequence packing by power-of-two decomposition (Pouransari et al., 2024, "Dataset Decomposition").

A document of 4,203 tokens is split into sequences of 4,096, 64, 32, 8, 2 and 1. Sequences of equal length form a
bucket. Batches from one bucket need neither padding nor attention masks, because no sequence spans documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.batches import SMALL_ARROW_BATCH_CONF, Batches, broadcast
from orderlens.llm.documents import text_bytes
from orderlens.llm.joins import join_task_metadata
from orderlens.llm.tokenizer import DocumentEncoder
from orderlens.operators.ordered import with_running_columns, sum_before
from orderlens.session import session_settings
from orderlens.sources.scratch import materialize

TOKEN_DTYPE = np.dtype("<u4")
PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, tokens binary, task int, number long"


def pack_sequences(
    docs: DataFrame, encoder: DocumentEncoder, max_length: int = 4096
) -> DataFrame:
    """Return one row per training sequence: ``sequence_id, doc_id, start, length, doc_tokens, tokens``.

    ``tokens`` holds the token ids as little-endian unsigned 32-bit integers. Sequence ids are contiguous from 0,
    ordered by bucket (longest first) and then by read order. Only per-task counts are shuffled to assign them.

    Texts are never truncated, and a null or empty text yields one sequence containing only the end id. Every row is
    packed, so a duplicate row yields its sequences again under new ids, as a multi-epoch mix requires. A null
    ``doc_id`` stays null. Other columns are ignored regardless of name, and empty input returns no rows.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")
    broadcast_encoder = broadcast(docs.sparkSession, encoder)
    bucket_lengths = max_length >> np.arange(max_length.bit_length())

    def split_documents(batches: Batches) -> Iterator[pa.RecordBatch]:
        counts_by_length = dict.fromkeys(bucket_lengths, 0)
        for batch, token_ids in broadcast_encoder.value.encode(batches):
            doc_offsets = token_ids.offsets.to_numpy().astype(np.int64)
            doc_tokens = np.diff(doc_offsets)
            doc_indices, lengths = decompose_document_lengths(
                doc_tokens, bucket_lengths
            )
            piece_offsets = np.concatenate([[0], np.cumsum(lengths)])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": piece_offsets[:-1] - doc_offsets[doc_indices],
                    "length": lengths,
                    "doc_tokens": doc_tokens[doc_indices],
                    "tokens": _to_binary_array(
                        token_ids.values.to_numpy(), piece_offsets
                    ),
                    "task": np.full(
                        len(doc_indices), TaskContext.get().partitionId(), np.int32
                    ),
                    "number": _assign_piece_numbers(lengths, counts_by_length),
                }
            )

    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text")
    )
    with session_settings(docs.sparkSession, SMALL_ARROW_BATCH_CONF):
        pieces = materialize(texts.mapInArrow(split_documents, PIECE_SCHEMA), "pieces")
    with_first_ids = join_task_metadata(
        pieces, _compute_first_sequence_ids(pieces, max_length), "task"
    )
    sequence_id = (
        F.col("first_ids")[F.bit_count(F.col("length") - 1)] + F.col("number")
    ).alias("sequence_id")
    return with_first_ids.select(
        sequence_id, "doc_id", "start", "length", "doc_tokens", "tokens"
    )


def write_length_buckets(sequences: DataFrame, path: str) -> None:
    """Write packed sequences as Parquet, partitioned by length. ``path`` must not already exist."""
    sequences.write.partitionBy("length").parquet(path)


def decompose_document_lengths(
    doc_tokens: np.ndarray, bucket_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's document index and length: full-length pieces, then one per set bit of the remainder."""
    counts = doc_tokens[:, None] // bucket_lengths
    counts[:, 1:] &= 1
    doc_indices = np.repeat(np.arange(len(doc_tokens)), counts.sum(axis=1))
    return doc_indices, np.repeat(
        np.tile(bucket_lengths, len(doc_tokens)), counts.ravel()
    )


def _compute_first_sequence_ids(pieces: DataFrame, max_length: int) -> DataFrame:
    """Materialize one row per ``task``, where ``first_ids[n]`` is the id of its first sequence of length ``2**n``."""
    counts = materialize(
        pieces.groupBy("length", "task").count().withColumn("bucket", -F.col("length")),
        "buckets",
    )
    starts = with_running_columns(
        counts, ["bucket", "task"], first_id=sum_before(F.col("count"))
    )
    by_length = [
        F.max(F.when(F.col("length") == 2**n, F.col("first_id")))
        for n in range(max_length.bit_length())
    ]
    return materialize(
        starts.groupBy("task").agg(F.array(*by_length).alias("first_ids")), "first-ids"
    )


def _assign_piece_numbers(
    lengths: np.ndarray, counts_by_length: dict[int, int]
) -> np.ndarray:
    """Number the pieces of each length consecutively, continuing from ``counts_by_length`` and updating it in place."""
    piece_numbers = np.empty(len(lengths), np.int64)
    for length, next_number in counts_by_length.items():
        indices = np.flatnonzero(lengths == length)
        piece_numbers[indices] = next_number + np.arange(len(indices))
        counts_by_length[length] += len(indices)
    return piece_numbers


def _to_binary_array(token_ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        (offsets * TOKEN_DTYPE.itemsize).astype(np.int32),
        token_ids.astype(TOKEN_DTYPE),
    ]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )
