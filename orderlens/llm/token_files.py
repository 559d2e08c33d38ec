"""Store token ids in ORC files in document order, for reading by stripe or by document id.

ORC stores the ids with integer run-length encoding. Stripes can be read in parallel, and their row indexes
and Bloom filters on ``doc_id`` support predicate pushdown. The output directory contains:

- ``documents``: ``doc_id, shard, offset, n_tokens, tokens``, one file per shard (a range of document ids)
- ``shards``: ``shard, first_doc_id, last_doc_id, documents, n_tokens, start``
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.batches import SMALL_ARROW_BATCH_CONF, Batches, broadcast
from orderlens.llm.documents import DOC_KEY_COLUMNS, select_with_doc_key, text_bytes
from orderlens.llm.joins import join_task_metadata
from orderlens.llm.tokenizer import DocumentEncoder
from orderlens.operators.ordered import with_running_columns, sum_before
from orderlens.session import session_settings
from orderlens.sources.scratch import materialize

DOCUMENT_SCHEMA = (
    "doc_id long, shard int, offset long, n_tokens long, tokens array<int>"
)
SHARD_SCHEMA = "shard int, first_doc_id long, last_doc_id long, documents long, n_tokens long, start long"


def write_tokens(
    docs: DataFrame,
    encoder: DocumentEncoder,
    path: str,
    stripe_bytes: int = 32 << 20,
    index_stride: int = 1000,
) -> None:
    """Tokenize the documents and write their token ids to the new directory ``path``, sorted by ``doc_id``.

    Texts are never truncated, and a null or empty text produces only the end-of-document token. Every row is
    written, including duplicates. Null ids sort last, and texts with the same id are ordered by hash. Other
    columns are ignored regardless of name, and empty input produces a dataset that reads back as empty.
    """
    encoder_bc = broadcast(docs.sparkSession, encoder)

    def encode_shard(batches: Batches) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        for batch, tokens in encoder_bc.value.encode(batches):
            offsets = tokens.offsets.to_numpy().astype(np.int64) + tokens_written
            tokens_written = offsets[-1]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": np.full(len(batch), shard, np.int32),
                    "offset": offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "tokens": tokens,
                }
            )

    orc_options = {
        "compression": "zstd",
        "orc.stripe.size": stripe_bytes,
        "orc.row.index.stride": index_stride,
        "orc.bloom.filter.columns": "doc_id",
    }
    # Sort before tokenizing, because the texts are smaller than their token ids.
    sorted_docs = (
        select_with_doc_key(
            docs, doc_id=F.col("doc_id").cast("long"), text=text_bytes()
        )
        .orderBy(*DOC_KEY_COLUMNS)
        .drop(*DOC_KEY_COLUMNS)
    )
    with session_settings(docs.sparkSession, SMALL_ARROW_BATCH_CONF):
        sorted_docs.mapInArrow(encode_shard, DOCUMENT_SCHEMA).write.options(
            **orc_options
        ).orc(f"{path}/documents")
    _build_shard_index(docs.sparkSession, path).write.orc(f"{path}/shards")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and ``tokens``."""
    shards = (
        spark.read.schema(SHARD_SCHEMA).orc(f"{path}/shards").select("shard", "start")
    )
    joined = join_task_metadata(_read_documents(spark, path), shards, "shard")
    return joined.select(
        "doc_id",
        (F.col("start") + F.col("offset")).alias("start"),
        "n_tokens",
        "tokens",
    )


def _read_documents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DOCUMENT_SCHEMA).orc(f"{path}/documents")


def _build_shard_index(spark: SparkSession, path: str) -> DataFrame:
    by_shard = _read_documents(spark, path).groupBy("shard")
    shard_stats = by_shard.agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        F.count("*").alias("documents"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    return with_running_columns(
        materialize(shard_stats, "shards"),
        ["shard"],
        start=sum_before(F.col("n_tokens")),
    )
