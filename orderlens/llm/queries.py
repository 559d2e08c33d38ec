"""Queries that run each corpus operator on its full input table, returning digests instead of texts and token ids."""

from __future__ import annotations

import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.documents import text_bytes
from orderlens.llm.embedding_dedup import find_similar_vectors
from orderlens.llm.exact_dedup import find_exact_duplicates, sha256
from orderlens.llm.line_dedup import find_repeated_lines
from orderlens.llm.mixing import PLAN_COLUMNS, build_cyclic_weights, plan_mix
from orderlens.llm.packing import TOKEN_DTYPE, pack_sequences
from orderlens.llm.simhash import find_near_duplicates
from orderlens.llm.suffix_dedup import find_repeated_spans
from orderlens.llm.token_files import read_tokens, write_tokens
from orderlens.llm.tokenizer import DocumentEncoder
from orderlens.llm.toxicity import score_toxicity, train_toxicity
from orderlens.llm.url_filter import UrlRule, classify_urls
from orderlens.sources.scratch import new_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
URL_RULES = (
    "block net/",
    "allow example.net/en/",
    "block example.com/de/",
    "allow org/fr/",
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set for classifier evaluation. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled from each document, with sources weighted 1, 2, 3 and capped at three epochs."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(docs, build_cyclic_weights(docs)).select(
        "doc_id", *PLAN_COLUMNS, "source"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group (ignoring whitespace differences) and the member to keep."""
    annotated = find_exact_duplicates(read_table(spark, data_dir, "documents"))
    return annotated.select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")
    )


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for removing all but the first occurrence of every 100-byte substring."""
    removed_bytes = F.aggregate(
        "removed", F.lit(0), lambda acc, span: acc + (span["end"] - span["start"])
    )
    return find_repeated_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.octet_length(text_bytes()).cast("long").alias("n_bytes"),
        removed_bytes.cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        sha256(F.col("kept_bytes")).alias("kept_sha256"),
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token ids to ORC files, then read back each document's offset, token count and checksum."""

    @F.arrow_udf("long")
    def checksum(tokens: pa.Array) -> pa.Array:
        token_ids = tokens.values.to_numpy().astype(TOKEN_DTYPE)
        offsets = tokens.offsets.to_pylist()
        return pa.array(
            [zlib.crc32(token_ids[start:end]) for start, end in pairwise(offsets)],
            pa.int64(),
        )

    path = new_scratch_path(spark, "tokens")
    write_tokens(
        read_table(spark, data_dir, "documents"),
        DocumentEncoder(TOKENIZER_FILE, end_id=1),
        path,
    )
    return read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", checksum("tokens").alias("ids_crc32")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed or blocked, and the matching rule."""
    classified = classify_urls(
        read_table(spark, data_dir, "pages"), map(UrlRule.parse, URL_RULES)
    )
    return classified.select("page_id", "host", "path", "rule", "verdict")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest of all document pieces, each a training sequence of power-of-two length up to 4,096."""
    return piece_manifest(
        build_training_sequences(read_table(spark, data_dir, "documents"))
    ).drop("tokens")


def build_training_sequences(docs: DataFrame) -> DataFrame:
    return pack_sequences(docs, DocumentEncoder(TOKENIZER_FILE, end_id=2))


def piece_manifest(sequences: DataFrame) -> DataFrame:
    """Add a checksum and ``offset`` to packed sequences. Each piece is a whole sequence, so its offset is always 0."""
    checksum = F.crc32("tokens").alias("ids_crc32")
    offset = F.lit(0).cast("long").alias("offset")
    return sequences.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        offset,
        "tokens",
    )


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's number of neighbours at cosine similarity >= 0.95, and its connected component."""
    annotated = find_similar_vectors(read_table(spark, data_dir, "embeddings"))
    return annotated.select("vec_id", "n_links", "component_id", "kept")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels outside the 20% holdout set."""
    docs = read_table(spark, data_dir, "documents")
    model = train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out())
    )
    return score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of four-word shingles, and its connected component at Hamming distance <= 4."""
    annotated = find_near_duplicates(read_table(spark, data_dir, "documents"))
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
        "fingerprint"
    )
    return annotated.select("doc_id", fingerprint_hex, "component_id", "kept")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for keeping each shared line only in the first document that contains it."""
    annotated = find_repeated_lines(read_table(spark, data_dir, "documents"))
    digest = sha256(F.coalesce("kept_text", F.lit(""))).alias("kept_sha256")
    return annotated.select("doc_id", "n_lines", "n_dropped", digest)
