"""Exact deduplication with skew-resistant salted aggregation, using only DataFrame operations.

Identical texts are aggregated in three stages: within each task, by digest and salt, and across salts. Every
stage groups by the full content, so the digest only partitions rows and a hash collision never merges different texts.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.documents import (
    WHITESPACE,
    document_key,
    alias_columns,
    select_one_row_per_key,
    text_or_empty,
)
from orderlens.llm.joins import annotate_from_lookup
from orderlens.operators.salting import get_shuffle_partitions, unique_column_name
from orderlens.sources.scratch import materialize

DigestFunction = Callable[[Column], Column]


def sha256(content: Column) -> Column:
    return F.sha2(content, 256)


def find_exact_duplicates(
    docs: DataFrame, ignore_chars: str = WHITESPACE, digest: DigestFunction = sha256
) -> DataFrame:
    """Annotate documents with their exact-duplicate group: ``keep_id, group_size, kept, digest``.

    Texts are duplicates if they are identical after removing ``ignore_chars``. Each group keeps the longest original
    text, with ties broken by the smallest id, nulls last. Null, empty and blank texts form one group. Duplicate rows
    each count towards ``group_size`` and share the same ``kept`` value. Texts are compared in full, regardless of
    length. Result columns overwrite input columns of the same name, all others pass through, and empty input
    produces no rows.
    """
    content = _text_without_chars(ignore_chars)
    groups = _group_by_content(docs, content, digest)
    rank_col = unique_column_name(docs, "rank")
    collision_col = unique_column_name(docs, "collides")
    ranked = docs.withColumn(rank_col, _dedup_rank())

    # The aggregation has detected any hash collisions. Only rows with a colliding digest need their text in the join key.
    join_keys = {"digest": digest(content)}
    collisions = (
        groups.filter("collides")
        .groupBy("digest")
        .agg(F.sum("group_size").alias("rows"))
    )
    if not collisions.isEmpty():
        ranked = annotate_from_lookup(
            ranked,
            join_keys,
            collisions,
            lambda collision: {collision_col: collision.isNotNull()},
            size="rows",
        )
        join_keys["content"] = F.when(F.col(collision_col), content).otherwise("")

    def build_result_columns(group: Column) -> dict[str, Column]:
        return {
            "keep_id": group["best"]["doc_id"],
            "group_size": group["group_size"],
            "kept": group["best"] == F.col(rank_col),
            "digest": group["digest"],
        }

    return annotate_from_lookup(
        ranked, join_keys, groups, build_result_columns, size="group_size"
    ).drop(rank_col, collision_col)


def drop_exact_duplicates(docs: DataFrame, ignore_chars: str = WHITESPACE) -> DataFrame:
    """Return one unchanged row per ``find_exact_duplicates`` group, even if the retained row appears more than once."""
    return select_one_row_per_key(
        docs,
        _group_by_content(docs, _text_without_chars(ignore_chars), sha256).select(
            "best.*"
        ),
    )


def _group_by_content(
    docs: DataFrame, content: Column, digest: DigestFunction
) -> DataFrame:
    """Materialize one row per distinct content with its ``best`` rank. Content is cleared unless its digest collides."""
    # If a text occurs in all n tasks, a reducer in the salted or global stage receives about sqrt(n) copies of it.
    num_salts = isqrt(get_shuffle_partitions(docs)) + 1
    salted = docs.select(
        content.alias("content"), _dedup_rank().alias("best")
    ).withColumns(
        {"digest": digest(F.col("content")), "salt": F.spark_partition_id() % num_salts}
    )
    # Each task has a single salt, so the map-side partial aggregation before this shuffle deduplicates locally.
    salted_groups = salted.groupBy("digest", "salt", "content").agg(
        F.min("best").alias("best"), F.count("*").alias("group_size")
    )
    groups = (
        salted_groups.repartition("digest")
        .groupBy("digest", "content")
        .agg(F.min("best").alias("best"), F.sum("group_size").alias("group_size"))
        .withColumn("collides", F.count("*").over(Window.partitionBy("digest")) > 1)
    )
    return materialize(
        groups.withColumn("content", F.expr("if(collides, content, '')")), "equal-texts"
    )


def _text_without_chars(chars: str) -> Column:
    return reduce(
        lambda text, char: F.replace(text, F.lit(char)), chars, text_or_empty()
    )


def _dedup_rank() -> Column:
    """Return a sort key that puts the row to keep first: longest text, then smallest id."""
    return F.struct(
        (-F.length(text_or_empty())).alias("shortness"),
        *alias_columns(document_key()),
        F.col("doc_id"),
    )
