"""Line-level deduplication of boilerplate such as menus and licence notices, using only DataFrame operations."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.documents import (
    DOC_KEY_COLUMNS,
    WHITESPACE,
    document_key,
    select_with_doc_key,
    evaluate_once,
    text_or_empty,
)
from orderlens.llm.joins import annotate_from_lookup
from orderlens.operators.salting import salted_join
from orderlens.sources.scratch import materialize

# Use a 128-bit hash, since a 64-bit hash would collide on a trillion-line corpus.
LINE_HASH_COLUMNS = ["high", "low"]


def find_repeated_lines(
    docs: DataFrame,
    min_documents: int = 2,
    min_length: int = 10,
    keep_first: bool = True,
) -> DataFrame:
    """Annotate documents with ``n_lines``, ``n_dropped`` and ``kept_text``, the text with repeated lines removed.

    Text is split on line feeds, and lines are normalized by trimming whitespace and lowercasing A-Z. A normalized
    line with at least ``min_length`` characters that occurs under at least ``min_documents`` distinct ids is dropped
    from every document, except the one with the smallest id if ``keep_first`` is set.

    Repeats within one id are not counted, so duplicate rows do not affect each other. Null or empty text counts as one
    empty line and is unchanged; a text that loses all its lines becomes empty. Texts and lines may have any length, and
    null ids are treated as a single id that sorts last. Result columns overwrite input columns of the same name, all
    others pass through, and empty input produces no rows.
    """

    def build_result_columns(match: Column) -> dict[str, Column]:
        return {
            "n_lines": F.size(_split_lines()).cast("long"),
            "n_dropped": F.coalesce(F.array_size(match["positions"]), F.lit(0)).cast(
                "long"
            ),
            "kept_text": _rebuild_text(match["positions"]),
        }

    return annotate_from_lookup(
        docs,
        document_key(),
        _find_lines_to_drop(docs, min_documents, min_length, keep_first),
        build_result_columns,
    )


def drop_repeated_lines(
    docs: DataFrame,
    min_documents: int = 2,
    min_length: int = 10,
    keep_first: bool = True,
) -> DataFrame:
    """Return every row of ``docs`` with ``text`` replaced by the ``kept_text`` of ``find_repeated_lines``."""
    lines_to_drop = _find_lines_to_drop(docs, min_documents, min_length, keep_first)
    return annotate_from_lookup(
        docs,
        document_key(),
        lines_to_drop,
        lambda match: {"text": _rebuild_text(match["positions"])},
    )


def _find_lines_to_drop(
    docs: DataFrame, min_documents: int, min_length: int, keep_first: bool
) -> DataFrame:
    """Return the line ``positions`` to drop for each affected document. Line hashes are shuffled instead of text."""
    lowercased = F.translate("line", ascii_uppercase, ascii_lowercase)
    line_hashes = materialize(
        select_with_doc_key(docs, lines=_split_lines())
        .select(*DOC_KEY_COLUMNS, F.posexplode("lines").alias("position", "line"))
        .withColumn("line", F.btrim("line", F.lit(WHITESPACE)))
        .filter(F.length("line") >= min_length)
        .withColumn("line", lowercased)
        .select(
            *DOC_KEY_COLUMNS,
            "position",
            *(
                F.xxhash64(F.lit(name), "line").alias(name)
                for name in LINE_HASH_COLUMNS
            ),
        ),
        "lines",
    )
    repeated_hashes = materialize(
        line_hashes.groupBy(LINE_HASH_COLUMNS)
        .agg(
            F.count_distinct("doc").alias("documents"),
            F.min("doc").alias("first_doc"),
            F.count("*").alias("lines"),
        )
        .filter(F.col("documents") >= min_documents),
        "repeated-lines",
    )
    duplicate_lines = salted_join(
        line_hashes, repeated_hashes, LINE_HASH_COLUMNS, F.col("lines")
    )
    if keep_first:
        duplicate_lines = duplicate_lines.filter("doc != first_doc")
    return duplicate_lines.groupBy(*DOC_KEY_COLUMNS).agg(
        F.collect_set("position").alias("positions")
    )


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _rebuild_text(dropped_positions: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), dropped_positions
        )
        return F.array_join(
            F.transform(remaining_positions, lambda position: lines[position]), "\n"
        )

    return F.when(dropped_positions.isNull(), F.col("text")).otherwise(
        evaluate_once(_split_lines(), join_remaining_lines)
    )
