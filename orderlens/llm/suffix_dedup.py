"""Exact substring deduplication with a distributed sparse suffix array.

1. Tasks select anchor suffixes that cover all windows of the minimum length (``suffix_anchors``).
2. Sampled splitters range-partition the suffixes by prefix (``suffix_splitters``).
3. Each bucket is sorted with multikey quicksort and scanned for duplicate windows (``suffix_buckets``).
4. A window whose suffix ties with a splitter may also occur in another bucket, so it is compared across buckets.

Every match is verified by byte comparison; hashes only select and route the suffixes. The suffixes total about
3.5 times the input size, so they are sorted in multiple passes, each freeing its shuffle files before the next.
The input is scanned once per pass plus two more times, regardless of corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.batches import (
    SMALL_ARROW_BATCH_CONF,
    Batches,
    numbers,
    find_run_boundaries,
    rebatch_by_group,
)
from orderlens.llm.documents import (
    DOC_KEY_COLUMNS,
    document_key,
    select_with_doc_key,
    text_bytes,
    evaluate_once,
)
from orderlens.llm.joins import annotate_from_lookup
from orderlens.llm.suffix_buckets import MATCH_SCHEMA, findings, find_repeats_in_bucket
from orderlens.llm.suffix_splitters import (
    partition_suffixes,
    extract_bucket_boundaries,
    sample_splitters,
)
from orderlens.operators.frames import union_by_name
from orderlens.session import session_settings
from orderlens.sources.scratch import materialize

# Delete a query's shuffle files as soon as it finishes instead of waiting for garbage collection.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def find_repeated_spans(
    docs: DataFrame, min_length: int = 100, passes: int = 3, bucket_size: int = 100_000
) -> DataFrame:
    """Annotate documents with their ``removed`` UTF-8 byte spans and the remaining ``kept_bytes`` and ``kept_text``.

    A byte is removed if it is part of a ``min_length``-byte substring that also starts earlier in the input: in a
    document with a smaller id, or at a lower offset in the same text, including overlaps. Spans are maximal and
    sorted, with an inclusive ``start`` and exclusive ``end``. In ``kept_text``, partial characters become U+FFFD.

    More ``passes`` use less shuffle space but scan the input more often. ``bucket_size`` is the number of suffixes
    a task sorts at once, at about a kilobyte each. Neither affects the result.

    Null, empty and short texts have nothing removed. Duplicate rows are not deduplicated against each other, and
    different texts with the same id are ordered by hash. Texts are never truncated, and null ids sort last. Result
    columns overwrite input columns of the same name, other columns pass through, and empty input returns no rows.
    """
    if min(min_length, passes, bucket_size) < 1:
        raise ValueError("min_length, passes and bucket_size must be positive")
    # Map-side combining of suffixes depends on row order, so sort to keep task retries deterministic.
    texts = select_with_doc_key(docs, text=text_bytes()).sortWithinPartitions(
        *DOC_KEY_COLUMNS
    )
    with session_settings(
        docs.sparkSession, SHUFFLE_CLEANUP_CONF | SMALL_ARROW_BATCH_CONF
    ):
        splitters = sample_splitters(texts, min_length, passes, bucket_size)
        pass_dfs = (
            partition_suffixes(texts, splitters, min_length, pass_id, passes)
            for pass_id in range(passes)
        )
        matches = union_by_name(
            materialize(_search_buckets(bucketed, min_length), "repeats")
            for bucketed in pass_dfs
        )

    def build_result_columns(lookup_row: Column) -> dict[str, Column]:
        removed = F.coalesce(lookup_row["spans"], F.array())
        deduped = evaluate_once(text_bytes(), lambda text: _remove_spans(text, removed))
        return {
            "removed": removed,
            "kept_bytes": deduped.cast("binary"),
            "kept_text": F.make_valid_utf8(deduped),
        }

    spans = union_by_name(
        [matches.filter("window IS NULL"), _find_cross_bucket_repeats(matches)]
    ).drop("window")
    return annotate_from_lookup(
        docs, document_key(), _merge_overlapping_spans(spans), build_result_columns
    )


def _search_buckets(bucketed: DataFrame, window_size: int) -> DataFrame:
    def search_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "bucket"):
            for start, end in pairwise(find_run_boundaries(numbers(batch, "bucket"))):
                if suffixes := batch[start:end].drop_null():
                    yield from find_repeats_in_bucket(
                        suffixes,
                        extract_bucket_boundaries(batch[start:end]),
                        window_size,
                    )
            known_spans = batch.filter(batch["context"].is_null())
            yield findings(
                *(
                    numbers(known_spans, name)
                    for name in (*DOC_KEY_COLUMNS, "start", "end")
                )
            )

    return bucketed.mapInArrow(search_partition, MATCH_SCHEMA)


def _find_cross_bucket_repeats(matches: DataFrame) -> DataFrame:
    """Return candidate windows with an earlier occurrence in another bucket. A bucket emits a window at most once."""
    corpus_order = Window.partitionBy("window").orderBy(*DOC_KEY_COLUMNS, "start")
    candidates = matches.filter("window IS NOT NULL").withColumn(
        "rank", F.rank().over(corpus_order)
    )
    return candidates.filter("rank > 1").drop("rank")


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge adjacent and overlapping spans into a sorted ``spans`` array per document."""
    doc_window = Window.partitionBy(*DOC_KEY_COLUMNS).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.distinct()
        .withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("after_gap").over(doc_window))
        .groupBy(*DOC_KEY_COLUMNS, "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Concatenate the bytes outside ``spans`` into a string, which may not be valid UTF-8."""
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.octet_length(text))
    segments = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(text, start + 1, end - start).cast("string"),
    )
    return F.array_join(segments, "")
