"""Find repeated windows among the suffixes of one bucket.

Two windows with their anchors at the same offset are equal if they match both after and before the anchor.
The suffix order and its longest common prefix (LCP) array check the first condition for every offset, and the same
structure over the reversed bytes before the anchors checks the second.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from orderlens.llm.batches import numbers, find_run_boundaries
from orderlens.llm.suffix_anchors import count_anchor_candidates, unpack_contexts
from orderlens.llm.suffix_sort import (
    common_prefix_lengths,
    multikey_quicksort,
    build_padded_rows,
    compute_lcp_array,
)

# Each row is a repeated span, or the first occurrence in a bucket of a ``window`` that may also occur in other buckets.
MATCH_SCHEMA = "doc long, variant long, start int, end int, window binary"


class CommonPrefixIndex:
    """LCP index that groups strings by their prefix of any given length."""

    def __init__(self, rows: np.ndarray, order: np.ndarray):
        self._shared = compute_lcp_array(rows[order])
        self._places = np.argsort(order)

    def prefix_classes(self, length: int, indices: np.ndarray) -> np.ndarray:
        return np.cumsum(self._shared < length)[self._places[indices]]


def find_repeats_in_bucket(
    bucket: pa.RecordBatch, splitters: list[np.ndarray], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the matches among a bucket's suffix rows. ``splitters`` holds the bytes of each adjacent splitter."""
    data, anchors, prefixes = unpack_contexts(bucket, window)

    # A suffix is a candidate only if a neighbour or a splitter matches its first window from the anchor to the end.
    order = multikey_quicksort(prefixes)
    prefixes = prefixes[order]
    lcp = compute_lcp_array(prefixes)
    splitter_lcp = np.zeros(len(prefixes), np.int64)
    for splitter in splitters:
        splitter_lcp = np.maximum(
            splitter_lcp, common_prefix_lengths(prefixes, splitter[: prefixes.shape[1]])
        )
    max_lcp = np.maximum.reduce([lcp, np.roll(lcp, -1), splitter_lcp])
    candidates = np.flatnonzero(max_lcp >= window - numbers(bucket, "lead")[order])

    doc, variant, start, end, lead = (
        numbers(bucket, name)[order[candidates]]
        for name in ("doc", "variant", "start", "end", "lead")
    )
    corpus_order = np.lexsort([start + lead, variant, doc])
    doc, variant, start, end, lead, candidates = (
        column[corpus_order] for column in (doc, variant, start, end, lead, candidates)
    )
    position, anchors, splitter_lcp = (
        start + lead,
        anchors[order[candidates]],
        splitter_lcp[candidates],
    )
    # Dense rank in corpus order. Duplicate rows tie, so none counts as an earlier occurrence of another.
    ranks = np.searchsorted(
        find_run_boundaries(doc, variant, position), np.arange(len(doc)), side="right"
    )

    forward_index = CommonPrefixIndex(prefixes[candidates], np.argsort(candidates))
    reversed_leads = build_padded_rows(
        data[::-1], len(data) - anchors, lead, count_anchor_candidates(window)
    )
    backward_index = CommonPrefixIndex(
        reversed_leads, multikey_quicksort(reversed_leads)
    )

    # All windows of a suffix contain its anchor, so the repeated ones merge into a single span.
    span_start = position.copy()
    span_end = position.copy()
    for offset in range(count_anchor_candidates(window)):
        eligible = np.flatnonzero(
            (lead >= offset) & (end - position >= window - offset)
        )
        window_keys = forward_index.prefix_classes(
            window - offset, eligible
        ) << 32 | backward_index.prefix_classes(offset, eligible)
        _, first_indices, group_ids = np.unique(
            window_keys, return_index=True, return_inverse=True
        )
        first_indices = eligible[first_indices]
        duplicates = eligible[ranks[eligible] > ranks[first_indices][group_ids]]
        span_start[duplicates] = position[duplicates] - offset
        span_end[duplicates] = np.maximum(
            span_end[duplicates], position[duplicates] - offset + window
        )

        unresolved = first_indices[splitter_lcp[first_indices] >= window - offset]
        if len(unresolved):
            window_bytes = [
                data[data_offset : data_offset + window].tobytes()
                for data_offset in anchors[unresolved] - offset
            ]
            window_starts = position[unresolved] - offset
            yield findings(
                doc[unresolved],
                variant[unresolved],
                window_starts,
                window_starts + window,
                window_bytes,
            )

    is_repeated = span_end > span_start
    yield findings(
        doc[is_repeated],
        variant[is_repeated],
        span_start[is_repeated],
        span_end[is_repeated],
    )


def findings(
    doc: np.ndarray,
    variant: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    windows: list[bytes] | None = None,
) -> pa.RecordBatch:
    window_array = (
        pa.array(windows, pa.binary()) if windows else pa.nulls(len(doc), pa.binary())
    )
    return pa.record_batch(
        {
            "doc": doc,
            "variant": variant,
            "start": start,
            "end": end,
            "window": window_array,
        }
    )
