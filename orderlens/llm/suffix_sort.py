"""Sort the byte strings of one bucket, stored as zero-padded matrix rows."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

WORD_BYTES = 8


def build_padded_rows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, max_length: int
) -> np.ndarray:
    """Return slices of ``data`` as matrix rows, zero-padded to a multiple of the word size."""
    width = (max_length // WORD_BYTES + 1) * WORD_BYTES
    rows = sliding_window_view(
        np.concatenate([data, np.zeros(width, np.uint8)]), width
    )[starts]
    rows *= np.arange(width, dtype=np.int32) < lengths[:, None].astype(np.int32)
    return rows


def multikey_quicksort(rows: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows in ascending order (Bentley and Sedgewick, 1997).

    Each partition is split three ways on one word of a random pivot row. Only rows equal to the pivot advance to
    their next word, so a common prefix is read once. All partitions are split in one vectorised step. A partition
    is identified by its start offset, and rows are not moved until all positions are final.
    """
    words, n_rows = rows.view(">u8"), len(rows)
    positions = np.zeros(n_rows, np.int64)
    unsorted = np.random.default_rng(0).permutation(n_rows)
    partition, depth, pivots = (
        np.zeros(n_rows, np.int64),
        np.zeros(n_rows, np.int64),
        np.zeros(n_rows, np.uint64),
    )
    while len(unsorted):
        word = words[unsorted, depth].astype(np.uint64)
        pivots[partition] = word
        pivot = pivots[partition]
        less, equal = word < pivot, word == pivot
        n_less, n_equal = (
            np.bincount(partition[mask], minlength=n_rows)[partition]
            for mask in (less, equal)
        )
        partition += n_less * ~less + n_equal * ~(less | equal)
        depth += equal
        done = (np.bincount(partition)[partition] == 1) | (depth == words.shape[1])
        positions[unsorted[done]] = partition[done]
        unsorted, partition, depth = unsorted[~done], partition[~done], depth[~done]
    return np.argsort(positions)


def common_prefix_lengths(rows: np.ndarray, other_rows: np.ndarray) -> np.ndarray:
    """Return each row's common prefix length with the corresponding row of ``other_rows``, or with a single row."""
    mismatches = rows != other_rows
    # The last byte is always padding.
    mismatches[:, -1] = True
    return mismatches.argmax(axis=1)


def compute_lcp_array(sorted_rows: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) array of sorted rows. The first entry is 0."""
    lcp = np.zeros(len(sorted_rows), np.int64)
    lcp[1:] = common_prefix_lengths(sorted_rows[1:], sorted_rows[:-1])
    return lcp
