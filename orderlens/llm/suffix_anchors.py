"""Select the suffixes of a sparse suffix array so that no repeat can be missed.

A *window* is any substring of the minimum repeat length. Its *anchor* (minimizer) is the position in its first three
quarters whose bytes have the smallest hash. The anchor depends only on the window's content, so equal windows have
their anchors at the same offset, and the suffixes that start there are neighbours in sorted order. Adjacent windows
usually share an anchor (about 39 do, for 100-byte windows). A single row represents them all and holds their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from orderlens.llm.batches import (
    HASH_MULTIPLIER,
    Batches,
    iter_texts,
    numbers,
    find_run_boundaries,
)
from orderlens.llm.suffix_sort import WORD_BYTES, build_padded_rows

CHUNK_BYTES = 1 << 17

# ``context`` holds the bytes from ``start`` to ``end``, with the anchor at offset ``lead``. A row with a null
# context is a span that is already known to be a repeat.
SUFFIX_SCHEMA = "doc long, variant long, start int, end int, lead int, context binary"


@dataclass(frozen=True)
class TextChunk:
    """Text segments concatenated in corpus order. ``origins`` has one ``doc, variant, offset`` row per segment."""

    data: bytes
    bounds: np.ndarray
    origins: np.ndarray

    @classmethod
    def of(cls, segments: dict[tuple[int, int, int], bytes]) -> TextChunk:
        origins, texts = zip(*sorted(segments.items()))
        return cls(
            b"".join(texts),
            np.cumsum([0, *map(len, texts)]),
            np.array(origins, np.int64),
        )


@dataclass(frozen=True)
class SuffixBatch:
    """The anchors in a chunk, each with the start of its first window, the end of its last, and its pass number."""

    chunk: TextChunk
    starts: np.ndarray
    anchors: np.ndarray
    ends: np.ndarray
    passes: np.ndarray

    def __getitem__(self, index: np.ndarray) -> SuffixBatch:
        return SuffixBatch(
            self.chunk,
            self.starts[index],
            self.anchors[index],
            self.ends[index],
            self.passes[index],
        )

    def combined(self) -> tuple[SuffixBatch, pa.RecordBatch, pa.RecordBatch]:
        """Deduplicate by context within the chunk. Return the distinct suffixes, their rows, and duplicate span rows.

        This map-side combine keeps single-character runs and heavily duplicated texts from inflating the shuffle.
        """
        contexts = [
            self.chunk.data[start:end]
            for start, end in zip(self.starts.tolist(), self.ends.tolist())
        ]
        encoded = pa.array(contexts, pa.binary()).dictionary_encode()
        is_first = (
            np.diff(np.maximum.accumulate(encoded.indices.to_numpy()), prepend=-1) > 0
        )
        distinct = self[is_first]
        duplicates = self[~is_first]
        run_bounds = find_run_boundaries(
            np.cumsum(duplicates.starts >= np.roll(duplicates.ends, 1))
        )
        run_starts = duplicates.starts[run_bounds[:-1]]
        run_ends = duplicates.ends[run_bounds[1:] - 1]
        return (
            distinct,
            self._rows(
                distinct.starts, distinct.anchors, distinct.ends, encoded.dictionary
            ),
            self._rows(
                run_starts, run_starts, run_ends, pa.nulls(len(run_starts), pa.binary())
            ),
        )

    def scatter(self) -> np.ndarray:
        """Return a hash of each suffix's position in the corpus."""
        return _hash_position(*self._located(self.anchors))

    def sort_keys(self, window: int) -> np.ndarray:
        """Return fixed-width keys: the prefix, salted with a position hash so splitters can separate equal prefixes."""
        prefixes = build_padded_rows(
            np.frombuffer(self.chunk.data, np.uint8),
            self.anchors,
            self.ends - self.anchors,
            window,
        )
        return _build_sort_keys(prefixes, self.scatter())

    def _located(
        self, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        segment_indices = (
            np.searchsorted(self.chunk.bounds, positions, side="right") - 1
        )
        doc, variant, offset = self.chunk.origins[segment_indices].T
        return doc, variant, offset + positions - self.chunk.bounds[segment_indices]

    def _rows(
        self,
        starts: np.ndarray,
        anchors: np.ndarray,
        ends: np.ndarray,
        contexts: pa.Array,
    ) -> pa.RecordBatch:
        doc, variant, start = self._located(starts)
        span_columns = {
            "start": start,
            "end": start + ends - starts,
            "lead": anchors - starts,
        }
        int32_columns = {
            name: column.astype(np.int32) for name, column in span_columns.items()
        }
        return pa.record_batch(
            {"doc": doc, "variant": variant, **int32_columns, "context": contexts}
        )


def count_anchor_candidates(window: int) -> int:
    """Return the number of positions in a window that can be its anchor."""
    return window - max(window // 4, 1) + 1


def iter_anchored_suffixes(
    batches: Batches, window: int, passes: int
) -> Iterator[SuffixBatch]:
    """Yield the suffixes for all windows in ``doc, variant, text`` rows. Equal windows are assigned the same pass."""
    num_candidates = count_anchor_candidates(window)
    min_suffix_bytes = window - num_candidates + 1
    hashed_bytes = min(min_suffix_bytes, WORD_BYTES)
    for chunk in _iter_chunks(batches, window):
        size = len(chunk.data)
        ngrams = np.ndarray(
            size, "<u8", chunk.data + bytes(WORD_BYTES), strides=1
        ) << np.uint64(8 * (WORD_BYTES - hashed_bytes))
        # Pack the position into the low 32 bits to break ties leftmost and to recover the position of each minimum.
        packed_hashes = ngrams * HASH_MULTIPLIER & np.uint64(
            0xFFFFFFFF << 32
        ) | np.arange(size, dtype=np.uint64)
        anchors = _sliding_minima(packed_hashes, num_candidates)[
            : size - window + 1
        ].astype(np.int32)
        anchors[(chunk.bounds[1:-1, None] - np.arange(1, window)).ravel()] = -1

        run_bounds = find_run_boundaries(anchors)
        within_segment = anchors[run_bounds[:-1]] >= 0
        starts = run_bounds[:-1][within_segment]
        ends = run_bounds[1:][within_segment] + window - 1
        anchors = anchors[starts]
        content_hash = (
            ngrams[anchors] * HASH_MULTIPLIER
            + ngrams[anchors + min_suffix_bytes - hashed_bytes]
        ) * HASH_MULTIPLIER
        yield SuffixBatch(
            chunk,
            starts,
            anchors,
            ends,
            (content_hash >> np.uint64(33)).astype(np.int32) % passes,
        )


def unpack_contexts(
    rows: pa.RecordBatch, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the context buffer of suffix rows, each anchor's offset in that buffer, and each suffix's prefix."""
    _, offsets_buffer, data = rows["context"].buffers()
    data = np.frombuffer(data, np.uint8)
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(rows) + 1, rows["context"].offset * 4
    )
    anchors = offsets[:-1] + numbers(rows, "lead")
    return (
        data,
        anchors,
        build_padded_rows(data, anchors, offsets[1:] - anchors, window),
    )


def rebuild_sort_keys(rows: pa.RecordBatch, window: int) -> np.ndarray:
    """Recompute ``SuffixBatch.sort_keys`` from the rows, so that the keys need not be shuffled."""
    _, _, prefixes = unpack_contexts(rows, window)
    doc, variant, start, lead = (
        numbers(rows, name) for name in ("doc", "variant", "start", "lead")
    )
    return _build_sort_keys(prefixes, _hash_position(doc, variant, start + lead))


def _hash_position(
    doc: np.ndarray, variant: np.ndarray, position: np.ndarray
) -> np.ndarray:
    doc, variant, position = (
        column.astype(np.uint64) for column in (doc, variant, position)
    )
    mixed = ((doc * HASH_MULTIPLIER ^ variant) + position) * HASH_MULTIPLIER
    return (mixed ^ mixed >> np.uint64(32)) * HASH_MULTIPLIER


def _build_sort_keys(prefixes: np.ndarray, position_hashes: np.ndarray) -> np.ndarray:
    keys = np.hstack(
        [prefixes, position_hashes.astype(">u8").view(np.uint8).reshape(-1, WORD_BYTES)]
    )
    return keys.view(f"S{keys.shape[1]}").ravel()


def _iter_chunks(batches: Batches, window: int) -> Iterator[TextChunk]:
    """Yield text chunks, splitting long texts into overlapping segments so that each window lies in exactly one."""
    segments, size = {}, 0
    for batch in batches:
        for doc, variant, text in zip(
            numbers(batch, "doc"), numbers(batch, "variant"), iter_texts(batch)
        ):
            for offset in range(0, len(text) - window + 1, CHUNK_BYTES):
                segment = segments[doc, variant, offset] = text[
                    offset : offset + CHUNK_BYTES + window - 1
                ]
                size += len(segment)
                if size >= CHUNK_BYTES:
                    yield TextChunk.of(segments)
                    segments, size = {}, 0
    if segments:
        yield TextChunk.of(segments)


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
