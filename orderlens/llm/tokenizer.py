"""Tokenize texts on executors using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from orderlens.llm.batches import Batches, rebatch_by_text_size
from orderlens.llm.documents import WHITESPACE

BATCH_BYTES = 4 << 20
BYTES_PER_ENCODE_CALL = 1 << 17
MEMORY_BYTES = 64 << 20
WORDS_PER_TEXT = 64
TOKEN_IDS_TYPE = pa.list_(pa.int32())
PUNCTUATION = ".,;:!?"
PROBE_WORDS = [
    "It's",
    "12",
    "naïve",
    "...",
    "\u0301x",
    "世界",
    *(f"end{mark}" for mark in PUNCTUATION),
]

SPACE, LETTER, MARK = 1, 2, 3
BYTE_CLASS_TABLE = bytes(
    SPACE * (byte in WHITESPACE)
    + LETTER * (byte in ascii_letters)
    + MARK * (byte in PUNCTUATION)
    for byte in map(chr, range(256))
)


class DocumentEncoder:
    """Encodes documents without special tokens and appends ``end_id`` to each.

    The tokenizer file is read on the driver, from ``folder`` or else ``$TOKENIZER_DIR``, so executors do not need
    a copy. If the tokenizer discards whitespace and splits punctuation from letters, a text's token ids are the
    concatenation of its words' ids. In that case each worker keeps a size-bounded cache of token ids per word and
    calls the library only on cache misses.
    """

    def __init__(self, file_name: str, end_id: int, folder: str | None = None):
        self.end_id = end_id
        self._definition = Path(
            folder or os.environ.get("TOKENIZER_DIR", ""), file_name
        ).read_text(encoding="utf-8")
        self._words = pa.array([], pa.binary())
        self._word_ids = pa.array([], TOKEN_IDS_TYPE)

    def encode(self, batches: Batches) -> Iterator[tuple[pa.RecordBatch, pa.ListArray]]:
        """Yield size-bounded batches with their token ids. The ``text`` column must be binary and non-null."""
        for batch in rebatch_by_text_size(batches, BATCH_BYTES):
            ids = (
                self._by_word(batch["text"])
                if self._works_by_word
                else self._directly(batch["text"])
            )
            offsets = ids.offsets.to_numpy()
            terminated_ids = np.insert(ids.values.to_numpy(), offsets[1:], self.end_id)
            yield batch, pa.ListArray.from_arrays(
                offsets + np.arange(len(offsets), dtype=np.int32), terminated_ids
            )
            pa.default_memory_pool().release_unused()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _works_by_word(self) -> bool:
        added_tokens = pa.array(
            [
                token.content
                for token in self._tokenizer.get_added_tokens_decoder().values()
            ],
            pa.binary(),
        )
        if (
            self._tokenizer.pre_tokenizer is None
            or split_words(added_tokens).values != added_tokens
        ):
            return False
        probes = pa.array(
            [sep + sep.join(PROBE_WORDS) + sep for sep in [*WHITESPACE, WHITESPACE]],
            pa.binary(),
        )
        return (
            self._directly(probes).values
            == self._directly(split_words(probes).values).values
        )

    @cached_property
    def _ends_word(self) -> np.ndarray:
        """Boolean mask, indexed by token id, of the tokens that have the end-of-word suffix."""
        vocabulary = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        mask = np.zeros(max(vocabulary.values()) + 1, bool)
        mask[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        return mask

    def _directly(self, texts: pa.Array) -> pa.ListArray:
        id_chunks = [pa.array([], TOKEN_IDS_TYPE)]
        for batch in rebatch_by_text_size(
            [pa.record_batch({"text": texts})], BYTES_PER_ENCODE_CALL
        ):
            decoded = [
                text.decode(errors="replace") for text in batch["text"].to_pylist()
            ]
            encodings = self._tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            )
            id_chunks.append(
                pa.array([encoding.ids for encoding in encodings], TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(id_chunks)

    def _in_bulk(self, words: pa.Array) -> pa.ListArray:
        """Encode alphabetic words by joining them into a few long texts, which halves the tokenization cost."""
        groups = pa.ListArray.from_arrays(
            [*range(0, len(words), WORDS_PER_TEXT), len(words)], words
        )
        ids = self._directly(pc.binary_join(groups, b" ")).values
        ends = np.flatnonzero(self._ends_word[ids.to_numpy()]) + 1
        return (
            pa.ListArray.from_arrays(np.append(0, ends), ids)
            if len(ends) == len(words)
            else self._directly(words)
        )

    def _by_word(self, texts: pa.Array) -> pa.ListArray:
        words = split_words(texts)
        dict_encoded = words.values.dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words, encoding and caching any cache misses."""
        while self._words.nbytes + self._word_ids.nbytes > MEMORY_BYTES:
            # Frequent words are cached early, so evict the newer half.
            half = len(self._words) // 2
            self._words, self._word_ids = self._words[:half], self._word_ids[:half]

        # Build the hash table on the few input words and probe it with the larger cache to keep the table small.
        hits = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[hits.drop_null().to_numpy()] = np.flatnonzero(hits.is_valid())
        misses = np.flatnonzero(cache_indices < 0)
        is_bulk_encodable = np.asarray(
            pc.match_substring_regex(words.take(misses).view(pa.string()), r"^\pL+$")
        )
        is_bulk_encodable = is_bulk_encodable & self._ends_word.any()
        bulk_idx = misses[is_bulk_encodable]
        direct_idx = misses[~is_bulk_encodable]
        cache_indices[np.append(bulk_idx, direct_idx)] = len(self._words) + np.arange(
            len(misses)
        )
        self._words, self._word_ids = (
            pa.concat_arrays(
                [self._words, words.take(bulk_idx), words.take(direct_idx)]
            ),
            pa.concat_arrays(
                [
                    self._word_ids,
                    self._in_bulk(words.take(bulk_idx)),
                    self._directly(words.take(direct_idx)),
                ]
            ),
        )
        return self._word_ids.take(cache_indices)


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split binary texts into words. Punctuation after a letter starts a new word, which reduces cardinality."""
    data = b" " + b" ".join(texts.to_pylist())
    byte_classes = np.frombuffer(
        data.translate(BYTE_CLASS_TABLE) + bytes([SPACE]), np.uint8
    )
    prev_class = byte_classes[:-1]
    next_class = byte_classes[1:]
    is_punct_boundary = (prev_class == LETTER) & (next_class == MARK)
    starts = np.flatnonzero(
        is_punct_boundary | (prev_class == SPACE) & (next_class != SPACE)
    )
    ends = np.flatnonzero(
        is_punct_boundary | (prev_class != SPACE) & (next_class == SPACE)
    )

    buffers = [
        np.append(0, np.cumsum(ends - starts)).astype(np.int32),
        data.translate(None, WHITESPACE.encode()),
    ]
    words = pa.Array.from_buffers(
        pa.binary(), len(starts), [None, *map(pa.py_buffer, buffers)]
    )
    text_starts = np.append(0, np.cumsum(pc.binary_length(texts).to_numpy() + 1))
    return pa.ListArray.from_arrays(np.searchsorted(starts, text_starts), words)
