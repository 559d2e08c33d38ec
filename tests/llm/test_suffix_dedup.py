import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from orderlens.llm import queries, suffix_anchors, suffix_splitters
from orderlens.llm.documents import select_with_doc_key, text_bytes
from orderlens.llm.suffix_dedup import find_repeated_spans
from orderlens.llm.suffix_sort import multikey_quicksort
from orderlens.llm.suffix_splitters import partition_suffixes, sample_splitters
from orderlens.session import session_settings
from tests.llm.corpora import (
    frame,
    edge_case_documents,
    random_text,
    rank,
    read_documents,
    count_by_columns,
    with_extra_columns,
)


def reference_suffix_dedup(documents, min_length):
    """Return the ID, removed spans and remaining bytes for each input row."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        {row[:2] for row in documents}, key=lambda row: rank(row[0])
    ):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                removal_mask[start : start + min_length] = b"x" * min_length
            seen.add(data[start : start + min_length])
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        results[doc_id, text] = (
            doc_id,
            spans,
            bytes(
                byte for byte, is_removed in zip(data, removal_mask) if not is_removed
            ),
        )
    return [results[row[:2]] for row in documents]


def run_suffix_dedup(docs, *options):
    rows = find_repeated_spans(docs, *options).collect()
    return Counter(
        (row.doc_id, tuple(map(tuple, row.removed)), bytes(row.kept_bytes))
        for row in rows
    )


@pytest.mark.parametrize("count", [0, 1, 2, 3000])
def test_multikey_quicksort(count):
    rows = np.random.default_rng(count).choice(
        np.array([0, 255], np.uint8), (count, 24), p=[0.95, 0.05]
    )
    assert list(map(bytes, rows[multikey_quicksort(rows)])) == sorted(map(bytes, rows))


@pytest.mark.parametrize(
    "length, passes, bucket_size, broadcast",
    [
        (100, 2, 7, 1000),
        (13, 1, 40, 1000),
        (1, 1, 1000, 1000),
        (100, 1, 7, 6),
        (13, 1, 40, 1),
    ],
)
def test_finds_repeated_spans_across_chunk_and_bucket_boundaries(
    spark, monkeypatch, length, passes, bucket_size, broadcast
):
    monkeypatch.setattr(suffix_anchors, "CHUNK_BYTES", 300)
    monkeypatch.setattr(suffix_splitters, "MAX_BROADCAST", broadcast)
    rng = random.Random(length)
    passage = random_text("common", 60)

    def random_segment():
        size = rng.randint(length - 1, length + 30)
        start = rng.randint(0, 60)
        noise = "".join(rng.choices("ab\x00", weights=[9, 1, 1], k=size))
        return rng.choice(
            [
                passage[start : start + size],
                passage[:length],
                "xy" * size,
                noise,
                random_text(size, 5),
            ]
        )

    documents = [
        (doc_id, "".join(random_segment() for _ in range(4)), "a")
        for doc_id in rng.sample(range(-50, 500), 60)
    ]
    actual = run_suffix_dedup(frame(spark, documents), length, passes, bucket_size)
    assert actual == Counter(reference_suffix_dedup(documents, length))


def test_buckets_are_bounded_and_independent_of_broadcast_limit(spark, monkeypatch):
    documents = [
        (doc_id, f"{random_text(doc_id, 80)} {random_text('common', 40)}", "a")
        for doc_id in range(-50, 50)
    ]
    texts = select_with_doc_key(
        frame(spark, documents), text=text_bytes()
    ).sortWithinPartitions("doc")
    splitters = sample_splitters(texts, window=100, passes=1, bucket_size=10)

    def collect_bucket_assignments():
        return Counter(
            tuple(map(str, row))
            for row in partition_suffixes(texts, splitters, 100, 0, 1).collect()
        )

    expected = collect_bucket_assignments()
    monkeypatch.setattr(suffix_splitters, "MAX_BROADCAST", 4)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert splitters.count() > 100 and collect_bucket_assignments() == expected
    assert (
        max(
            Counter(
                row[-1] for row in expected.elements() if "None" not in row
            ).values()
        )
        == 10
    )


def test_edge_cases_match_brute_force(spark):
    documents = [*edge_case_documents(), (50, "=" * 400_000, "a")]
    docs = with_extra_columns(frame(spark, documents), "removed")
    assert run_suffix_dedup(docs) == Counter(reference_suffix_dedup(documents, 100))


def test_removed_span_can_split_multibyte_character(spark):
    result = find_repeated_spans(
        with_extra_columns(frame(spark, [(1, "abcé", "a"), (2, "abcè!", "a")])), 4, 1
    )
    assert set(count_by_columns(result, "doc_id", "kept_text")) == {
        (1, "abcé"),
        (2, "�!"),
    }


def test_stored_documents_match_brute_force(spark, medium_data):
    expected = []
    for doc_id, spans, kept_bytes in reference_suffix_dedup(
        read_documents(medium_data), 100
    ):
        removed_length = sum(end - start for start, end in spans)
        expected.append(
            (
                doc_id,
                len(kept_bytes) + removed_length,
                removed_length,
                len(spans),
                sha256(kept_bytes).hexdigest(),
            )
        )
    assert sorted(queries.repeated_spans(spark, medium_data).collect()) == sorted(
        expected
    )


def test_empty_table(spark):
    assert not run_suffix_dedup(frame(spark, []))
