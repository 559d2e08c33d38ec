"""Test encoding, token files and packing against the tokenizers library's output for whole texts."""

import os
import random
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import orc
from tokenizers import Tokenizer

from orderlens.llm import queries, tokenizer
from orderlens.llm.packing import (
    decompose_document_lengths,
    pack_sequences,
    write_length_buckets,
)
from orderlens.llm.queries import TOKENIZER_FILE
from orderlens.llm.token_files import read_tokens, write_tokens
from orderlens.llm.tokenizer import DocumentEncoder
from orderlens.session import session_settings
from tests.llm.corpora import (
    frame,
    edge_case_documents,
    random_text,
    rank,
    read_documents,
    with_extra_columns,
)


def reference_token_ids(texts, eos_id, tokenizer_file=TOKENIZER_FILE):
    reference_tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], tokenizer_file))
    )
    return [
        [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        for text in texts
    ]


def token_ids_to_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def expected_chunks(documents, max_length):
    for (doc_id, _, _), ids in zip(
        documents, reference_token_ids([row[1] for row in documents], 2)
    ):
        start = 0
        while start < len(ids):
            length = min(max_length, 1 << (len(ids) - start).bit_length() - 1)
            yield doc_id, start, length, len(ids), token_ids_to_bytes(
                ids[start : start + length]
            )
            start += length


@pytest.mark.parametrize("vocabulary", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_token_ids_are_independent_of_batching_and_word_cache(monkeypatch, vocabulary):
    monkeypatch.setattr(tokenizer, "BATCH_BYTES", 500)
    monkeypatch.setattr(tokenizer, "MEMORY_BYTES", 3000)
    rng = random.Random(1)
    fragments = [
        *" \t\n\r\x0b\x0c\x1c\x85 ́̌\x00aJΣİ1.,!'世",
        "'s",
        "word",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(1500)]
    encoded = DocumentEncoder(vocabulary, 7).encode(
        [pa.record_batch({"text": pa.array(texts).cast(pa.binary())})]
    )
    assert [
        ids for _, id_lists in encoded for ids in id_lists.to_pylist()
    ] == reference_token_ids(texts, 7, vocabulary)


def test_edge_cases_round_trip_through_token_files(spark, tmp_path):
    documents = edge_case_documents()
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_tokens(
            with_extra_columns(frame(spark, documents), "tokens"),
            DocumentEncoder(TOKENIZER_FILE, 1),
            str(tmp_path),
        )
    stored = read_tokens(spark, str(tmp_path)).orderBy("start").collect()

    expected = zip(
        [row[0] for row in documents],
        map(tuple, reference_token_ids([row[1] for row in documents], 1)),
    )
    assert Counter((row.doc_id, tuple(row.tokens)) for row in stored) == Counter(
        expected
    )
    assert [row.start for row in stored] == [
        0,
        *accumulate(len(row.tokens) for row in stored),
    ][:-1]
    files = sorted((tmp_path / "documents").glob("*.orc"))
    file_doc_ids = [
        doc_id
        for file in files
        for doc_id in orc.read_table(file)["doc_id"].to_pylist()
    ]
    assert len(files) > 1 and file_doc_ids == [row.doc_id for row in stored] == sorted(
        file_doc_ids, key=rank
    )


def test_stripes_are_read_in_parallel_and_bloom_filters_skip_rows(spark, tmp_path):
    docs = frame(spark, [(2 * i, random_text(i, 10), "a") for i in range(20_000)])
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        write_tokens(
            docs,
            DocumentEncoder(TOKENIZER_FILE, 1),
            str(tmp_path),
            stripe_bytes=1 << 16,
        )
    (file,) = (tmp_path / "documents").glob("*.orc")
    assert orc.ORCFile(file).nstripes > 2 and orc.ORCFile(file).row_index_stride == 1000

    def count_scanned_rows(doc_id):
        lookup_df = spark.read.orc(str(file)).filter(f"doc_id = {doc_id}")
        lookup_df.collect()
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert 0 < count_scanned_rows(10_000) <= 1000 and count_scanned_rows(10_001) == 0
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "64k"}):
        assert (
            read_tokens(spark, str(tmp_path))
            .selectExpr("spark_partition_id()")
            .distinct()
            .count()
            > 2
        )


def test_stored_document_token_files_match_reference(spark, small_data):
    documents = sorted(read_documents(small_data))
    id_lists = reference_token_ids([row[1] for row in documents], 1)
    offsets = accumulate(map(len, id_lists), initial=0)
    expected = [
        (row[0], offset, len(ids), zlib.crc32(token_ids_to_bytes(ids)))
        for row, offset, ids in zip(documents, offsets, id_lists)
    ]
    assert sorted(queries.token_files(spark, small_data).collect()) == expected


def test_lengths_are_decomposed_into_powers_of_two():
    row_indices, lengths = decompose_document_lengths(
        np.array([21, 1, 8]), np.array([8, 4, 2, 1])
    )
    assert list(zip(row_indices, lengths)) == [
        (0, 8),
        (0, 8),
        (0, 4),
        (0, 1),
        (1, 1),
        (2, 8),
    ]


def test_edge_cases_are_packed_without_token_loss(spark, tmp_path):
    documents = edge_case_documents()
    sequences = pack_sequences(
        with_extra_columns(frame(spark, documents), "length"),
        DocumentEncoder(TOKENIZER_FILE, 2),
        256,
    )
    packed = sequences.orderBy("sequence_id").collect()
    assert Counter((*row[1:5], bytes(row.tokens)) for row in packed) == Counter(
        expected_chunks(documents, 256)
    )
    assert [row.sequence_id for row in packed] == list(range(len(packed)))
    lengths = [row.length for row in packed]
    assert lengths == sorted(lengths, reverse=True)

    write_length_buckets(sequences, str(tmp_path / "packed"))
    assert {
        partition_dir.name for partition_dir in (tmp_path / "packed").glob("length=*")
    } == {f"length={n}" for n in lengths}


def test_stored_document_chunks_match_reference(spark, small_data):
    chunks_df = queries.packed_pieces(spark, small_data).select(
        "doc_id", "start", "length", "doc_tokens", "ids_crc32"
    )
    expected = expected_chunks(read_documents(small_data), 4096)
    assert sorted(chunks_df.collect()) == sorted(
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected
    )


def test_empty_table(spark, tmp_path):
    write_tokens(frame(spark, []), DocumentEncoder(TOKENIZER_FILE, 1), str(tmp_path))
    assert read_tokens(spark, str(tmp_path)).collect() == []
    assert (
        pack_sequences(frame(spark, []), DocumentEncoder(TOKENIZER_FILE, 2)).collect()
        == []
    )
