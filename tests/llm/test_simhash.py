import random
from collections import Counter
from itertools import combinations
from math import comb

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from orderlens.llm import queries
from orderlens.llm.linking import add_component_leader
from orderlens.llm.simhash import (
    build_covering_masks,
    drop_near_duplicates,
    find_near_duplicates,
    fingerprint,
    link_fingerprints,
    split_oversized_buckets,
)
from tests.llm.corpora import (
    components,
    frame,
    edge_case_documents,
    random_text,
    rank,
    read_documents,
    count_by_columns,
    with_extra_columns,
)


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def reference_simhash_dedup(documents):
    fingerprints = [reference_simhash(text) for _, text, _ in documents]
    groups = components(
        len(fingerprints),
        lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= 4,
    )
    leaders = [
        min((documents[member][0] for member in group), key=rank) for group in groups
    ]
    return list(zip([row[0] for row in documents], fingerprints, leaders))


@pytest.mark.parametrize(
    "bit_order", [range(64), random.Random(1).sample(range(64), 64)]
)
@pytest.mark.parametrize("radius", range(5))
def test_masks_cover_all_bit_differences_within_radius(radius, bit_order):
    differences = np.array(
        [sum(bits) for bits in combinations([1 << bit for bit in range(64)], radius)],
        np.uint64,
    )
    for mask in np.array(build_covering_masks(radius, bit_order)).view(np.uint64):
        differences = differences[differences & mask != 0]
    assert len(differences) == 0


@pytest.mark.parametrize("words", [0, 1, 3, 4, 5, 400_000])
def test_fingerprints_of_short_and_very_long_texts(words):
    text = f" {random_text(words, words)}\n"
    assert fingerprint(text.encode(), 4) % 2**64 == reference_simhash(text)


@pytest.mark.parametrize("block_size", [3, 1000])
def test_finds_all_links_in_skewed_buckets_and_chains(spark, block_size):
    rng = random.Random(1)
    fingerprints = [rng.getrandbits(63) for _ in range(5)]
    for _ in range(250):
        parent = rng.choice(
            [fingerprints[0], fingerprints[-1], rng.choice(fingerprints)]
        )
        fingerprints.append(
            parent ^ sum(1 << bit for bit in rng.sample(range(63), rng.randint(1, 6)))
        )
    assert_finds_all_links(spark, sorted(set(fingerprints)), block_size)


def test_splitting_oversized_bucket_preserves_all_links(spark):
    rng = random.Random(1)
    mask = build_covering_masks(4)[0]
    unmasked_bits = [1 << bit for bit in range(63) if not mask >> bit & 1]
    fingerprints = sorted({sum(rng.sample(unmasked_bits, 7)) for _ in range(700)})
    members = spark.createDataFrame(
        [(0, node, len(fingerprints)) for node in fingerprints],
        "bucket long, node long, members long",
    )
    sub_buckets = (
        split_oversized_buckets(members, 4, block_size=20)
        .groupBy("bucket")
        .agg({"node": "collect_list"})
        .collect()
    )
    candidate_pairs = Counter(
        pair for _, nodes in sub_buckets for pair in combinations(sorted(nodes), 2)
    )
    similar_pairs = {
        (left, right)
        for left, right in combinations(fingerprints, 2)
        if (left ^ right).bit_count() <= 4
    }
    assert (
        similar_pairs
        and similar_pairs <= set(candidate_pairs)
        and candidate_pairs.total() < comb(len(fingerprints), 2) / 5
    )
    assert_finds_all_links(spark, fingerprints, block_size=20)


def assert_finds_all_links(spark, fingerprints, block_size):
    nodes = spark.createDataFrame(
        [(node, index) for index, node in enumerate(fingerprints)],
        "node long, first long",
    )
    nodes = nodes.selectExpr("*", "first % 7 + 1 AS documents")
    result = (
        add_component_leader(nodes, link_fingerprints(nodes, 4, block_size))
        .orderBy("first")
        .collect()
    )
    groups = components(
        len(fingerprints),
        lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= 4,
    )
    assert [row.leader for row in result] == list(map(min, groups))


def test_edge_cases_match_brute_force(spark):
    documents = edge_case_documents()
    docs = with_extra_columns(frame(spark, documents), "fingerprint")
    expected = reference_simhash_dedup(documents)
    actual = count_by_columns(
        find_near_duplicates(docs), "doc_id", "fingerprint", "component_id"
    )
    assert Counter(
        (doc_id, simhash % 2**64, leader)
        for doc_id, simhash, leader in actual.elements()
    ) == Counter(expected)
    leaders = Counter(
        (doc_id,) for doc_id, _, leader in set(expected) if doc_id == leader
    )
    assert count_by_columns(drop_near_duplicates(docs), "doc_id") == leaders


def test_stored_documents_match_brute_force(spark, medium_data):
    expected = [
        (doc_id, f"{simhash:016x}", leader)
        for doc_id, simhash, leader in reference_simhash_dedup(
            read_documents(medium_data)
        )
    ]
    assert sorted(
        queries.near_duplicates(spark, medium_data).drop("kept").collect()
    ) == sorted(expected)


def test_empty_table(spark):
    assert find_near_duplicates(frame(spark, [])).select("component_id").collect() == []
