from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from orderlens.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    sha256,
)
from tests.llm.corpora import (
    frame,
    edge_case_documents,
    rank,
    count_by_columns,
    with_extra_columns,
)

TEXT_VARIANTS = [
    (20, "a b c", "a"),
    (21, "a  b\nc", "a"),
    (22, "abc   ", "a"),
    (23, "ABC", "a"),
    (24, "a bc", "a"),
]
DOCUMENTS = (
    edge_case_documents()
    + TEXT_VARIANTS
    + [(doc_id, "one hot text", "a") for doc_id in range(100, 400)]
)


def groups(documents):
    by_content = defaultdict(list)
    for doc_id, text, _ in documents:
        by_content[b"".join((text or "").encode().split())].append((doc_id, text))
    return [
        sorted(group, key=lambda row: (-len(row[1] or ""), rank(row[0])))
        for group in by_content.values()
    ]


@pytest.mark.parametrize(
    "digest",
    [sha256, lambda content: F.length(content) % 7],
    ids=["sha256", "colliding"],
)
def test_edge_cases_match_brute_force(spark, digest):
    result = find_exact_duplicates(
        with_extra_columns(frame(spark, DOCUMENTS), "Kept"), digest=digest
    )
    expected = Counter(
        (*row, group[0][0], len(group), row == group[0])
        for group in groups(DOCUMENTS)
        for row in group
    )
    assert (
        count_by_columns(result, "doc_id", "text", "keep_id", "group_size", "kept")
        == expected
    )


def test_keeps_longest_variant_and_breaks_ties_by_smallest_id(spark):
    result = find_exact_duplicates(frame(spark, TEXT_VARIANTS))
    assert dict(list(count_by_columns(result, "doc_id", "keep_id"))) == {
        20: 21,
        21: 21,
        22: 21,
        23: 23,
        24: 24,
    }


def test_drop_duplicates_keeps_one_row_per_group(spark):
    deduplicated_df = drop_exact_duplicates(with_extra_columns(frame(spark, DOCUMENTS)))
    assert count_by_columns(deduplicated_df, "doc_id", "text") == Counter(
        group[0] for group in groups(DOCUMENTS)
    )


def test_empty_table(spark):
    assert find_exact_duplicates(frame(spark, [])).select("kept").collect() == []
