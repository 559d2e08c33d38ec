from collections import Counter, defaultdict

import pytest

from orderlens.llm.line_dedup import drop_repeated_lines, find_repeated_lines
from tests.llm.corpora import (
    frame,
    edge_case_documents,
    rank,
    count_by_columns,
    with_extra_columns,
)

BOILERPLATE_DOCUMENTS = [
    (20, "All rights reserved\nall rights reserved\nnine char\nÉtat des lieux", "a"),
    (21, "own words here\n  ALL RIGHTS RESERVED\r\n\nnine char\nétat des lieux\n", "a"),
    (22, "all rights reserved", "a"),
]


def reference_line_dedup(documents, min_documents, keep_first):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ranks_by_line = defaultdict(set)
    for doc_id, text, _ in documents:
        for line in (text or "").split("\n"):
            doc_ranks_by_line[normalize(line)].add(rank(doc_id))

    def should_keep(doc_id, line):
        doc_ranks = doc_ranks_by_line[normalize(line)]
        return (
            len(normalize(line)) < 10
            or len(doc_ranks) < min_documents
            or keep_first
            and min(doc_ranks) == rank(doc_id)
        )

    for doc_id, text, _ in documents:
        lines = (text or "").split("\n")
        kept_lines = [line for line in lines if should_keep(doc_id, line)]
        yield doc_id, len(lines), len(lines) - len(kept_lines), text and "\n".join(
            kept_lines
        )


@pytest.mark.parametrize("min_documents, keep_first", [(2, True), (3, False)])
def test_edge_cases_match_brute_force(spark, min_documents, keep_first):
    many_lines = [f"this is line {i}" for i in range(60_000)]
    documents = [
        *edge_case_documents(),
        *BOILERPLATE_DOCUMENTS,
        (30, "\n".join(many_lines[::2]), "a"),
        (31, "\n".join(many_lines), "a"),
    ]
    docs = with_extra_columns(frame(spark, documents), "n_lines")
    result = find_repeated_lines(docs, min_documents, keep_first=keep_first)
    expected = Counter(reference_line_dedup(documents, min_documents, keep_first))
    assert (
        count_by_columns(result, "doc_id", "n_lines", "n_dropped", "kept_text")
        == expected
    )


def test_repeated_line_is_kept_only_in_first_document(spark):
    assert dict(
        list(
            count_by_columns(
                drop_repeated_lines(frame(spark, BOILERPLATE_DOCUMENTS)),
                "doc_id",
                "text",
            )
        )
    ) == {
        20: BOILERPLATE_DOCUMENTS[0][1],
        21: "own words here\n\nnine char\nétat des lieux\n",
        22: "",
    }


def test_empty_table(spark):
    assert find_repeated_lines(frame(spark, [])).select("n_dropped").collect() == []
