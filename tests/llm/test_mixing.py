from collections import Counter, defaultdict

import pytest

from orderlens.llm import queries
from orderlens.llm.mixing import (
    build_cyclic_weights,
    mix_sources,
    plan_mix,
    allocate_by_water_filling,
)
from tests.llm.corpora import (
    frame,
    edge_case_documents,
    read_documents,
    count_by_columns,
    with_extra_columns,
)


def words(text):
    return len((text or "").encode().split())


def expected_targets(documents):
    sizes = Counter()
    for _, text, source in documents:
        sizes[source] += words(text)
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: index % 3 + 1 for index, source in enumerate(sources)}
    targets = {}
    while True:
        water_level = (sizes.total() - sum(targets.values())) / sum(weights.values())
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * water_level > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * water_level for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def assert_meets_targets(plan, documents):
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    assert len(plan) == len(documents)
    for source, target in expected_targets(documents).items():
        source_rows = by_source[source]
        assert [row.target for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )
        assert max(row.copies for row in source_rows) <= min(
            3, min(row.copies for row in source_rows) + 1
        )


@pytest.mark.parametrize(
    "budget, targets",
    [
        (1.0, [30, 330, 640, 0]),
        (0.03, [10, 10, 10, 0]),
        (9.0, [30, 330, 2400, 0]),
        (0.0, [0] * 4),
    ],
)
def test_excess_budget_is_redistributed_until_no_source_exceeds_cap(
    spark, budget, targets
):
    sources = spark.createDataFrame(
        [(10, 1.0), (110, 1.0), (800, 1.0), (80, 0.0)],
        "source_size long, weight double",
    )
    assert [
        row.target for row in allocate_by_water_filling(sources, budget, 3).collect()
    ] == pytest.approx(targets)


def test_stored_documents_meet_targets(spark, medium_data):
    assert_meets_targets(
        queries.source_mix(spark, medium_data).collect(), read_documents(medium_data)
    )


def test_edge_case_mix_matches_plan_after_repartitioning(spark):
    documents = edge_case_documents()
    docs = with_extra_columns(frame(spark, documents), "TARGET")
    weights = build_cyclic_weights(docs)
    plan = plan_mix(docs, weights).collect()
    assert_meets_targets(plan, documents)
    assert all(row.size == words(row.text) for row in plan)
    expected = Counter(
        (row.doc_id, row.text) for row in plan for _ in range(row.copies)
    )
    mixed_df = mix_sources(docs.repartition(5), weights)
    assert (
        mixed_df.columns == docs.columns
        and count_by_columns(mixed_df, "doc_id", "text") == expected
    )


def test_sample_depends_on_seed_and_excludes_unweighted_sources(spark):
    docs = frame(
        spark, [(doc_id, "two words", "ab"[doc_id % 2]) for doc_id in range(80)]
    )
    weights = spark.createDataFrame(
        [("a", 1.0), ("b", None), ("absent", 5.0)], "source string, weight double"
    )
    sample_a, sample_b = (
        count_by_columns(mix_sources(docs, weights, budget=0.25, seed=seed), "doc_id")
        for seed in (1, 2)
    )
    assert sample_a != sample_b and sample_a.total() == sample_b.total() == 20
    assert all(doc_id % 2 == 0 for (doc_id,) in sample_a)


def test_empty_table(spark):
    docs = frame(spark, [])
    assert plan_mix(docs, build_cyclic_weights(docs)).select("taken").collect() == []
