"""Data skew tests: a hot key with a third of the rows must be spread across tasks, even with AQE disabled."""

import pytest
from pyspark.sql import functions as F

from orderlens.llm import joins, queries
from orderlens.llm.exact_dedup import find_exact_duplicates

ROW_COUNT = 24_000


@pytest.fixture
def hot_rows(spark):
    return spark.range(0, ROW_COUNT, numPartitions=24).selectExpr(
        "id AS doc_id", "string(id * sign(id % 3)) AS text"
    )


def assert_balanced_tasks(result, size_column):
    partition_stats = (
        result.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max(size_column))
        .collect()
    )
    assert (
        sum(row[1] for row in partition_stats) == ROW_COUNT
        and max(row[2] for row in partition_stats) == ROW_COUNT / 3
    )
    assert max(row[1] for row in partition_stats) < ROW_COUNT / 8


def test_exact_dedup_spreads_hot_key_across_tasks(static_plans, hot_rows):
    assert_balanced_tasks(find_exact_duplicates(hot_rows), "group_size")


@pytest.mark.parametrize("query", [queries.exact_duplicates, queries.source_mix])
def test_unused_text_column_is_pruned_before_final_shuffle(
    spark, small_data, static_plans, query, capsys
):
    query(spark, small_data).explain("formatted")
    shuffles = [
        operator
        for operator in capsys.readouterr().out.split("\n\n")
        if ") Exchange\n" in operator
    ]
    assert shuffles and not any("text#" in operator for operator in shuffles)


@pytest.mark.parametrize("query", [queries.packed_pieces, queries.token_files])
def test_token_ids_are_shuffled_only_above_broadcast_threshold(
    spark, small_data, static_plans, query, capsys, monkeypatch
):
    broadcast_df = query(spark, small_data)
    monkeypatch.setattr(joins, "MAX_BROADCAST_TASKS", 0)
    shuffled_df = query(spark, small_data)
    for result in (broadcast_df, shuffled_df):
        result.explain()
        assert ("Exchange hashpartitioning" in capsys.readouterr().out) == (
            result is shuffled_df
        )
    assert sorted(broadcast_df.collect()) == sorted(shuffled_df.collect())
