"""Tests for physical plan properties that affect performance at scale."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from orderlens import Tables, read_shop
from orderlens.catalog import all_queries
from orderlens.measures import sold_orders
from orderlens.operators import ordered
from orderlens.operators.frames import skew_join
from orderlens.operators.graph import symmetrize_edges, partition_edges, page_rank_step
from orderlens.plans.layout import write_clustered_tables
from orderlens.session import session_settings
from tests.compare import rows

LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture
def half_on_one_key(spark):
    return spark.range(0, 100_000, numPartitions=8).withColumn(
        "key", F.col("id") * (F.col("id") % 2)
    )


@pytest.mark.parametrize(
    "name", ["top_customers_by_state", "top_products_by_state", "second_order_curve"]
)
def test_rank_filters_run_before_shuffle(spark, small_data, plan_of, as_if_large, name):
    assert re.search(
        r"(rank\(.*\)|row_number\(\)), \d+, Partial",
        plan_of(all_queries()[name](spark, small_data)),
    )


@pytest.mark.parametrize(
    "name",
    [
        "top_products",
        "top_customers_by_state",
        "revenue_cube",
        "revenue_reconciliation",
    ],
)
def test_large_tables_are_not_broadcast(spark, small_data, plan_of, as_if_large, name):
    assert not re.search(
        "Broadcast|Cartesian|Python", plan_of(all_queries()[name](spark, small_data))
    )


def test_rfm_scoring_avoids_window_functions(spark, small_data, plan_of):
    assert "Window" not in plan_of(
        all_queries()["rfm_segment_counts"](spark, small_data)
    )


def test_row_numbering_balances_skewed_group_with_one_shuffle(
    half_on_one_key, plan_of, monkeypatch
):
    monkeypatch.setattr(ordered, "ROWS_PER_RANGE", 5000)
    numbered_df = ordered.with_running_columns(
        half_on_one_key, ["id"], ["key"], place=ordered.place()
    )
    assert len(re.findall(r"\) Exchange\nInput .*\bid#", plan_of(numbered_df))) == 1
    partitions = rows(
        numbered_df.groupBy(F.spark_partition_id()).agg(F.count("*"), F.max("place"))
    )
    assert (
        max(last_row for _, _, last_row in partitions) == 50_000
        and max(size for _, size, _ in partitions) < 10_000
    )


def test_skew_join_splits_hot_key_when_joining_own_aggregate(
    half_on_one_key, plan_of, as_if_large
):
    result_df = skew_join(
        half_on_one_key, half_on_one_key.groupBy("key").count(), "key"
    ).agg(F.sum("count"), F.max("id"))
    assert rows(result_df) == [(50_000**2 + 50_000, 99_999)]
    assert "skew=true" in plan_of(result_df)


def test_page_rank_step_does_not_reshuffle_edges(spark, as_if_large):
    edges = symmetrize_edges(
        spark.range(1, 500).selectExpr("0L AS a", "id AS b", "1L AS weight")
    )
    nodes = spark.range(500).selectExpr("id AS node", "if(id = 0, 4L, 1L) AS lanes")
    salted_edges = partition_edges(edges, nodes).persist()
    assert salted_edges.filter("node = 0").select("lane").distinct().count() == 4
    state = nodes.withColumns(
        dict.fromkeys(["strength", "score", "last_score"], F.lit(1.0))
    )
    plan = (
        page_rank_step(salted_edges, state, 0.85, 1.0)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    salted_edges.unpersist()
    assert (
        "Exchange"
        not in plan[plan.index("SortMergeJoin") : plan.index("InMemoryTableScan")]
    )


def test_approx_best_sellers_preserves_scan_parallelism(spark, small_data, plan_of):
    assert "Coalesce" not in plan_of(
        all_queries()["approx_best_sellers"](spark, small_data)
    )


def test_bucketed_tables_join_without_shuffle(
    spark, example, tmp_path, plan_of, as_if_large
):
    for name in ("orders", "order_items"):
        getattr(example, name).write.bucketBy(4, "order_id").saveAsTable(
            f"bucketed_{name}", path=f"{tmp_path}/{name}"
        )
    bucketed = Tables(lambda table: spark.table(f"bucketed_{table.name}"))
    assert "Exchange" not in plan_of(sold_orders(bucketed))


def test_clustered_tables_enable_partition_pruning_and_data_skipping(
    spark, small_data, tmp_path, plan_of, as_if_large
):
    clustered = write_clustered_tables(read_shop(spark, small_data), str(tmp_path))
    date_range_plan = plan_of(
        clustered.orders_between(date(2025, 3, 9), date(2025, 4, 2))
    )
    assert re.search(
        r"PartitionFilters: .*order_month#\d+ >= 2025-03-01", date_range_plan
    )
    assert "EqualTo(customer_id,7)" in plan_of(clustered.orders_of_customer(7))
    for lookup_df, key in [
        (clustered.lines_of_order(7), "order_id"),
        (clustered.lines_of_product(7), "product_id"),
    ]:
        assert f"EqualTo({key},7)" in plan_of(lookup_df)
        by_file = spark.read.parquet(*lookup_df.inputFiles()).groupBy(
            "_metadata.file_name"
        )
        key_ranges = sorted(
            row[1:] for row in rows(by_file.agg(F.min(key), F.max(key)))
        )
        assert len(key_ranges) > 4 and all(
            prev[1] <= curr[0] for prev, curr in zip(key_ranges, key_ranges[1:])
        )
