"""Test the output of batch jobs, including their behaviour on reruns."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from orderlens import read_feeds, read_shop
from orderlens.catalog import all_queries, get_equivalent_sql
from orderlens.customers.cohorts import unpivot_cohort_matrix
from orderlens.model import TABLES
from orderlens.plans import exchange, layout, load, marts, refresh, reporting
from orderlens.quality.constraints import validate
from orderlens.sources.releases import current_release
from tests.compare import assert_same_table, duckdb_result, rows, sorted_rows
from tests.shops import make_shop, feed_record, worked_example, write_data


def expected(data_dir, query_name):
    return duckdb_result(data_dir, get_equivalent_sql(all_queries()[query_name]))


def content(shop):
    return [(shop[table].dtypes, sorted_rows(shop[table])) for table in TABLES]


def test_validate_reports_each_constraint_violation(spark, tmp_path):
    data = worked_example()
    data["customers"] += [
        data["customers"][0],
        (11, "Kim", None, "North", "2024-01-01"),
    ]
    data["orders"].append((114, 99, "2024-06-01", "pending"))
    assert sorted_rows(
        validate(make_shop(spark, tmp_path, **data)).filter("violations > 0")
    ) == [
        ("customers", "not_null", "city", 1),
        ("customers", "primary_key", "customer_id", 1),
        ("orders", "foreign_key", "customer_id", 1),
        ("orders", "status_domain", "status", 1),
    ]


def test_load_overwrites_previous_load_and_quarantines_raw_rows(
    spark, awkward_data, tmp_path
):
    feed = [
        feed_record(1, 0, 7, 1, "2026-01-05", "completed"),
        feed_record(2, 5, 7, 1, "2026-01-05", "returned"),
        feed_record(3, 9, 7, 1, "2026-1-5", "Completed"),
        feed_record(4, 9, 8, None, "", "completed"),
        feed_record(5, 9, 9, 1, "2026-01-05", "pending"),
    ]
    output_dir = f"{tmp_path}/output"
    load.load_dataset(spark, awkward_data, output_dir)
    load.load_dataset(
        spark, write_data(tmp_path / "feeds", order_feed=feed), output_dir
    )
    loaded = read_shop(spark, output_dir)
    assert [loaded[table].dtypes for table in TABLES] == [
        list(table.types.items()) for table in TABLES
    ]
    assert (
        rows(loaded.orders) == [(7, 1, date(2026, 1, 5), "returned")]
        and loaded.customers.isEmpty()
    )
    quarantine = (
        current_release(spark, output_dir)
        .read("order_feed_quarantine")
        .orderBy("record_id")
        .toArrow()
    )
    rejected = [
        (*row, reason)
        for row, reason in zip(feed[2:], ["bad_date", "null_value", "bad_status"])
    ]
    assert [tuple(row.values()) for row in quarantine.to_pylist()] == rejected


def test_rejected_load_leaves_target_unchanged(spark, example, awkward_data, tmp_path):
    dirty_feeds = read_feeds(spark, awkward_data)
    report_df = load.replace_tables(dirty_feeds, str(tmp_path))
    assert {(row.accepted, row.rows_after) for row in report_df.collect()} == {
        (False, 0)
    }
    load.replace_tables(example, str(tmp_path))
    load.replace_tables(example.replacing(orders=dirty_feeds.orders), str(tmp_path))
    assert content(read_shop(spark, str(tmp_path))) == content(example)


def test_load_rejects_malformed_dates_and_casts_valid_ones(spark, tmp_path):
    feed = [
        feed_record(1, 0, 7, 1, "2026-1-5", "completed"),
        feed_record(2, 0, 8, 1, "2026-01-05", "completed"),
    ]
    target_dir = f"{tmp_path}/target"
    report_df = load.replace_tables(
        read_feeds(spark, write_data(tmp_path / "odd", order_feed=feed)), target_dir
    )
    assert rows(report_df.filter("table_name = 'orders'")) == [
        ("orders", 2, 1, False, 0)
    ]
    load.replace_tables(
        read_feeds(spark, write_data(tmp_path / "good", order_feed=feed[1:])),
        target_dir,
    )
    stored_df = spark.read.parquet(current_release(spark, target_dir).path("orders"))
    assert rows(stored_df) == [(8, 1, date(2026, 1, 5), "completed")]


def test_monthly_revenue_refresh_is_idempotent(spark, awkward_data, tmp_path):
    shop = read_shop(spark, awkward_data)
    feeds = read_feeds(spark, awkward_data)
    refresh.build_monthly_revenue(shop, str(tmp_path))
    refresh.refresh_monthly_revenue(shop, feeds, str(tmp_path))
    rerun_df = refresh.refresh_monthly_revenue(shop, feeds, str(tmp_path))
    assert_same_table(rerun_df, expected(awkward_data, "refresh_monthly_revenue"))


def test_unknown_report_is_rejected(spark, example_data, tmp_path):
    with pytest.raises(ValueError, match="weekly_revenue"):
        reporting.write_reports(spark, example_data, str(tmp_path), ["weekly_revenue"])


def test_dashboard_refresh_raises_on_missing_dataset(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        reporting.refresh_dashboard(spark, f"{tmp_path}/nowhere", f"{tmp_path}/output")


def test_clustered_lookups_match_source_table_filters(spark, awkward_data, tmp_path):
    shop = read_shop(spark, awkward_data)
    clustered = layout.write_clustered_tables(shop, str(tmp_path))
    date_range = date(2024, 3, 15), date(2024, 9, 15)
    lookups = [
        (
            clustered.orders_between(*date_range),
            shop.orders.filter(F.col("order_date").between(*date_range)),
        ),
        (clustered.orders_of_customer(1), shop.orders.filter("customer_id = 1")),
        (clustered.lines_of_order(2), shop.order_items.filter("order_id = 2")),
        (clustered.lines_of_product(2), shop.order_items.filter("product_id = 2")),
    ]
    for actual_df, expected_df in lookups:
        assert sorted_rows(actual_df) == sorted_rows(expected_df) != []


def test_order_line_mart_is_partitioned_by_month(spark, example, tmp_path):
    for _ in range(2):
        assert marts.write_order_line_mart(example, str(tmp_path)).count() == 13
    table_path = current_release(spark, str(tmp_path)).path(marts.ORDER_LINES_TABLE)
    february_df = spark.read.parquet(f"{table_path}/order_month=2024-02-01")
    assert sorted_rows(february_df.select("order_item_id")) == [(5,), (7,)]


def test_csv_round_trip_is_lossless(spark, awkward_data, tmp_path):
    shop = read_shop(spark, awkward_data)
    exchange.export_csv(shop, str(tmp_path))
    assert content(exchange.reload_csv(spark, str(tmp_path))) == content(shop)


def test_export_with_missing_rows_is_not_published(
    spark, example, tmp_path, monkeypatch
):
    original_write = exchange.write_csv
    monkeypatch.setattr(
        exchange,
        "write_csv",
        lambda table, df, path: original_write(table, df.offset(1), path),
    )
    with pytest.raises(exchange.ExportError):
        exchange.export_csv(example, str(tmp_path))
    assert current_release(spark, str(tmp_path)).tables == {}
