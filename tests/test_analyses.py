"""Test additional analytics queries against hand-computed expected results."""

from datetime import date, timedelta

import pytest

from orderlens import read_feeds, read_shop
from orderlens.catalog import all_queries
from orderlens.feeds.attribution import revenue_by_state_at_sale
from tests.shops import feed_time, feed_record, worked_example, write_data

MINUTES_PER_DAY = 24 * 60


@pytest.fixture
def result_of(spark, tmp_path):
    def run_query(name, **tables):
        result = all_queries()[name](
            spark, write_data(tmp_path, **(tables or worked_example()))
        )
        return sorted(tuple(row.values()) for row in result.toArrow().to_pylist())

    return run_query


def daily_sales(quantities):
    """Build table rows in which one product, priced at 1, sells the given quantities on consecutive days."""
    return {
        "products": [(1, "Mug", "Home", "1.00"), (2, "Mat", "Sport", "1.00")],
        "orders": [
            (i, 1, date(2024, 1, 1) + timedelta(days=i), "completed")
            for i in range(len(quantities))
        ],
        "order_items": [
            (i, i, 1, quantity, "1.00") for i, quantity in enumerate(quantities)
        ],
    }


def test_second_order_curve_censors_customers_with_shorter_follow_up(result_of):
    curve = result_of("second_order_curve")
    assert [row[:2] for row in curve] == list(
        zip([0, 12, 56, 71, 76, 101, 135, 141, 152], range(9, 0, -1))
    )
    assert [row[2:4] for row in curve] == [
        (repeats, 1 - repeats) for repeats in (0, 1, 1, 0, 0, 1, 1, 0, 0)
    ]
    assert [row[4] for row in curve] == pytest.approx(
        [0, 1 / 8, 1 / 4, 1 / 4, 1 / 4, 7 / 16, 5 / 8, 5 / 8, 5 / 8]
    )


def test_revenue_outliers_use_trailing_28_day_baseline(result_of):
    days = result_of("daily_revenue_outliers", **daily_sales([10, 30] * 14 + [60]))
    assert days[1] == ("Home", date(2024, 1, 2), 30.0, 20.0, None, False) and days[27][
        4:
    ] == (None, False)
    # The z-score is (60 - 20) / sqrt(2800 / 27), using the baseline mean and standard deviation.
    assert days[28:] == [
        ("Home", date(2024, 1, 29), 60.0, pytest.approx(180 / 7), 3.9279, True)
    ]


def test_customer_flows_include_inactive_months(result_of):
    assert result_of("monthly_customer_flows") == [
        ("2024-01", 4, 0, 0, 0, 568.00, 0.0),
        ("2024-02", 2, 0, 0, 4, 129.85, 0.0),
        ("2024-03", 0, 0, 0, 2, 0.0, 0.0),
        ("2024-04", 2, 0, 0, 0, 120.00, 0.0),
        ("2024-05", 0, 0, 2, 2, 0.0, 90.00),
    ]


def test_abc_class_ends_when_cumulative_share_equals_threshold(result_of):
    classes = result_of(
        "product_abc_classes",
        products=[(i, "Mug", "Home", "1.00") for i in range(5)],
        orders=[(1, 1, "2024-01-01", "completed")],
        order_items=[
            (i, 1, i, quantity, "1.00")
            for i, quantity in [(0, 80), (1, 15), (2, 5), (3, -1), (99, 500)]
        ],
    )
    assert classes == [
        (0, 80.0, 1, 0.8, "A"),
        (1, 15.0, 2, 0.95, "B"),
        (2, 5.0, 3, 1.0, "C"),
        (3, -1.0, None, None, "none"),
        (4, 0.0, None, None, "none"),
    ]


def test_suspect_orders_flags_each_anomaly_type(result_of):
    data = worked_example()
    data["orders"] += [
        (114, 1, "2024-01-06", "cancelled"),
        (115, 99, "2024-01-06", "completed"),
    ]
    data["order_items"] += [(20, 114, 2, 2, "25.00"), (21, 114, 1, 2, "100.00")]
    data["order_items"] += [(22, 115, 77, 1, "5.00"), (23, 115, 77, 0, "5.00")]
    assert result_of("suspect_orders", **data) == [
        (106, "before_signup", 29.85),
        (107, "no_lines", 0.0),
        (108, "before_signup", 22.5),
        (114, "double_submit", 250.0),
        (115, "non_positive_line", 5.0),
        (115, "repeated_product", 5.0),
        (115, "unknown_customer", 5.0),
        (115, "unknown_product", 5.0),
    ]


def test_retention_by_age_excludes_immature_cohorts(result_of):
    assert result_of("retention_by_age") == [
        (0, 4, 10, 5, 50.0),
        (1, 4, 10, 1, 10.0),
        (2, 4, 10, 1, 10.0),
        (3, 3, 9, 1, 11.11),
        (4, 2, 8, 1, 12.5),
        (5, 1, 5, 0, 0.0),
    ]


def test_stock_target_meets_95_percent_service_level(result_of):
    # Over 20 periods, demand is 9 units in the first, 4 in the last two and 0 elsewhere. Negative lines are ignored.
    quantities = [9, *[0] * 15, -3, *[0] * 14, 4, 0]
    targets = result_of("product_stock_targets", **daily_sales(quantities))
    assert targets == [(1, 20, 17 / 20, 4, 9, 1), (2, 0, None, None, None, None)]


def test_location_history_tracks_return_moves_and_ignores_name_changes(result_of):
    def customer_record(record_id, minutes, name, city):
        return feed_record(record_id, minutes, 1, name, city, "North", "2024-01-05")

    history = result_of(
        "customer_location_history",
        customers=[(1, "Ana", "Alton", "North", "2024-01-05")],
        customer_feed=[
            customer_record(4, 30, "Anna", "Alton"),
            customer_record(1, 10, "Anna", "Alton"),
            customer_record(3, 20, "Anna", "Brook"),
            customer_record(2, 20, "Anna", "Cove"),
        ],
    )
    assert history == [
        (1, 1, "Alton", "North", None, feed_time(20)),
        (1, 2, "Brook", "North", feed_time(20), feed_time(30)),
        (1, 3, "Alton", "North", feed_time(30), None),
    ]


def test_list_price_is_resolved_as_of_first_line_version(result_of):
    lines = [(1, 5, 1, 7), (2, 10, 2, 7), (3, 20, 1, 7), (4, 20, 3, 8)]
    prices = result_of(
        "list_price_at_sale",
        products=[(7, "Mug", "Home", "10.00")],
        product_feed=[feed_record(1, 10, 7, "Mug", "Home", "8.00")],
        order_item_feed=[
            feed_record(i, minutes, line, 1, product, 2, "9.00")
            for i, minutes, line, product in lines
        ],
    )
    assert prices == [
        (1, 7, 9.0, 10.0, "stored", 2.0),
        (2, 7, 9.0, 8.0, "feed", -2.0),
        (3, 8, 9.0, None, "none", None),
    ]


def test_status_changes_ignore_unchanged_status(result_of):
    statuses = ["completed", "returned", "completed", "returned"]
    feed = [
        feed_record(i, i * MINUTES_PER_DAY, 1, 1, "2026-01-30", status)
        for i, status in enumerate(statuses)
    ]
    changes = result_of(
        "order_status_changes",
        orders=[(1, 1, "2026-01-30", "completed")],
        order_feed=[*feed, feed[1], feed_record(9, 0, 2, 1, "2026-01-30", "cancelled")],
    )
    assert changes == [
        ("2026-02", "completed", "returned", 2, 1, 3.0),
        ("2026-02", "returned", "completed", 1, 1, 3.0),
    ]


def test_delivery_quality_counts_late_out_of_order_and_replayed_records(result_of):
    def order_record(record_id, order_id, changed_minute, received_minute):
        return (
            record_id,
            order_id,
            1,
            "2026-01-31",
            "completed",
            feed_time(changed_minute),
            feed_time(received_minute),
        )

    feed = [
        order_record(1, 7, 10, 70),
        order_record(1, 7, 10, 70),
        order_record(2, 7, 0, 90),
        order_record(3, None, 0, 80),
    ]
    assert result_of("feed_delivery_quality", order_feed=feed) == [
        ("order_feed", date(2026, 1, 31), 4, 3, 2, 1, 5400)
    ]


def test_revenue_is_attributed_to_state_at_time_of_sale(spark, tmp_path):
    data_dir = write_data(
        tmp_path,
        customers=[(1, "Ana", "Alton", "North", "2024-01-05")],
        customer_feed=[feed_record(1, 0, 1, "Ana", "Cove", "South", "2024-01-05")],
        orders=[(1, 1, "2026-01-30", "completed"), (2, 1, "2026-01-31", "completed")],
        order_items=[(1, 1, 1, 1, "10.00"), (2, 2, 1, 1, "20.00")],
    )
    revenue_df = revenue_by_state_at_sale(
        read_shop(spark, data_dir), read_feeds(spark, data_dir)
    )
    assert sorted(revenue_df.collect()) == [
        ("North", "South", 1, 10.0),
        ("South", "South", 1, 20.0),
    ]
