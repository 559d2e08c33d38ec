"""Tests for the standard reports against hand-calculated expected results."""

from datetime import date

import pytest

from orderlens import read_shop
from orderlens.customers import activity, cohorts, rfm, spend
from orderlens.products import rankings
from orderlens.revenue import categories, statuses
from tests.compare import rows
from tests.shops import make_shop, worked_example


def test_top_products_does_not_merge_products_with_same_name(example):
    top_three = [
        ("Lamp", "Home", 6, 575.5),
        ("Mug", "Home", 7, 172.5),
        ("Pen", "Office", 2, 100.0),
    ]
    assert rows(rankings.top_products(example)) == [
        *top_three,
        ("Pen", "Office", 6, 59.85),
    ]
    assert rows(rankings.top_products(example, n=3)) == top_three


def test_category_share_counts_unmatched_product_only_in_total(
    spark, example, tmp_path
):
    assert rows(categories.category_share(example)) == [
        ("Home", 748.0, 82.39),
        ("Office", 159.85, 17.61),
    ]
    data = worked_example()
    data["order_items"].append((14, 101, 99, 1, "92.15"))
    shares_df = categories.category_share(make_shop(spark, tmp_path, **data))
    assert rows(shares_df) == [("Home", 748.0, 74.8), ("Office", 159.85, 15.99)]


def test_status_breakdown_and_repeat_rate_include_all_statuses(example):
    breakdown_df = statuses.status_breakdown(example)
    assert rows(breakdown_df) == [
        ("completed", 11, 84.62),
        ("cancelled", 1, 7.69),
        ("returned", 1, 7.69),
    ]
    assert rows(activity.repeat_purchase_rate(example)) == [(9, 4, 44.44)]


def test_repeat_rate_without_orders(spark, empty_data):
    assert rows(activity.repeat_purchase_rate(read_shop(spark, empty_data))) == [
        (0, None, None)
    ]


def test_top_customers_includes_ties_at_rank_cutoff(example):
    assert rows(spend.top_customers_by_state(example)) == [
        ("North", "Ana", 340.0, 1),
        ("North", "Ben", 200.0, 2),
        ("North", "Cy", 100.0, 3),
        ("North", "Dee", 100.0, 3),
        ("South", "Ivy", 95.5, 1),
        ("South", "Ana", 22.5, 2),
        ("South", "Jo", 20.0, 3),
    ]


def test_rfm_segments_break_ties_by_customer_id(example):
    scored_df = rfm.scored_buyers(example, "customer_name")
    assert rows(rfm.list_customer_segments(scored_df)) == [
        ("Ana", 41, 2, 340.0, 4, 4, 4, "Champion"),
        ("Ben", 170, 1, 200.0, 1, 1, 4, "Lost"),
        ("Cy", 141, 1, 100.0, 2, 1, 3, "Needs Attention"),
        ("Dee", 76, 1, 100.0, 3, 2, 3, "Promising / New"),
        ("Ivy", 167, 2, 95.5, 1, 4, 2, "At Risk (was loyal)"),
        ("Eli", 36, 1, 29.85, 4, 2, 2, "Promising / New"),
        ("Ana", 152, 1, 22.5, 2, 3, 1, "Needs Attention"),
        ("Jo", 71, 1, 20.0, 3, 3, 1, "Needs Attention"),
    ]
    assert rows(rfm.count_buyers_by_segment(scored_df)) == [
        ("Needs Attention", 3),
        ("Promising / New", 2),
        ("At Risk (was loyal)", 1),
        ("Champion", 1),
        ("Lost", 1),
    ]


def test_retention_includes_signup_month_and_excludes_earlier_months(example):
    assert rows(cohorts.cohort_retention(example)) == [
        ("2024-01", "2024-01", 3, 5, 60.0),
        ("2024-01", "2024-02", 1, 5, 20.0),
        ("2024-01", "2024-05", 1, 5, 20.0),
        ("2024-02", "2024-02", 1, 3, 33.33),
        ("2024-02", "2024-04", 1, 3, 33.33),
        ("2024-02", "2024-05", 1, 3, 33.33),
        ("2024-04", "2024-04", 1, 1, 100.0),
    ]


def test_cohort_matrix_infers_pivot_columns(example):
    matrix_df = cohorts.cohort_matrix(example)
    assert matrix_df.columns == [
        "cohort_month",
        "2024-01",
        "2024-02",
        "2024-04",
        "2024-05",
    ]
    assert rows(matrix_df) == [
        ("2024-01", 60.0, 20.0, None, 20.0),
        ("2024-02", None, 33.33, 33.33, 33.33),
        ("2024-04", None, None, 100.0, None),
    ]


def test_cohort_matrix_accepts_explicit_pivot_columns(example):
    matrix_df = cohorts.cohort_matrix(example, ["2024-03", "2024-04"])
    assert rows(matrix_df) == [
        ("2024-01", None, None),
        ("2024-02", None, 33.33),
        ("2024-04", None, 100.0),
    ]


@pytest.mark.parametrize("days, gap", [([3], None), ([3, 3], 0), ([3, 3, 10, 12], 7)])
def test_longest_gap_between_completed_orders(spark, tmp_path, days, gap):
    orders = [
        (order_id, 1, date(2024, 5, day), "completed")
        for order_id, day in enumerate(days)
    ]
    shop = make_shop(
        spark, tmp_path, customers=worked_example()["customers"][:1], orders=orders
    )
    assert spend.customer_summary(shop).first().longest_gap_days == gap
