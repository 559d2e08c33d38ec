"""Synthetic data must match its profile's distributions and be deterministic for a given seed and input values."""

from collections import Counter
from datetime import date
from decimal import Decimal
from math import ceil, sqrt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from orderlens import read_shop
from orderlens.model import TABLES
from orderlens.quality.constraints import ConstraintError
from orderlens.synthesis import datasets, generators, profile, queries
from tests.compare import duckdb_rows, rows, sorted_rows


@pytest.fixture(params=["medium_data", "awkward_data"])
def data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def shop(spark, data):
    return read_shop(spark, data)


def assert_matches_distribution(values, weights):
    counts = Counter(values)
    total_weight = sum(weights.values())
    assert set(counts) <= set(weights)
    for value, weight in weights.items():
        expected = counts.total() * weight / total_weight
        assert abs(counts[value] - expected) <= 5 * sqrt(expected) + 5, value


def assert_uniform(values, choices):
    assert_matches_distribution(values, dict.fromkeys(choices, 1))


def reshuffled(df):
    return df.repartition(5, F.xxhash64(df.columns[0])).sortWithinPartitions(
        F.desc(df.columns[0])
    )


def test_buyer_classes_match_weights_and_are_independent_of_other_rows(
    spark, shop, data
):
    buyer_classes = dict(rows(queries.weighted_choice(spark, data)))
    assert_matches_distribution(
        buyer_classes.values(), {"one_time": 55, "light": 25, "regular": 15, "power": 5}
    )
    subset_df = reshuffled(
        shop.customers.where("signup_date > '2024-06-01'").select("customer_id")
    )
    subset_classes_df = generators.weighted_choice(
        subset_df, "customer_id", "buyer_class", profile.BUYER_CLASS_WEIGHTS
    )
    assert set(rows(subset_classes_df)) < set(buyer_classes.items())


def test_synthetic_customers_match_profile_and_are_deterministic(spark, shop, data):
    customers = sorted_rows(queries.synth_customers(spark, data))
    ids, names, cities, states, signup_dates = zip(*customers)
    assert list(ids) == list(range(1, shop.customers.count() + 1))
    first_names, last_names = zip(*(name.split(" ") for name in names))
    assert_uniform(first_names, profile.FIRST_NAMES)
    assert_uniform(last_names, profile.LAST_NAMES)
    assert_uniform(zip(cities, states), rows(shop.customers.select("city", "state")))
    assert_uniform(signup_dates, pd.date_range("2024-01-01", "2025-12-01").date)
    assert (
        sorted_rows(generators.synth_customers(reshuffled(shop.customers), len(ids)))
        == customers
    )
    assert (
        sorted_rows(generators.synth_customers(shop.customers, len(ids), seed=7))
        != customers
    )


def test_large_customer_sample_covers_all_names_and_signup_dates(spark):
    _, names, _, _, signup_dates = zip(
        *rows(generators.synth_customers(generators.default_places(spark), 20_000))
    )
    first_names, last_names = zip(*(name.split(" ") for name in names))
    assert (len(set(first_names)), len(set(last_names))) == (20, 15)
    assert set(signup_dates) == set(pd.date_range("2024-01-01", "2025-12-01").date)


def test_synthetic_orders_match_profile_and_are_deterministic(spark, shop, data):
    orders = sorted_rows(queries.sample_orders(spark, data))
    ids, customer_ids, order_dates, statuses = zip(*orders)
    signup_dates = dict(rows(shop.customers.select("customer_id", "signup_date")))
    assert list(ids) == list(range(1, len(ids) + 1)) and set(customer_ids) == set(
        signup_dates
    )
    assert list(zip(customer_ids, order_dates)) == sorted(
        zip(customer_ids, order_dates)
    )
    assert all(
        signup_dates[customer_id] <= order_date
        for customer_id, order_date in zip(customer_ids, order_dates)
    )
    assert_matches_distribution(
        statuses, {"completed": 88, "cancelled": 6, "returned": 6}
    )
    buyer_classes = [
        (55, range(1, 2)),
        (25, range(2, 4)),
        (15, range(4, 8)),
        (5, range(8, 16)),
    ]
    assert_matches_distribution(
        Counter(customer_ids).values(),
        {n: weight / len(counts) for weight, counts in buyer_classes for n in counts},
    )

    calendar = pd.date_range("2024-01-01", "2025-12-31")
    weights = np.take(profile.MONTH_FACTORS, calendar.month - 1) * np.linspace(
        1, 1.5, len(calendar)
    )
    orders_by_signup_day = np.bincount(
        [
            (signup_dates[customer_id] - date(2024, 1, 1)).days
            for customer_id in customer_ids
        ],
        minlength=731,
    )
    expected_daily = weights * np.cumsum(
        orders_by_signup_day / np.cumsum(weights[::-1])[::-1]
    )
    expected_monthly = (
        pd.Series(expected_daily).groupby(calendar.strftime("%Y-%m")).sum()
    )
    assert_matches_distribution(
        [f"{order_date:%Y-%m}" for order_date in order_dates],
        expected_monthly.to_dict(),
    )
    assert sorted_rows(generators.sample_orders(reshuffled(shop.customers))) == orders


def test_synthetic_orders_handle_boundary_and_out_of_range_signup_dates(spark):
    signup_dates = [date(2001, 1, 1), date(2025, 12, 31), date(2026, 1, 1)]
    customers_df = spark.createDataFrame(
        list(enumerate(signup_dates * 50)), "customer_id long, signup_date date"
    )
    orders_df = generators.sample_orders(customers_df).join(customers_df, "customer_id")
    early_signup, last_day_signup = sorted_rows(
        orders_df.groupBy("signup_date").agg(F.min("order_date"), F.max("order_date"))
    )
    assert (
        date(2024, 1, 1) <= early_signup[1] < date(2024, 3, 1)
        and last_day_signup == (date(2025, 12, 31),) * 3
    )


def test_synthetic_order_items_match_profile_and_are_deterministic(spark, shop, data):
    line_items = sorted_rows(queries.sample_order_items(spark, data))
    ids, order_ids, product_ids, quantities, prices = zip(*line_items)
    list_prices = dict(rows(shop.products.select("product_id", "unit_price")))
    assert list(ids) == list(range(1, len(ids) + 1)) and list(order_ids) == sorted(
        order_ids
    )
    assert len(set(order_ids)) == shop.orders.count() and len(
        set(zip(order_ids, product_ids))
    ) == len(line_items)
    assert_uniform(Counter(order_ids).values(), [1, 2, 3, 4])
    assert_uniform(quantities, [1, 2, 3])
    assert_uniform(product_ids, list_prices)
    for product_id, price in zip(product_ids, prices):
        min_price, max_price = sorted(
            [
                round(list_prices[product_id] * Decimal("0.85"), 2),
                list_prices[product_id],
            ]
        )
        assert min_price <= price <= max_price
    assert (
        sorted_rows(
            generators.sample_order_items(
                reshuffled(shop.orders), reshuffled(shop.products)
            )
        )
        == line_items
    )


@pytest.mark.parametrize("catalog_size, line_counts", [(0, {}), (2, {1: 1, 2: 3})])
def test_items_per_order_are_capped_at_catalog_size(
    spark, shop, catalog_size, line_counts
):
    line_items_df = generators.sample_order_items(
        shop.orders, generators.synth_products(spark, catalog_size)
    )
    pairs = rows(line_items_df.select("order_id", "product_id"))
    assert len(set(pairs)) == len(pairs)
    assert_matches_distribution(
        Counter(order_id for order_id, _ in pairs).values(), line_counts
    )


def test_sample_dataset_is_valid_with_sequential_ids(spark, data):
    report = {
        row[0]: row[1:] for row in rows(queries.sample_dataset_build(spark, data))
    }
    [(num_customers,)] = duckdb_rows(data, "SELECT count(*) FROM shop_customers")
    [product_stats] = duckdb_rows(
        data, "SELECT count(*), min(product_id), max(product_id), 0 FROM shop_products"
    )
    num_orders = report["orders"][0]
    num_items = report["order_items"][0]
    row_counts = {
        "customers": num_customers,
        "orders": num_orders,
        "order_items": num_items,
    }
    assert report == {"products": product_stats} | {
        name: (count, 1, count, 0) for name, count in row_counts.items()
    }
    assert abs(num_orders - 2.575 * num_customers) <= 14 * sqrt(num_customers) and abs(
        num_items - 2.5 * num_orders
    ) <= 6 * sqrt(num_orders)


def test_invalid_sample_dataset_is_not_written(spark, example, tmp_path):
    shop_with_duplicates = example.replacing(
        products=example.products.union(example.products)
    )
    with pytest.raises(ConstraintError, match="'products': 5"):
        datasets.build_sample_dataset(
            spark, 5, str(tmp_path), template=shop_with_duplicates
        )
    assert not list(tmp_path.iterdir())


def test_customer_sample_is_stratified_by_state_and_includes_related_rows(
    spark, shop, data, tmp_path
):
    sampled_customers = rows(datasets.extract_customer_sample(shop, str(tmp_path)))
    all_customers = duckdb_rows(
        data,
        """
        SELECT customer_id, state, count(DISTINCT order_id), count(order_item_id),
               coalesce(sum(quantity * unit_price), 0)::DOUBLE
        FROM shop_customers LEFT JOIN shop_orders USING (customer_id) LEFT JOIN shop_order_items USING (order_id)
        GROUP BY 1, 2
        """,
    )
    assert set(sampled_customers) < set(all_customers)
    state_counts = Counter(row[1] for row in all_customers)
    assert Counter(row[1] for row in sampled_customers) == {
        state: ceil(count / 10) for state, count in state_counts.items()
    }

    extract = read_shop(spark, str(tmp_path))
    assert [extract[table].dtypes for table in TABLES] == [
        shop[table].dtypes for table in TABLES
    ]
    assert sorted_rows(extract.products) == sorted_rows(shop.products)
    resampled_df = datasets.sample_customers(reshuffled(shop.customers), Decimal("0.1"))
    assert sorted_rows(resampled_df) == sorted_rows(extract.customers)
    signup_month = F.trunc("signup_date", "month")
    assert_matches_distribution(
        rows(resampled_df.select(signup_month)),
        Counter(rows(shop.customers.select(signup_month))),
    )
