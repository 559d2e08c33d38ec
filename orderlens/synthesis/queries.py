"""Entry points for the data generation and sampling jobs. Each reads a data directory and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.sources.parquet import read_shop
from orderlens.sources.scratch import new_scratch_path
from orderlens.synthesis import calendar, datasets, generators, numbering
from orderlens.synthesis.profile import BUYER_CLASS_WEIGHTS


def synth_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate as many synthetic customers as there are real ones, using the same locations."""
    customers_df = read_shop(spark, data_dir).customers
    return generators.synth_customers(customers_df, customers_df.count())


def seasonal_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual daily order counts with those expected from seasonality and growth."""
    return calendar.seasonal_calendar(read_shop(spark, data_dir))


def weighted_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a reproducible random buyer class to each customer."""
    customers_df = read_shop(spark, data_dir).customers.select("customer_id")
    return generators.weighted_choice(
        customers_df, "customer_id", "buyer_class", BUYER_CLASS_WEIGHTS
    )


def sample_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic orders for the real customers."""
    return generators.sample_orders(read_shop(spark, data_dir).customers)


def sample_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic items for the real orders, using the real product catalog."""
    shop = read_shop(spark, data_dir)
    return generators.sample_order_items(shop.orders, shop.products)


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive ids to all orders and their items."""
    return numbering.assign_ids(read_shop(spark, data_dir))


def sample_dataset_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write a synthetic dataset with the real dataset's customer count and product catalog."""
    shop = read_shop(spark, data_dir)
    return datasets.build_sample_dataset(
        spark, shop.customers.count(), new_scratch_path(spark, "sample"), template=shop
    )


def customer_sample_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a 10% sample of customers, stratified by state, with their orders and order items."""
    return datasets.extract_customer_sample(
        read_shop(spark, data_dir), new_scratch_path(spark, "extract")
    )
