"""Entry points for the feed reports. Each reads from a data directory and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.feeds import attribution, delivery, history
from orderlens.sources.parquet import read_feeds, read_shop
from orderlens.sources.releases import publish_table
from orderlens.sources.scratch import new_scratch_path


def feed_delivery_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count replayed, late and out-of-order records per feed and day."""
    return delivery.feed_delivery_quality(read_feeds(spark, data_dir))


def customer_location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the SCD Type 2 customer location history and return the published table."""
    periods = history.customer_location_history(
        read_shop(spark, data_dir), read_feeds(spark, data_dir)
    )
    return publish_table(
        periods, new_scratch_path(spark, "history"), "customer_location_history"
    )


def list_price_at_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the list price and discount of each order line in the feed as of its creation."""
    return history.list_price_at_sale(
        read_shop(spark, data_dir), read_feeds(spark, data_dir)
    )


def order_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order status transitions per month."""
    return history.order_status_changes(
        read_shop(spark, data_dir), read_feeds(spark, data_dir)
    )


def revenue_by_state_at_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by the customer's state on the sale date and their current state."""
    return attribution.revenue_by_state_at_sale(
        read_shop(spark, data_dir), read_feeds(spark, data_dir)
    )
