"""Entry points that run the product reports on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.products import losses, rankings, stock
from orderlens.sources.parquet import read_shop


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue."""
    return rankings.top_products(read_shop(spark, data_dir))


def top_products_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue in each state."""
    return rankings.top_products_by_state(read_shop(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each product an ABC class by cumulative revenue share."""
    return rankings.product_abc_classes(read_shop(spark, data_dir))


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that appear on at least 0.5% of all order lines."""
    return rankings.approx_best_sellers(read_shop(spark, data_dir))


def product_loss_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cancellation and return rates per product."""
    return losses.product_loss_rates(read_shop(spark, data_dir))


def product_stock_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock level per product that would have met demand in 95% of rolling two-week periods."""
    return stock.product_stock_targets(read_shop(spark, data_dir))
