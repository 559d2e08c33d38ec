"""Entry points that run the revenue reports on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.revenue import categories, cube, statuses
from orderlens.sources.parquet import read_shop
from orderlens.sources.releases import publish_table
from orderlens.sources.scratch import new_scratch_path


def status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of orders per status."""
    return statuses.status_breakdown(read_shop(spark, data_dir))


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's share of total revenue."""
    return categories.category_share(read_shop(spark, data_dir))


def category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue and growth per category."""
    return categories.category_growth(read_shop(spark, data_dir))


def daily_revenue_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per category, with outliers flagged."""
    return categories.daily_revenue_outliers(read_shop(spark, data_dir))


def discount_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the discount relative to list prices, per category and month."""
    return categories.discount_by_category(read_shop(spark, data_dir))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, orders and buyers by month, state and category, with all subtotals."""
    return cube.revenue_cube(read_shop(spark, data_dir))


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write buyer sketches per month and category, then use them to estimate distinct buyers with all subtotals."""
    sketches_df = cube.buyer_sketches(read_shop(spark, data_dir))
    return cube.approx_distinct_buyers(
        publish_table(
            sketches_df, new_scratch_path(spark, "sketches"), "buyer_sketches"
        )
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of order value per state."""
    return cube.approx_order_value_quantiles(read_shop(spark, data_dir))
