"""Orders and order lines clustered for data skipping, in place of database indexes.

Parquet stores min/max statistics for every row group and page, so a reader can skip most of a table that
is sorted by the filter column. Orders are partitioned by month and sorted by customer. Lines are stored
twice, sorted by order and by product. Each sort key ends with the row's primary key, which spreads a hot
customer, order or product across several files.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.dates import format_month_index, to_month_index
from orderlens.functions.money import cast_decimals_to_double
from orderlens.measures import lines_with_amount
from orderlens.model import Tables
from orderlens.operators.frames import run_concurrently
from orderlens.sources.parquet import read_release_tables
from orderlens.sources.releases import current_release, publish

LINES_BY_PRODUCT_TABLE = "order_items_by_product"


class ClusteredTables:
    """Lookup queries over the tables published by ``write_clustered_tables``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._release = current_release(spark, folder)

    def orders_between(self, start_date: date, end_date: date) -> DataFrame:
        partition_filter = F.col("order_month").between(
            start_date.replace(day=1), end_date
        )
        date_filter = F.col("order_date").between(start_date, end_date)
        return (
            self._release.read("orders")
            .filter(partition_filter & date_filter)
            .drop("order_month")
        )

    def orders_of_customer(self, customer_id: int) -> DataFrame:
        return (
            self._release.read("orders")
            .filter(F.col("customer_id") == customer_id)
            .drop("order_month")
        )

    def lines_of_order(self, order_id: int) -> DataFrame:
        return self._release.read("order_items").filter(F.col("order_id") == order_id)

    def lines_of_product(self, product_id: int) -> DataFrame:
        return self._release.read(LINES_BY_PRODUCT_TABLE).filter(
            F.col("product_id") == product_id
        )

    def monthly_summary(self) -> DataFrame:
        """Summarise the stored data by order month, across all statuses. Orphan lines fall under month 'none'."""
        stored = read_release_tables(self._release)
        orders = stored.orders.withColumn("month", to_month_index("order_date"))
        order_metrics = orders.groupBy("month").agg(
            F.count("*").alias("orders"),
            F.count_distinct("customer_id").alias("customers"),
        )
        line_metrics = (
            lines_with_amount(stored)
            .join(orders, "order_id", "left")
            .groupBy("month")
            .agg(
                F.count("*").alias("line_count"),
                F.count_distinct("product_id").alias("products"),
                F.sum("amount").alias("amount"),
            )
        )
        summary = order_metrics.join(line_metrics, "month", "full").withColumn(
            "month", format_month_index("month")
        )
        return (
            cast_decimals_to_double(summary).fillna(0).fillna("none").orderBy("month")
        )


def write_clustered_tables(shop: Tables, output_dir: str) -> ClusteredTables:
    """Publish all orders and lines unchanged, clustered for lookups by date, customer, order and product."""
    spark = shop.orders.sparkSession
    orders = shop.orders.withColumn("order_month", F.trunc("order_date", "month"))
    layouts = [
        (
            "orders",
            _range_partition_and_sort(orders, "order_month", "customer_id", "order_id"),
            ["order_month"],
        ),
        (
            "order_items",
            _range_partition_and_sort(shop.order_items, "order_id", "order_item_id"),
            [],
        ),
        (
            LINES_BY_PRODUCT_TABLE,
            _range_partition_and_sort(shop.order_items, "product_id", "order_item_id"),
            [],
        ),
    ]
    with publish(spark, output_dir) as draft:
        run_concurrently(spark, lambda layout: draft.replace(*layout), layouts)
    return ClusteredTables(spark, output_dir)


def _range_partition_and_sort(df: DataFrame, *columns: str) -> DataFrame:
    return df.repartitionByRange(*columns).sortWithinPartitions(*columns)
