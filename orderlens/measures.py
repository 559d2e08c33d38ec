"""Metric definitions shared by all reports.

A *sale* is a line item of a completed order, and its *amount* is the quantity times the price paid.
Cancelled and returned orders are excluded, never subtracted. Foreign keys are not enforced, so a
sale counts even if its customer or product is unknown, unless a report joins that table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.money import MONEY_TOTAL_TYPE, line_amount
from orderlens.model import COMPLETED, Tables


def is_completed() -> Column:
    return F.col("status") == COMPLETED


def completed_orders(shop: Tables) -> DataFrame:
    """Return completed orders, including those without line items."""
    return shop.orders.filter(is_completed()).drop("status")


def lines_with_amount(shop: Tables) -> DataFrame:
    """Return all line items with their ``amount``."""
    return shop.order_items.withColumn("amount", line_amount())


def completed_sales(shop: Tables) -> DataFrame:
    """Return one row per sale: the line item, its ``amount``, and the order's customer and date.

    Both sides are scanned directly into the join, so adaptive query execution can split a skewed order.
    """
    return shop.order_items.join(completed_orders(shop), "order_id").withColumn(
        "amount", line_amount()
    )


def order_totals(shop: Tables) -> DataFrame:
    """Aggregate ``amount``, ``units`` and ``line_count`` for each order id that has line items."""
    return shop.order_items.groupBy("order_id").agg(
        F.sum(line_amount()).alias("amount"),
        F.sum("quantity").alias("units"),
        F.count("*").alias("line_count"),
    )


def completed_totals(shop: Tables) -> DataFrame:
    """Return one row per completed order with its totals, which are null if it has no line items.

    Line items are pre-aggregated before the shuffle, so the join is one-to-one regardless of order size.
    """
    return completed_orders(shop).join(order_totals(shop), "order_id", "left")


def sold_orders(shop: Tables) -> DataFrame:
    """Return ``completed_totals`` for the orders that have line items."""
    return completed_totals(shop).filter(F.col("amount").isNotNull())


def product_totals(shop: Tables, **periods: Column) -> DataFrame:
    """Aggregate ``units_sold`` and ``revenue`` per product id with a sale, and per period if any are given."""
    return (
        completed_sales(shop)
        .groupBy(
            "product_id", *(period.alias(name) for name, period in periods.items())
        )
        .agg(
            F.sum("quantity").alias("units_sold"),
            F.sum("amount").cast(MONEY_TOTAL_TYPE).alias("revenue"),
        )
    )


def customer_totals(shop: Tables) -> DataFrame:
    """Aggregate ``spend``, ``sold_orders`` and ``last_order_date`` per customer id with a sale.

    A completed order without line items counts towards ``last_order_date`` but not ``sold_orders``.
    """
    return (
        completed_totals(shop)
        .groupBy("customer_id")
        .agg(
            F.sum("amount").cast(MONEY_TOTAL_TYPE).alias("spend"),
            F.count("amount").alias("sold_orders"),
            F.max("order_date").alias("last_order_date"),
        )
        .filter(F.col("sold_orders") > 0)
    )


def products_with_list_price(shop: Tables) -> DataFrame:
    """Return products with ``unit_price`` renamed to ``list_price`` to distinguish it from the price paid."""
    return shop.products.withColumnRenamed("unit_price", "list_price")


def latest_order_date(shop: Tables) -> Column:
    """Return the latest order date across all statuses, which reports use as their as-of date."""
    return shop.orders.agg(F.max("order_date")).scalar()


def order_date_range(shop: Tables) -> DataFrame:
    """Return one row with the ``first_day`` and ``last_day`` order dates, both null if there are no orders."""
    return shop.orders.agg(
        F.min("order_date").alias("first_day"), F.max("order_date").alias("last_day")
    )


def order_calendar(shop: Tables, column_name: str) -> DataFrame:
    """Return a date spine in ``column_name``, with one row per day from the earliest to the latest order."""
    return order_date_range(shop).select(
        F.explode(F.sequence("first_day", "last_day")).alias(column_name)
    )
