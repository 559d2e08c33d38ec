"""A denormalized order line mart that analysts and dashboards can query without joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.dates import format_month_index, to_month_index
from orderlens.measures import products_with_list_price, order_totals, lines_with_amount
from orderlens.model import Tables
from orderlens.operators.frames import skew_join
from orderlens.sources.releases import publish_table

ORDER_LINES_TABLE = "order_lines"


def order_lines(shop: Tables) -> DataFrame:
    """Return every line enriched with its order, customer and product attributes, which are null if unmatched.

    ``order_total`` is the total amount of all lines with the same order ID. It is computed with a join rather
    than a window, which would put all lines of a bulk order in one task.
    """
    customers = shop.customers.withColumn(
        "cohort_month", to_month_index("signup_date")
    ).select("customer_id", "state", format_month_index("cohort_month"))
    orders = (
        order_totals(shop)
        .select("order_id", F.col("amount").alias("order_total"))
        .join(shop.orders.join(customers, "customer_id", "left"), "order_id", "left")
    )
    lines = lines_with_amount(shop).join(
        products_with_list_price(shop), "product_id", "left"
    )
    return skew_join(lines, orders, "order_id").select(
        "order_item_id",
        "order_id",
        "product_id",
        F.col("quantity").cast("long"),
        "amount",
        "customer_id",
        "order_date",
        "status",
        "state",
        "cohort_month",
        "category",
        "list_price",
        "order_total",
    )


def write_order_line_mart(shop: Tables, output_dir: str) -> DataFrame:
    """Publish ``order_lines`` partitioned by ``order_month`` (the first day of the month) and return the written table.

    The rebalance hint produces evenly sized files, even when the data is skewed across months.
    """
    mart = order_lines(shop).withColumn("order_month", F.trunc("order_date", "month"))
    return publish_table(
        mart.hint("rebalance", "order_month"),
        output_dir,
        ORDER_LINES_TABLE,
        ["order_month"],
    )
