"""Cancellations and returns per product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.money import line_amount, cast_decimals_to_double, percent
from orderlens.model import CANCELLED, RETURNED, Tables


def product_loss_rates(shop: Tables) -> DataFrame:
    """Return each product's cancellation rate, return rate and the resulting lost amount.

    An order counts once per product, even if the product is on multiple lines. Unknown products have a null category.
    """
    status = F.col("status")
    losses_df = (
        shop.order_items.groupBy("order_id", "product_id")
        .agg(F.sum(line_amount()).alias("amount"))
        .join(shop.orders, "order_id")
        .groupBy("product_id")
        .agg(
            F.count("*").alias("orders"),
            F.count_if(status == CANCELLED).alias("cancelled_orders"),
            F.count_if(status == RETURNED).alias("returned_orders"),
            F.sum(
                F.when(status.isin(CANCELLED, RETURNED), F.col("amount")).otherwise(0)
            ).alias("lost_amount"),
        )
    )
    report_df = losses_df.join(shop.products, "product_id", "left").select(
        "product_id",
        "category",
        "orders",
        "cancelled_orders",
        "returned_orders",
        percent("cancelled_orders", "orders").alias("pct_cancelled"),
        percent("returned_orders", "orders").alias("pct_returned"),
        "lost_amount",
    )
    return cast_decimals_to_double(report_df)
