"""Category transitions between a customer's consecutive orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.money import ratio
from orderlens.measures import completed_orders
from orderlens.model import Tables
from orderlens.operators.ordered import lag_value, with_running_columns
from orderlens.sources.scratch import materialize


def next_category_flows(shop: Tables) -> DataFrame:
    """Return the number of transitions and the mean days between orders for each pair of categories.

    Each customer's completed orders that contain a known product are sorted by date, then id. Two consecutive
    orders produce one transition from each category of the first to each category of the second.
    """
    order_categories = (
        shop.order_items.join(
            shop.products.select("product_id", "category"), "product_id"
        )
        .groupBy("order_id")
        .agg(F.collect_set("category").alias("categories"))
    )
    orders = materialize(
        completed_orders(shop).join(order_categories, "order_id"), "order-categories"
    )
    orders_with_previous = with_running_columns(
        orders,
        ["order_date", "order_id"],
        ["customer_id"],
        before=lag_value(F.struct("order_date", "categories")),
    )
    flows = (
        orders_with_previous.withColumn("from_category", F.explode("before.categories"))
        .withColumn("to_category", F.explode("categories"))
        .groupBy("from_category", "to_category")
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("customer_id").alias("customers"),
            F.avg(F.datediff("order_date", "before.order_date")).alias("mean_days"),
        )
    )
    outgoing_total = F.sum("transitions").over(Window.partitionBy("from_category"))
    return flows.withColumn("share", ratio("transitions", outgoing_total))
