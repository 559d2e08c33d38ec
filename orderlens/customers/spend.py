"""Spend metrics for known customers. Rows are grouped by id, so customers with the same name are not merged."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.money import cast_decimals_to_double, percent
from orderlens.measures import customer_totals, is_completed, completed_sales
from orderlens.model import RETURNED, Tables
from orderlens.operators.tiles import with_ntiles
from orderlens.sources.scratch import materialize


def top_customers_by_state(shop: Tables, k: int = 3) -> DataFrame:
    """Return the top ``k`` customers by lifetime spend in each state. Ties share a rank and are all included.

    Spark applies the rank filter in every task before the shuffle, which avoids a full sort of a large state.
    """
    rank = F.rank().over(Window.partitionBy("state").orderBy(F.desc("spend")))
    return (
        customer_totals(shop)
        .join(shop.customers, "customer_id")
        .withColumn("rank", rank)
        .filter(F.col("rank") <= k)
        .orderBy("state", "rank", "customer_id")
        .select(
            "state",
            "customer_name",
            F.col("spend").cast("double").alias("lifetime_spend"),
            F.col("rank").cast("long").alias("rank_in_state"),
        )
    )


def spend_deciles(shop: Tables) -> DataFrame:
    """Measure revenue concentration by aggregating spend per buyer decile, highest spenders first."""
    buyers = materialize(
        customer_totals(shop)
        .join(shop.customers, "customer_id", "semi")
        .select("customer_id", "spend"),
        "spend",
    )
    deciles = (
        with_ntiles(buyers, 10, "customer_id", decile=-F.col("spend"))
        .groupBy("decile")
        .agg(
            F.count("*").alias("customers"),
            F.min("spend").alias("min_spend"),
            F.max("spend").alias("max_spend"),
            F.sum("spend").alias("revenue"),
        )
    )
    total_revenue = F.sum("revenue").over(Window.partitionBy())
    share_columns = {
        "pct_of_revenue": percent("revenue", total_revenue),
        "cumulative_pct": percent(
            F.sum("revenue").over(Window.orderBy("decile")), total_revenue
        ),
    }
    return cast_decimals_to_double(deciles.withColumns(share_columns)).orderBy("decile")


def customer_summary(shop: Tables) -> DataFrame:
    """Return one profile row per customer, including customers who never ordered.

    Order dates and the longest gap are based on completed orders only. ``top_category`` is the category with
    the customer's highest spend, with ties broken alphabetically.
    """
    profiles = (
        shop.customers.select("customer_id")
        .join(_build_order_profile(shop), "customer_id", "left")
        .join(_build_purchase_profile(shop), "customer_id", "left")
    )
    zero_fill_columns = [
        "orders",
        "completed_orders",
        "returned_orders",
        "lifetime_spend",
        "products",
    ]
    return cast_decimals_to_double(profiles).fillna(0, zero_fill_columns)


def _build_order_profile(shop: Tables) -> DataFrame:
    daily_counts = shop.orders.groupBy(
        "customer_id", F.when(is_completed(), F.col("order_date")).alias("completed_on")
    ).agg(
        F.count("*").alias("orders"),
        F.count_if(is_completed()).alias("completed_orders"),
        F.count_if(F.col("status") == RETURNED).alias("returned_orders"),
    )
    previous_date = F.lag("completed_on").over(
        Window.partitionBy("customer_id").orderBy("completed_on")
    )
    same_day_gap = F.when(F.col("completed_orders") > 1, 0)
    return (
        daily_counts.withColumn(
            "gap",
            F.coalesce(F.datediff("completed_on", previous_date), same_day_gap).cast(
                "long"
            ),
        )
        .groupBy("customer_id")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("orders", "completed_orders", "returned_orders")
            ),
            F.min("completed_on").alias("first_order_date"),
            F.max("completed_on").alias("last_order_date"),
            F.max("gap").alias("longest_gap_days"),
        )
    )


def _build_purchase_profile(shop: Tables) -> DataFrame:
    category_sort_key = F.when(
        F.col("category").isNotNull(), F.struct(-F.col("spend"), "category")
    )
    return (
        completed_sales(shop)
        .groupBy("customer_id", "product_id")
        .agg(F.sum("amount").alias("spend"))
        .join(shop.products, "product_id", "left")
        .groupBy("customer_id", "category")
        .agg(F.sum("spend").alias("spend"), F.count("*").alias("products"))
        .groupBy("customer_id")
        .agg(
            F.sum("spend").alias("lifetime_spend"),
            F.sum("products").alias("products"),
            F.min(category_sort_key).category.alias("top_category"),
        )
    )
