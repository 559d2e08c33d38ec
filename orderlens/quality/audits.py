"""Audits that reconcile revenue across reports and flag suspect orders for review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.money import cast_decimals_to_double
from orderlens.measures import products_with_list_price, lines_with_amount
from orderlens.model import Tables
from orderlens.operators.frames import skew_join
from orderlens.sources.scratch import materialize

FINGERPRINT_COLUMNS = ("fingerprint_low", "fingerprint_high")


def revenue_reconciliation(shop: Tables) -> DataFrame:
    """Aggregate all order lines by order status and by whether the customer and product are known.

    Completed amounts sum to total revenue. Of these, amounts with a known product sum to category revenue,
    and amounts with a known customer sum to customer spend. Orphan lines have status 'no_order'.
    """
    totals_df = (
        _lines_with_catalog_info(shop)
        .groupBy("order_id", "known_product")
        .agg(
            F.count("*").alias("line_count"),
            F.sum("quantity").alias("units"),
            F.sum("amount").alias("amount"),
        )
        .join(_orders_with_signup(shop), "order_id", "left")
        .groupBy(
            F.coalesce("status", F.lit("no_order")).alias("status"),
            F.col("signup_date").isNotNull().alias("known_customer"),
            "known_product",
        )
        .agg(
            *(
                F.sum(measure).alias(measure)
                for measure in ("line_count", "units", "amount")
            )
        )
    )
    return cast_decimals_to_double(totals_df)


def suspect_orders(shop: Tables) -> DataFrame:
    """Return one row per order and issue, for orders that pass the constraints but distort reports.

    'double_submit' flags a duplicate: an order with the same customer, date and lines as one with a lower ID.
    Lines are compared by count, amount and a 128-bit sum of their hashes. This fingerprint is independent of
    line order and avoids both collecting each order's lines and comparing orders pairwise.
    """
    orders_df = materialize(
        _orders_with_signup(shop).join(_line_stats_per_order(shop), "order_id", "left"),
        "order-profiles",
    )
    original_ids_df = (
        orders_df.dropna(subset="line_count")
        .groupBy(
            "customer_id", "order_date", "line_count", "amount", *FINGERPRINT_COLUMNS
        )
        .agg(F.min("order_id").alias("original_id"))
        .select("original_id")
    )
    issue_conditions = {
        "unknown_customer": F.col("signup_date").isNull(),
        "before_signup": F.col("order_date") < F.col("signup_date"),
        "no_lines": F.col("line_count").isNull(),
        "unknown_product": ~F.col("all_known"),
        "repeated_product": F.col("products") < F.col("line_count"),
        "non_positive_line": ~F.col("all_positive"),
        "double_submit": F.col("line_count").isNotNull()
        & F.col("original_id").isNull(),
    }
    detected_issues = F.array_compact(
        F.array(
            *(F.when(condition, issue) for issue, condition in issue_conditions.items())
        )
    )
    report_df = orders_df.join(
        original_ids_df, F.col("order_id") == F.col("original_id"), "left"
    ).select(
        "order_id",
        F.explode(detected_issues).alias("issue"),
        F.zeroifnull("amount").alias("amount"),
    )
    return cast_decimals_to_double(report_df)


def _line_stats_per_order(shop: Tables) -> DataFrame:
    hash_columns = ("product_id", "quantity", "unit_price")
    return (
        _lines_with_catalog_info(shop)
        .groupBy("order_id")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("product_id").alias("products"),
            F.sum("amount").alias("amount"),
            F.every("known_product").alias("all_known"),
            F.every((F.col("quantity") > 0) & (F.col("unit_price") > 0)).alias(
                "all_positive"
            ),
            *(
                F.sum(
                    F.xxhash64(F.lit(name), *hash_columns).cast("decimal(28,0)")
                ).alias(name)
                for name in FINGERPRINT_COLUMNS
            ),
        )
    )


def _lines_with_catalog_info(shop: Tables) -> DataFrame:
    lines_df = skew_join(
        lines_with_amount(shop), products_with_list_price(shop), "product_id", "left"
    )
    return lines_df.withColumn("known_product", F.col("list_price").isNotNull())


def _orders_with_signup(shop: Tables) -> DataFrame:
    return shop.orders.join(
        shop.customers.select("customer_id", "signup_date"), "customer_id", "left"
    )
