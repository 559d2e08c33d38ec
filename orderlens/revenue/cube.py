"""Revenue by month, state and category: exact subtotals and cheaper sketch-based estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.dates import format_month_index, to_month_index
from orderlens.functions.money import cast_decimals_to_double
from orderlens.measures import (
    completed_orders,
    lines_with_amount,
    completed_sales,
    sold_orders,
)
from orderlens.model import Tables

# 2**14 registers give a standard error of 0.8% with a sketch of at most 16 KB.
SKETCH_PRECISION = 14
QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def revenue_cube(shop: Tables) -> DataFrame:
    """Aggregate revenue, units, orders and buyers for every grouping set of month, state and category.

    Rolled-up dimensions are null. Only sales with a known customer and product are included.

    A plain cube with two distinct counts would shuffle every line 24 times. Since an order has one month
    and a customer has one state, each dimension is instead rolled up at the coarsest grain that keeps the
    counts exact: category per order, month per customer, and state last.
    """

    def aggregate_with_subtotal(
        df: DataFrame, grain: list[str], dimension: str, *measures: str
    ) -> DataFrame:
        grouped = df.groupingSets([[*grain, dimension], grain], *grain, dimension)
        return grouped.agg(*(F.sum(measure).alias(measure) for measure in measures))

    lines_df = (
        lines_with_amount(shop)
        .join(shop.products.select("product_id", "category"), "product_id")
        .withColumnsRenamed({"amount": "revenue", "quantity": "units"})
    )
    orders_df = (
        aggregate_with_subtotal(lines_df, ["order_id"], "category", "revenue", "units")
        .join(completed_orders(shop), "order_id")
        .withColumns({"month": to_month_index("order_date"), "orders": F.lit(1)})
    )
    state_totals_df = (
        aggregate_with_subtotal(
            orders_df,
            ["customer_id", "category"],
            "month",
            "revenue",
            "units",
            "orders",
        )
        .join(shop.customers, "customer_id")
        .groupBy("month", "category", "state")
        .agg(
            *(
                F.sum(measure).alias(measure)
                for measure in ("revenue", "units", "orders")
            ),
            F.count("*").alias("buyers"),
        )
    )
    cube_df = aggregate_with_subtotal(
        state_totals_df,
        ["month", "category"],
        "state",
        "revenue",
        "units",
        "orders",
        "buyers",
    )
    return cast_decimals_to_double(
        cube_df.select(
            format_month_index("month"),
            "state",
            "category",
            "revenue",
            "units",
            "orders",
            "buyers",
        )
    )


def buyer_sketches(shop: Tables) -> DataFrame:
    """Build a HyperLogLog sketch of buyers per month and category, which can be stored and merged later."""
    return (
        completed_sales(shop)
        .join(shop.products.select("product_id", "category"), "product_id")
        .groupBy(to_month_index("order_date").alias("month"), "category")
        .agg(F.hll_sketch_agg("customer_id", SKETCH_PRECISION).alias("buyers"))
        .withColumn("month", format_month_index("month"))
    )


def approx_distinct_buyers(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct buyers for every grouping set of month and category, using only ``buyer_sketches`` output."""
    estimate = F.hll_sketch_estimate(F.hll_union_agg("buyers"))
    return sketches_df.cube("month", "category").agg(estimate.alias("approx_buyers"))


def approx_order_value_quantiles(shop: Tables, rank_error: float = 0.001) -> DataFrame:
    """Estimate the quartiles and 99th percentile of order value per state, within a relative ``rank_error``."""
    estimates = F.percentile_approx(
        F.col("amount").cast("double"), list(QUANTILES.values()), round(1 / rank_error)
    )
    return (
        sold_orders(shop)
        .join(shop.customers, "customer_id")
        .groupBy("state")
        .agg(F.count("*").alias("orders"), estimates.alias("estimates"))
        .select(
            "state",
            "orders",
            *(
                F.col("estimates")[index].alias(name)
                for index, name in enumerate(QUANTILES)
            ),
        )
    )
