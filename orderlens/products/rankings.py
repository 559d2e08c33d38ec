"""Product rankings by revenue. Products are grouped by ID, so those with the same name are not merged."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.money import cast_decimals_to_double, percent, ratio
from orderlens.measures import completed_orders, lines_with_amount, product_totals
from orderlens.model import Tables
from orderlens.operators.ordered import place, with_running_columns, sum_before
from orderlens.sources.scratch import materialize


def top_products_by_revenue(shop: Tables, n: int = 10) -> DataFrame:
    """Return the top ``n`` known products by revenue, including their IDs. Ties go to the lower ``product_id``."""
    sales_df = shop.products.drop("unit_price").join(product_totals(shop), "product_id")
    return sales_df.orderBy(F.desc("revenue"), "product_id").limit(n)


def format_product_ranking(ranking_df: DataFrame) -> DataFrame:
    """Format ``top_products_by_revenue`` output for display: sorted by revenue descending, without the ID."""
    return cast_decimals_to_double(
        ranking_df.orderBy(F.desc("revenue"), "product_id").drop("product_id")
    )


def top_products(shop: Tables, n: int = 10) -> DataFrame:
    """Return the name, category, units and revenue of the top ``n`` products by revenue."""
    return format_product_ranking(top_products_by_revenue(shop, n))


def top_products_by_state(shop: Tables, n: int = 10) -> DataFrame:
    """Return the top ``n`` known products by revenue in each state, with their share of the state's total revenue.

    Spark applies the rank filter in every task before the shuffle, which avoids a full sort of large states.
    """
    order_states_df = (
        completed_orders(shop)
        .join(shop.customers, "customer_id")
        .select("order_id", "state")
    )
    sales_df = materialize(
        lines_with_amount(shop)
        .join(order_states_df, "order_id")
        .groupBy("state", "product_id")
        .agg(F.sum("quantity").alias("units_sold"), F.sum("amount").alias("revenue")),
        "state-products",
    )
    rank = F.row_number().over(
        Window.partitionBy("state").orderBy(F.desc("revenue"), "product_id")
    )
    top_n_df = (
        sales_df.join(shop.products, "product_id")
        .withColumn("rank", rank)
        .filter(F.col("rank") <= n)
    )
    report_df = top_n_df.join(
        sales_df.groupBy("state").agg(F.sum("revenue").alias("state_revenue")), "state"
    ).select(
        "state",
        F.col("rank").cast("long").alias("rank_in_state"),
        "product_id",
        "product_name",
        "units_sold",
        "revenue",
        percent("revenue", "state_revenue").alias("pct_of_state"),
    )
    return cast_decimals_to_double(report_df)


def product_abc_classes(shop: Tables, a_pct: int = 80, b_pct: int = 95) -> DataFrame:
    """Assign every catalog product an ABC class by cumulative revenue share, ranking by revenue descending.

    A product is 'A' if higher-ranked products account for less than ``a_pct`` percent of revenue, 'B' if less
    than ``b_pct``, and 'C' otherwise. Products without positive revenue are 'none' and have a null rank.
    """
    revenue = F.col("revenue")
    preceding_revenue = F.col("before")
    products_df = materialize(
        shop.products.join(product_totals(shop), "product_id", "left").select(
            "product_id", F.zeroifnull("revenue").alias("revenue")
        ),
        "product-revenue",
    )
    ranked_df = with_running_columns(
        products_df.withColumn("descending", -revenue),
        ["descending", "product_id"],
        rank=place(),
        before=sum_before(revenue),
    ).withColumn(
        "total", products_df.filter(revenue > 0).agg(F.sum("revenue")).scalar()
    )
    abc_class = (
        F.when(revenue <= 0, "none")
        .when(preceding_revenue * 100 < F.col("total") * a_pct, "A")
        .when(preceding_revenue * 100 < F.col("total") * b_pct, "B")
        .otherwise("C")
    )
    report_df = ranked_df.select(
        "product_id",
        "revenue",
        F.when(revenue > 0, F.col("rank")).alias("revenue_rank"),
        F.when(revenue > 0, ratio(preceding_revenue + revenue, "total")).alias(
            "cumulative_share"
        ),
        abc_class.alias("abc_class"),
    )
    return cast_decimals_to_double(report_df)


def approx_best_sellers(shop: Tables, min_share: float = 0.005) -> DataFrame:
    """Return the products that appear on at least ``min_share`` of all order lines.

    Despite the name, the counts are exact: partial aggregation in each task handles the skew from best sellers,
    and the total comes from the files' row counts.
    """
    total_line_count = shop.order_items.agg(F.count("*")).scalar()
    return (
        shop.order_items.groupBy("product_id")
        .agg(F.count("*").alias("approx_lines"))
        .filter(ratio("approx_lines", total_line_count) >= min_share)
        .orderBy(F.desc("approx_lines"), "product_id")
    )
