"""Revenue by product category. Category names are case- and whitespace-sensitive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import format_month_index, to_month_index
from orderlens.functions.money import (
    MONEY_TOTAL_TYPE,
    cast_decimals_to_double,
    percent,
    ratio,
)
from orderlens.measures import (
    products_with_list_price,
    order_date_range,
    product_totals,
    completed_sales,
)
from orderlens.model import Tables


def _category_revenue(shop: Tables, period: Column) -> DataFrame:
    """Aggregate revenue by category and period. Sales of unknown products have a null category."""
    sales_df = completed_sales(shop).join(
        products_with_list_price(shop), "product_id", "left"
    )
    return sales_df.groupBy("category", period).agg(
        F.sum("amount").cast(MONEY_TOTAL_TYPE).alias("revenue")
    )


def category_share(shop: Tables) -> DataFrame:
    """Return each category's revenue and share of total revenue, sorted by revenue descending.

    Sales of unknown products count toward the total but have no category, so shares may sum to less than 100.
    """
    total_revenue = F.sum("category_revenue").over(Window.partitionBy())
    shares_df = (
        product_totals(shop)
        .join(shop.products, "product_id", "left")
        .groupBy("category")
        .agg(F.sum("revenue").alias("category_revenue"))
        .withColumn("pct_of_total_revenue", percent("category_revenue", total_revenue))
    )
    return cast_decimals_to_double(
        shares_df.dropna(subset="category").orderBy(
            F.desc("category_revenue"), "category"
        )
    )


def category_growth(shop: Tables) -> DataFrame:
    """Return each category's monthly revenue, share of the monthly total, and growth rates.

    Month-over-month growth is measured against the category's most recent earlier month with a sale, and
    year-over-year growth against the same calendar month of the previous year.
    """
    category_window = Window.partitionBy("category").orderBy("month")

    def pct_change_from(baseline: Column) -> Column:
        return percent(F.col("revenue") - baseline, baseline)

    growth_df = _category_revenue(
        shop, to_month_index("order_date").alias("month")
    ).select(
        "category",
        "month",
        "revenue",
        percent("revenue", F.sum("revenue").over(Window.partitionBy("month"))).alias(
            "pct_of_month"
        ),
        pct_change_from(F.lag("revenue").over(category_window)).alias(
            "pct_vs_prev_month"
        ),
        pct_change_from(
            F.max("revenue").over(category_window.rangeBetween(-12, -12))
        ).alias("pct_vs_prev_year"),
    )
    return cast_decimals_to_double(growth_df.dropna(subset="category")).withColumn(
        "month", format_month_index("month")
    )


def daily_revenue_outliers(
    shop: Tables, baseline_days: int = 28, z_limit: float = 3.0
) -> DataFrame:
    """Return daily revenue per category, including days without sales, and flag outliers by rolling z-score.

    ``z_score`` compares each day with the preceding ``baseline_days`` days. It is null if the baseline is
    incomplete or has zero variance.
    """
    daily_df = _category_revenue(shop, F.col("order_date").alias("sales_date")).dropna(
        subset="category"
    )
    category_window = Window.partitionBy("category").orderBy("sales_date")
    date_range = order_date_range(shop).select(F.struct("*")).scalar()

    # Fill date gaps: each day with sales generates the missing days before it, and the last also those after it.
    gap_filled_df = (
        daily_df.withColumns(
            {
                "since": F.coalesce(
                    F.lag("sales_date").over(category_window) + 1, date_range.first_day
                ),
                "until": F.nvl2(
                    F.lead("sales_date").over(category_window),
                    F.col("sales_date"),
                    date_range.last_day,
                ),
            }
        )
        .withColumn("day", F.explode(F.sequence("since", "until")))
        .select(
            "category",
            F.col("day").alias("sales_date"),
            F.when(F.col("day") == F.col("sales_date"), F.col("revenue"))
            .otherwise(0)
            .alias("revenue"),
        )
    )
    week_window = category_window.rowsBetween(-6, 0)
    baseline_window = category_window.rowsBetween(-baseline_days, -1)
    has_baseline = (F.count("*").over(baseline_window) == baseline_days) & (
        F.min("revenue").over(baseline_window) < F.max("revenue").over(baseline_window)
    )
    deviation = ratio(
        F.col("revenue") * baseline_days - F.sum("revenue").over(baseline_window),
        F.lit(baseline_days),
    )
    scored_df = gap_filled_df.withColumns(
        {
            "mean_7d": ratio(
                F.sum("revenue").over(week_window), F.count("*").over(week_window)
            ),
            "z_score": F.when(
                has_baseline,
                F.round(
                    ratio(deviation, F.stddev_samp("revenue").over(baseline_window)), 4
                ),
            ),
        }
    )
    return cast_decimals_to_double(scored_df).withColumn(
        "is_outlier", F.coalesce(F.abs("z_score") > z_limit, F.lit(False))
    )


def discount_by_category(shop: Tables) -> DataFrame:
    """Return the discount relative to current list prices, per category and month."""
    unit_price = F.col("unit_price")
    list_price = F.col("list_price")
    list_value = F.sum(F.col("quantity") * list_price)
    revenue = F.sum("amount")
    discounts_df = (
        completed_sales(shop)
        .join(products_with_list_price(shop), "product_id")
        .groupBy("category", to_month_index("order_date").alias("month"))
        .agg(
            list_value.alias("list_value"),
            revenue.alias("revenue"),
            percent(list_value - revenue, list_value).alias("discount_pct"),
            F.count("*").alias("line_count"),
            F.count_if(unit_price < list_price).alias("lines_below_list"),
            F.count_if(unit_price > list_price).alias("lines_above_list"),
        )
    )
    return cast_decimals_to_double(discounts_df).withColumn(
        "month", format_month_index("month")
    )
