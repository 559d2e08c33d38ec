"""Target stock levels per product, based on historical demand."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.money import ratio
from orderlens.measures import latest_order_date, completed_sales
from orderlens.model import Tables


def product_stock_targets(
    shop: Tables, days: int = 14, coverage: Fraction = Fraction(95, 100)
) -> DataFrame:
    """Return the ``target_units`` that would have met each product's demand in a ``coverage`` fraction of past periods.

    Periods are rolling windows of ``days`` days between the product's first sale and the latest order date. Only
    positive quantities count. ``short_periods`` counts the periods in which demand exceeded the target.
    A product with no complete period has ``periods`` set to 0 and nulls for the other metrics.
    """
    demand = F.col("demand")
    periods = F.col("periods")
    product_window = Window.partitionBy("product_id")
    covered_periods = F.sum(periods).over(product_window.orderBy(demand))
    meets_coverage = (
        covered_periods * coverage.denominator
        >= F.sum(periods).over(product_window) * coverage.numerator
    )
    targets_df = (
        _demand_run_lengths(shop, days)
        .withColumns({"covered": covered_periods, "enough": meets_coverage})
        .groupBy("product_id")
        .agg(
            F.sum(periods).alias("periods"),
            ratio(F.sum(demand * periods), F.sum(periods)).alias("mean_units"),
            F.min(F.when(F.col("enough"), demand)).alias("target_units"),
            F.max(demand).alias("peak_units"),
            (F.sum(periods) - F.min(F.when(F.col("enough"), F.col("covered")))).alias(
                "short_periods"
            ),
        )
    )
    return (
        shop.products.select("product_id")
        .join(targets_df, "product_id", "left")
        .fillna(0, "periods")
    )


def _demand_run_lengths(shop: Tables, days: int) -> DataFrame:
    """Run-length encode each product's rolling demand as a ``demand`` value and its count of consecutive ``periods``.

    Demand changes only when a day with sales enters or leaves the rolling window, so no date spine is needed.
    Each product has at most two rows per day with sales.
    """
    order_date = F.col("order_date")
    units = F.col("units")
    start = F.col("start")

    def build_event(start_date: Column, delta: Column) -> Column:
        return F.struct(start_date.alias("start"), delta.alias("change"))

    entry_event = build_event(F.greatest(order_date - (days - 1), "first_sale"), units)
    exit_event = build_event(order_date + 1, -units)
    event_window = Window.partitionBy("product_id").orderBy(start)
    first_incomplete_start = F.date_sub(latest_order_date(shop), days - 2)
    return (
        completed_sales(shop)
        .filter("quantity > 0")
        .groupBy("product_id", order_date)
        .agg(F.sum("quantity").alias("units"))
        .withColumn(
            "first_sale", F.min(order_date).over(Window.partitionBy("product_id"))
        )
        .select("product_id", F.inline(F.array(entry_event, exit_event)))
        .withColumns(
            {
                "demand": F.sum("change").over(event_window),
                "next_start": F.lead(start).over(event_window),
            }
        )
        .select(
            "product_id",
            "demand",
            F.datediff(F.least("next_start", first_incomplete_start), start).alias(
                "periods"
            ),
        )
        .filter("periods > 0")
    )
