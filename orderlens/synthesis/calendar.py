"""Daily calendars weighted by seasonality and a growth trend."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions.money import ratio
from orderlens.measures import order_date_range
from orderlens.model import Tables
from orderlens.synthesis import profile


def build_weighted_calendar(
    date_range_df: DataFrame,
    month_factors: Sequence[float] = profile.MONTH_FACTORS,
    growth: float = profile.TREND_GROWTH,
) -> DataFrame:
    """Expand a single ``first_day``/``last_day`` row into each ``calendar_date`` with its weight and cumulative weight.

    A day's weight is its month's factor multiplied by a linear trend from 1 to 1 + ``growth``.
    """
    days_df = date_range_df.withColumn(
        "calendar_date", F.explode(F.sequence("first_day", "last_day"))
    )
    elapsed_fraction = F.zeroifnull(
        ratio(
            F.datediff("calendar_date", "first_day"),
            F.datediff("last_day", "first_day"),
        )
    )
    weight = F.element_at(F.lit(list(month_factors)), F.month("calendar_date")) * (
        1 + elapsed_fraction * growth
    )
    return days_df.select("calendar_date", weight.alias("weight")).withColumn(
        "cumulative_weight", F.sum("weight").over(Window.orderBy("calendar_date"))
    )


def sample_calendar(
    spark: SparkSession,
    first_day: date = profile.FIRST_DAY,
    last_day: date = profile.LAST_DAY,
) -> DataFrame:
    """Build a weighted calendar for a fixed date range."""
    return build_weighted_calendar(
        spark.range(1).select(
            F.lit(first_day).alias("first_day"), F.lit(last_day).alias("last_day")
        )
    )


def seasonal_calendar(shop: Tables) -> DataFrame:
    """Return the weighted calendar for the orders' date range, with actual and expected daily order counts."""
    daily_orders_df = shop.orders.groupBy(
        F.col("order_date").alias("calendar_date")
    ).agg(F.count("*").alias("orders"))
    global_window = Window.partitionBy()
    expected_orders = (
        F.sum("orders").over(global_window)
        * F.col("weight")
        / F.sum("weight").over(global_window)
    )
    return (
        build_weighted_calendar(order_date_range(shop))
        .join(daily_orders_df, "calendar_date", "left")
        .fillna(0, "orders")
        .withColumn("expected_orders", expected_orders)
        .orderBy("calendar_date")
    )
