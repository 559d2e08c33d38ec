"""Repeat purchase and activity metrics. Every customer id on an order is counted, including unknown ids.

Orders are aggregated per customer and day or month before windowing, so even a skewed key such as a shared
guest account contributes at most one row per day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import format_month_index, to_month_index
from orderlens.functions.money import cast_decimals_to_double, percent
from orderlens.measures import (
    completed_orders,
    latest_order_date,
    order_calendar,
    order_totals,
)
from orderlens.model import Tables


def repeat_purchase_rate(shop: Tables) -> DataFrame:
    """Return one row with the percentage of ordering customers who placed more than one order, of any status."""
    customer_count = F.count("*")
    repeat_count = F.sum((F.col("count") > 1).cast("long"))
    return (
        shop.orders.groupBy("customer_id")
        .count()
        .agg(
            customer_count.alias("total_customers"),
            repeat_count.alias("repeat_customers"),
            percent(repeat_count, customer_count).alias("repeat_rate_pct"),
        )
    )


def second_order_curve(shop: Tables) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of customers who have reordered, by days since first order.

    Customers with a single order are censored at the latest order date, so recent customers do not bias
    the curve downward. Orders of any status are included.
    """
    # Spark applies this rank filter in every task before the shuffle.
    first_two_orders = shop.orders.withColumn(
        "order_no",
        F.row_number().over(Window.partitionBy("customer_id").orderBy("order_date")),
    ).filter(F.col("order_no") <= 2)
    order_dates = first_two_orders.groupBy("customer_id").agg(
        F.min("order_date").alias("first"),
        F.max(F.when(F.col("order_no") == 2, F.col("order_date"))).alias("second"),
    )
    duration = F.datediff(F.coalesce("second", latest_order_date(shop)), "first").cast(
        "long"
    )
    duration_counts = (
        order_dates.withColumn("duration_days", duration)
        .groupBy("duration_days")
        .agg(
            F.count("second").alias("repeaters"),
            F.count_if(F.col("second").isNull()).alias("censored"),
        )
    )
    at_risk = F.sum(F.col("repeaters") + F.col("censored")).over(
        Window.orderBy(F.desc("duration_days"))
    )
    survival = F.product(1 - F.col("repeaters") / F.col("at_risk")).over(
        Window.orderBy("duration_days")
    )
    return (
        duration_counts.withColumn("at_risk", at_risk)
        .select(
            "duration_days",
            "at_risk",
            "repeaters",
            "censored",
            (1 - survival).alias("repeat_share"),
        )
        .orderBy("duration_days")
    )


def rolling_active_customers(
    shop: Tables, periods: Sequence[int] = (1, 7, 30, 365)
) -> DataFrame:
    """For every day, count distinct customers with a completed order in each trailing window of ``periods`` days.

    Each order date opens an active interval that ends after the period or at the customer's next order date,
    whichever is first. A customer's intervals do not overlap, so a running sum of start and end deltas gives
    the exact distinct count without exploding orders into one row per covered day.
    """
    next_order_date = F.lead("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    intervals = (
        completed_orders(shop)
        .select("customer_id", "order_date")
        .distinct()
        .withColumn(
            "gap",
            F.least(F.datediff(next_order_date, "order_date"), F.lit(max(periods))),
        )
        .groupBy("order_date", "gap")
        .count()
        .withColumn("period", F.explode(F.lit(list(periods))))
    )
    start_event = F.struct(
        F.col("order_date").alias("activity_date"), F.col("count").alias("change")
    )
    end_event = F.struct(
        F.date_add("order_date", F.least("gap", "period")).alias("activity_date"),
        (-F.col("count")).alias("change"),
    )
    daily_deltas = (
        intervals.select("period", F.inline(F.array(start_event, end_event)))
        .groupBy("activity_date")
        .agg(
            *(
                F.sum(F.when(F.col("period") == days, F.col("change"))).alias(
                    f"active_{days}d"
                )
                for days in periods
            )
        )
    )
    running_window = Window.orderBy("activity_date")
    return (
        order_calendar(shop, "activity_date")
        .join(daily_deltas, "activity_date", "left")
        .withColumns(
            {
                name: F.sum(F.zeroifnull(name)).over(running_window)
                for name in daily_deltas.columns[1:]
            }
        )
        .orderBy("activity_date")
    )


def monthly_customer_flows(shop: Tables) -> DataFrame:
    """Return new, retained, reactivated and lapsed customers per calendar month, with new and returning revenue.

    A customer is active in a month if they have a completed order in it, with or without order lines. Every
    month between the first and last active month is included.
    """
    month = F.col("month")
    last_active = F.col("last_active")
    is_new = last_active.isNull()

    def sum_revenue_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("amount")))

    active_months = (
        completed_orders(shop)
        .join(order_totals(shop), "order_id", "left")
        .groupBy("customer_id", to_month_index("order_date").alias("month"))
        .agg(F.sum("amount").alias("amount"))
        .withColumn(
            "last_active",
            F.lag("month").over(Window.partitionBy("customer_id").orderBy("month")),
        )
        .groupBy("month")
        .agg(
            F.count("*").alias("active"),
            F.count_if(is_new).alias("new_customers"),
            F.count_if(last_active == month - 1).alias("retained_customers"),
            F.count_if(last_active < month - 1).alias("reactivated_customers"),
            sum_revenue_if(is_new).alias("new_revenue"),
            sum_revenue_if(~is_new).alias("returning_revenue"),
        )
    )
    month_window = Window.orderBy("month")
    all_months = (
        active_months.withColumn(
            "until", F.coalesce(F.lead("month").over(month_window) - 1, month)
        )
        .select(
            "*",
            F.posexplode(F.sequence("month", "until")).alias("offset", "listed_month"),
        )
        .withColumns(
            {
                name: F.zeroifnull(F.when(F.col("offset") == 0, F.col(name)))
                for name in active_months.columns
            }
        )
        .withColumn("month", F.col("listed_month"))
    )
    flows = all_months.withColumn(
        "active_before", F.lag("active", 1, 0).over(month_window)
    ).select(
        format_month_index("month"),
        "new_customers",
        "retained_customers",
        "reactivated_customers",
        (F.col("active_before") - F.col("retained_customers")).alias(
            "lapsed_customers"
        ),
        "new_revenue",
        "returning_revenue",
    )
    return cast_decimals_to_double(flows).orderBy("month")
