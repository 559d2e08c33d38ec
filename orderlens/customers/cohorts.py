"""Cohort analysis by signup month.

Cohorts include customers who never ordered. Orders placed before the signup month are excluded,
while those placed in that month but before the signup date are included.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import format_month_index, to_month_index
from orderlens.functions.money import cast_decimals_to_double, percent, ratio
from orderlens.measures import completed_orders, latest_order_date, sold_orders
from orderlens.model import Tables
from orderlens.sources.scratch import materialize


def cohort_members(shop: Tables) -> DataFrame:
    return shop.customers.select(
        "customer_id", to_month_index("signup_date").alias("cohort_month")
    )


def cohort_sizes(shop: Tables) -> DataFrame:
    return (
        cohort_members(shop)
        .groupBy("cohort_month")
        .agg(F.count("*").alias("cohort_size"))
    )


def cohort_activity(shop: Tables) -> DataFrame:
    """Count ``active_customers`` per cohort and month index, for months in which the cohort has a completed order."""
    return (
        completed_orders(shop)
        .select("customer_id", to_month_index("order_date").alias("order_month"))
        .distinct()
        .join(cohort_members(shop), "customer_id")
        .filter(F.col("order_month") >= F.col("cohort_month"))
        .groupBy("cohort_month", "order_month")
        .agg(F.count("*").alias("active_customers"))
    )


def build_retention_report(activity: DataFrame, sizes: DataFrame) -> DataFrame:
    """Compute retention by joining ``cohort_activity`` to ``cohort_sizes``, broadcast as it has one row per month."""
    return (
        activity.join(F.broadcast(sizes), "cohort_month")
        .select(
            format_month_index("cohort_month"),
            format_month_index("order_month"),
            "active_customers",
            "cohort_size",
            percent("active_customers", "cohort_size").alias("pct_active"),
        )
        .orderBy("cohort_month", "order_month")
    )


def cohort_retention(shop: Tables) -> DataFrame:
    """Return the percentage of each cohort with a completed order, with or without lines, per calendar month."""
    return build_retention_report(cohort_activity(shop), cohort_sizes(shop))


def cohort_matrix(shop: Tables, months: Sequence[str] | None = None) -> DataFrame:
    """Pivot retention to one row per cohort and one column per order month, with null where there was no activity.

    ``months`` lists the pivot columns in ``yyyy-MM`` format and defaults to all months with any activity.
    """
    retention = materialize(cohort_retention(shop), "retention")
    pivoted = retention.groupBy("cohort_month").pivot(
        "order_month", None if months is None else list(months)
    )
    return pivoted.agg(F.first("pct_active")).orderBy("cohort_month")


def unpivot_cohort_matrix(matrix: DataFrame) -> DataFrame:
    """Unpivot a ``cohort_matrix`` to one row per cell, including nulls, for consumers that need a fixed schema."""
    cells = [
        F.struct(F.lit(month), F.lit(i), F.col(month))
        for i, month in enumerate(matrix.columns[1:], start=1)
    ]
    cell_type = "struct<order_month: string, column_no: bigint, pct_active: double>"
    typed_cells = F.array(*(cell.cast(cell_type) for cell in cells)).cast(
        f"array<{cell_type}>"
    )
    return matrix.select("cohort_month", F.inline(typed_cells))


def retention_by_age(shop: Tables) -> DataFrame:
    """Return one retention curve across all cohorts: the percentage of customers active by months since signup.

    Each age includes only the cohorts that have reached it, so recent cohorts do not bias the curve downward.
    """
    return (
        _build_cohort_month_grid(shop)
        .join(
            cohort_activity(shop).withColumnRenamed("order_month", "month"),
            ["cohort_month", "month"],
            "left",
        )
        .groupBy("months_since_signup")
        .agg(
            F.count("*").alias("cohorts"),
            F.sum("cohort_size").alias("customers"),
            F.sum(F.zeroifnull("active_customers")).alias("active_customers"),
        )
        .withColumn("pct_active", percent("active_customers", "customers"))
        .orderBy("months_since_signup")
    )


def cohort_lifetime_value(shop: Tables) -> DataFrame:
    """Return cumulative revenue per signed-up customer, for each cohort and month from signup to the latest order."""
    monthly_revenue = (
        sold_orders(shop)
        .groupBy("customer_id", to_month_index("order_date").alias("month"))
        .agg(F.sum("amount").alias("revenue"))
        .join(cohort_members(shop), "customer_id")
        .groupBy("cohort_month", "month")
        .agg(F.sum("revenue").alias("revenue"))
    )
    lifetime_value = (
        _build_cohort_month_grid(shop)
        .join(monthly_revenue, ["cohort_month", "month"], "left")
        .withColumn("revenue", F.zeroifnull("revenue"))
        .withColumn(
            "cumulative_revenue",
            F.sum("revenue").over(Window.partitionBy("cohort_month").orderBy("month")),
        )
        .select(
            format_month_index("cohort_month"),
            "months_since_signup",
            "cohort_size",
            "revenue",
            "cumulative_revenue",
            ratio("cumulative_revenue", "cohort_size").alias("value_per_customer"),
        )
    )
    return cast_decimals_to_double(lifetime_value)


def _build_cohort_month_grid(shop: Tables) -> DataFrame:
    """Return one row per cohort and ``month``, from the signup month through the month of the latest order."""
    return (
        cohort_sizes(shop)
        .withColumn("last_month", to_month_index(latest_order_date(shop)))
        .filter(F.col("cohort_month") <= F.col("last_month"))
        .withColumn("month", F.explode(F.sequence("cohort_month", "last_month")))
        .withColumn(
            "months_since_signup", (F.col("month") - F.col("cohort_month")).cast("long")
        )
    )
