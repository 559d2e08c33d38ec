"""Repurchase probability and customer value models.

Both models train on point-in-time snapshots: they compute buyer features as of earlier dates, fit the outcomes
that followed, and score buyers as of the cutoff. Snapshot dates are spaced evenly by order volume before the
cutoff. When the cutoff truncates an example's horizon, the observed fraction is used as its exposure, so the
same model can be trained even when the history is shorter than the horizon.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.money import MONEY_TOTAL_TYPE, cast_decimals_to_double, ratio
from orderlens.measures import completed_orders, sold_orders
from orderlens.model import Tables
from orderlens.models.fitting import (
    cutoff_date,
    fit_poisson_regression,
    fit_logistic_regression,
)
from orderlens.sources.scratch import materialize

NUM_SNAPSHOTS = 12

# Smoothing priors: days without orders added to a customer's order rate, and average orders added to their order value.
PRIOR_DAYS = 60
PRIOR_ORDERS = 3


def repurchase_model(
    shop: Tables, horizon_days: int = 90, holdout_days: int = 90
) -> DataFrame:
    """Predict each known buyer's ``probability`` of completing another order within the horizon after the cutoff."""
    cutoff = cutoff_date(shop, holdout_days)
    daily_df = materialize(
        _count_daily_orders(shop, completed_orders(shop), cutoff), "order-days"
    )
    repurchased = F.col("future_orders") > 0
    probability = fit_logistic_regression(
        _build_training_examples(daily_df, horizon_days),
        _loyalty_features(),
        repurchased,
        F.col("observed"),
    )
    return _snapshot_buyers_at_cutoff(daily_df, horizon_days).select(
        "customer_id",
        F.round(probability, 6).alias("probability"),
        repurchased.alias("repurchased"),
    )


def customer_value_model(
    shop: Tables,
    horizon_days: int = 180,
    holdout_days: int = 180,
    peak_factor: float = 1.5,
    bulk_factor: float = 20.0,
    max_influence: float = 50.0,
) -> DataFrame:
    """Estimate each known buyer's ``predicted_spend`` over the horizon as expected orders times order value.

    The regression scales each customer's own order rate, so it also handles accounts with a large share of all orders.
    Three parameters limit the effect of outliers; ``math.inf`` disables any of them:

    - Daily order volume is capped at ``peak_factor`` times the median when computing order rates.
    - Order amounts are capped at ``bulk_factor`` times the mean when computing order values.
    - An account's influence on the fit is capped at that of an account with ``max_influence`` orders.
    """
    cutoff = cutoff_date(shop, holdout_days)
    sales_df = materialize(
        sold_orders(shop).select("customer_id", "order_date", "amount"), "sold-orders"
    )
    daily_df = materialize(
        _adjust_for_peak_days(
            _count_daily_orders(shop, sales_df, cutoff), shop, cutoff, peak_factor
        ),
        "order-days",
    )
    baseline_orders = (
        F.col("orders") * horizon_days * F.col("observed") / (F.col("age") + PRIOR_DAYS)
    )
    weight = F.least(
        max_influence / (F.col("orders") + F.col("future_orders")), F.lit(1.0)
    )
    expected_orders = fit_poisson_regression(
        _build_training_examples(daily_df, horizon_days),
        _loyalty_features(),
        F.col("future_orders"),
        baseline_orders,
        weight,
    )
    buyers_df = _snapshot_buyers_at_cutoff(daily_df, horizon_days).join(
        _compute_spend_features(sales_df, cutoff, bulk_factor), "customer_id"
    )
    predicted_spend = F.round(expected_orders * F.col("order_value"), 2).alias(
        "predicted_spend"
    )
    return cast_decimals_to_double(
        buyers_df.select("customer_id", "past_spend", predicted_spend, "actual_spend")
    )


def _compute_spend_features(
    sales_df: DataFrame, cutoff: date, bulk_factor: float
) -> DataFrame:
    """Compute each customer's spend up to and after the cutoff, and their expected order value."""
    is_past = F.col("order_date") <= cutoff
    amount = F.col("amount")

    def historical_mean(value: Column) -> Column:
        return (
            sales_df.filter(is_past).agg(F.avg(value).cast(MONEY_TOTAL_TYPE)).scalar()
        )

    capped_amount = F.greatest(
        F.least(amount, historical_mean(F.abs(amount)) * bulk_factor), F.lit(0)
    ).cast(MONEY_TOTAL_TYPE)
    totals_df = sales_df.groupBy("customer_id").agg(
        F.sum(F.when(is_past, amount)).alias("past_spend"),
        F.sum(F.when(is_past, 0).otherwise(amount)).alias("actual_spend"),
        F.sum(F.when(is_past, capped_amount)).alias("trimmed_spend"),
        F.count_if(is_past).alias("past_orders"),
    )
    smoothed_value = ratio(
        F.col("trimmed_spend") + historical_mean(capped_amount) * PRIOR_ORDERS,
        F.col("past_orders") + PRIOR_ORDERS,
    )
    return totals_df.withColumn("order_value", smoothed_value)


def _count_daily_orders(shop: Tables, orders_df: DataFrame, cutoff: date) -> DataFrame:
    """Count orders per known customer and ``day``, the offset from the cutoff."""
    daily_df = orders_df.groupBy("customer_id", _days_since_cutoff(cutoff)).agg(
        F.count("*").alias("orders")
    )
    return daily_df.join(shop.customers, "customer_id", "semi")


def _adjust_for_peak_days(
    daily_df: DataFrame, shop: Tables, cutoff: date, peak_factor: float
) -> DataFrame:
    daily_cap = F.median("count").over(Window.partitionBy()) * peak_factor
    daily_totals_df = (
        shop.orders.groupBy(_days_since_cutoff(cutoff)).count().filter("day <= 0")
    )
    scale_factors_df = daily_totals_df.select(
        "day", (daily_cap / F.col("count")).alias("regular_share")
    )
    adjusted_orders = F.col("orders") * F.least("regular_share", F.lit(1.0))
    return (
        daily_df.join(F.broadcast(scale_factors_df), "day", "left")
        .withColumn("orders", adjusted_orders)
        .drop("regular_share")
    )


def _days_since_cutoff(cutoff: date) -> Column:
    return F.datediff("order_date", F.lit(cutoff)).alias("day")


def _build_training_examples(daily_df: DataFrame, horizon_days: int) -> DataFrame:
    """Split the order history into equal-frequency bins and snapshot buyers at the midpoint of each."""
    cumulative_share = F.sum("count").over(Window.orderBy("day")) / F.sum("count").over(
        Window.partitionBy()
    )
    binned_days_df = (
        daily_df.filter("day < 0")
        .groupBy("day")
        .count()
        .withColumn("share", F.round(cumulative_share * NUM_SNAPSHOTS))
    )
    snapshot_days = [
        row[1]
        for row in binned_days_df.filter("share > 0")
        .groupBy("share")
        .min("day")
        .collect()
    ]
    observed_fraction = F.least(-F.col("today") / horizon_days, F.lit(1.0))
    return _snapshot_buyers(
        daily_df.filter("day <= 0"), snapshot_days, horizon_days
    ).withColumn("observed", observed_fraction)


def _snapshot_buyers_at_cutoff(daily_df: DataFrame, horizon_days: int) -> DataFrame:
    return _snapshot_buyers(daily_df, [0], horizon_days).withColumn(
        "observed", F.lit(1.0)
    )


def _snapshot_buyers(
    daily_df: DataFrame, snapshot_days: list[int], horizon_days: int
) -> DataFrame:
    """Aggregate each existing buyer's order history and orders within the horizon, as of each snapshot day (``today``)."""
    days_ago = F.col("today") - F.col("day")
    is_past = days_ago >= 0
    return (
        daily_df.withColumn("today", F.explode(F.lit(snapshot_days).cast("array<int>")))
        .filter(days_ago >= -horizon_days)
        .groupBy("customer_id", "today")
        .agg(
            F.min(F.when(is_past, days_ago)).alias("recency"),
            F.max(days_ago).alias("age"),
            F.count_if(is_past).alias("visits"),
            F.sum(F.when(is_past, F.col("orders"))).alias("orders"),
            F.sum(F.when(is_past, 0).otherwise(F.col("orders"))).alias("future_orders"),
        )
        .filter(F.col("visits") > 0)
    )


def _loyalty_features() -> list[Column]:
    """Return recency and frequency features, scaled to stay in a narrow range even for high-volume accounts."""
    recency_quarters = F.col("recency") / 90
    is_repeat_buyer = (F.col("visits") > 1).cast("double")
    mean_order_interval = (F.col("age") - F.col("recency") + PRIOR_DAYS) / F.col(
        "visits"
    )
    return [
        F.log1p(recency_quarters),
        is_repeat_buyer,
        is_repeat_buyer * F.log1p(recency_quarters),
        1 / F.sqrt("visits"),
        F.log1p(F.col("recency") / (mean_order_interval + 1)),
    ]
