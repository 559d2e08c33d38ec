"""Order return risk model."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.measures import lines_with_amount
from orderlens.model import COMPLETED, RETURNED, Tables
from orderlens.models.fitting import cutoff_date, fit_logistic_regression
from orderlens.operators.frames import skew_join
from orderlens.sources.scratch import materialize

# Each return rate is smoothed with this many orders at the overall rate, so small samples have little influence.
PRIOR_ORDERS = {"category": 100, "state": 200, "customer": 15}


def return_risk_model(shop: Tables, holdout_days: int = 90) -> DataFrame:
    """Predict the return ``probability`` of each completed or returned order after the cutoff.

    Fits a logistic regression on the historical return rates of the order's main category, its customer and
    the customer's state. Training orders use leave-one-out rates to avoid target leakage.
    """
    is_returned = F.col("was_returned")
    is_training = F.col("order_date") <= cutoff_date(shop, holdout_days)
    orders_df = materialize(_build_delivered_order_features(shop), "delivered")
    overall_rate = (
        orders_df.filter(is_training)
        .agg((F.count_if(is_returned) + 1) / (F.count("*") + 2))
        .first()[0]
    )

    def target_encode(df: DataFrame, feature: str) -> DataFrame:
        """Replace a categorical feature with the log ratio of its smoothed return rate to the overall rate."""
        history_df = (
            orders_df.filter(is_training)
            .groupBy(feature)
            .agg(F.count("*").alias("past"), F.count_if(is_returned).alias("returns"))
        )
        other_orders = F.col("past") - is_training.cast("int")
        other_returns = F.col("returns") - (is_training & is_returned).cast("int")
        smoothed_rate = (other_returns + overall_rate * PRIOR_ORDERS[feature]) / (
            other_orders + PRIOR_ORDERS[feature]
        )
        log_lift = F.zeroifnull(F.log(smoothed_rate / overall_rate))
        return (
            skew_join(df, history_df, feature, "left")
            .withColumn(feature, log_lift)
            .select(df.columns)
        )

    encoded_df = materialize(
        reduce(target_encode, PRIOR_ORDERS, orders_df), "return-features"
    )
    probability = fit_logistic_regression(
        encoded_df.filter(is_training),
        [F.col(feature) for feature in PRIOR_ORDERS],
        is_returned,
    )
    return encoded_df.filter(~is_training).select(
        "order_id", F.round(probability, 6).alias("probability"), is_returned
    )


def _build_delivered_order_features(shop: Tables) -> DataFrame:
    """Return delivered orders with categorical features as integer keys. A null category or state is its own value."""
    main_category_df = (
        lines_with_amount(shop)
        .join(shop.products.select("product_id", "category"), "product_id")
        .groupBy("order_id")
        .agg(F.max(F.struct("amount", "category")).category.alias("category"))
    )
    return (
        shop.orders.filter(F.col("status").isin(COMPLETED, RETURNED))
        .join(main_category_df, "order_id", "left")
        .join(shop.customers, "customer_id", "left")
        .select(
            "order_id",
            "order_date",
            (F.col("status") == RETURNED).alias("was_returned"),
            F.xxhash64("category").alias("category"),
            F.xxhash64("state").alias("state"),
            F.col("customer_id").alias("customer"),
        )
    )
