"""Price elasticity of demand and the effect of discounts on repeat purchases."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.money import ratio
from orderlens.measures import (
    products_with_list_price,
    latest_order_date,
    lines_with_amount,
    completed_sales,
)
from orderlens.model import COMPLETED, Tables

# Lower bound of each discount band, as a percentage of list value. Smaller discounts count as full price.
DISCOUNT_BANDS = {"2% to 10%": 2, "10% to 20%": 10, "20% or more": 20}
WELCOME_BANDS = {"5% to 15%": 5, "15% to 25%": 15, "25% or more": 25}
LARGE_ORDER_THRESHOLD = 100
Z_95 = 1.96


def price_sensitivity(shop: Tables) -> DataFrame:
    """Estimate price elasticity per category by regressing log quantity on log(price paid / list price).

    Only sales with a positive quantity, price and list price are included. The least-squares coefficients are
    null when every sale in a category has the same price ratio.
    """
    # Divide in whole cents so that equal ratios give identical doubles; fractional amounts may round differently.
    x = F.log(ratio(F.col("unit_price") * 100, F.col("list_price") * 100))
    y = F.log("quantity")

    def round_if_defined(coefficient: Column) -> Column:
        return F.when(F.min(x) < F.max(x), F.round(coefficient, 6))

    return (
        completed_sales(shop)
        .join(products_with_list_price(shop), "product_id")
        .filter("quantity > 0 AND unit_price > 0 AND list_price > 0")
        .groupBy("category")
        .agg(
            F.count("*").alias("line_count"),
            round_if_defined(F.regr_slope(y, x)).alias("elasticity"),
            round_if_defined(F.regr_intercept(y, x)).alias("intercept"),
        )
    )


def welcome_discount_effect(outlet: Tables) -> DataFrame:
    """Run ``discount_effect_on_repeat`` for a storefront that assigns discounts by state, month and order size.

    No other covariate affects discount assignment, so matching on these three identifies the causal effect.
    """
    return discount_effect_on_repeat(
        outlet, limits=WELCOME_BANDS, traits=["state", "month", "is_large"]
    )


def discount_effect_on_repeat(
    shop: Tables,
    horizon_days: int = 90,
    limits: Mapping[str, int] = DISCOUNT_BANDS,
    traits: Sequence[str] = ("quarter", "state", "category", "value_band"),
) -> DataFrame:
    """Estimate the uplift in repeat purchase rate within the horizon for each first-order discount band.

    Campaigns, categories and basket size correlate with both discounts and loyalty, which confounds the
    ``raw_difference`` from full-price customers. ``effect`` uses coarsened exact matching: discounted customers
    are compared only with full-price controls whose first order has the same covariates (``traits``), by default
    quarter, state, main category and list value band. Customers with no controls are counted in ``customers`` but
    not in ``matched``. The estimate adjusts only for these covariates and is no substitute for an experiment.
    """
    strata_df = (
        _build_first_order_features(shop, horizon_days, limits)
        .groupBy(*traits, "discount_band")
        .agg(F.count("*").alias("customers"), F.count_if("repeated").alias("repeaters"))
    )
    is_control = F.col("discount_band").isNull()
    stratum_window = Window.partitionBy(*traits)
    customer_count = F.col("customers")
    control_count = F.col("peers")
    bands_df = (
        strata_df.withColumns(
            {
                "peers": F.max(F.when(is_control, customer_count)).over(stratum_window),
                "peer_rate": F.max(
                    F.when(is_control, ratio("repeaters", customer_count))
                ).over(stratum_window),
            }
        )
        .groupBy("discount_band")
        .agg(
            F.sum(customer_count).alias("customers"),
            ratio(F.sum("repeaters"), F.sum(customer_count)).alias("raw_rate"),
            F.sum(F.when(control_count > 0, customer_count).otherwise(0)).alias(
                "matched"
            ),
            F.sum(F.when(control_count > 0, F.col("repeaters"))).alias("observed"),
            F.sum(customer_count * F.col("peer_rate")).alias("expected"),
            F.sum(customer_count * ratio(customer_count, control_count)).alias(
                "peer_weights_squared"
            ),
        )
    )
    treated_rate = ratio("observed", "matched")
    control_rate = ratio("expected", "matched")
    variance = treated_rate * (1 - treated_rate) * F.col("matched") + control_rate * (
        1 - control_rate
    ) * F.col("peer_weights_squared")
    effect = treated_rate - control_rate
    standard_error = ratio(F.sqrt(variance), "matched")
    metrics = {
        "raw_difference": F.col("raw_rate")
        - F.max(F.when(is_control, F.col("raw_rate"))).over(Window.partitionBy()),
        "repeat_rate": treated_rate,
        "peer_repeat_rate": control_rate,
        "effect": effect,
        "effect_low": effect - Z_95 * standard_error,
        "effect_high": effect + Z_95 * standard_error,
    }
    rounded_metrics = [
        F.round(metric, 6).alias(name) for name, metric in metrics.items()
    ]
    report_df = bands_df.select(
        "discount_band", "customers", "matched", *rounded_metrics
    ).filter(~is_control)
    return report_df.orderBy(
        F.array_position(F.lit(list(limits)), F.col("discount_band"))
    )


def _build_first_order_features(
    shop: Tables, horizon_days: int, limits: Mapping[str, int]
) -> DataFrame:
    """Build covariates and a repeat flag for known customers whose first order is completed and at least a horizon old.

    Only orders on a later date count as repeats, so a duplicate submission is not mistaken for a repeat purchase.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("order_date")
    first_orders_df = (
        shop.orders.groupBy("customer_id", "order_date")
        .agg(
            F.min("order_id").alias("order_id"),
            F.min_by(F.col("status") == COMPLETED, "order_id").alias("completed"),
        )
        .withColumns(
            {
                "day_no": F.row_number().over(customer_window),
                "next_day": F.lead("order_date").over(customer_window),
            }
        )
        .filter((F.col("day_no") == 1) & F.col("completed"))
        .filter(F.col("order_date") <= latest_order_date(shop) - horizon_days)
    )
    list_amount = F.col("quantity") * F.col("list_price")
    order_values_df = (
        lines_with_amount(shop)
        .join(products_with_list_price(shop), "product_id")
        .groupBy("order_id")
        .agg(
            F.sum("amount").alias("paid"),
            F.sum(list_amount).alias("list_value"),
            F.max(F.struct(list_amount, "category")).category.alias("category"),
        )
        .filter("list_value > 0 AND paid > 0")
    )
    discount_cents = (F.col("list_value") - F.col("paid")) * 100
    band_cases = [
        F.when(discount_cents >= F.col("list_value") * min_pct, band)
        for band, min_pct in reversed(limits.items())
    ]
    return (
        first_orders_df.join(shop.customers, "customer_id")
        .join(order_values_df, "order_id")
        .select(
            F.trunc("order_date", "quarter").alias("quarter"),
            F.trunc("order_date", "month").alias("month"),
            "state",
            "category",
            F.floor(F.log2("list_value") / 2).alias("value_band"),
            (F.col("list_value") >= LARGE_ORDER_THRESHOLD).alias("is_large"),
            F.coalesce(*band_cases).alias("discount_band"),
            (F.datediff("next_day", "order_date") <= horizon_days).alias("repeated"),
        )
    )
