"""Revenue attribution by customer location at the time of the order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.feeds.validation import valid_rows
from orderlens.feeds.versions import current_tables
from orderlens.functions.dates import to_utc_date
from orderlens.functions.money import cast_decimals_to_double
from orderlens.measures import sold_orders
from orderlens.model import CUSTOMERS, Tables
from orderlens.operators.frames import union_by_name


def revenue_by_state_at_sale(shop: Tables, feeds: Tables) -> DataFrame:
    """Aggregate up-to-date revenue by the customer's state on the sale date and their current state.

    Reports by state use the current address, so an address change reattributes a customer's past revenue; rows
    where the two states differ show how much. Each day uses the address in effect at the end of that UTC day. Sales
    before a customer's first known address have a null ``state_at_sale``, and unknown customers have both states null.

    Address changes and sales are first aggregated by day, which bounds the size of each customer's window partition.
    """
    daily_states = (
        valid_rows(CUSTOMERS, feeds.customers)
        .groupBy("customer_id", to_utc_date("changed_at").alias("day"))
        .agg(F.max_by("state", F.struct("changed_at", "record_id")).alias("state"))
    )
    daily_sales = (
        sold_orders(current_tables(shop, feeds))
        .groupBy("customer_id", F.col("order_date").alias("day"))
        .agg(F.count("*").alias("orders"), F.sum("amount").alias("revenue"))
    )
    running_window = Window.partitionBy("customer_id").orderBy(
        "day", F.col("state").isNull()
    )
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    last_state = F.last("state", ignorenulls=True)
    revenue = (
        union_by_name(
            [shop.customers.select("customer_id", "state"), daily_states, daily_sales]
        )
        .withColumns(
            {
                "state_at_sale": last_state.over(running_window),
                "state_now": last_state.over(full_window),
            }
        )
        .dropna(subset="orders")
        .groupBy("state_at_sale", "state_now")
        .agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
    )
    return cast_decimals_to_double(revenue)
