"""Change history reports: customer locations, product list prices and order status transitions.

All three process each key in time order using ``with_running_columns``, which handles skew by spreading
a key with many versions, or a product with many order lines, across multiple tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.feeds.validation import valid_rows
from orderlens.feeds.versions import FIRST, winning_versions
from orderlens.functions.dates import format_month_index, to_month_index, to_utc_date
from orderlens.functions.money import cast_decimals_to_double
from orderlens.model import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, Tables
from orderlens.operators.frames import union_by_name
from orderlens.operators.ordered import (
    lead_value,
    max_before,
    place,
    lag_value,
    with_running_columns,
)
from orderlens.sources.scratch import materialize


def customer_location_history(shop: Tables, feeds: Tables) -> DataFrame:
    """Build an SCD Type 2 history of each customer's city and state, for point-in-time revenue attribution.

    The snapshot row starts the first period, with a null ``valid_from``; the last period has a null ``valid_to``.
    If several versions share a ``changed_at``, the one with the highest ``record_id`` is used.
    """
    location = F.struct("city", "state")
    feed_locations = (
        valid_rows(CUSTOMERS, feeds.customers)
        .groupBy("customer_id", F.col("changed_at").alias("valid_from"))
        .agg(F.max_by(location, "record_id").alias("location"))
    )
    snapshot_locations = shop.customers.select(
        "customer_id", location.alias("location")
    )
    versions = materialize(
        union_by_name([feed_locations, snapshot_locations]), "locations"
    )
    changes = materialize(
        with_running_columns(
            versions,
            ["valid_from"],
            ["customer_id"],
            before=lag_value(F.col("location")),
        )
        .filter(~F.col("location").eqNullSafe(F.col("before")))
        .drop("before"),
        "moves",
    )
    periods = with_running_columns(
        changes,
        ["valid_from"],
        ["customer_id"],
        period_no=place(),
        valid_to=lead_value(F.col("valid_from")),
    )
    return periods.select(
        "customer_id", "period_no", "location.*", "valid_from", "valid_to"
    )


def list_price_at_sale(shop: Tables, feeds: Tables) -> DataFrame:
    """Return the list price in effect when each order line in the feed was created, and the line's discount.

    This is an as-of join. Each product's prices and order lines are unioned and sorted by time, snapshot price first,
    and each line takes the latest preceding price. A price with the same timestamp as the line applies to it.
    """
    price_columns = ["product_id", "changed_at", "record_id", "unit_price"]
    price_changes = (
        valid_rows(PRODUCTS, feeds.products).select(price_columns).distinct()
    )
    prices = union_by_name(
        [price_changes, shop.products.select("product_id", "unit_price")]
    ).withColumn("is_line", F.lit(False))
    order_lines = (
        winning_versions(ORDER_ITEMS, feeds.order_items, FIRST)
        .drop("order_id")
        .withColumn("is_line", F.lit(True))
    )

    price_version = F.when(
        ~F.col("is_line"), F.struct("changed_at", "record_id", "unit_price")
    )
    timeline = with_running_columns(
        materialize(union_by_name([order_lines, prices]), "price-timeline"),
        ["changed_at", "is_line", "record_id"],
        ["product_id"],
        listed=max_before(price_version),
    )
    as_of_price = F.col("listed")
    price_source = (
        F.when(as_of_price.isNull(), "none")
        .when(as_of_price.changed_at.isNull(), "stored")
        .otherwise("feed")
    )
    report = timeline.filter("is_line").select(
        "order_item_id",
        "product_id",
        F.col("unit_price").alias("paid_price"),
        as_of_price.unit_price.alias("list_price"),
        price_source.alias("price_source"),
        (F.col("quantity") * (as_of_price.unit_price - F.col("unit_price"))).alias(
            "discount_amount"
        ),
    )
    return cast_decimals_to_double(report)


def order_status_changes(shop: Tables, feeds: Tables) -> DataFrame:
    """Count order status transitions per UTC month, with the mean number of days since the order date."""
    feed_orders = (
        valid_rows(ORDERS, feeds.orders).drop("customer_id", "received_at").distinct()
    )
    snapshot_orders = shop.orders.join(
        feeds.orders.select("order_id").distinct(), "order_id", "semi"
    )
    history = materialize(
        union_by_name([feed_orders, snapshot_orders.select("order_id", "status")]),
        "order-history",
    )
    change_date = to_utc_date("changed_at")
    return (
        with_running_columns(
            history,
            ["changed_at", "record_id"],
            ["order_id"],
            from_status=lag_value(F.col("status")),
        )
        .filter(F.col("from_status") != F.col("status"))
        .groupBy(
            to_month_index(change_date).alias("change_month"),
            "from_status",
            F.col("status").alias("to_status"),
        )
        .agg(
            F.count("*").alias("changes"),
            F.count_distinct("order_id").alias("orders"),
            F.avg(F.datediff(change_date, "order_date")).alias("mean_days"),
        )
        .withColumn("change_month", format_month_index("change_month"))
    )
