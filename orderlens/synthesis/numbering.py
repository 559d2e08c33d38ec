"""Parallel assignment of consecutive ids starting at 1."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.measures import order_totals
from orderlens.model import Tables
from orderlens.operators.ordered import place, with_running_columns, sum_before
from orderlens.sources.scratch import materialize


def with_dense_ids(df: DataFrame, order_by: Sequence[str], id_column: str) -> DataFrame:
    """Add ``id_column`` with consecutive ids from 1. The ``order_by`` columns must uniquely identify each row."""
    return with_running_columns(df, order_by, **{id_column: place()})


def assign_ids(shop: Tables) -> DataFrame:
    """Assign consecutive ids to orders, sorted by customer, date and id, and to their items in the same order.

    ``first_item_id`` is the id of an order's first item, or null if the order has no items.
    """
    line_count = F.col("line_count")
    sort_columns = ["customer_id", "order_date", "order_id"]
    orders_df = materialize(
        shop.orders.join(order_totals(shop), "order_id", "left").select(
            *sort_columns, line_count
        ),
        "orders",
    )
    return with_running_columns(
        orders_df,
        sort_columns,
        new_order_id=place(),
        first_item=sum_before(line_count, start=1),
    ).select(
        "order_id",
        "customer_id",
        "order_date",
        "new_order_id",
        F.when(line_count.isNotNull(), F.col("first_item")).alias("first_item_id"),
    )
