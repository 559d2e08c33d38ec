"""Order counts by status, including cancellations and returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.money import percent
from orderlens.model import Tables


def status_breakdown(shop: Tables) -> DataFrame:
    """Return the count and percentage of orders per status, largest first. Orders without lines are included."""
    return with_status_shares(
        shop.orders.groupBy("status").agg(F.count("*").alias("order_count"))
    )


def with_status_shares(counts_df: DataFrame) -> DataFrame:
    """Add ``pct_of_all_orders`` to a DataFrame with one ``order_count`` per status, and sort by count descending."""
    share = percent("order_count", F.sum("order_count").over(Window.partitionBy()))
    return counts_df.withColumn("pct_of_all_orders", share).orderBy(
        F.desc("order_count"), "status"
    )
