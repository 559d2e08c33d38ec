"""Streaming jobs that maintain order status counts, monthly revenue and trending products."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.dates import format_month_index, to_month_index, to_utc_date
from orderlens.functions.money import CENT, line_amount, cast_decimals_to_double
from orderlens.measures import is_completed
from orderlens.model import ORDER_ITEMS, ORDERS
from orderlens.operators.frames import union_by_name
from orderlens.revenue.statuses import with_status_shares
from orderlens.sources.parquet import read_shop
from orderlens.streaming.leaders import top_n_changes
from orderlens.streaming.runner import FeedStream
from orderlens.streaming.state import (
    SIGN_COLUMN,
    array_sum,
    filter_table_changes,
    resolve_changelog,
    aggregate_changes,
    version_changes,
)

BILLION = 10**9


def start_status_breakdown(stream: FeedStream) -> None:
    """Count stored and incoming orders by current status, updating the counts when a status changes."""
    stream.claim("status breakdown")
    order_changes_df = filter_table_changes(
        ORDERS, version_changes({ORDERS: stream.versions(ORDERS, with_stored=True)})
    )
    counts_df = order_changes_df.groupBy("status").agg(
        F.sum(SIGN_COLUMN).alias("order_count")
    )
    stream.publish(
        "status_breakdown",
        counts_df,
        lambda batch_df: with_status_shares(batch_df.filter("order_count > 0")),
    )


def read_status_breakdown(stream: FeedStream) -> DataFrame:
    return (
        stream.tables()
        .read("status_breakdown")
        .orderBy(F.desc("order_count"), "status")
    )


def start_monthly_revenue(stream: FeedStream) -> None:
    """Aggregate monthly revenue from the order and line item feeds, retracting cancelled or corrected sales.

    Line items are summed per order ID even before the order arrives, so the two feeds may arrive out of order.
    """

    def summarize_order(totals: Column) -> Column:
        summary = F.struct(
            F.array_max(totals["month"]).alias("month"),
            array_sum(totals["cents"]).alias("cents"),
        )
        return F.filter(
            F.array(summary),
            lambda order: order["month"].isNotNull() & (array_sum(totals["lines"]) > 0),
        )

    def build_report(batch_df: DataFrame) -> DataFrame:
        revenue = (F.col("cents") * CENT).alias("revenue")
        return cast_decimals_to_double(
            batch_df.filter("orders > 0").select(
                format_month_index("month"), revenue, "orders"
            )
        )

    stream.claim("monthly revenue")
    versions_by_table = {
        table: stream.versions(table) for table in (ORDERS, ORDER_ITEMS)
    }
    changes_df = stream.append("version_changes", version_changes(versions_by_table))
    completed_df = filter_table_changes(ORDERS, changes_df).filter(is_completed())
    delta_dfs = [
        completed_df.withColumns(
            {"month": to_month_index("order_date"), "orders": F.lit(1)}
        ),
        filter_table_changes(ORDER_ITEMS, changes_df).withColumns(
            {"cents": line_amount() * 100, "lines": F.lit(1)}
        ),
    ]
    sales_df = aggregate_changes(
        union_by_name(delta_dfs),
        ["order_id"],
        ["month"],
        ["orders", "cents", "lines"],
        summarize_order,
    )
    monthly_df = sales_df.groupBy("month").agg(
        F.sum(F.col(SIGN_COLUMN) * F.col("cents")).alias("cents"),
        F.sum(SIGN_COLUMN).alias("orders"),
    )
    stream.publish("monthly_revenue", monthly_df, build_report)


def read_monthly_revenue(stream: FeedStream) -> DataFrame:
    return stream.tables().read("monthly_revenue").orderBy("month")


def start_trending_products(
    stream: FeedStream, days: int = 7, n: int = 10, shards: int = 16
) -> None:
    """Rank the top ``n`` products by units ordered in each window of ``days`` UTC days, sliding by one day.

    Each line item counts once, using its first version. A window's products are hash-partitioned across ``shards``
    state rows, and the per-shard top products are then merged in a single row. Use about one shard per 100,000
    distinct products sold in a window.
    """
    measures = ["units", "cents", "lines"]

    def select_top_n(totals: Column) -> Column:
        keyed_rows = F.transform(
            totals,
            lambda row: F.struct(-row["units"], row["product_id"], row.alias("row")),
        )
        return F.slice(F.sort_array(keyed_rows), 1, n)["row"]

    def rank_top_n(totals: Column) -> Column:
        return F.transform(
            select_top_n(totals),
            lambda row, index: row.withField("rank_in_period", index + 1),
        )

    stream.claim(f"top {n} products over {days} days in {shards} shards")
    changes_df = stream.append(
        "version_changes",
        version_changes({ORDER_ITEMS: stream.versions(ORDER_ITEMS)}, min),
    )
    cents_parts = _split_cents(line_amount() * 100)
    deltas_df = filter_table_changes(ORDER_ITEMS, changes_df).withColumns(
        {
            "day": F.unix_date(to_utc_date("changed_at")),
            "units": F.col("quantity"),
            "lines": F.lit(1),
            **cents_parts,
        }
    )
    shard_top_n_df = top_n_changes(
        deltas_df, "product_id", ["units", "lines", *cents_parts], days, n, shards
    )
    candidates_df = stream.append(
        "shard_leaders",
        shard_top_n_df.withColumn("cents", _combine_cents()).drop(*cents_parts),
    )
    ranking_df = aggregate_changes(
        candidates_df,
        ["period"],
        ["product_id"],
        measures,
        rank_top_n,
        ids_per_row=(1,),
    )
    stream.append("trending_products", ranking_df)


def read_trending_products(stream: FeedStream) -> DataFrame:
    """Return the ranking joined with the current product names."""
    products_df = read_shop(stream.spark, stream.stored_dir).products
    ranking_df = resolve_changelog(stream.tables().read("trending_products")).join(
        products_df, "product_id", "left"
    )
    return ranking_df.select(
        F.date_from_unix_date("period").alias("period_start"),
        F.col("rank_in_period").cast("long"),
        "product_id",
        "product_name",
        F.col("units").cast("long"),
        (F.col("cents") * CENT).cast("double").alias("amount"),
    )


def _split_cents(cents: Column) -> dict[str, Column]:
    """Split an amount in cents, which can exceed 64 bits, into three nine-digit parts that are summed separately."""
    billions = F.call_function("div", cents, F.lit(BILLION))
    high = F.call_function("div", billions, F.lit(BILLION))
    return {"low": cents % BILLION, "middle": billions % BILLION, "high": high}


def _combine_cents() -> Column:
    return (
        F.col("high").cast("decimal(19,0)") * BILLION + F.col("middle")
    ) * BILLION + F.col("low")
