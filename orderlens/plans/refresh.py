"""A monthly revenue table that is refreshed incrementally from each feed batch instead of being rebuilt.

Its release also stores the feed versions that have been applied to it but not yet merged into the stored tables,
and a checksum of all its source rows. Batches can therefore arrive out of order, be replayed, and be merged into
the stored tables at any time after their refresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.feeds.versions import (
    STAMP,
    best_versions,
    is_newer,
    upsert,
    winning_versions,
    with_merged_stamp,
)
from orderlens.functions.dates import format_month_index
from orderlens.functions.money import MONEY_TOTAL_TYPE, cast_decimals_to_double
from orderlens.model import ORDER_ITEMS, ORDERS, TableSpec, Tables
from orderlens.operators.frames import run_concurrently, union_by_name
from orderlens.revenue.monthly import monthly_totals
from orderlens.sources.releases import publish
from orderlens.sources.scratch import materialize

MONTHLY_REVENUE_TABLE = "monthly_revenue"
CHECKSUM_TABLE = "monthly_revenue_checksum"
SOURCE_TABLES = (ORDERS, ORDER_ITEMS)


class OutOfSyncError(RuntimeError):
    """Raised when the stored tables contain changes that were not applied to the monthly table."""


def build_monthly_revenue(shop: Tables, output_dir: str) -> DataFrame:
    """Build the monthly revenue table in full from the stored tables and publish it."""
    with publish(shop.orders.sparkSession, output_dir) as draft:
        for table in SOURCE_TABLES:
            draft.drop(_unmerged_table_name(table))
        draft.notes[CHECKSUM_TABLE] = _checksum(shop)
        return draft.replace(
            MONTHLY_REVENUE_TABLE, _labeled_monthly_totals(shop)
        ).orderBy("month")


def refresh_monthly_revenue(shop: Tables, feeds: Tables, output_dir: str) -> DataFrame:
    """Refresh the months affected by the feeds, and return every month's totals in ``shop`` and after the refresh.

    Only affected orders are aggregated: their previous contribution is subtracted and their new one is added.
    Raises ``OutOfSyncError``, and changes nothing, if ``shop`` contains changes other than batches already
    applied by this function. The table must then be rebuilt.
    """
    spark = shop.orders.sparkSession
    with publish(spark, output_dir) as draft:
        published_totals = draft.read(MONTHLY_REVENUE_TABLE)

        def stage_changes(table: TableSpec) -> tuple[DataFrame, DataFrame]:
            """Stage this batch and return the versions newer than the stored rows, before and after including it."""
            name = _unmerged_table_name(table)
            incoming = winning_versions(table, feeds[table])
            previous_changes = (
                _find_unmerged_changes(table, shop, draft.read(name))
                if name in draft
                else incoming.limit(0)
            )
            return previous_changes, draft.replace(
                name,
                _find_unmerged_changes(
                    table,
                    shop,
                    best_versions(table, union_by_name([previous_changes, incoming])),
                ),
            )

        previous_changes, latest_changes = (
            dict(zip(SOURCE_TABLES, changes))
            for changes in zip(*run_concurrently(spark, stage_changes, SOURCE_TABLES))
        )
        affected = _find_affected_orders(
            shop,
            latest_changes[ORDERS],
            union_by_name([previous_changes[ORDER_ITEMS], latest_changes[ORDER_ITEMS]]),
        )
        before_batch = Tables(
            lambda table: upsert(table, affected[table], previous_changes[table])
        )
        after_batch = Tables(
            lambda table: upsert(table, affected[table], latest_changes[table])
        )

        full_checksum, affected_checksum, before_checksum, after_checksum = (
            run_concurrently(
                spark, _checksum, [shop, affected, before_batch, after_batch]
            )
        )
        if full_checksum ^ affected_checksum ^ before_checksum != draft.notes.get(
            CHECKSUM_TABLE
        ):
            raise OutOfSyncError(
                f"{output_dir} does not reflect these stored tables; build the monthly table again"
            )
        draft.notes[CHECKSUM_TABLE] = full_checksum ^ affected_checksum ^ after_checksum

        retractions = _labeled_monthly_totals(before_batch).withColumns(
            {"revenue": -F.col("revenue"), "orders": -F.col("orders")}
        )
        unaffected_totals = materialize(
            union_by_name([published_totals, retractions]), "untouched-months"
        )
        refreshed_totals = draft.replace(
            MONTHLY_REVENUE_TABLE,
            _merge_monthly_totals(
                unaffected_totals, _labeled_monthly_totals(after_batch)
            ),
        )
    return _compare_monthly_totals(
        _merge_monthly_totals(unaffected_totals, _labeled_monthly_totals(affected)),
        refreshed_totals,
    )


def _find_unmerged_changes(
    table: TableSpec, shop: Tables, versions: DataFrame
) -> DataFrame:
    return (
        with_merged_stamp(table, shop, versions)
        .filter(is_newer())
        .select(*table.columns, *STAMP)
    )


def _find_affected_orders(
    shop: Tables, changed_orders: DataFrame, changed_lines: DataFrame
) -> Tables:
    """Return the stored orders that are updated or have a line added, removed or updated, with their stored lines."""
    spark = shop.orders.sparkSession
    replaced_lines = shop.order_items.join(changed_lines, "order_item_id", "semi")
    affected_order_ids = materialize(
        union_by_name(
            df.select("order_id")
            for df in (changed_orders, changed_lines, replaced_lines)
        ).distinct(),
        "touched",
    )
    orders, lines = run_concurrently(
        spark,
        lambda table: materialize(
            shop[table].join(affected_order_ids, "order_id", "semi"), "stored"
        ),
        SOURCE_TABLES,
    )
    return Tables.of(orders=orders, order_items=lines)


def _checksum(shop: Tables) -> int:
    """Return the XOR of all order and line hashes, which can be updated incrementally as rows are replaced."""
    hashes = union_by_name(
        shop[table].select(F.xxhash64(*table.columns).alias("hash"))
        for table in SOURCE_TABLES
    )
    return hashes.agg(F.bit_xor("hash")).first()[0] or 0


def _labeled_monthly_totals(shop: Tables) -> DataFrame:
    return monthly_totals(shop).withColumn("month", format_month_index("month"))


def _merge_monthly_totals(*partial_totals: DataFrame) -> DataFrame:
    aggregations = F.sum("revenue").cast(MONEY_TOTAL_TYPE).alias("revenue"), F.sum(
        "orders"
    ).alias("orders")
    return (
        union_by_name(partial_totals)
        .groupBy("month")
        .agg(*aggregations)
        .filter(F.col("orders") > 0)
    )


def _compare_monthly_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    comparison = before.toDF("month", "revenue_before", "orders_before").join(
        after.toDF("month", "revenue_after", "orders_after"), "month", "full"
    )
    comparison = comparison.withColumns(
        {metric: F.zeroifnull(metric) for metric in comparison.columns[1:]}
    )
    changed = (F.col("revenue_before") != F.col("revenue_after")) | (
        F.col("orders_before") != F.col("orders_after")
    )
    return cast_decimals_to_double(comparison.withColumn("changed", changed)).orderBy(
        "month"
    )


def _unmerged_table_name(table: TableSpec) -> str:
    return f"{MONTHLY_REVENUE_TABLE}_unmerged_{table.name}"
