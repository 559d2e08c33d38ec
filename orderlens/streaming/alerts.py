"""Streaming alerts for new orders with missing line items and for order bursts.

Orders that are already stored are ignored. They are loaded into state once, so micro-batches need not scan their table.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.dates import seconds_between
from orderlens.model import ORDER_ITEMS, ORDERS
from orderlens.operators.frames import union_by_name
from orderlens.streaming.runner import FeedStream
from orderlens.streaming.state import (
    array_sum,
    filter_table_changes,
    resolve_changelog,
    aggregate_changes,
    version_changes,
)

# Time slots are sparse, so each state row covers a range of slots and many more customer IDs than the default.
SLOTS_AND_CUSTOMERS_PER_ROW = (128, 1 << 16)


def start_orders_missing_lines(
    stream: FeedStream, within: timedelta = timedelta(hours=1)
) -> None:
    """Flag orders with no line item timestamped ``within`` the given time of placement.

    A late-arriving line item with an on-time timestamp clears the flag. Both timestamps are minimums, which never
    need retracting, so a streaming aggregation can maintain them. An order is emitted when it is late, or when it
    changes after its first evaluation. Duplicate writes are harmless.
    """
    stream.claim(f"orders without a line within {within}")
    event_dfs = [
        stream.versions(ORDERS).selectExpr(
            "order_id", "changed_at AS placed_at", "current_timestamp() AS judged_at"
        ),
        stream.versions(ORDER_ITEMS).selectExpr(
            "order_id", "changed_at AS first_line_at"
        ),
        stream.stored(ORDERS).selectExpr("order_id", "true AS stored"),
    ]
    due_at = F.timestamp_micros(
        F.unix_micros("placed_at") + within // timedelta(microseconds=1)
    )
    orders_df = _min_values_per_order(union_by_name(event_dfs)).withColumn(
        "due_at", due_at
    )
    previously_evaluated = F.col("judged_at") != F.current_timestamp()
    stream.append_updates(
        "orders_missing_lines", orders_df.filter(_is_late() | previously_evaluated)
    )


def read_orders_missing_lines(stream: FeedStream) -> DataFrame:
    late_df = _min_values_per_order(
        stream.tables().read("orders_missing_lines")
    ).filter(_is_late())
    return late_df.select("order_id", "placed_at", "first_line_at")


def start_order_bursts(stream: FeedStream, gap_minutes: int = 30) -> None:
    """Detect bursts: sessions of two or more orders by one customer, each under ``gap_minutes`` after the last.

    Each order uses the timestamp of its first version. Orders are bucketed into time slots as long as the gap, so
    all orders in a slot belong to the same session. Sessions are then built from slots, of which even the busiest
    customer has only a few dozen per day, and late data can still extend, merge or split them.
    """
    gap_seconds = gap_minutes * 60

    def summarize_slot(totals: Column) -> Column:
        summary = _session_struct(
            F.array_min(totals["changed_at"]), F.array_max(totals["changed_at"]), totals
        )
        return F.filter(F.array(summary), lambda slot: slot["orders"] > 0)

    def find_bursts(slots: Column) -> Column:
        sessions = F.flatten(
            F.transform(
                F.array(F.sort_array(slots)),
                lambda sorted_slots: _sessionize_slots(sorted_slots, gap_seconds),
            )
        )
        return F.filter(sessions, lambda session: session["orders"] > 1)

    stream.claim(f"bursts with gaps under {gap_minutes} minutes")
    # A stored order counts as the first version, so only its ID is needed.
    versions_df = union_by_name(
        [stream.versions(ORDERS), stream.stored(ORDERS).select("order_id")]
    )
    first_versions_df = filter_table_changes(
        ORDERS, version_changes({ORDERS: versions_df}, min, emit_stored=False)
    )
    deltas_df = stream.append("new_orders", first_versions_df).withColumns(
        {
            "slot": F.floor(F.unix_seconds("changed_at") / gap_seconds),
            "orders": F.lit(1),
        }
    )
    key_columns = ["slot", "customer_id"]
    slots_df = aggregate_changes(
        deltas_df,
        key_columns,
        ["changed_at"],
        ["orders"],
        summarize_slot,
        SLOTS_AND_CUSTOMERS_PER_ROW,
    )
    slots_df = stream.append("order_slots", slots_df)
    bursts_df = aggregate_changes(
        slots_df, ["customer_id"], ["started_at", "ended_at"], ["orders"], find_bursts
    )
    stream.append("order_bursts", bursts_df)


def read_order_bursts(stream: FeedStream) -> DataFrame:
    return resolve_changelog(stream.tables().read("order_bursts"))


def _min_values_per_order(events_df: DataFrame) -> DataFrame:
    return events_df.groupBy("order_id").agg(
        *(F.min(name).alias(name) for name in events_df.drop("order_id").columns)
    )


def _is_late() -> Column:
    is_on_time = F.coalesce(F.col("first_line_at") <= F.col("due_at"), F.lit(False))
    return F.col("placed_at").isNotNull() & F.col("stored").isNull() & ~is_on_time


def _sessionize_slots(slots: Column, gap_seconds: int) -> Column:
    """Merge a sorted array of slots into sessions, combining consecutive slots less than ``gap_seconds`` apart."""

    def mark_session_start(slot: Column, index: Column) -> Column:
        idle_seconds = seconds_between(
            F.get(slots, index - 1)["ended_at"], slot["started_at"]
        )
        return F.when(idle_seconds.isNull() | (idle_seconds >= gap_seconds), index)

    def build_session(start: Column, end: Column) -> Column:
        end = F.coalesce(end, F.size(slots))
        return _session_struct(
            slots[start]["started_at"],
            slots[end - 1]["ended_at"],
            F.slice(slots, start + 1, end - start),
        )

    start_indices = F.array_compact(F.transform(slots, mark_session_start))
    return F.zip_with(
        start_indices, F.slice(start_indices, 2, F.size(slots)), build_session
    )


def _session_struct(start: Column, end: Column, partial_totals: Column) -> Column:
    order_count = array_sum(partial_totals["orders"]).cast("long")
    return F.struct(
        start.alias("started_at"), end.alias("ended_at"), order_count.alias("orders")
    )
