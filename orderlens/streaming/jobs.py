"""Registry of streaming jobs, keyed by name."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from orderlens.streaming import alerts, customers, ingest, revenue
from orderlens.streaming.runner import FeedStream


class StreamJob(NamedTuple):
    """A pair of functions that start a streaming job and read its output table."""

    start: Callable[[FeedStream], None]
    read: Callable[[FeedStream], DataFrame]

    def run(self, stream: FeedStream) -> DataFrame:
        """Run the job until it terminates and return its output table."""
        try:
            self.start(stream)
            stream.wait()
        finally:
            stream.stop()
        return self.read(stream)


STREAM_JOBS = {
    "order_ingest": StreamJob(ingest.start_order_ingest, ingest.read_order_ingest),
    "status_breakdown": StreamJob(
        revenue.start_status_breakdown, revenue.read_status_breakdown
    ),
    "monthly_revenue": StreamJob(
        revenue.start_monthly_revenue, revenue.read_monthly_revenue
    ),
    "trending_products": StreamJob(
        revenue.start_trending_products, revenue.read_trending_products
    ),
    "customer_activity": StreamJob(
        customers.start_customer_activity, customers.read_customer_activity
    ),
    "cohort_retention": StreamJob(
        customers.start_cohort_retention, customers.read_cohort_retention
    ),
    "orders_missing_lines": StreamJob(
        alerts.start_orders_missing_lines, alerts.read_orders_missing_lines
    ),
    "order_bursts": StreamJob(alerts.start_order_bursts, alerts.read_order_bursts),
}
