"""Entry points that run a streaming job on all available data in a directory and return its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.sources.scratch import new_scratch_path
from orderlens.streaming.jobs import STREAM_JOBS
from orderlens.streaming.runner import FeedStream


def stream_order_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated order records, both accepted and quarantined."""
    return _run_stream_job(spark, data_dir, "order_ingest")


def stream_status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order counts by current status."""
    return _run_stream_job(spark, data_dir, "status_breakdown")


def stream_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue for the orders and line items in the feeds."""
    return _run_stream_job(spark, data_dir, "monthly_revenue")


def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by units ordered in each seven-day sliding window."""
    return _run_stream_job(spark, data_dir, "trending_products")


def stream_customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's current order counts and last completed order date."""
    return _run_stream_job(spark, data_dir, "customer_activity")


def stream_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cohort retention after processing all signups and orders."""
    return _run_stream_job(spark, data_dir, "cohort_retention")


def stream_orders_missing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new orders that had no line item within an hour of being placed."""
    return _run_stream_job(spark, data_dir, "orders_missing_lines")


def stream_order_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bursts of orders placed by the same customer in quick succession."""
    return _run_stream_job(spark, data_dir, "order_bursts")


def _run_stream_job(spark: SparkSession, data_dir: str, job_name: str) -> DataFrame:
    return STREAM_JOBS[job_name].run(
        FeedStream(spark, data_dir, new_scratch_path(spark, "stream"))
    )
