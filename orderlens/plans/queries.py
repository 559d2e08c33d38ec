"""Batch job entry points that read a data directory, publish to scratch space and return a result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.functions.money import cast_decimals_to_double
from orderlens.operators.frames import prepend_literal_columns, union_by_name
from orderlens.plans import adhoc, exchange, layout, load, marts, refresh, reporting
from orderlens.sources.parquet import read_feeds, read_shop
from orderlens.sources.scratch import new_scratch_path


def load_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four tables from the feeds, quarantining invalid rows."""
    return load.load_dataset(spark, data_dir, new_scratch_path(spark, "load"))


def replace_tables_guarded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored tables, then the raw feeds, into one target, rejecting any load with constraint violations."""
    target_dir = new_scratch_path(spark, "guarded")
    attempts = {
        "stored": read_shop(spark, data_dir),
        "feeds": read_feeds(spark, data_dir),
    }
    return union_by_name(
        prepend_literal_columns(load.replace_tables(incoming, target_dir), attempt=name)
        for name, incoming in attempts.items()
    )


def refresh_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly revenue table, then refresh it incrementally from the feeds."""
    shop = read_shop(spark, data_dir)
    output_dir = new_scratch_path(spark, "monthly")
    refresh.build_monthly_revenue(shop, output_dir)
    return refresh.refresh_monthly_revenue(
        shop, read_feeds(spark, data_dir), output_dir
    )


def report_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ten standard reports and return their row counts and control totals."""
    return reporting.write_reports(spark, data_dir, new_scratch_path(spark, "reports"))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard's tables and return its chart series."""
    return reporting.refresh_dashboard(
        spark, data_dir, new_scratch_path(spark, "dashboard")
    )


def write_clustered_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write orders and lines clustered for fast lookups and return their monthly summary."""
    clustered = layout.write_clustered_tables(
        read_shop(spark, data_dir), new_scratch_path(spark, "clustered")
    )
    return clustered.monthly_summary()


def order_line_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the denormalized order line mart and return it."""
    mart = marts.write_order_line_mart(
        read_shop(spark, data_dir), new_scratch_path(spark, "mart")
    )
    return cast_decimals_to_double(mart.drop("order_month"))


def export_and_reload_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the dataset through CSV and summarise each customer from the reloaded copy."""
    csv_dir = new_scratch_path(spark, "csv")
    exchange.export_csv(read_shop(spark, data_dir), csv_dir)
    return exchange.summarise_customers(exchange.reload_csv(spark, csv_dir))


def run_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an ad hoc SQL query that no report covers: orders by state, category and status."""
    return adhoc.run_sql(spark, data_dir, adhoc.ORDERS_BY_STATE_CATEGORY_AND_STATUS)
