"""Entry points that run the data quality checks and audits on a data directory."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators.frames import prepend_literal_columns, union_by_name
from orderlens.quality import audits, constraints, schemas
from orderlens.quality.constraints import FEED_NAME, STORED_NAME
from orderlens.sources.parquet import feed_path, read_feeds, read_shop, stored_path


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count primary key violations in the feeds."""
    return constraints.check_primary_keys(read_feeds(spark, data_dir), FEED_NAME)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in the required columns of the feeds."""
    return constraints.check_not_null(read_feeds(spark, data_dir), FEED_NAME)


def check_status_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed orders with an invalid status."""
    return constraints.check_status_domain(read_feeds(spark, data_dir), FEED_NAME)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan rows in the stored tables and feeds. A feed row may reference a parent in either."""
    shop = read_shop(spark, data_dir)
    feeds = read_feeds(spark, data_dir)
    feed_results_df = constraints.check_foreign_keys(
        feeds, FEED_NAME, also_known=[shop]
    )
    return union_by_name(
        [constraints.check_foreign_keys(shop, STORED_NAME), feed_results_df]
    )


def check_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the schemas of the stored tables and feeds with the declared schemas."""
    path_getters = {
        "stored": partial(stored_path, spark, data_dir),
        "feeds": partial(feed_path, data_dir),
    }
    return union_by_name(
        prepend_literal_columns(schemas.check_schemas(spark, get_path), data_set=name)
        for name, get_path in path_getters.items()
    )


def validate_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the primary key, not-null, status and foreign key checks on the stored tables."""
    return constraints.validate(read_shop(spark, data_dir), STORED_NAME)


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each stored table."""
    return constraints.table_counts(read_shop(spark, data_dir))


def suspect_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that pass the constraints but distort reports."""
    return audits.suspect_orders(read_shop(spark, data_dir))


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down order line amounts to reconcile the totals of different reports."""
    return audits.revenue_reconciliation(read_shop(spark, data_dir))
