"""Customer queries. Each reads from a data directory and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.customers import activity, cohorts, journeys, rfm, spend
from orderlens.sources.parquet import read_shop
from orderlens.sources.releases import publish_table
from orderlens.sources.scratch import new_scratch_path


def repeat_purchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of customers who ordered more than once."""
    return activity.repeat_purchase_rate(read_shop(spark, data_dir))


def second_order_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of time from first to second order."""
    return activity.second_order_curve(read_shop(spark, data_dir))


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct buyers in the trailing day, week, month and year, for every day."""
    return activity.rolling_active_customers(read_shop(spark, data_dir))


def monthly_customer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, reactivated and lapsed customers per month."""
    return activity.monthly_customer_flows(read_shop(spark, data_dir))


def top_customers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three customers by spend in each state."""
    return spend.top_customers_by_state(read_shop(spark, data_dir))


def spend_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per buyer spend decile."""
    return spend.spend_deciles(read_shop(spark, data_dir))


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one profile row per customer and return the published table."""
    profiles = spend.customer_summary(read_shop(spark, data_dir))
    return publish_table(
        profiles, new_scratch_path(spark, "profiles"), "customer_summary"
    )


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's recency, frequency and monetary (RFM) quartiles and segment."""
    return rfm.rfm_segments(read_shop(spark, data_dir))


def rfm_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the RFM scores and segments of the top 25 customers by spend."""
    return rfm.rfm_top_customers(read_shop(spark, data_dir))


def rfm_segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count buyers per RFM segment."""
    return rfm.rfm_segment_counts(read_shop(spark, data_dir))


def rfm_segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between RFM segments over the last 90 days."""
    return rfm.rfm_segment_migration(read_shop(spark, data_dir))


def segment_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each RFM segment's buyers and revenue by category."""
    return rfm.segment_category_mix(read_shop(spark, data_dir))


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores from approximate quartiles, giving equal values equal scores."""
    return rfm.approx_rfm_scores(read_shop(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for each signup cohort."""
    return cohorts.cohort_retention(read_shop(spark, data_dir))


def cohort_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish retention as a wide matrix and return the published table unpivoted."""
    matrix = cohorts.cohort_matrix(read_shop(spark, data_dir))
    return cohorts.unpivot_cohort_matrix(
        publish_table(matrix, new_scratch_path(spark, "cohorts"), "cohort_matrix")
    )


def retention_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention across all cohorts by months since signup."""
    return cohorts.retention_by_age(read_shop(spark, data_dir))


def cohort_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative revenue per customer for each signup cohort."""
    return cohorts.cohort_lifetime_value(read_shop(spark, data_dir))


def next_category_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count category transitions between each customer's consecutive orders."""
    return journeys.next_category_flows(read_shop(spark, data_dir))
