"""Entry points that run each model on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.models import clusters, forecast, loyalty, pricing, returns
from orderlens.sources.parquet import read_outlet, read_shop


def repurchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each buyer's repurchase probability, holding out the last 90 days."""
    return loyalty.repurchase_model(read_shop(spark, data_dir))


def customer_value_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each buyer's spend, holding out the last 180 days."""
    return loyalty.customer_value_model(read_shop(spark, data_dir))


def return_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the return probability of each order in the last 90 days."""
    return returns.return_risk_model(read_shop(spark, data_dir))


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily units per category, holding out the last four weeks."""
    return forecast.category_demand_forecast(read_shop(spark, data_dir))


def rfm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into five RFM segments."""
    return clusters.rfm_clusters(read_shop(spark, data_dir))


def price_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price elasticity per category."""
    return pricing.price_sensitivity(read_shop(spark, data_dir))


def discount_effect_on_repeat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of a first-order discount on the repeat purchase rate."""
    return pricing.discount_effect_on_repeat(read_shop(spark, data_dir))


def welcome_discount_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of the outlet's welcome discounts on the repeat purchase rate."""
    return pricing.welcome_discount_effect(read_outlet(spark, data_dir))
