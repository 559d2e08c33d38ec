"""Market basket queries. Each reads from a data directory and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.baskets import affinity, network
from orderlens.sources.parquet import read_shop


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of products bought together, with confidence and lift."""
    return affinity.product_pair_affinity(read_shop(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of products that are frequently ordered together."""
    return affinity.frequent_product_sets(read_shop(spark, data_dir))


def product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products that are connected by strong co-purchase relationships."""
    return network.product_groups(read_shop(spark, data_dir))


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by PageRank in the co-purchase graph."""
    return network.product_centrality(read_shop(spark, data_dir))
