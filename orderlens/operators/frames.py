"""Helpers for combining DataFrames and running Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Item = TypeVar("Item")
Result = TypeVar("Result")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def skew_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run an inner, left or anti join on an integer ``key`` so that Spark can split skewed partitions of ``df``.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a shuffle and
    no downstream operator relies on the join's partitioning. A join adjacent to an aggregation on the same key does
    not qualify. Joining on the key's bitwise complement gives the same rows with a partitioning no other step shares.
    """
    df, lookup_df = (
        side.withColumn("_complement", F.bitwise_not(key)) for side in (df, lookup_df)
    )
    return df.join(lookup_df.drop(key), "_complement", how).drop("_complement")


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions in a thread pool to keep the cluster busy."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def row_counts(**dfs: DataFrame) -> DataFrame:
    """Return a single row with each DataFrame's row count, in a column named after its keyword argument."""
    tagged_df = union_by_name(
        df.select(F.lit(name).alias("frame")) for name, df in dfs.items()
    )
    return tagged_df.agg(
        *(F.count_if(F.col("frame") == name).alias(name) for name in dfs)
    )


def prepend_literal_columns(df: DataFrame, **literals: str) -> DataFrame:
    """Add literal columns before the existing columns."""
    return df.select(
        *(F.lit(value).alias(name) for name, value in literals.items()), "*"
    )
