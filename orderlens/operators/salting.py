"""Salted joins that distribute hot keys across tasks, with or without adaptive query execution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Hot keys are split so that this many splits add up to one average-sized shuffle partition.
SPLITS_PER_PARTITION = 2


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    key_row_count: Column,
    how: str = "inner",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Inner or left join ``df`` to a stored lookup table with one row per key, salting the hot keys.

    ``key_row_count`` is evaluated on ``lookup_df`` and gives each key's number of rows in ``df``. A hot key's
    lookup row is replicated for each salt. Its rows are salted by a hash of the ``spread_by`` columns, which should
    distinguish them, or else by input partition ID. Only the hot keys are broadcast, and by construction there are
    fewer than twice as many of them as shuffle partitions.
    """
    num_salts_column = unique_column_name(df, "salts")
    salt_column = unique_column_name(df, "salt")
    num_splits = SPLITS_PER_PARTITION * get_shuffle_partitions(df)
    split_size = (lookup_df.agg(F.sum(key_row_count)).first()[0] or 0) // num_splits + 1
    lookup_df = lookup_df.withColumn(
        num_salts_column, F.ceil(key_row_count / split_size)
    )
    hot_keys = lookup_df.filter(F.col(num_salts_column) > 1).select(
        *join_keys, num_salts_column
    )
    salt_source = F.xxhash64(*spread_by) if spread_by else F.spark_partition_id()
    df = df.join(F.broadcast(hot_keys), [*join_keys], "left").withColumn(
        salt_column, F.zeroifnull(F.pmod(salt_source, F.col(num_salts_column)))
    )
    lookup_df = lookup_df.withColumn(
        salt_column, F.explode(F.sequence(F.lit(0), F.col(num_salts_column) - 1))
    )
    return (
        df.drop(num_salts_column)
        .join(lookup_df.drop(num_salts_column), [*join_keys, salt_column], how)
        .drop(salt_column)
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return ``name``, prefixed with underscores as needed to avoid colliding with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
