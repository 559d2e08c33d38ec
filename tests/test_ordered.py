"""Test that range-partitioned ordered operators match Spark's built-in window functions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from orderlens.operators import ordered
from orderlens.operators.ordered import (
    lead_value,
    max_before,
    place,
    lag_value,
    select_rows_at_ranks,
    with_running_columns,
    sum_before,
)
from orderlens.operators.search import MAX_BOUNDARIES, RangeBoundaries
from orderlens.operators.tiles import with_ntiles
from tests.compare import rows, sorted_rows


def skewed_rows(spark, count):
    """Build a DataFrame with half its rows on one hot key, duplicate and null timestamps, and some null values."""

    def hash_bucket(salt, num_buckets):
        return F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(num_buckets))

    return spark.range(count).select(
        "id",
        F.when(hash_bucket(1, 2) == 0, "hot")
        .otherwise(hash_bucket(2, 40).cast("string"))
        .alias("key"),
        F.timestamp_micros(F.nullifzero(hash_bucket(3, 25))).alias("time"),
        (F.nullifzero(hash_bucket(4, 4)) * (hash_bucket(5, 1000) - 500)).alias("value"),
    )


@pytest.mark.parametrize(
    "count, group_by",
    [(0, []), (1, ["key"]), (60, ["key"]), (3000, []), (3000, ["key"])],
)
def test_running_columns_match_window_functions(spark, monkeypatch, count, group_by):
    monkeypatch.setattr(ordered, "ROWS_PER_RANGE", count // 100 + 1)
    df = skewed_rows(spark, count)
    value = F.col("value")
    row_id = F.col("id")
    window = Window.partitionBy(*group_by).orderBy("time", "id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = df.select(
        "*",
        F.row_number().over(window),
        F.zeroifnull(F.sum(value).over(preceding_window)),
        F.max(value).over(preceding_window),
        F.lag(row_id).over(window),
        F.lead(row_id).over(window),
    )
    columns = dict(
        a=place(),
        b=sum_before(value),
        c=max_before(value),
        d=lag_value(row_id),
        e=lead_value(row_id),
    )
    assert sorted_rows(
        with_running_columns(df, ["time", "id"], group_by, **columns)
    ) == sorted_rows(expected_df)


def test_row_numbers_are_correct_at_max_range_count(spark, monkeypatch):
    monkeypatch.setattr(ordered, "ROWS_PER_RANGE", 1)
    df = spark.range(2 * ordered.MAX_RANGES).withColumn("key", F.col("id") >= 1000)
    numbered_df = with_running_columns(df, ["id"], ["key"], place=place()).coalesce(64)
    assert (
        numbered_df.filter("place = id + 1 - if(key, 1000, 0)").count()
        == 2 * ordered.MAX_RANGES
    )


def test_select_rows_at_ranks_returns_first_middle_and_last_per_group(spark):
    df = skewed_rows(spark, 2000)
    actual_df = select_rows_at_ranks(
        df,
        ["value", "id"],
        ["key"],
        lambda size: [F.lit(1), F.ceil(size / 2), size, size + 1],
    )
    groups_df = df.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("value", "id"))).id
    )
    expected = [
        (key, i, ids[index])
        for key, ids in rows(groups_df)
        for i, index in enumerate([0, (len(ids) - 1) // 2, -1])
    ]
    assert sorted_rows(actual_df.select("key", "place_no", "id")) == sorted(expected)


@pytest.mark.parametrize(
    "count, tiles", [(0, 4), (3, 4), (7, 10), (1002, 4), (1009, 10)]
)
def test_ntiles_match_builtin_ntile_with_many_ties(spark, count, tiles):
    df = skewed_rows(spark, count).fillna(0)
    measures = {"spread": F.col("value"), "tied": F.length("key").cast("long")}
    expected_df = df.select(
        "*",
        *(F.ntile(tiles).over(Window.orderBy(col, "id")) for col in measures.values()),
    )
    assert sorted_rows(with_ntiles(df, tiles, "id", **measures)) == sorted_rows(
        expected_df
    )


@pytest.mark.parametrize("limits", [[], [3], [2, 2, 5], [7, 1, 4, 0]])
def test_bucket_index_counts_boundaries_at_or_below_value(spark, limits):
    bucketed_df = RangeBoundaries(spark.createDataFrame(limits, "long")).with_bucket(
        spark.range(-1, 9), "bucket", ["id"]
    )
    assert rows(bucketed_df) == [
        (value, sum(boundary <= value for boundary in limits)) for value in range(-1, 9)
    ]


def test_too_many_boundaries_are_rejected(spark):
    with pytest.raises(ValueError, match="limits"):
        RangeBoundaries(spark.range(MAX_BOUNDARIES + 1))


def test_ntiles_split_large_tie_groups_with_extreme_ids(spark):
    key_col = (
        F.when(F.col("id") % 2 == 0, F.xxhash64("id"))
        .otherwise(F.col("id"))
        .alias("key")
    )
    df = spark.range(0, 200_001, numPartitions=7).select(
        key_col, (F.col("id") % 97 == 0).cast("int").alias("flag")
    )
    measures = {
        "by_flag": F.col("flag"),
        "by_price": (F.col("key") % 1000 / 100).cast("decimal(12,2)"),
    }
    ntiles_df = with_ntiles(df, 4, "key", **measures)
    mismatches = [
        F.col(name) != F.ntile(4).over(Window.orderBy(value, "key"))
        for name, value in measures.items()
    ]
    assert (
        ntiles_df.select(F.greatest(*mismatches).alias("wrong"))
        .filter("wrong")
        .isEmpty()
    )
