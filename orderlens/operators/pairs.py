"""Exact co-occurrence counts for item pairs, safe for baskets of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.frames import skew_join, union_by_name
from orderlens.sources.scratch import materialize

WIDE_BASKET_THRESHOLD = 32
BLOCK_SIZE = 128


def frequent_pairs(
    basket_items: DataFrame,
    min_support: int,
    wide_threshold: int = WIDE_BASKET_THRESHOLD,
) -> DataFrame:
    """Return the pairs ``a < b`` found in at least ``min_support`` baskets, with the count as ``baskets``.

    ``basket_items`` must be a stored or materialized table of distinct ``basket, item`` rows.

    Baskets of up to ``wide_threshold`` items are expanded into pairs, which has a bounded fan-out.
    Wider baskets are prefix-filtered: each item defers its ``min_support - 1`` widest baskets and is paired
    only in the rest. No frequent pair is lost, because neither item can defer the narrowest basket they
    share. Deferred baskets are then looked up only for the candidate pairs found, so a bulk order that
    contains the whole catalog contributes to the counts without ever being expanded.
    """
    wide_basket_sizes = materialize(
        basket_items.groupBy("basket").count().filter(F.col("count") > wide_threshold),
        "wide-baskets",
    )
    pairs = generate_narrow_basket_pairs(
        skew_join(basket_items, wide_basket_sizes, "basket", "anti")
    )
    if not wide_basket_sizes.isEmpty():
        wide_items = materialize(
            _flag_deferred_items(
                skew_join(basket_items, wide_basket_sizes, "basket"), min_support - 1
            ),
            "wide-members",
        )
        candidates = materialize(
            sum_pair_counts(
                union_by_name(
                    [
                        pairs,
                        _generate_pairs_by_block(wide_items.filter(~F.col("aside"))),
                    ]
                )
            ),
            "pairs",
        )
        pairs = union_by_name(
            [candidates, _find_deferred_pair_baskets(candidates, wide_items)]
        )
    return sum_pair_counts(pairs).filter(F.col("baskets") >= min_support)


def sum_pair_counts(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a", "b").agg(F.sum("baskets").alias("baskets"))


def generate_narrow_basket_pairs(basket_items: DataFrame) -> DataFrame:
    """Return one row per pair ``a < b`` in each basket. The caller must ensure that the baskets are small."""
    baskets = basket_items.groupBy("basket").agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )
    return baskets.select(
        "items", F.posexplode("items").alias("smaller_items", "b")
    ).select(
        F.explode(F.slice("items", 1, F.col("smaller_items"))).alias("a"),
        "b",
        F.lit(1).alias("baskets"),
    )


def _flag_deferred_items(
    wide_items: DataFrame, max_deferred_per_item: int
) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("item").orderBy(F.desc("count"), "basket")
    )
    deferred = wide_items.select("basket", "item", rank.alias("rank")).filter(
        F.col("rank") <= max_deferred_per_item
    )
    return (
        wide_items.join(deferred, ["basket", "item"], "left")
        .withColumn("aside", F.col("rank").isNotNull())
        .drop("rank")
    )


def _generate_pairs_by_block(wide_items: DataFrame) -> DataFrame:
    """Generate pairs with a blocked self-join, which distributes a single basket's pairs across many tasks."""
    num_blocks = F.ceil(F.col("count") / BLOCK_SIZE)
    replicated_items = wide_items.select(
        "basket", F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("block"), "item"
    )
    hashed_items = wide_items.select(
        "basket",
        F.pmod(F.xxhash64("item"), num_blocks).alias("block"),
        F.col("item").alias("b"),
    )
    return (
        replicated_items.join(hashed_items.hint("merge"), ["basket", "block"])
        .filter(F.col("item") < F.col("b"))
        .select(F.col("item").alias("a"), "b", F.lit(1).alias("baskets"))
    )


def _find_deferred_pair_baskets(pairs: DataFrame, wide_items: DataFrame) -> DataFrame:
    """Return one row per pair and basket containing it, where either or both items deferred that basket."""

    def find_deferred_by(
        item_column: str, partner_column: str, partner_items: DataFrame
    ) -> DataFrame:
        deferred = wide_items.filter("aside").select(
            "basket", F.col("item").alias(item_column)
        )
        partner_baskets = partner_items.select(
            "basket", F.col("item").alias(partner_column)
        )
        return pairs.join(deferred, item_column).join(
            partner_baskets, ["basket", partner_column], "semi"
        )

    matches = union_by_name(
        [
            find_deferred_by("a", "b", wide_items),
            find_deferred_by("b", "a", wide_items.filter(~F.col("aside"))),
        ]
    )
    return matches.select("a", "b", F.lit(1).alias("baskets"))
