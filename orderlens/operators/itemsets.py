"""Level-wise frequent itemset mining, implemented with joins only.

MLlib's FP-growth builds a tree per task that is as deep as the largest basket, and overflows the stack on a
bulk order. Joins spill to disk and never need to hold a whole basket in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.frames import skew_join, union_by_name
from orderlens.operators.pairs import frequent_pairs
from orderlens.sources.scratch import drop_materialized, materialize


def find_frequent_itemsets(basket_items: DataFrame, min_support: int) -> DataFrame:
    """Return itemsets found in at least ``min_support`` baskets, as sorted ``items`` and a ``baskets`` count.

    ``basket_items`` must be a stored or materialized table of distinct ``basket, item`` rows. During mining, items
    are ordered by ascending support, so a best seller is only ever looked up and its baskets are never expanded.
    Each itemset's baskets are carried to the next level, which intersects them in one join (Zaki's Eclat).
    """
    item_counts = basket_items.groupBy("item").agg(F.count("*").alias("baskets"))
    frequent_items = materialize(
        item_counts.filter(F.col("baskets") >= min_support), "frequent-items"
    )
    basket_items = materialize(
        basket_items.join(frequent_items, "item", "semi"), "frequent-members"
    )
    items_by_support = F.when(
        F.col("with_a") <= F.col("with_b"), F.array("a", "b")
    ).otherwise(F.array("b", "a"))
    pairs = materialize(
        frequent_pairs(basket_items, min_support)
        .join(frequent_items.toDF("a", "with_a"), "a")
        .join(frequent_items.toDF("b", "with_b"), "b")
        .select(items_by_support.alias("items"), "baskets"),
        "frequent-pairs",
    )

    basket_items = materialize(_deduplicate_baskets(basket_items), "distinct-baskets")
    levels = [frequent_items.select(F.array("item").alias("items"), "baskets"), pairs]
    candidates = materialize(_generate_candidates(pairs, pairs, 3), "candidates")
    itemset_baskets = materialize(
        _find_baskets_for_pairs(candidates, basket_items), "holders"
    )
    while not candidates.isEmpty():
        itemset_baskets, previous_baskets = (
            materialize(_intersect_basket_sets(itemset_baskets, candidates), "holders"),
            itemset_baskets,
        )
        drop_materialized(previous_baskets, candidates)
        support_counts = itemset_baskets.groupBy("items").agg(
            F.sum("copies").alias("baskets")
        )
        levels.append(
            materialize(support_counts.filter(F.col("baskets") >= min_support), "sets")
        )
        candidates = materialize(
            _generate_candidates(levels[-1], pairs, len(levels) + 1), "candidates"
        )
    return union_by_name(levels).withColumn("items", F.sort_array("items"))


def _deduplicate_baskets(basket_items: DataFrame) -> DataFrame:
    """Keep baskets of three or more items, deduplicated by a 128-bit content hash and counted in ``copies``."""
    fingerprint_aggs = [
        F.count("*").alias("size"),
        *(F.bit_xor(F.xxhash64(F.lit(seed), "item")).alias(seed) for seed in "xy"),
    ]
    distinct_baskets = (
        basket_items.groupBy("basket")
        .agg(*fingerprint_aggs)
        .filter(F.col("size") >= 3)
        .groupBy("size", "x", "y")
        .agg(F.min("basket").alias("basket"), F.count("*").alias("copies"))
    )
    return skew_join(
        basket_items, distinct_baskets.select("basket", "copies"), "basket"
    )


def _generate_candidates(itemsets: DataFrame, pairs: DataFrame, size: int) -> DataFrame:
    """Match each itemset with every frequent ``sibling`` that shares its prefix, if their last items are a frequent pair."""
    items = F.col("items")
    successors = pairs.select(items[0].alias("last"), items[1].alias("next"))
    sibling_items = F.array_append(F.slice(items, 1, size - 2), F.col("next"))
    return (
        itemsets.join(successors, items[size - 2] == F.col("last"))
        .join(
            itemsets.select(items.alias("frequent")),
            sibling_items == F.col("frequent"),
            "semi",
        )
        .select("items", sibling_items.alias("sibling"))
    )


def _find_baskets_for_pairs(
    candidates: DataFrame, basket_items: DataFrame
) -> DataFrame:
    """Return the baskets containing each pair, limited to pairs that are part of a candidate."""
    pairs = candidates.select(
        F.explode(F.array("items", "sibling")).alias("pair")
    ).distinct()
    singleton_baskets = basket_items.select(
        F.array("item").alias("items"), "basket", "copies"
    )
    return _intersect_basket_sets(
        singleton_baskets,
        pairs.selectExpr("slice(pair, 1, 1) AS items", "slice(pair, 2, 1) AS sibling"),
    )


def _intersect_basket_sets(
    itemset_baskets: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return ``items, basket, copies`` for baskets containing both itemsets of a candidate, keyed by their union."""
    return (
        itemset_baskets.join(candidates, "items")
        .join(
            itemset_baskets.select("basket", F.col("items").alias("sibling")),
            ["basket", "sibling"],
            "semi",
        )
        .select(F.array_union("items", "sibling").alias("items"), "basket", "copies")
    )
