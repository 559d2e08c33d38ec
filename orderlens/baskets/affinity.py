"""Product affinity. A *basket* is the set of distinct product ids in a completed order, including unknown ids."""

from __future__ import annotations

from fractions import Fraction
from functools import cached_property
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.money import ratio
from orderlens.measures import completed_orders
from orderlens.model import Tables
from orderlens.operators.itemsets import find_frequent_itemsets
from orderlens.operators.pairs import frequent_pairs
from orderlens.sources.scratch import materialize


class MaterializedBaskets:
    """A shop's baskets, materialized once because every analysis scans them several times."""

    def __init__(self, shop: Tables):
        order_products = shop.order_items.select("order_id", "product_id").distinct()
        basket_items = order_products.join(completed_orders(shop), "order_id", "semi")
        self.members = materialize(basket_items.toDF("basket", "item"), "baskets")

    @cached_property
    def count(self) -> int:
        return self.members.select("basket").distinct().count()

    @cached_property
    def per_product(self) -> DataFrame:
        """One row per ``item``, with the ``count`` of baskets that contain it."""
        return materialize(self.members.groupBy("item").count(), "product-baskets")

    def pairs(self, min_baskets: int) -> DataFrame:
        """Return ``frequent_pairs`` with each product's basket count added as ``with_a`` and ``with_b``."""
        pairs = frequent_pairs(self.members, min_baskets)
        return pairs.join(self.per_product.toDF("a", "with_a"), "a").join(
            self.per_product.toDF("b", "with_b"), "b"
        )


def product_pair_affinity(shop: Tables, min_baskets: int = 3) -> DataFrame:
    """Return product pairs found in at least ``min_baskets`` baskets, with lift and confidence in both directions."""
    baskets = MaterializedBaskets(shop)
    return baskets.pairs(min_baskets).select(
        F.col("a").alias("product_a"),
        F.col("b").alias("product_b"),
        "baskets",
        ratio("baskets", "with_a").alias("confidence_a_to_b"),
        ratio("baskets", "with_b").alias("confidence_b_to_a"),
        ratio(ratio("baskets", "with_a") * baskets.count, "with_b").alias("lift"),
    )


def frequent_product_sets(
    shop: Tables, min_baskets: int = 5, min_support: Fraction = Fraction(1, 2000)
) -> DataFrame:
    """Return itemsets of any size that meet both the ``min_baskets`` count and the ``min_support`` fraction."""
    baskets = MaterializedBaskets(shop)
    return find_frequent_itemsets(
        baskets.members, max(min_baskets, ceil(baskets.count * min_support))
    ).select(
        F.col("items").alias("product_ids"),
        F.size("items").cast("long").alias("set_size"),
        "baskets",
        ratio("baskets", F.lit(baskets.count)).alias("support"),
    )
