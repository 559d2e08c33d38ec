"""The co-purchase graph: nodes are products, and edges connect products that appear in the same baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.baskets.affinity import MaterializedBaskets
from orderlens.model import Tables
from orderlens.operators.frames import skew_join
from orderlens.operators.graph import connected_components, page_rank
from orderlens.operators.pairs import frequent_pairs
from orderlens.sources.scratch import materialize


def product_groups(
    shop: Tables, min_baskets: int = 3, min_confidence_pct: int = 10
) -> DataFrame:
    """Group products into connected components over strong edges, using the smallest product id as the group id.

    An edge is strong if its products co-occur in at least ``min_baskets`` baskets, with confidence of at least
    ``min_confidence_pct`` percent in both directions. A product with no strong edge forms a singleton group.
    """
    baskets = MaterializedBaskets(shop)
    is_strong = (
        F.col("baskets") * 100 >= F.greatest("with_a", "with_b") * min_confidence_pct
    )
    edges = materialize(
        baskets.pairs(min_baskets).filter(is_strong).select("a", "b"), "strong-links"
    )
    components = materialize(connected_components(edges), "components")
    groups = components.groupBy("component").agg(
        F.min("node").alias("smallest"), F.count("*").alias("products")
    )
    return baskets.per_product.join(
        skew_join(components, groups, "component"),
        F.col("item") == F.col("node"),
        "left",
    ).select(
        F.col("item").alias("product_id"),
        F.coalesce("smallest", "item").alias("group_id"),
        F.coalesce("products", F.lit(1)).alias("group_size"),
    )


def product_centrality(shop: Tables, min_baskets: int = 3) -> DataFrame:
    """Compute the PageRank of every product that has an edge, weighting edges by their shared basket count."""
    edges = frequent_pairs(
        MaterializedBaskets(shop).members, min_baskets
    ).withColumnRenamed("baskets", "weight")
    return page_rank(materialize(edges, "links")).withColumnRenamed(
        "node", "product_id"
    )
