"""Customer segmentation by recency, frequency and monetary value (RFM).

A *buyer* is a known customer with at least one sale. Recency is measured from the latest order date in the data
rather than the current date, so the same input always gives the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.money import cast_decimals_to_double, ratio
from orderlens.measures import customer_totals, latest_order_date, completed_sales
from orderlens.model import Tables
from orderlens.operators.frames import run_concurrently
from orderlens.operators.tiles import with_ntiles
from orderlens.sources.scratch import materialize

RFM_MEASURES = ("recency_days", "frequency", "monetary")
RFM_SCORE_COLUMNS = ("r_score", "f_score", "m_score")


def buyers(shop: Tables, *attributes: str) -> DataFrame:
    """Materialize and return each buyer's RFM measures, along with the given customer attribute columns."""
    buyer_measures = (
        customer_totals(shop)
        .join(shop.customers, "customer_id")
        .select(
            "customer_id",
            *attributes,
            F.datediff(latest_order_date(shop), "last_order_date")
            .cast("long")
            .alias("recency_days"),
            F.col("sold_orders").alias("frequency"),
            F.col("spend").alias("monetary"),
        )
    )
    return materialize(buyer_measures, "buyers")


def scored_buyers(shop: Tables, *attributes: str) -> DataFrame:
    """Return ``buyers`` with exact quartile scores (4 is best) and a segment label.

    Quartiles are equal-sized, so tied values can get different scores; in that case the smaller
    customer id gets the lower score.
    """
    scored = with_ntiles(
        buyers(shop, *attributes),
        4,
        "customer_id",
        r_score=-F.col("recency_days"),
        f_score=F.col("frequency"),
        m_score=F.col("monetary"),
    )
    return scored.withColumn("segment", segment_label())


def segment_label() -> Column:
    """Return an expression that maps the three RFM scores to a segment label."""
    recency, frequency, monetary = map(F.col, RFM_SCORE_COLUMNS)
    return (
        F.when(F.least(recency, frequency, monetary) >= 3, "Champion")
        .when((recency >= 3) & (frequency <= 2), "Promising / New")
        .when((recency == 1) & (frequency >= 3), "At Risk (was loyal)")
        .when((recency == 1) & (frequency == 1), "Lost")
        .otherwise("Needs Attention")
    )


def list_customer_segments(scored: DataFrame) -> DataFrame:
    """Return the name, measures, scores and segment of each scored buyer, sorted by spend descending."""
    ranked = scored.orderBy(F.desc("monetary"), "customer_id")
    return cast_decimals_to_double(
        ranked.select("customer_name", *RFM_MEASURES, *RFM_SCORE_COLUMNS, "segment")
    )


def count_buyers_by_segment(scored: DataFrame) -> DataFrame:
    """Count scored buyers per segment, largest segment first."""
    return (
        scored.groupBy("segment")
        .agg(F.count("*").alias("customers"))
        .orderBy(F.desc("customers"), "segment")
    )


def rfm_segments(shop: Tables) -> DataFrame:
    """Return each buyer's RFM measures, scores and segment, sorted by spend descending."""
    return list_customer_segments(scored_buyers(shop, "customer_name"))


def rfm_top_customers(shop: Tables, n: int = 25) -> DataFrame:
    """Return the top ``n`` buyers by spend, with scores computed over all buyers."""
    return rfm_segments(shop).limit(n)


def rfm_segment_counts(shop: Tables) -> DataFrame:
    """Count buyers per segment, omitting empty segments."""
    return count_buyers_by_segment(scored_buyers(shop))


def rfm_segment_migration(shop: Tables, days: int = 90) -> DataFrame:
    """Count buyers by their segment ``days`` days ago ('none' if not yet a buyer) and their current segment."""
    past_snapshot = shop.replacing(
        orders=shop.orders.filter(F.col("order_date") <= latest_order_date(shop) - days)
    )
    past_scores, current_scores = run_concurrently(
        shop.orders.sparkSession, scored_buyers, [past_snapshot, shop]
    )
    return (
        current_scores.select("customer_id", F.col("segment").alias("to_segment"))
        .join(past_scores, "customer_id", "left")
        .groupBy(
            F.coalesce("segment", F.lit("none")).alias("from_segment"), "to_segment"
        )
        .agg(F.count("*").alias("customers"))
    )


def segment_category_mix(shop: Tables) -> DataFrame:
    """Return buyers and revenue per segment and category, with the category's share of the segment's revenue."""
    category_mix = (
        completed_sales(shop)
        .join(shop.products.select("product_id", "category"), "product_id")
        .groupBy("customer_id", "category")
        .agg(F.sum("amount").alias("revenue"))
        .join(scored_buyers(shop), "customer_id")
        .groupBy("segment", "category")
        .agg(F.count("*").alias("buyers"), F.sum("revenue").alias("revenue"))
    )
    share = ratio("revenue", F.sum("revenue").over(Window.partitionBy("segment")))
    return cast_decimals_to_double(category_mix.withColumn("share_of_segment", share))


def approx_rfm_scores(shop: Tables, relative_error: float = 0.001) -> DataFrame:
    """Compute RFM scores from approximate quartile cutoffs, so that equal values always get equal scores."""
    buyer_measures = cast_decimals_to_double(buyers(shop))
    cutoffs = dict(
        zip(
            RFM_MEASURES,
            buyer_measures.approxQuantile(
                list(RFM_MEASURES), [0.25, 0.5, 0.75], relative_error
            ),
        )
    )

    def count_cutoffs_below(measure: str) -> Column:
        return sum(
            ((F.col(measure) > cutoff).cast("long") for cutoff in cutoffs[measure]),
            F.lit(0).cast("long"),
        )

    return buyer_measures.withColumns(
        {
            "r_score": 4 - count_cutoffs_below("recency_days"),
            "f_score": 1 + count_cutoffs_below("frequency"),
            "m_score": 1 + count_cutoffs_below("monetary"),
        }
    )
