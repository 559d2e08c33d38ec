"""Jobs that build multiple reports from one data snapshot and publish them as a single release."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.customers import activity, cohorts, rfm, spend
from orderlens.functions.money import MONEY_TOTAL_TYPE
from orderlens.measures import completed_totals, customer_totals, product_totals
from orderlens.model import TABLES, Tables
from orderlens.operators.frames import run_concurrently, union_by_name
from orderlens.products import rankings
from orderlens.revenue import categories, monthly, statuses
from orderlens.sources.parquet import read_shop
from orderlens.sources.releases import Release, publish


class Report(NamedTuple):
    """A report definition: its build function, control total column and optional shared upstream aggregate."""

    build: Callable[[Tables], DataFrame]
    control_column: str
    based_on: Callable[[Tables], DataFrame] | None = None


STANDARD_REPORTS = {
    "monthly_revenue": Report(
        monthly.monthly_revenue, "revenue", monthly.monthly_totals
    ),
    "top_products": Report(rankings.top_products, "revenue", product_totals),
    "category_share": Report(
        categories.category_share, "category_revenue", product_totals
    ),
    "status_breakdown": Report(statuses.status_breakdown, "order_count"),
    "repeat_purchase_rate": Report(activity.repeat_purchase_rate, "repeat_customers"),
    "cumulative_revenue": Report(
        monthly.cumulative_revenue, "cumulative_revenue", monthly.monthly_totals
    ),
    "top_customers_by_state": Report(
        spend.top_customers_by_state, "lifetime_spend", customer_totals
    ),
    "revenue_growth": Report(
        monthly.revenue_growth, "change_vs_prev_month", monthly.monthly_totals
    ),
    "rfm_top_customers": Report(rfm.rfm_top_customers, "monetary", customer_totals),
    "cohort_retention": Report(cohorts.cohort_retention, "active_customers"),
}


class Chart(NamedTuple):
    """A chart series from a dashboard table.

    Points are sorted by ``ranked_by`` descending if it is set, then by ``tie_breaker`` (default: ``label``).
    """

    table: str
    label: str
    value: str
    ranked_by: str | None = None
    tie_breaker: str | None = None


CHARTS = {
    "revenue": Chart("revenue_trend", "month", "revenue"),
    "cumulative_revenue": Chart("revenue_trend", "month", "cumulative_revenue"),
    "top_products": Chart(
        "top_product_ranking", "product_name", "revenue", "revenue", "product_id"
    ),
    "category_share": Chart(
        "category_share", "category", "pct_of_total_revenue", "category_revenue"
    ),
    "segments": Chart("rfm_segment_counts", "segment", "customers", "customers"),
}


def write_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Publish the standard reports, or only those in ``names``, and return their row counts and control totals."""
    unknown_names = set(names or ()) - set(STANDARD_REPORTS)
    if unknown_names:
        raise ValueError(
            f"unknown reports {sorted(unknown_names)}; choose from {list(STANDARD_REPORTS)}"
        )
    selected_reports = {
        name: report
        for name, report in STANDARD_REPORTS.items()
        if not names or name in names
    }
    shop = read_shop(spark, data_dir, verify=TABLES)
    usage_counts = Counter(
        report.based_on for report in selected_reports.values() if report.based_on
    )
    # Cache the order-level totals first so that the cached monthly and customer totals both reuse them.
    order_aggregates = (
        [completed_totals]
        if monthly.monthly_totals in usage_counts and customer_totals in usage_counts
        else []
    )
    aggregates = order_aggregates + [
        aggregate for aggregate, count in usage_counts.items() if count > 1
    ]

    with _shared([aggregate(shop) for aggregate in aggregates]):
        with publish(spark, output_dir) as draft:
            run_concurrently(
                spark,
                lambda name: draft.replace(name, selected_reports[name].build(shop)),
                selected_reports,
            )

    def summarize_report(name: str) -> DataFrame:
        control_total = F.sum(
            F.col(selected_reports[name].control_column).cast(MONEY_TOTAL_TYPE)
        )
        return draft.read(name).agg(
            F.lit(name).alias("report"),
            F.lit(list(STANDARD_REPORTS).index(name) + 1)
            .cast("long")
            .alias("report_no"),
            F.count("*").alias("row_count"),
            F.zeroifnull(control_total).cast("double").alias("control_total"),
        )

    return union_by_name(map(summarize_report, selected_reports))


def refresh_dashboard(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Publish the tables and chart series for the revenue, product, segment and cohort views.

    Returns the chart series, with one row per chart and data point.
    """
    shop = read_shop(spark, data_dir, verify=TABLES)
    with _shared([product_totals(shop)]), publish(spark, output_dir) as draft:

        def write_revenue_view() -> None:
            draft.replace("revenue_trend", monthly.revenue_trend(shop))
            draft.replace("status_breakdown", statuses.status_breakdown(shop))

        def write_product_view() -> None:
            ranking_df = draft.replace(
                "top_product_ranking", rankings.top_products_by_revenue(shop)
            )
            draft.replace("top_products", rankings.format_product_ranking(ranking_df))
            draft.replace("category_share", categories.category_share(shop))

        def write_segment_view() -> None:
            segments_df = draft.replace("rfm_segments", rfm.rfm_segments(shop))
            draft.replace(
                "rfm_segment_counts", rfm.count_buyers_by_segment(segments_df)
            )

        def write_cohort_view() -> None:
            draft.replace("cohort_matrix", cohorts.cohort_matrix(shop))

        run_concurrently(
            spark,
            lambda write: write(),
            [
                write_revenue_view,
                write_product_view,
                write_segment_view,
                write_cohort_view,
            ],
        )
        return draft.replace(
            "chart_series",
            union_by_name(_build_chart_series(draft, name) for name in CHARTS),
        )


def _build_chart_series(release: Release, chart_name: str) -> DataFrame:
    chart = CHARTS[chart_name]
    sort_columns = [F.desc(chart.ranked_by)] if chart.ranked_by else []
    point_window = Window.orderBy(*sort_columns, chart.tie_breaker or chart.label)
    return release.read(chart.table).select(
        F.lit(chart_name).alias("chart"),
        F.row_number().over(point_window).cast("long").alias("point_no"),
        F.col(chart.label).alias("label"),
        F.col(chart.value).cast("double").alias("value"),
    )


@contextmanager
def _shared(aggregates: Sequence[DataFrame]) -> Iterator[None]:
    """Cache ``aggregates`` for the duration of the block. Spark reuses them in any query plan that contains them."""
    for aggregate in aggregates:
        aggregate.persist()
    try:
        yield
    finally:
        for aggregate in aggregates:
            aggregate.unpersist()
