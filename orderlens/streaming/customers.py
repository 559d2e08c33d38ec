"""Customer activity and cohort retention, maintained incrementally from the stored tables and feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.customers.cohorts import build_retention_report
from orderlens.functions.dates import to_month_index
from orderlens.measures import is_completed
from orderlens.model import CUSTOMERS, ORDERS
from orderlens.operators.frames import union_by_name
from orderlens.streaming.runner import FeedStream
from orderlens.streaming.state import (
    SIGN_COLUMN,
    array_sum,
    filter_table_changes,
    resolve_changelog,
    aggregate_changes,
    version_changes,
)


def start_customer_activity(stream: FeedStream) -> None:
    """Maintain each customer's order counts, repeat flag and last completed order date.

    Completed orders are counted per day, so the date falls back to the previous one if the latest order is retracted.
    """

    def summarize_activity(daily_totals: Column) -> Column:
        summary = F.struct(
            array_sum(daily_totals["orders"]).cast("long").alias("orders"),
            array_sum(daily_totals["completed"]).cast("long").alias("completed_orders"),
            F.array_max(daily_totals["completed_on"]).alias("last_completed_date"),
        )
        return F.filter(F.array(summary), lambda customer: customer["orders"] > 0)

    stream.claim("customer activity")
    changes_df = stream.append(
        "version_changes",
        version_changes({ORDERS: stream.versions(ORDERS, with_stored=True)}),
    )
    deltas_df = filter_table_changes(ORDERS, changes_df).withColumns(
        {
            "completed_on": F.when(is_completed(), F.col("order_date")),
            "orders": F.lit(1),
            "completed": is_completed().cast("int"),
        }
    )
    activity_df = aggregate_changes(
        deltas_df,
        ["customer_id"],
        ["completed_on"],
        ["orders", "completed"],
        summarize_activity,
    )
    stream.append(
        "customer_activity", activity_df.withColumn("is_repeat", F.col("orders") > 1)
    )


def read_customer_activity(stream: FeedStream) -> DataFrame:
    return resolve_changelog(stream.tables().read("customer_activity"))


def start_cohort_retention(stream: FeedStream) -> None:
    """Maintain cohort retention as customers sign up or change cohort and as orders arrive or change.

    Active months are also tracked for unknown customers, and are counted once the customer record arrives. The cell
    with a null order month holds the cohort size.
    """
    month_columns = ["cohort_month", "order_month"]

    def build_cohort_cells(totals: Column) -> Column:
        cohort_month = F.array_max(totals["cohort_month"]).alias("cohort_month")
        cells = F.transform(
            totals["order_month"],
            lambda month: F.struct(cohort_month, month.alias("order_month")),
        )
        return F.filter(
            cells,
            lambda cell: F.coalesce(cell.order_month, cell.cohort_month)
            >= cell.cohort_month,
        )

    def build_report(counts_df: DataFrame) -> DataFrame:
        cohort_sizes_df = counts_df.filter("order_month IS NULL").selectExpr(
            "cohort_month", "active_customers AS cohort_size"
        )
        return build_retention_report(
            counts_df.filter("order_month IS NOT NULL AND active_customers > 0"),
            cohort_sizes_df,
        )

    stream.claim("cohort retention")
    versions_by_table = {
        table: stream.versions(table, with_stored=True) for table in (CUSTOMERS, ORDERS)
    }
    versions_by_table[CUSTOMERS] = versions_by_table[CUSTOMERS].drop(
        "customer_name", "city", "state"
    )
    changes_df = stream.append("version_changes", version_changes(versions_by_table))
    delta_dfs = [
        filter_table_changes(CUSTOMERS, changes_df).withColumn(
            "cohort_month", to_month_index("signup_date")
        ),
        filter_table_changes(ORDERS, changes_df)
        .filter(is_completed())
        .withColumn("order_month", to_month_index("order_date")),
    ]
    membership_df = aggregate_changes(
        union_by_name(delta_dfs).withColumn("rows", F.lit(1)),
        ["customer_id"],
        month_columns,
        ["rows"],
        build_cohort_cells,
    )
    stream.publish(
        "cohort_retention",
        membership_df.groupBy(month_columns).agg(
            F.sum(SIGN_COLUMN).alias("active_customers")
        ),
        build_report,
    )


def read_cohort_retention(stream: FeedStream) -> DataFrame:
    return (
        stream.tables().read("cohort_retention").orderBy("cohort_month", "order_month")
    )
