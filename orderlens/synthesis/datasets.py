"""Jobs that write complete development datasets, either synthetic or sampled from real data."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.draws import DEFAULT_SEED, RowRandomGenerator
from orderlens.functions.money import cast_decimals_to_double
from orderlens.measures import order_totals
from orderlens.model import CUSTOMERS, TABLES, TableSpec, Tables
from orderlens.operators.frames import prepend_literal_columns, union_by_name
from orderlens.operators.ordered import place, with_running_columns
from orderlens.quality.constraints import (
    ConstraintError,
    validate,
    violations_per_table,
)
from orderlens.sources.parquet import read_release_tables, write_tables
from orderlens.sources.releases import publish
from orderlens.sources.scratch import materialize
from orderlens.synthesis import generators


def build_sample_dataset(
    spark: SparkSession,
    customer_count: int,
    output_dir: str,
    seed: int = DEFAULT_SEED,
    template: Tables | None = None,
) -> DataFrame:
    """Generate, validate and publish a synthetic dataset, and return each table's row count and id range.

    Locations and the product catalog come from ``template`` if given, and are synthetic otherwise.
    """
    locations_df = template.customers if template else generators.default_places(spark)
    products_df = (
        template.products if template else generators.synth_products(spark, seed=seed)
    )
    customers_df = materialize(
        generators.synth_customers(locations_df, customer_count, seed=seed), "customers"
    )
    orders_df = materialize(generators.sample_orders(customers_df, seed=seed), "orders")
    order_items_df = materialize(
        generators.sample_order_items(orders_df, products_df, seed), "lines"
    )
    sample_tables = Tables.of(
        customers=customers_df,
        products=products_df,
        orders=orders_df,
        order_items=order_items_df,
    )

    violations = violations_per_table(validate(sample_tables))
    if any(violations.values()):
        raise ConstraintError(violations)
    written_tables = write_tables(sample_tables, output_dir)
    violations_df = (
        validate(written_tables)
        .groupBy("table_name")
        .agg(F.sum("violations").alias("violations"))
    )

    def summarize_table(table: TableSpec) -> DataFrame:
        stats_df = written_tables[table].agg(
            F.count("*").alias("row_count"),
            F.min(table.key).alias("min_id"),
            F.max(table.key).alias("max_id"),
        )
        return prepend_literal_columns(stats_df, table_name=table.name)

    return union_by_name(map(summarize_table, TABLES)).join(violations_df, "table_name")


def sample_customers(
    customers_df: DataFrame, fraction: Decimal, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a stratified uniform sample of exactly ``fraction`` of each state's customers, rounded up.

    Customers are numbered in random order within each state, and selected wherever ``ceil(row_number * fraction)``
    increases. This gives the exact sample size without joining per-state counts back onto the rows.
    """
    randomized_df = customers_df.withColumn(
        "draw", RowRandomGenerator(seed, "customer_id").bits("extract")
    )
    return (
        with_running_columns(
            randomized_df, ["draw", "customer_id"], ["state"], place=place()
        )
        .filter(
            F.ceil(F.col("place") * fraction) > F.ceil((F.col("place") - 1) * fraction)
        )
        .select(CUSTOMERS.columns)
    )


def extract_customer_sample(
    shop: Tables,
    output_dir: str,
    fraction: Decimal = Decimal("0.1"),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Publish sampled customers with their orders, order items and the full catalog, and return per-customer totals."""
    with publish(shop.customers.sparkSession, output_dir) as draft:
        customers_df = draft.replace(
            "customers", sample_customers(shop.customers, fraction, seed)
        )
        orders_df = draft.replace(
            "orders", _filter_by_parent_keys(customers_df, shop.orders, "customer_id")
        )
        draft.replace(
            "order_items",
            _filter_by_parent_keys(orders_df, shop.order_items, "order_id"),
        )
        draft.replace("products", shop.products)
        for table in TABLES:
            draft.drop(table.stamps_name)

    sample_tables = read_release_tables(draft)
    totals_df = (
        sample_tables.orders.join(order_totals(sample_tables), "order_id", "left")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("orders"),
            F.sum("line_count").alias("line_count"),
            F.sum("amount").alias("amount"),
        )
    )
    summary_df = sample_tables.customers.select("customer_id", "state").join(
        totals_df, "customer_id", "left"
    )
    return cast_decimals_to_double(summary_df).fillna(0)


def _filter_by_parent_keys(
    parent_df: DataFrame, child_df: DataFrame, join_key: str
) -> DataFrame:
    return child_df.join(parent_df, join_key, "semi").select(child_df.columns)
