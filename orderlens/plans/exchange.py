"""CSV export and import of a dataset, for tools that cannot read Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.money import cast_decimals_to_double
from orderlens.measures import products_with_list_price, lines_with_amount
from orderlens.model import TABLES, TableSpec, Tables
from orderlens.operators.frames import run_concurrently, union_by_name
from orderlens.sources.csv import read_csv, write_csv
from orderlens.sources.releases import current_release, publish


class ExportError(RuntimeError):
    """Raised when exported files do not match their source table when read back."""


def export_csv(shop: Tables, output_dir: str) -> None:
    """Publish one CSV folder per table, after verifying each against the source's row count and checksum."""
    spark = shop.orders.sparkSession
    with publish(spark, output_dir) as draft:

        def export_table(table: TableSpec) -> None:
            folder = draft.new_path(_csv_table_name(table), shop[table].schema)
            write_csv(table, shop[table], folder)
            expected, actual = union_by_name(
                map(_compute_checksum, [shop[table], read_csv(spark, table, folder)])
            ).collect()
            if expected != actual:
                raise ExportError(
                    f"{table.name}: wrote {expected} but read back {actual}"
                )

        run_concurrently(spark, export_table, TABLES)


def reload_csv(spark: SparkSession, folder: str) -> Tables:
    """Read the tables published by ``export_csv``, using their declared schemas."""
    release = current_release(spark, folder)
    return Tables(
        lambda table: read_csv(spark, table, release.path(_csv_table_name(table)))
    )


def summarise_customers(shop: Tables) -> DataFrame:
    """Return every customer with their order count, total amount and distinct category count, across all statuses.

    The summary uses all four tables, which makes it a quick way to compare two copies of a dataset.
    """
    order_counts = shop.orders.groupBy("customer_id").agg(F.count("*").alias("orders"))
    purchase_totals = (
        lines_with_amount(shop)
        .join(products_with_list_price(shop), "product_id", "left")
        .join(shop.orders, "order_id")
        .groupBy("customer_id")
        .agg(
            F.sum("amount").alias("amount"),
            F.count_distinct("category").alias("categories"),
        )
    )
    summary = shop.customers.join(order_counts, "customer_id", "left").join(
        purchase_totals, "customer_id", "left"
    )
    return cast_decimals_to_double(summary).fillna(0)


def _compute_checksum(rows: DataFrame) -> DataFrame:
    return rows.agg(
        F.count("*").alias("rows"),
        F.bit_xor(F.xxhash64(*rows.columns)).alias("checksum"),
    )


def _csv_table_name(table: TableSpec) -> str:
    return f"{table.name}_csv"
