"""Parquet I/O for the stored tables and feeds, using their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.model import OUTLET_TABLES, TABLES, TableSpec, Tables, to_ddl_schema
from orderlens.operators.frames import run_concurrently
from orderlens.sources.files import StoragePath
from orderlens.sources.releases import DraftRelease, Release, current_release, publish


class SchemaError(ValueError):
    """Raised when a declared column is missing from a table or has the wrong type."""


def read_shop(
    spark: SparkSession, folder: str, verify: Iterable[TableSpec] = ()
) -> Tables:
    """Read the stored tables from the current release in ``folder``, falling back to ``shop_<table>.parquet``.

    A table with a missing column fails on first access. Tables listed in ``verify`` are validated eagerly,
    including their column types, before any processing starts.
    """
    release = current_release(spark, folder)
    if _has_shop_tables(release):
        return read_release_tables(release)
    for table in verify:
        verify_schema(spark, f"{folder}/{table.stored_name}.parquet", table.types)
    return Tables(
        lambda table: _read_with_schema(
            spark, f"{folder}/{table.stored_name}.parquet", table.types
        )
    )


def read_feeds(
    spark: SparkSession, folder: str, verify: Iterable[TableSpec] = ()
) -> Tables:
    """The raw feeds in ``folder``, such as ``order_feed.parquet``; ``verify`` is as in ``read_shop``."""
    for table in verify:
        verify_schema(spark, feed_path(folder, table), table.feed_types)
    return Tables(
        lambda table: _read_with_schema(
            spark, feed_path(folder, table), table.feed_types
        )
    )


def read_outlet(spark: SparkSession, folder: str) -> Tables:
    """Read the outlet's orders and line items from ``outlet_<table>.parquet``, and the other tables from the shop."""
    outlet_dfs = {
        table.name: _read_with_schema(
            spark, f"{folder}/outlet_{table.name}.parquet", table.types
        )
        for table in OUTLET_TABLES
    }
    return read_shop(spark, folder).replacing(**outlet_dfs)


def read_release_tables(release: Release) -> Tables:
    """Read the shop tables from a release, selecting only their declared columns."""
    return Tables(
        lambda table: release.read(table.name).select(table.columns),
        lambda table: (
            release.read(table.stamps_name) if table.stamps_name in release else None
        ),
    )


def write_tables(tables: Tables, folder: str) -> Tables:
    """Atomically replace the four tables in ``folder`` and return the written tables."""
    with publish(tables.orders.sparkSession, folder) as draft:
        stage_tables(draft, tables)
    return read_release_tables(draft)


def stage_tables(draft: DraftRelease, tables: Tables) -> None:
    """Write the four tables to a draft release, cast to their declared types, along with any version stamps."""

    def stage_table(table: TableSpec) -> None:
        draft.replace(
            table.name,
            tables[table].select(
                [F.col(name).cast(dtype) for name, dtype in table.types.items()]
            ),
        )
        draft.drop(table.stamps_name)
        if (stamps_df := tables.stamps(table)) is not None:
            draft.replace(table.stamps_name, stamps_df)

    run_concurrently(draft.spark, stage_table, TABLES)


def stored_path(spark: SparkSession, folder: str, table: TableSpec) -> str:
    """Return the path that ``read_shop`` reads the table from."""
    release = current_release(spark, folder)
    return (
        release.path(table.name)
        if _has_shop_tables(release)
        else f"{folder}/{table.stored_name}.parquet"
    )


def feed_path(folder: str, table: TableSpec) -> str:
    return f"{folder}/{table.feed_name}.parquet"


def read_with_inferred_schema(
    spark: SparkSession, path: str, every_file: bool = True
) -> DataFrame:
    """Read a table with a schema merged from all its files, or inferred from one if ``every_file`` is false."""
    return spark.read.parquet(_require_path(spark, path).path, mergeSchema=every_file)


def verify_schema(
    spark: SparkSession, path: str, expected_types: dict[str, str]
) -> None:
    """Raise a clear error for a missing table, a missing column or a type mismatch.

    Reading with a declared schema would silently fill a missing column with nulls.
    """
    actual_types = dict(read_with_inferred_schema(spark, path, every_file=False).dtypes)
    mismatches = [
        f"{column} must be {dtype} but is {actual_types.get(column, 'missing')}"
        for column, dtype in expected_types.items()
        if actual_types.get(column) != dtype
    ]
    if mismatches:
        raise SchemaError(f"{path}: {'; '.join(mismatches)}")


def _read_with_schema(
    spark: SparkSession, path: str, column_types: dict[str, str]
) -> DataFrame:
    # Type mismatches already fail at scan time. A column missing from the footer may still be a partition column.
    footer_columns = _require_path(spark, path).parquet_columns()
    if footer_columns and not set(column_types) <= set(footer_columns):
        verify_schema(spark, path, column_types)
    return spark.read.schema(to_ddl_schema(column_types)).parquet(path)


def _require_path(spark: SparkSession, path: str) -> StoragePath:
    location = StoragePath(spark, path)
    if not location.exists():
        raise FileNotFoundError(f"missing table: {path}")
    return location


def _has_shop_tables(release: Release) -> bool:
    return any(table.name in release for table in TABLES)
