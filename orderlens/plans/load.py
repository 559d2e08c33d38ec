"""Full loads that either quarantine invalid rows or reject the whole load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.feeds.validation import quarantine_table_name, rejected_rows
from orderlens.feeds.versions import STAMP, winning_versions
from orderlens.model import TABLES, TableSpec, Tables
from orderlens.operators.frames import (
    run_concurrently,
    prepend_literal_columns,
    row_counts,
    union_by_name,
)
from orderlens.quality.constraints import (
    check_table_constraints,
    violations_per_table,
    drop_orphan_rows,
)
from orderlens.sources.parquet import read_release_tables, read_feeds, write_tables
from orderlens.sources.releases import current_release, publish
from orderlens.sources.scratch import drop_materialized, materialize


def load_dataset(spark: SparkSession, feed_dir: str, output_dir: str) -> DataFrame:
    """Rebuild the four tables from the feeds, overwriting existing ones, and return a row count reconciliation.

    Invalid rows go to a quarantine table per feed, and the latest valid version of each key is loaded.
    Rows with an unmatched foreign key are still loaded, and are reported as ``orphan_rows``.
    """
    feeds = read_feeds(spark, feed_dir, verify=TABLES)
    with publish(spark, output_dir) as draft:

        def load_table(table: TableSpec) -> None:
            draft.replace(
                quarantine_table_name(table), rejected_rows(table, feeds[table])
            )
            latest_versions = materialize(
                winning_versions(table, feeds[table]), "winners"
            )
            draft.replace(table.name, latest_versions.select(table.columns))
            draft.replace(table.stamps_name, latest_versions.select(table.key, *STAMP))
            drop_materialized(latest_versions)

        run_concurrently(spark, load_table, TABLES)
    loaded = read_release_tables(draft)

    def summarise_load(table: TableSpec) -> DataFrame:
        counts = row_counts(
            rows_read=feeds[table],
            rows_rejected=draft.read(quarantine_table_name(table)),
            rows_loaded=loaded[table],
            connected=drop_orphan_rows(loaded, table),
        )
        return counts.select(
            F.lit(table.name).alias("table_name"),
            "rows_read",
            "rows_rejected",
            (F.col("rows_read") - F.col("rows_rejected") - F.col("rows_loaded")).alias(
                "rows_superseded"
            ),
            "rows_loaded",
            (F.col("rows_loaded") - F.col("connected")).alias("orphan_rows"),
        )

    return union_by_name(map(summarise_load, TABLES))


def replace_tables(incoming: Tables, target_dir: str) -> DataFrame:
    """Replace all four tables, or none if any row violates a key, null, date or status constraint.

    Dates may be supplied as strings, and are stored as dates.
    Returns one row per table: input rows, violations, whether the load was accepted, and rows now in the target.
    """
    spark = incoming.orders.sparkSession
    violations = violations_per_table(check_table_constraints(incoming))
    accepted = not any(violations.values())
    if accepted:
        write_tables(incoming, target_dir)
    target = current_release(spark, target_dir)

    def summarise_load(table: TableSpec) -> DataFrame:
        target_df = target.read(table.name) if table.name in target else spark.range(0)
        counts = row_counts(rows_offered=incoming[table], rows_after=target_df).select(
            "rows_offered",
            F.lit(violations[table.name]).cast("long").alias("violations"),
            F.lit(accepted).alias("accepted"),
            "rows_after",
        )
        return prepend_literal_columns(counts, table_name=table.name)

    return union_by_name(map(summarise_load, TABLES))
