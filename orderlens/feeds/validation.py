"""Validation rules for feed rows, shared by batch and streaming jobs. Values are never trimmed or repaired."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.dates import parse_strict_date
from orderlens.model import STATUSES, TableSpec


def rejection_reason(table: TableSpec) -> Column:
    """Return the first of 'null_value', 'bad_date' and 'bad_status' that applies, or null for a valid row."""
    reasons = [
        F.when(F.col(column).isNull(), "null_value") for column in table.feed_types
    ]
    reasons += [
        F.when(parse_strict_date(column).isNull(), "bad_date")
        for column in table.date_columns
    ]
    if "status" in table.types:
        reasons.append(F.when(~F.col("status").isin(*STATUSES), "bad_status"))
    return F.coalesce(*reasons)


def valid_rows(table: TableSpec, feed: DataFrame) -> DataFrame:
    """Return the valid rows with their date columns parsed. Replayed records are not deduplicated."""
    parsed_dates = {column: parse_strict_date(column) for column in table.date_columns}
    return feed.filter(rejection_reason(table).isNull()).withColumns(parsed_dates)


def rejected_rows(table: TableSpec, feed: DataFrame) -> DataFrame:
    """Return the invalid rows as received, with an added ``reason`` column."""
    return feed.withColumn("reason", rejection_reason(table)).dropna(subset="reason")


def quarantine_table_name(table: TableSpec) -> str:
    """Return the name of the quarantine table for a feed's rejected rows."""
    return f"{table.feed_name}_quarantine"
