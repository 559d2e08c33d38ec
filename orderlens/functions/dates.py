"""Date and timestamp expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def to_month_index(date: Column | str) -> Column:
    """Convert a date to months since year zero: a cheap grouping key where consecutive months differ by one."""
    return F.year(date) * 12 + F.month(date) - 1


def format_month_index(col_name: str) -> Column:
    """Format a ``to_month_index`` column as ``yyyy-MM``, keeping the column name."""
    index = F.col(col_name)
    return F.when(
        index.isNotNull(),
        F.format_string("%04d-%02d", F.floor(index / 12), index % 12 + 1),
    ).alias(col_name)


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, including fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def parse_strict_date(col_name: str) -> Column:
    """Parse a string column as a date, returning null unless it is a valid date in exactly ``yyyy-MM-dd`` format."""
    return F.when(
        F.col(col_name).rlike(ISO_DATE_PATTERN), F.col(col_name).try_cast("date")
    )
