"""Checks that count violations of the constraints a database would enforce on insert.

Every check returns rows of ``table_name, rule, column_name, violations``, including zero counts, and works
on both stored tables and raw feeds. ``get_name`` supplies the table name used in the result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from operator import attrgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.dates import parse_strict_date
from orderlens.model import ORDERS, STATUSES, TABLES, TableSpec, Tables
from orderlens.operators.frames import (
    prepend_literal_columns,
    row_counts,
    union_by_name,
)

TableNameGetter = Callable[[TableSpec], str]
PLAIN_NAME: TableNameGetter = attrgetter("name")
STORED_NAME: TableNameGetter = attrgetter("stored_name")
FEED_NAME: TableNameGetter = attrgetter("feed_name")

PRIMARY_KEY = "primary_key"
NOT_NULL = "not_null"
STATUS_DOMAIN = "status_domain"
VALID_DATE = "valid_date"
FOREIGN_KEY = "foreign_key"


class ConstraintError(ValueError):
    """Raised when a dataset is not written because it violates constraints."""

    def __init__(self, violations: dict[str, int]):
        super().__init__(f"violations per table: {violations}")


def check_primary_keys(
    tables: Tables, get_name: TableNameGetter = PLAIN_NAME
) -> DataFrame:
    """Count null and duplicate primary keys per table. The first occurrence of a key is not a violation."""
    return union_by_name(
        _evaluate_rules(tables[table], get_name(table), _primary_key_rules(table))
        for table in TABLES
    )


def check_not_null(tables: Tables, get_name: TableNameGetter = PLAIN_NAME) -> DataFrame:
    """Count the nulls in each column other than the primary key."""
    return union_by_name(
        _evaluate_rules(tables[table], get_name(table), _not_null_rules(table))
        for table in TABLES
    )


def check_status_domain(
    tables: Tables, get_name: TableNameGetter = PLAIN_NAME
) -> DataFrame:
    """Count the orders with a non-null status that does not exactly match an allowed value."""
    return _evaluate_rules(tables.orders, get_name(ORDERS), _status_rules(ORDERS))


def check_table_constraints(
    tables: Tables, get_name: TableNameGetter = PLAIN_NAME
) -> DataFrame:
    """Run the primary key, not-null, status and date string checks in a single pass over each table."""

    def build_rules(table: TableSpec) -> dict[tuple[str, str], Column]:
        return (
            _primary_key_rules(table)
            | _not_null_rules(table)
            | _status_rules(table)
            | _date_rules(table, tables[table])
        )

    return union_by_name(
        _evaluate_rules(tables[table], get_name(table), build_rules(table))
        for table in TABLES
    )


def check_foreign_keys(
    tables: Tables,
    get_name: TableNameGetter = PLAIN_NAME,
    also_known: Sequence[Tables] = (),
) -> DataFrame:
    """For each foreign key, count the rows that reference a parent missing from both ``tables`` and ``also_known``.

    Both sides are reduced to one row per key first, so hot or duplicate keys do not skew the join.
    """

    def count_orphans(table: TableSpec, parent: TableSpec) -> DataFrame:
        parent_keys_df = union_by_name(
            source[parent].select(parent.key) for source in (tables, *also_known)
        ).distinct()
        orphan_keys_df = (
            tables[table]
            .groupBy(parent.key)
            .count()
            .dropna()
            .join(parent_keys_df, parent.key, "anti")
        )
        return _evaluate_rules(
            orphan_keys_df,
            get_name(table),
            {(FOREIGN_KEY, parent.key): F.zeroifnull(F.sum("count"))},
        )

    return union_by_name(
        count_orphans(table, parent) for table in TABLES for parent in table.parents
    )


def validate(tables: Tables, get_name: TableNameGetter = PLAIN_NAME) -> DataFrame:
    """Run all table constraint and foreign key checks on a dataset."""
    return union_by_name(
        [
            check_table_constraints(tables, get_name),
            check_foreign_keys(tables, get_name),
        ]
    )


def violations_per_table(results_df: DataFrame) -> dict[str, int]:
    """Collect check results and sum the violations per table, so that a job can decide whether to proceed."""
    totals: Counter[str] = Counter()
    for row in results_df.collect():
        totals[row.table_name] += row.violations
    return dict(totals)


def table_counts(tables: Tables, get_name: TableNameGetter = PLAIN_NAME) -> DataFrame:
    """Return the ``row_count`` of each table."""
    return union_by_name(
        prepend_literal_columns(
            row_counts(row_count=tables[table]), table_name=get_name(table)
        )
        for table in TABLES
    )


def drop_orphan_rows(tables: Tables, table: TableSpec) -> DataFrame:
    """Return the rows of ``table`` whose foreign keys all match a parent row."""
    df = tables[table]
    for parent in table.parents:
        df = df.join(tables[parent], parent.key, "semi")
    return df


def _primary_key_rules(table: TableSpec) -> dict[tuple[str, str], Column]:
    return {(PRIMARY_KEY, table.key): F.count("*") - F.count_distinct(table.key)}


def _not_null_rules(table: TableSpec) -> dict[tuple[str, str], Column]:
    return {
        (NOT_NULL, column): F.count_if(F.col(column).isNull())
        for column in table.attributes
    }


def _status_rules(table: TableSpec) -> dict[tuple[str, str], Column]:
    return (
        {(STATUS_DOMAIN, "status"): F.count_if(~F.col("status").isin(*STATUSES))}
        if table is ORDERS
        else {}
    )


def _date_rules(table: TableSpec, df: DataFrame) -> dict[tuple[str, str], Column]:
    string_date_columns = [
        column
        for column, dtype in df.dtypes
        if column in table.date_columns and dtype == "string"
    ]
    return {
        (VALID_DATE, column): F.count(column) - F.count(parse_strict_date(column))
        for column in string_date_columns
    }


def _evaluate_rules(
    df: DataFrame, table_name: str, rules: dict[tuple[str, str], Column]
) -> DataFrame:
    """Evaluate one aggregate per rule and column in a single pass, and return a row for each."""
    result_structs = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.lit(column).alias("column_name"),
            count.alias("violations"),
        )
        for (rule, column), count in rules.items()
    ]
    return prepend_literal_columns(
        df.agg(F.array(*result_structs).alias("findings")).select(F.inline("findings")),
        table_name=table_name,
    )
