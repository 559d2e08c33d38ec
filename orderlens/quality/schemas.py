"""Schema validation: compare the columns and types in data files with the declared schemas."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.dates import parse_strict_date
from orderlens.model import TABLES, TableSpec
from orderlens.operators.frames import (
    run_concurrently,
    prepend_literal_columns,
    union_by_name,
)
from orderlens.sources.parquet import read_with_inferred_schema

GENERIC_DECIMAL_TYPE = "decimal(38,18)"


def check_schemas(
    spark: SparkSession, get_path: Callable[[TableSpec], str]
) -> DataFrame:
    """Return a ``verdict`` per declared or actual column of the four tables: 'ok', 'missing', 'extra' or 'other_type'.

    ``filled_values`` counts non-null values, and ``unfit_values`` counts those that cannot be cast losslessly to the
    declared type. Column names must match exactly. Each table is read once, and a missing table raises an error.
    """

    def check_table(table: TableSpec) -> DataFrame:
        return prepend_literal_columns(
            check_table_schema(
                table, read_with_inferred_schema(spark, get_path(table))
            ),
            table_name=table.name,
        )

    return union_by_name(run_concurrently(spark, check_table, TABLES))


def check_table_schema(table: TableSpec, df: DataFrame) -> DataFrame:
    """Compare one DataFrame with the table's declared schema. See ``check_schemas`` for the output."""
    actual_types = dict(df.dtypes)
    # Rename columns by position, since source column names may contain special characters.
    aliases = {name: f"column_{index}" for index, name in enumerate(df.columns)}
    df = df.toDF(*aliases.values())

    def check_column(name: str) -> Column:
        declared_type = table.types.get(name)
        actual_type = actual_types.get(name)
        verdict = (
            "missing"
            if not actual_type
            else (
                "extra"
                if not declared_type
                else "ok" if declared_type == actual_type else "other_type"
            )
        )
        is_not_null = F.col(aliases[name]).isNotNull() if actual_type else F.lit(False)
        is_lossless = (
            _casts_losslessly(df, aliases[name], declared_type)
            if verdict == "other_type"
            else F.lit(True)
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(verdict).alias("verdict"),
            F.count_if(is_not_null).alias("filled_values"),
            F.count_if(is_not_null & ~is_lossless.eqNullSafe(True)).alias(
                "unfit_values"
            ),
        )

    return df.agg(
        F.array(*map(check_column, table.types | actual_types)).alias("findings")
    ).select(F.inline("findings"))


def _casts_losslessly(df: DataFrame, column: str, declared_type: str) -> Column:
    """Check whether each value round-trips through the declared type. Strings are parsed as dates or numbers instead."""
    value = F.col(column)
    actual_type = df.schema[column].dataType
    if actual_type.simpleString() == "string":
        number = value.try_cast(GENERIC_DECIMAL_TYPE)
        is_valid_number = (number.try_cast(declared_type) == number) & ~value.rlike(
            r"\s"
        )
        return (
            parse_strict_date(column).isNotNull()
            if declared_type == "date"
            else is_valid_number
        )
    round_trips = value.try_cast(declared_type).try_cast(actual_type) == value
    try:
        df.select(round_trips)
    except AnalysisException:
        # Spark does not support casting between these two types.
        return F.lit(False)
    return round_trips
