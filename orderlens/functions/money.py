"""Exact decimal arithmetic for monetary amounts.

Amounts stay decimal through every aggregation, so totals do not depend on how rows are partitioned.
They are cast to double only in a report's final step.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Enough precision for any total, with headroom so that Spark keeps two decimal places when totals are combined.
MONEY_TOTAL_TYPE = "decimal(30,2)"
CENT = Decimal("0.01")


def line_amount() -> Column:
    """Return the order line amount: quantity times the unit price paid."""
    return F.col("quantity") * F.col("unit_price")


def rounded_quotient(numerator: Column, denominator: Column) -> Column:
    """Divide and round to two decimal places, with ties away from zero. Return null for a zero denominator.

    The remainder is subtracted before dividing to avoid double rounding.
    """
    divisor = F.nullifzero(F.abs(denominator))
    half_up = F.abs(numerator) * 200 + divisor
    magnitude = ((half_up - half_up % (divisor * 2)) / (divisor * 200)).cast(
        MONEY_TOTAL_TYPE
    )
    return F.when((numerator < 0) == (denominator < 0), magnitude).otherwise(-magnitude)


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total`` (counts or amounts), rounded like ``rounded_quotient``."""
    part, total = (
        F.col(operand) if isinstance(operand, str) else operand
        for operand in (part, total)
    )
    return rounded_quotient(
        part.cast(MONEY_TOTAL_TYPE) * 100, total.cast(MONEY_TOTAL_TYPE)
    ).cast("double")


def ratio(part: Column | str, total: Column | str) -> Column:
    """Return the unrounded quotient as a double, or null if ``total`` is zero."""
    part, total = (
        F.col(operand) if isinstance(operand, str) else operand
        for operand in (part, total)
    )
    return F.try_divide(part.cast("double"), total.cast("double"))


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns(
        {name: F.col(name).cast("double") for name in decimal_columns}
    )
