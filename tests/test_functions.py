from collections import Counter
from datetime import date
from decimal import Decimal
from fractions import Fraction
from math import copysign, floor

import pytest
from pyspark.sql import functions as F

from orderlens.functions.dates import (
    format_month_index,
    to_month_index,
    parse_strict_date,
    to_utc_date,
)
from orderlens.functions.draws import RowRandomGenerator
from orderlens.functions.money import line_amount, percent
from orderlens.session import session_settings
from tests.compare import rows
from tests.shops import INVALID_DATES


def test_percent_rounds_half_away_from_zero(spark):
    amounts = [
        Decimal(text)
        for text in (
            "0",
            "0.01",
            "-0.01",
            "41",
            "-41",
            "159.85",
            "1000",
            "4000",
            "-4000",
            "9e14",
        )
    ]
    pairs = [(part, whole) for part in amounts for whole in amounts]
    pairs.append((Decimal("49999999999.99"), Decimal("1e15")))

    def reference_percent(part, whole):
        basis_points = Fraction(part) * 10_000 / Fraction(whole)
        return (
            copysign(floor(abs(basis_points) + Fraction(1, 2)) / 100, basis_points)
            + 0.0
        )

    df = spark.createDataFrame(pairs, "part decimal(33,2), whole decimal(33,2)")
    expected = [
        (reference_percent(part, whole) if whole else None,) for part, whole in pairs
    ]
    assert repr(rows(df.select(percent("part", "whole")))) == repr(expected)


def test_max_line_amounts_sum_without_overflow_or_precision_loss(spark):
    quantity = 2**31 - 1
    price = Decimal("9999999999.99")
    lines_df = spark.createDataFrame(
        [(quantity, price)] * 3, "quantity int, unit_price decimal(12,2)"
    )
    assert rows(lines_df.agg(F.sum(line_amount()))) == [(3 * quantity * price,)]


def test_parse_strict_date_accepts_only_valid_iso_dates(spark):
    date_strings = [
        "2024-02-29",
        *INVALID_DATES,
        "2023-02-29",
        "2026-13-01",
        "２０２６-01-05",
        "12026-01-05",
        None,
    ]
    parsed_df = spark.createDataFrame(
        [(text,) for text in date_strings], "text string"
    ).select(parse_strict_date("text"))
    assert rows(parsed_df) == [(date(2024, 2, 29),)] + [(None,)] * (
        len(date_strings) - 1
    )


def test_month_index_is_continuous_across_years_and_preserves_null(spark):
    dates_df = spark.createDataFrame(
        [(date(2023, 12, 31),), (date(2024, 1, 1),), (None,)], "day date"
    )
    months_df = dates_df.select(to_month_index("day").alias("month"))
    assert rows(
        months_df.select(F.col("month") - 2024 * 12, format_month_index("month"))
    ) == [
        (-1, "2023-12"),
        (0, "2024-01"),
        (None, None),
    ]


def test_to_utc_date_ignores_session_time_zone(spark):
    timestamps_df = spark.range(-1, 1).select(F.timestamp_micros("id").alias("instant"))
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert rows(timestamps_df.select(to_utc_date("instant"))) == [
            (date(1969, 12, 31),),
            (date(1970, 1, 1),),
        ]


def test_random_values_are_independent_across_streams_and_seeds(spark):
    random_bits = [
        RowRandomGenerator(seed, "id").integer(stream, 0, 1)
        for seed, stream in [(1, "a"), (1, "b"), (2, "a")]
    ]
    outcomes = Counter(rows(spark.range(8000).select(*random_bits)))
    assert len(outcomes) == 8 and all(
        abs(count - 1000) < 150 for count in outcomes.values()
    )


def test_zero_weight_label_is_never_sampled(spark):
    labels_df = spark.range(500).select(
        RowRandomGenerator(1, "id").weighted("label", {"a": 0, "b": 3, "c": 0})
    )
    assert set(rows(labels_df)) == {("b",)}


@pytest.mark.parametrize("weights", [{}, {"a": 0}, {"a": 2, "b": -1}])
def test_invalid_weights_are_rejected(spark, weights):
    with pytest.raises(ValueError):
        RowRandomGenerator(1, "id").weighted("label", weights)
