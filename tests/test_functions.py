"""Test column expressions on edge-case values."""

import math
from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit

from lintel.functions import arithmetic, errors, parsing
from tests.support import table, collect_column

pytestmark = pytest.mark.usefixtures("either_ansi_mode")

# Synthetic cases: (input string, expected double, expected integer).
NUMERIC_CAST_CASES = [
    ("3", 3.0, 3),
    (" 3.0 ", 3.0, 3),
    ("3e0", 3.0, 3),
    ("+3.", 3.0, 3),
    (".5", 0.5, 0),
    ("02134", 2134.0, 2134),
    ("-2.7", -2.7, -2),
    ("2147483647.9", 2147483647.9, 2147483647),
    ("-2147483648.9", -2147483648.9, -2147483648),
    ("2147483648", 2147483648.0, None),
    ("1e-999", 0.0, 0),
    *[
        (text, None, None)
        for text in (None, "", ".", "-", "e3", "1e", "1 2", "1d", "0x1p3", "٣")
    ],
    *[
        (text, None, None)
        for text in ("NaN", "Infinity", "1e999", "9" * 400, "\t3", "3\n", "$1,5")
    ],
]


def test_parses_doubles_and_integers(spark):
    texts, expected_doubles, expected_ints = map(
        list, zip(*NUMERIC_CAST_CASES, strict=True)
    )
    raw_df = table(spark, "text string", texts)
    assert collect_column(raw_df, parsing.number(col("text"))) == expected_doubles
    assert collect_column(raw_df, parsing.whole_number(col("text"))) == expected_ints


def test_parse_timestamp_requires_valid_value_and_exact_format(spark):
    invalid = [
        "2023-02-29 00:00:00",
        "2024-03-01 24:00:00",
        "2024-03-01 23:59:60",
        "2024-03-01T10:00:00",
        "2024-03-01 10:00:00\n",
        " 2024-03-01 10:00:00",
        "2024-3-1 10:00:00",
        "0000-01-01 00:00:00",
    ]
    raw_df = table(
        spark, "text string", ["2024-02-29 23:59:59", "2024-03-10 02:30:00", *invalid]
    )
    valid = [datetime(2024, 2, 29, 23, 59, 59), datetime(2024, 3, 10, 2, 30)]
    assert collect_column(raw_df, parsing.parse_timestamp(col("text"))) == valid + [
        None
    ] * len(invalid)


def test_arithmetic_helpers_handle_zero_and_null(spark):
    df = table(spark, "value int", [-2, 0, 5, None])
    value = col("value")
    assert collect_column(df, arithmetic.ratio_or_zero(lit(10), value)) == [-5, 0, 2, 0]
    assert collect_column(df, arithmetic.clip_lower(value, 0)) == [0, 0, 5, None]
    assert collect_column(df, arithmetic.clip_upper(value, 1)) == [-2, 0, 1, None]
    assert collect_column(df, arithmetic.clip_upper(value, None)) == [-2, 0, 5, None]
    assert collect_column(df, arithmetic.replace_value(value, 0, 1)) == [-2, 1, 5, None]


def test_convert_units_requires_exact_unit_match(spark):
    rows = [
        (0.5, "acres"),
        (900.0, "sqft"),
        (1.0, "Acres"),
        (2.0, None),
        (None, "sqft"),
    ]
    land_df = table(spark, "amount double, unit string", rows)
    factors = {"acres": 43560, "sqft": 1}
    converted = arithmetic.convert_units(col("amount"), col("unit"), factors, default=0)
    assert collect_column(land_df, converted) == [21780, 900, 0, 0, None]


def test_r2_is_not_squared_correlation(spark):
    actual = col("actual")
    predicted = col("actual") + 1
    metrics = [errors.rmse(actual, predicted), errors.r2(actual, predicted)]
    result = table(spark, "actual double", [1, 2, 3]).agg(*metrics).first()
    assert result == (1, pytest.approx(-0.5))


def test_r2_is_null_for_constant_labels(spark):
    constant_df = table(spark, "actual double", [math.pi * 1e5] * 99).repartition(7)
    assert collect_column(constant_df, errors.r2(col("actual"), lit(1.0))) == [None]
