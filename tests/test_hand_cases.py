"""Test jobs on small synthetic datasets against hand-computed results."""

import math

import pytest

from lintel.queries import cleaning, imputation, markets, profiling, scores
from tests import odd_tables
from tests.support import assert_same_rows, collect_sorted_rows

VALID_LISTING = {
    "property_type": "CONDO",
    "price": "100000",
    "city": "Velmorrow",
    "state": "QV",
    "postcode": "11111",
    "latitude": "40",
    "longitude": "-100",
    "bedroom_number": "2",
    "bathroom_number": "1",
    "living_space": "900",
}

# The nth override makes a listing fail cleaning step n.
INVALID_OVERRIDES = [
    {"property_type": "LOT", "price": "210000"},
    {"price": "1000"},
    {"city": None},
    {"postcode": "22222", "latitude": None},
    {"bathroom_number": "one"},
    {"bedroom_number": "7", "living_space": None},
    {"postcode": "AB123"},
    {"living_space": "9000", "price": "50000"},
]


@pytest.fixture
def folder_with(tmp_path):
    def write_table(name, rows):
        odd_tables.write(tmp_path, name, rows)
        return str(tmp_path)

    return write_table


@pytest.fixture
def flawed(folder_with):
    rows = [
        VALID_LISTING | overrides | {"property_id": n}
        for n, overrides in enumerate(INVALID_OVERRIDES, start=1)
    ]
    return folder_with("listings", [*rows, *[VALID_LISTING | {"property_id": 0}] * 4])


def test_cleaning_funnel_drops_one_listing_per_step(spark, flawed):
    funnel_df = cleaning.cleaning_funnel(spark, flawed).drop("step_name")
    price_totals_in_thousands = [1161, 951, 950, 850, 750, 650, 550, 450, 400]
    expected = [
        (n, 12 - n, min(n, 1), total * 1000 / (12 - n))
        for n, total in enumerate(price_totals_in_thousands)
    ]
    assert_same_rows(funnel_df.collect(), expected)


def test_rejected_rows_include_failed_step_and_raw_values(spark, flawed):
    rejects = sorted(cleaning.silver_rejects(spark, flawed).collect())
    reasons = (
        "type price location coordinates rooms living_space postcode outliers".split()
    )
    assert [row[:3] for row in rejects] == [
        (n, n, reason) for n, reason in enumerate(reasons, 1)
    ]
    for row, overrides in zip(rejects, INVALID_OVERRIDES, strict=True):
        assert {name: row[name] for name in VALID_LISTING} == VALID_LISTING | overrides


def test_backtest_imputes_from_other_properties_only(spark, folder_with):
    listings = [
        (1, "10", "1", "700"),
        (1, "12", "2", "700"),
        (2, "14", "2", "700"),
        (3, "x", "2", "1000"),
    ]
    columns = ("property_id", "latitude", "bedroom_number", "living_space")
    rows = [
        dict(zip(columns, row, strict=True), postcode="1", bathroom_number="1")
        for row in listings
    ]
    # The errors are 4, 2 and -3 degrees; 1, 0 and 0 bedrooms; 150, 150 and -300 square feet.
    expected = [
        ("latitude", 3, 3, 3.0, math.sqrt(29 / 3)),
        ("longitude", 0, 0, None, None),
        ("bedroom_number", 4, 3, 1 / 3, math.sqrt(1 / 3)),
        ("living_space", 4, 3, 200.0, math.sqrt(45_000)),
    ]
    result_df = imputation.imputation_backtest(spark, folder_with("listings", rows))
    assert_same_rows(result_df.collect(), expected)


def test_equal_prices_fall_in_same_band(spark, folder_with):
    log_predictions = {
        "log_hgb": 1.0,
        "log_rf": math.log1p(100),
        "log_gbt": math.log1p(300),
    }
    prices = [(1, 100.0), (1, 100.0), (2, 230.0), (3, 230.0), (4, 400.0), (5, math.nan)]
    rows = [
        log_predictions | {"score_id": score_id, "actual_price": price}
        for score_id, price in prices
    ]
    expected = [
        (1, 1, 100.0, 100.0, 100.0, 200.0, 100.0),
        (3, 2, 230.0, 230.0, 230.0, 200.0, 30.0),
        (8, 1, 400.0, 400.0, 400.0, 200.0, 200.0),
    ]
    result_df = scores.error_by_price_band(spark, folder_with("score_log", rows))
    assert_same_rows(result_df.collect(), expected)


def test_underpriced_homes_use_postcode_wide_baseline(spark, folder_with):
    homes = [
        (1, "QV", 10_000, 100),
        (1, "QV", 20_000, 100),
        (2, "QV", 30_000, 100),
        (3, "XB", 40_000, 200),
        (4, "XB", 9000, 0),
    ]
    columns = ("property_id", "state", "price", "living_space")
    rows = [dict(zip(columns, home, strict=True), postcode=7) for home in homes]
    assert collect_sorted_rows(
        markets.underpriced_homes(spark, folder_with("homes", rows))
    ) == [
        ("QV", 1, 1, 7, 100, 200, 0.5),
        ("QV", 2, 2, 7, 300, 200, 1.5),
        ("XB", 1, 3, 7, 200, 200, 1),
    ]


def test_drop_sparse_columns_preserves_all_rows(spark, folder_with):
    rows = [
        (1, "NA", "5", None),
        (1, "NA", "5", None),
        (2, "", None, "QV"),
        (3, " ", "x", "QV"),
    ]
    columns = ("property_id", "city", "price", "state")
    folder = folder_with(
        "listings", [dict(zip(columns, row, strict=True)) for row in rows]
    )
    report_df = profiling.drop_sparse_columns(spark, folder, f"{folder}/out")
    expected = [
        ("city", 0, True, 2),
        ("price", 0.25, True, 3),
        ("property_id", 0, True, 1),
    ]
    assert collect_sorted_rows(report_df.filter("kept")) == expected
    assert collect_sorted_rows(spark.read.parquet(f"{folder}/out/dense_listings")) == [
        row[:3] for row in rows
    ]
