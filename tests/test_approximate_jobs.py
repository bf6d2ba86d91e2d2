"""Test that approximate results stay within their error bounds of the exact values."""

import math
from bisect import bisect_left, bisect_right

import pytest

from lintel.queries import cleaning, deliveries, features, markets, profiling
from lintel.queries.cleaning_sql import build_cleaning_ctes
from lintel.queries.features_sql import MATRIX_CTES
from lintel.queries.shared_sql import DEDUPLICATED_UPDATES, SINGLE_HOME, build_typed_sql
from tests.support import connect_duckdb


@pytest.fixture(params=["data_dir", "odd_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def column(folder, sql):
    return sorted(
        value
        for (value,) in connect_duckdb(folder).sql(sql).fetchall()
        if value is not None
    )


def assert_within_rank_error(estimate, values, quantile, rank_error):
    if not values:
        assert estimate is None
        return
    min_rank = bisect_left(values, estimate) + 1
    max_rank = bisect_right(values, estimate)
    tolerance = rank_error * len(values) + 1
    assert (
        min_rank <= max_rank
        and min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
    )


def test_quantiles(spark, folder):
    rows = profiling.approx_quantiles(spark, folder).collect()
    assert len(rows) == 16
    for name, percentile, count, estimate in rows:
        values = column(folder, f"SELECT {name} FROM {build_typed_sql('listings')}")
        assert count == len(values)
        assert_within_rank_error(estimate, values, percentile / 100, 0.01)


def test_land_price_medians(spark, folder):
    for property_type, count, median in markets.approx_land_price_medians(
        spark, folder
    ).collect():
        ratio_sql = "coalesce(price / nullif(land_space, 0), 0)"
        values = column(
            folder,
            f"SELECT {ratio_sql} FROM homes WHERE property_type = '{property_type}'",
        )
        assert count == len(values)
        assert_within_rank_error(median, values, 0.5, 0.0001)


def test_level_counts(spark, folder):
    rows = profiling.approx_level_counts(spark, folder).collect()
    assert len(rows) == 28
    for name, count, estimate in rows:
        values = column(folder, f"SELECT {name} FROM listings")
        assert (count, estimate) == (
            len(values),
            pytest.approx(len(set(values)), rel=0.05, abs=2),
        )


def test_running_price_cutoff(spark, folder):
    union_sql = f"(SELECT 0 AS delivery_no, * FROM listings UNION ALL BY NAME FROM {DEDUPLICATED_UPDATES})"
    rows = deliveries.approx_running_price_cut(spark, folder).collect()
    delivery_numbers = {0, *column(folder, "SELECT delivery_no FROM listing_updates")}
    assert sorted(row.delivery_no for row in rows) == sorted(delivery_numbers)
    for delivery_no, count, cutoff in rows:
        cumulative_sql = f"SELECT price FROM {build_typed_sql(union_sql)} WHERE {SINGLE_HOME} AND delivery_no <= {delivery_no}"
        assert count == len(column(folder, cumulative_sql))
        assert_within_rank_error(cutoff, column(folder, cumulative_sql), 0.95, 0.01)


def test_feature_caps(spark, folder):
    rows = features.approx_feature_caps(spark, folder).collect()
    assert len(rows) == 7
    for name, count, cap, *capped_counts in rows:
        train, test = (
            column(
                folder,
                f"{MATRIX_CTES} SELECT {name} FROM complete WHERE split = '{split}'",
            )
            for split in ("train", "test")
        )
        # Spark and DuckDB may differ in the last digit of a logarithm.
        cap = next(
            (value for value in train if math.isclose(value, cap, rel_tol=1e-14)), None
        )
        assert_within_rank_error(cap, train, 0.95, 0.005)
        assert count == len(train)
        assert capped_counts == [
            sum(value > cap for value in values) for values in (train, test)
        ]


def test_cleaning_reports_applied_thresholds(spark, folder):
    input_count, cutoff, *report = cleaning.silver_clean_approx(spark, folder).first()
    ctes = build_cleaning_ctes("SELECT *, true AS teaches FROM listings")
    assert input_count == len(column(folder, "SELECT 1 FROM listings"))
    assert_within_rank_error(
        cutoff, column(folder, f"{ctes} SELECT price FROM step1"), 0.95, 0.01
    )
    quartiles_sql = ", ".join(
        f"quantile_disc({name}, {quantile})"
        for name in ("bedroom_number", "bathroom_number", "living_space")
        for quantile in (0.25, 0.75)
    )
    expected_sql = f"""
        {ctes.replace("quantile_disc(price, 0.95)", f"max({cutoff or 0})")}
        SELECT {quartiles_sql},
            (SELECT count(*) FROM step8), (SELECT coalesce(sum(price), 0) FROM step8)
        FROM step7"""
    assert [tuple(report)] == connect_duckdb(folder).sql(expected_sql).fetchall()
