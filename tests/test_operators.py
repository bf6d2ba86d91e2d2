"""Test filtering, imputation, scaling, encoding and splitting against hand-computed results."""

import math

import pytest
from pyspark.sql.functions import col

from lintel.operators import filters, imputation, profile, scaling, splitting
from lintel.operators.encoding import OneHot, fit_levels
from lintel.operators.ranking import top_per_group
from tests.support import get_physical_plan, collect_sorted_rows, table, collect_column


def test_exclude_values_also_drops_nulls(spark):
    df = table(spark, "type string", ["CONDO", "LOT", "lot", None])
    assert collect_column(filters.exclude_values(df, "type", ["LOT"]), "type") == [
        "CONDO",
        "lot",
    ]


def test_nan_is_missing_but_not_null(spark):
    df = table(spark, "value double", [1.0, math.nan, None])
    assert filters.drop_missing(df, ["value"]).count() == 1
    assert filters.require_not_null(df, ["value"]).count() == 2
    assert collect_column(profile.null_profile(df), "null_count") == [1]


def test_quantile_trim_computes_quantile_before_applying_floor(spark):
    prices_df = table(spark, "price int", [4999, 5000, *range(10000, 180001, 10000)])
    trimmed_prices = collect_column(
        filters.quantile_trim(prices_df, "price", 5000, 0.95), "price"
    )
    assert (min(trimmed_prices), max(trimmed_prices)) == (5000, 170000)


@pytest.mark.parametrize("rank_error", [0, 0.01])
@pytest.mark.parametrize("values", [[1, 2, 2, 3, 3, 4, 7, 8], [2, 2, 2, 2, 3]])
def test_iqr_filter_bounds_are_inclusive(spark, values, rank_error):
    filtered_df = filters.iqr_filter(
        table(spark, "size int", values), ["size"], rank_error=rank_error
    )
    assert collect_column(filtered_df, "size") == values[:-1]


def test_drop_sparse_columns_keeps_column_at_null_threshold(spark):
    rows = [(1, 1), (1, 1), (1, None), (None, None)]
    dense_df, null_fractions = profile.drop_sparse_columns(
        table(spark, "a int, b int", rows)
    )
    assert (dense_df.columns, null_fractions) == (["a"], {"a": 0.25, "b": 0.5})


def test_mean_imputation_skips_null_keys_and_all_null_groups(spark):
    rows = [
        ("a", 2),
        ("a", 3),
        ("a", None),
        ("b", None),
        ("c", -2),
        ("c", -3),
        ("c", None),
    ]
    df = table(spark, "key string, value double", [*rows, (None, 4), (None, None)])
    imputed_df = imputation.impute_group_mean(df, ["value"], ["key"], rounded=True)
    assert collect_sorted_rows(imputed_df.filter("value_filled")) == [
        ("a", 3, True),
        ("c", -3, True),
    ]
    assert (imputed_df.count(), imputed_df.filter("value IS NULL").count()) == (9, 2)


@pytest.mark.parametrize("rank_error", [0, 0.01])
def test_median_imputation_does_not_interpolate(spark, rank_error):
    df = table(
        spark, "key int, value double", [(0, value) for value in (1, 2, 3, 4, None)]
    )
    imputed_df = imputation.impute_group_median(df, ["value"], ["key"], rank_error)
    assert collect_column(imputed_df, "value") == [1, 2, 3, 4, 2]


def test_fitted_caps_apply_to_new_data(spark):
    caps = scaling.learn_caps(table(spark, "value int", [1, 2, 3, 4, 100]), ["value"])
    capped_df = scaling.apply_caps(table(spark, "value int", [500, 7, None]), caps)
    assert collect_column(capped_df, "value") == [pytest.approx(80.8), 7, None]


def test_standardize_uses_population_stddev(spark):
    train_df = table(
        spark, "a int, b double, c int", [(value, 0.1, None) for value in (1, 2, 3)]
    )
    stats = scaling.fit_scaler_stats(train_df, train_df.columns)
    scaled_df = scaling.standardize(
        table(spark, "a int, b double, c int", [(3, 9.0, 1)]), stats
    )
    assert scaled_df.first() == (pytest.approx(math.sqrt(1.5)), 0, None)


def test_one_hot_is_case_sensitive_and_ignores_unseen_values(spark):
    states = ["", "Q.V", "QV", "QV ", "qv"]
    levels = fit_levels(
        table(spark, "state string", [None, *reversed(states)]), ["state"]
    )
    encoder = OneHot("state", levels["state"])
    encoded_df = encoder.expand(
        encoder.locate(table(spark, "state string", [*states, "ZZ", None]))
    )
    assert (
        len({name.lower() for name in encoded_df.columns}) == 5
        and "state_QV" in encoded_df.columns
    )
    assert [sum(row) for row in encoded_df.collect()] == [1, 1, 1, 1, 1, 0, 0]
    assert collect_column(encoder.fold(encoded_df), "state") == [0, 1, 2, 3, 4, -1, -1]


def test_fit_levels_rejects_high_cardinality_column(spark):
    with pytest.raises(ValueError, match="more than 10 levels"):
        fit_levels(
            spark.range(11).select(col("id").cast("string")), ["id"], max_levels=10
        )


def test_max_levels_applies_per_column(spark):
    df = spark.range(10).selectExpr(
        "string(id) AS a", "string(-id) AS b", "'same' AS c"
    )
    assert [*map(len, fit_levels(df, ["a", "b"], max_levels=10).values())] == [10, 10]
    with pytest.raises(ValueError, match="a has more than 9 levels"):
        fit_levels(df, ["c", "a"], max_levels=9)


def test_train_test_split_depends_only_on_key(spark):
    keys_df = spark.range(2000)
    split_df = splitting.train_test_split(keys_df, "id")
    string_df = keys_df.repartition(5).select(col("id").cast("string"))
    resplit_df = splitting.train_test_split(string_df, "id").withColumn(
        "id", col("id").cast("long")
    )
    assert collect_sorted_rows(split_df) == collect_sorted_rows(resplit_df)
    assert 340 < splitting.get_test_rows(split_df).count() < 460
    assert collect_column(keys_df.filter("id = 1"), splitting.key_hash(col("id"))) == [
        1494077868
    ]


def test_top_per_group_limits_rows_before_shuffle(spark):
    top_df = top_per_group(
        spark.range(99).withColumn("odd", col("id") % 2), ["odd"], ["id"], 2
    )
    assert collect_sorted_rows(top_df) == [(0, 0, 1), (1, 1, 1), (2, 0, 2), (3, 1, 2)]
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)
