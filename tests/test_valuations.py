"""Test k-NN against brute force, plus explanation, prediction interval and retraining invariants."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from lintel.models.boosting import Booster
from lintel.operators import nearest
from lintel.plans.promotion import evaluate_challenger
from lintel.plans.valuation import SERVING, Valuer
from lintel.queries import valuations
from lintel.queries.features import load_deduplicated_requests, load_gold_homes
from lintel.queries.features_sql import MODEL_MATRIX
from tests.support import (
    FAST_TRAINING_SETTINGS,
    connect_duckdb,
    collect_sorted_rows,
    table,
)


def test_nearest_points_match_brute_force_with_clusters_ties_and_outliers(
    spark, monkeypatch
):
    monkeypatch.setattr(nearest, "MAX_CELL_POINTS", 8)
    rng = np.random.default_rng(0)
    lattice = rng.integers(-4, 4, (200, 2)).astype(float)
    coords = np.vstack(
        [lattice, 40 + rng.random((200, 2)) / 50, np.zeros((200, 2)), [[1e9, -1e9]] * 2]
    )
    points = [
        ("rare" if n < 2 else "common", x, y, n)
        for n, (x, y) in enumerate(coords.tolist())
    ]
    queries = [
        (kind, x, y)
        for kind in ("rare", "common")
        for x, y in [*coords[::9] + 0.01, *lattice, (-500, 7)]
    ]
    unmatched_queries = [("unknown", 0.0, 0.0), ("common", None, 0.0), (None, 0.0, 0.0)]
    actual = nearest.find_nearest_points(
        table(spark, "kind string, x double, y double", queries + unmatched_queries),
        table(spark, "kind string, x double, y double, item int", points),
        3,
    ).collect()
    assert sorted(row[:3] for row in actual) == sorted(set(queries))
    for kind, x, y, neighbors in actual:
        ranked_points = sorted(
            ((x - px) * (x - px) + (y - py) * (y - py), n)
            for k, px, py, n in points
            if k == kind
        )
        assert neighbors == ranked_points[:3]


def test_dense_cluster_adds_no_iterations_for_distant_queries(spark, monkeypatch):
    original_prune = nearest._promising
    query_counts = []

    def spy_on_prune(candidates_df, count):
        query_counts.append(candidates_df.select("x", "y").distinct().count())
        return original_prune(candidates_df, count)

    monkeypatch.setattr(nearest, "_promising", spy_on_prune)
    points = [("a", 100 + n / 1000, 100.0, n) for n in range(100)]
    points += [("a", -100.0 - n, -100.0, -n) for n in range(1, 4)]
    (actual,) = nearest.find_nearest_points(
        table(spark, "kind string, x double, y double", [("a", -100.0, -100.0)]),
        table(spark, "kind string, x double, y double, item int", points),
        2,
    ).collect()
    assert actual.nearest == [(1, -1), (4, -2)] and query_counts == [1]


def test_full_size_predictions_are_plausible_and_match_contributions(
    spark, data_dir, tmp_path
):
    explanations = valuations.explain_valuations(
        spark, data_dir, str(tmp_path)
    ).toPandas()
    requests_df = load_deduplicated_requests(spark, data_dir)
    scored_df = Valuer.load(spark, f"{tmp_path}/models").value(requests_df).dropna()
    scored_df = (
        scored_df.join(requests_df, "request_id")
        .toPandas()
        .set_index("request_id")
        .sort_index()
    )
    ((median,),) = (
        connect_duckdb(data_dir).sql("SELECT median(price) FROM homes").fetchall()
    )
    assert scored_df.predicted_price.median() == pytest.approx(median, rel=0.25)
    assert scored_df.predicted_price.rank().corr(scored_df.living_space.rank()) > 0.2

    contributions = explanations.pivot(
        index="request_id", columns="feature", values="contribution"
    )
    (base_log_price,) = explanations.base_log_price.unique()
    assert contributions.shape == (len(scored_df), 10)
    assert list(base_log_price + contributions.sum(axis=1)) == pytest.approx(
        list(np.log1p(scored_df.predicted_price)), abs=1e-9
    )
    assert (
        contributions.living_space_log.rank().corr(scored_df.living_space.rank()) > 0.8
    )


def test_price_intervals_have_90_percent_coverage(spark, data_dir):
    intervals = valuations.price_intervals(
        spark, data_dir, FAST_TRAINING_SETTINGS
    ).toPandas()
    matrix = connect_duckdb(data_dir).sql(MODEL_MATRIX).df()
    p05, p95 = matrix.actual_price[matrix.split == "train"].quantile([0.05, 0.95])
    below = intervals.actual_price < intervals.low_price
    above = intervals.actual_price > intervals.high_price
    assert len(intervals) == (matrix.split == "test").sum()
    assert (intervals.covered == ~(below | above)).all()
    assert (
        0.85 < intervals.covered.mean() < 0.95 and max(below.mean(), above.mean()) < 0.1
    )
    assert (intervals.high_price - intervals.low_price).mean() < 0.7 * (p95 - p05)


def test_empty_input_produces_no_intervals_or_promotion(spark, empty_dir):
    assert (
        valuations.price_intervals(spark, empty_dir, FAST_TRAINING_SETTINGS).collect()
        == []
    )
    assert collect_sorted_rows(
        valuations.retrain_and_promote(
            spark, empty_dir, settings=FAST_TRAINING_SETTINGS
        )
    ) == [
        ("candidate", 0, 0, None, None, False),
        ("incumbent", 0, 0, None, None, True),
    ]


def test_candidate_is_promoted_only_if_better_and_fully_saved(
    spark, odd_dir, tmp_path, monkeypatch
):
    model_dir = f"{tmp_path}/models"

    def get_serving_predictions():
        return collect_sorted_rows(
            Valuer.load(spark, model_dir, SERVING).value(
                load_deduplicated_requests(spark, odd_dir)
            )
        )

    def fail_on_save(booster, session, path):
        raise InterruptedError

    comparison_df = valuations.retrain_and_promote(
        spark, odd_dir, str(tmp_path), FAST_TRAINING_SETTINGS
    )
    incumbent, candidate = comparison_df.collect()
    assert (
        incumbent.train_rows
        == (connect_duckdb(odd_dir).sql(MODEL_MATRIX).df().split == "train").sum()
    )
    assert (
        candidate.is_serving
        == (candidate.rmse < incumbent.rmse)
        != incumbent.is_serving
    )

    baseline = get_serving_predictions()
    inflated_df = load_gold_homes(spark, odd_dir).withColumn(
        "price", col("price") * 5.0
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Booster, "save", fail_on_save)
        evaluate_challenger(inflated_df, model_dir, FAST_TRAINING_SETTINGS)
    assert get_serving_predictions() == baseline
    assert [
        result.is_serving
        for result in evaluate_challenger(
            inflated_df, model_dir, FAST_TRAINING_SETTINGS
        )
    ] == [False, True]
    assert get_serving_predictions() != baseline
    assert [
        result.is_serving
        for result in evaluate_challenger(
            inflated_df, model_dir, FAST_TRAINING_SETTINGS
        )
    ] == [True, False]
