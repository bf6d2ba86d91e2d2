"""Test boosting and tuning against hand-computed results, reference trees and independent fits."""

import gc
import pickle
from contextlib import closing
from dataclasses import astuple, replace
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from lintel.models import boosting_rows
from lintel.models.binning import Bins, learn_bins
from lintel.models.boosting import (
    TUNING_GRID,
    Booster,
    BoostingSettings,
    Trial,
    best_settings,
    cross_validate,
    fit_booster,
    fit_with_early_stopping,
)
from lintel.models.histograms import TreeGrower, HistogramRequest, sum_histograms
from lintel.models.inputs import FeatureSpec
from lintel.plans.training import TrainingSettings
from tests.support import collect_sorted_rows, table, collect_column

INPUTS = FeatureSpec(["size"], {"kind": 3})


@pytest.fixture(scope="module")
def homes(spark):
    sizes = np.random.default_rng(4).random(240)
    rows = [
        (size, n % 4 - 1, size**2 + (n % 4 == 2), n % 3) for n, size in enumerate(sizes)
    ]
    return table(spark, "size double, kind int, y double, fold int", rows)


def test_cross_validation_matches_independent_fits(homes):
    grid = [
        BoostingSettings(2, 2, 0.5),
        BoostingSettings(4, 2, 0.5),
        BoostingSettings(2, 1, 0.5),
    ]
    for fold, trial in enumerate(cross_validate(homes, INPUTS, "y", grid)):
        booster = fit_booster(
            homes.where(f"fold != {fold}"), INPUTS, "y", trial.settings
        )
        scored = booster.estimate(homes.where(f"fold = {fold}"), "estimate").toPandas()
        r2 = 1 - ((scored.y - scored.estimate) ** 2).mean() / scored.y.var(ddof=0)
        assert trial.fold_r2[fold] == pytest.approx(r2)


@pytest.mark.parametrize(
    ("rounds", "expected"), [(1, [5.5, 5.5, 6.5, 6.5]), (2, [5.05, 5.05, 6.95, 6.95])]
)
def test_each_tree_is_scaled_by_learning_rate(spark, rounds, expected):
    rows = [(size, kind, 10.0 * size + 2 * kind) for size in (0, 1) for kind in (0, 1)]
    train_df = table(spark, "size double, kind int, y double", rows)
    booster = fit_booster(
        train_df, INPUTS, "y", BoostingSettings(rounds, 1, learning_rate=0.1)
    )
    assert collect_column(
        booster.estimate(train_df, "estimate"), "estimate"
    ) == pytest.approx(expected)


def reference_tree_predictions(rows, residuals, depth, min_rows):
    """Return per-row predictions from a greedy tree built by exhaustive split search."""
    splits = [rows["size"] <= size for size in rows["size"]] + [
        rows.kind == k for k in range(-1, 3)
    ]
    splits = [
        left.to_numpy()
        for left in splits
        if min_rows <= left.sum() <= len(rows) - min_rows
    ]
    predictions = np.full(len(rows), residuals.mean())
    if depth and splits:
        best_split = max(
            splits,
            key=lambda left: sum(
                residuals[mask].sum() ** 2 / mask.sum() for mask in (left, ~left)
            ),
        )
        for child_mask in (best_split, ~best_split):
            predictions[child_mask] = reference_tree_predictions(
                rows[child_mask], residuals[child_mask], depth - 1, min_rows
            )
    return predictions


def test_multi_block_fit_matches_reference_after_cache_eviction(
    spark, homes, monkeypatch
):
    original_subtract = boosting_rows.BoostingRows.subtract

    def unpersist_then_subtract(rows, trees):
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        original_subtract(rows, trees)

    monkeypatch.setattr(boosting_rows.BoostingRows, "subtract", unpersist_then_subtract)
    monkeypatch.setattr(boosting_rows, "MAX_BLOCK_RESIDUALS", 35)
    monkeypatch.setattr(boosting_rows, "ROUNDS_PER_CHECKPOINT", 2)
    booster = fit_booster(
        homes, INPUTS, "y", BoostingSettings(4, 3, 0.3, min_leaf_rows=25)
    )
    scored = booster.estimate(homes, "estimate").toPandas()
    expected = np.full(len(scored), scored.y.mean())
    for _ in range(4):
        expected += 0.3 * reference_tree_predictions(
            scored, scored.y.to_numpy() - expected, 3, 25
        )
    assert list(scored.estimate) == pytest.approx(expected)


def test_grid_search_uses_same_pass_count_as_largest_fit(homes, monkeypatch):
    original_histograms = boosting_rows.BoostingRows.histograms
    requests_per_pass = []

    def spy_histograms(rows, requests):
        requests_per_pass.append(len(requests))
        return original_histograms(rows, requests)

    monkeypatch.setattr(boosting_rows.BoostingRows, "histograms", spy_histograms)
    grid = [
        replace(settings, rounds=settings.rounds // 100) for settings in TUNING_GRID
    ]
    assert all(
        None not in trial.fold_r2 for trial in cross_validate(homes, INPUTS, "y", grid)
    )
    assert requests_per_pass == [12, 12, 12, 6, 6, 6] * 2


def test_default_training_settings():
    expected = list(product((100, 200), (3, 6), (0.01, 0.1), [1], [255]))
    assert [astuple(settings) for settings in TrainingSettings().grid] == expected
    assert astuple(TrainingSettings().hist_boosting) == (100, 5, 0.1, 20, 255)


def test_stops_early_when_validation_loss_stops_improving(spark):
    rows = [(0.0, 0, 0.0, False), (1.0, 0, 8.0, False), (1.0, 0, 7.0, True)]
    train_df = table(spark, "size double, kind int, y double, held boolean", rows)
    settings = BoostingSettings(9, 1, 0.5)
    booster, history = fit_with_early_stopping(
        train_df, INPUTS, "y", settings, col("held"), patience=2
    )
    assert [metrics.fit_loss for metrics in history] == [8, 2, 1 / 2, 1 / 8, 1 / 32]
    assert [metrics.validation_loss for metrics in history] == [
        9 / 2,
        1 / 2,
        0,
        1 / 8,
        9 / 32,
    ]
    assert astuple(history[-1])[:3] == (len(booster.trees), 2, 1)

    _, history = fit_with_early_stopping(
        train_df, INPUTS, "y", settings, lit(False), patience=2
    )
    assert [metrics.validation_loss for metrics in history] == [None] * 10


def test_feature_contributions_match_hand_computed_values(spark):
    rows = [(size, kind, 10.0 * size + 2 * kind) for size in (0, 1) for kind in (0, 1)]
    df = table(spark, "size double, kind int, y double", [*rows, (None, 0, None)])
    booster = fit_booster(
        df.dropna(), INPUTS, "y", BoostingSettings(1, 2, learning_rate=0.5)
    )
    expected = [
        {"size": size, "kind": kind} for size in (-2.5, 2.5) for kind in (-0.5, 0.5)
    ]
    assert collect_column(booster.explain(df, "parts"), "parts") == [*expected, None]
    assert booster.mean_estimate == 6


def test_save_and_load_preserves_predictions(spark, homes, tmp_path):
    booster = fit_booster(homes, INPUTS, "y", BoostingSettings(3, 2, 0.5))
    booster.save(spark, str(tmp_path))
    reloaded = Booster.load(spark, str(tmp_path))
    expected = collect_sorted_rows(booster.estimate(homes, "estimate"))
    assert collect_sorted_rows(reloaded.estimate(homes, "estimate")) == expected
    assert reloaded.settings == booster.settings


def test_single_fold_cross_validation_has_no_scores(homes):
    (trial,) = cross_validate(
        homes.where("fold = 1"), INPUTS, "y", [BoostingSettings(2, 2, 0.5)]
    )
    assert (trial.fold_r2, trial.mean_r2) == ([None] * 3, None)


def test_ties_prefer_lower_learning_rate_then_depth_then_rounds():
    tied_params = [(100, 3, 0.1), (100, 6, 0.01), (200, 3, 0.01), (300, 3, 0.01)]
    trials = [
        Trial(BoostingSettings(*params), [0.5, 0.7, 0.6]) for params in tied_params
    ]
    worse_trial = Trial(BoostingSettings(100, 3, 0.01), [0.5, 0.5, 0.5])
    assert best_settings([worse_trial, *trials]) == BoostingSettings(200, 3, 0.01)


def test_multi_task_fit_gives_same_predictions_without_shuffle(homes, monkeypatch):
    settings = BoostingSettings(2, 3, 0.5)
    expected = collect_sorted_rows(
        fit_booster(homes, INPUTS, "y", settings).estimate(homes, "estimate")
    )
    monkeypatch.setattr(boosting_rows, "MAX_BLOCK_RESIDUALS", 4)
    monkeypatch.setattr(
        "pyspark.RDD.partitionBy", lambda *_, **__: pytest.fail("a pass shuffled")
    )
    multi_task_booster = fit_booster(homes, INPUTS, "y", settings)
    assert (
        collect_sorted_rows(multi_task_booster.estimate(homes, "estimate")) == expected
    )


def test_block_size_stays_within_limit(homes, monkeypatch):
    monkeypatch.setattr(boosting_rows, "MAX_BLOCK_RESIDUALS", 100)
    train_df = homes.select("size", "kind", "fold", "y")
    bins = learn_bins(homes, INPUTS, 255)
    with closing(boosting_rows.BoostingRows(train_df, 240, bins, [0.0])) as rows:
        size_counts = rows._total(
            lambda block: np.bincount([len(block[1])], minlength=241)
        )
    assert (
        size_counts @ np.arange(241) == 240
        and size_counts.nonzero()[0].max() <= 100 // 4
    )


def test_cached_record_size_does_not_grow_with_model_count(homes):
    train_df = homes.select("size", "kind", "fold", "y")
    bins = learn_bins(homes, INPUTS, 255)
    with closing(boosting_rows.BoostingRows(train_df, 240, bins, [0.0] * 12)) as rows:
        max_record_bytes = (
            rows._cached[-1].map(lambda record: len(pickle.dumps(record))).max()
        )
        assert rows.squared_errors(3).shape == (12, 3)
    assert max_record_bytes < 2 * np.zeros(240).nbytes


def test_gc_is_frozen_on_workers_but_not_on_driver(homes):
    train_df = homes.select("size", "kind", "fold", "y")
    bins = learn_bins(homes, INPUTS, 255)
    with closing(boosting_rows.BoostingRows(train_df, 240, bins, [0.0])) as rows:
        steps = rows._steps

        def count_frozen_objects(block):
            steps.value.subtract(block, {})
            return gc.get_freeze_count()

        assert rows._total(count_frozen_objects) > 10_000
    assert gc.get_freeze_count() < 10_000


@pytest.mark.parametrize("models", [1, 2, 3, 4])
def test_models_sharing_rows_get_separate_histograms(models):
    rng = np.random.default_rng(0)
    bins = Bins([np.arange(5.0), np.array([]), np.arange(3.0)], numeric=3)
    codes = rng.integers([[5], [1], [3]], size=(3, 90)).astype(np.uint8)
    folds = np.arange(90) % 3
    residuals = rng.integers(-40, 40, (models, 90)) / 8
    grower = TreeGrower(bins, 2, 1, 0.1)
    requests = [
        HistogramRequest(model_index, 1, grower.tree, grower.wanted)
        for model_index in range(models)
    ]
    counts, totals = sum_histograms(bins, requests, codes, folds, residuals)
    in_bin = np.vstack([codes[0] == np.c_[:5], codes[2] == np.c_[:3]]) & (folds != 1)
    assert (counts == in_bin.sum(axis=1)).all() and (
        totals == residuals @ in_bin.T
    ).all()
