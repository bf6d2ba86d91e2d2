"""Test the random forest against a reference tree built by exhaustive split search."""

from dataclasses import replace

import numpy as np
import pytest

from lintel.models import crown, forest, subtrees
from lintel.models.binning import LEAF, Bins
from lintel.models.bootstrap import Bootstrap, _poisson
from lintel.models.forest import Forest, ForestSettings, fit_forest
from lintel.models.inputs import FeatureSpec
from lintel.models.subtrees import SplitRule
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    settings_of,
    table,
    collect_column,
    measure_peak_memory,
)

INPUTS = FeatureSpec(["a", "b"], {"kind": 4})
SCHEMA = "a double, b double, kind int, y double"


def sample(num_rows, seed=0):
    rng = np.random.default_rng(seed)
    x = np.column_stack(
        [rng.integers(30, size=(num_rows, 2)), rng.integers(4, size=num_rows)]
    )
    return (
        x.astype(float),
        np.sin(x[:, 0] / 5) + (x[:, 2] == 2) + rng.normal(size=num_rows) / 9,
    )


def make_training_df(spark, x, y):
    rows = [(a, b, int(kind), label) for (a, b, kind), label in zip(x, y, strict=True)]
    return table(spark, SCHEMA, rows)


def reference_tree_predictions(x, y, weights, depth):
    """Return per-row predictions from a greedy tree with the given maximum depth."""

    def squared_error(mask):
        return (
            weights[mask] @ (y[mask] - np.average(y[mask], weights=weights[mask])) ** 2
        )

    splits = [
        x[:, feature] < value
        for feature in (0, 1)
        for value in np.unique(x[:, feature])
    ]
    splits += [x[:, 2] == kind for kind in range(4)]
    splits = [left for left in splits if 0 < left.sum() < len(y)]
    predictions = np.full(len(y), np.average(y, weights=weights))
    if depth and splits:
        best_split = min(
            splits, key=lambda left: squared_error(left) + squared_error(~left)
        )
        for mask in (best_split, ~best_split):
            predictions[mask] = reference_tree_predictions(
                x[mask], y[mask], weights[mask], depth - 1
            )
    return predictions


def predict_with_tree(nodes, point):
    node_id = 1
    while (feature := nodes[node_id]["feature"]) != LEAF:
        threshold = nodes[node_id]["threshold"]
        go_left = (
            point[feature] <= threshold if feature < 2 else point[feature] == threshold
        )
        node_id = 2 * node_id + (not go_left)
    return nodes[node_id]["value"]


def extract_trees(model):
    nodes = model.nodes.collect()
    return [
        {n.node: n for n in nodes if n.tree == tree_id}
        for tree_id in range(model.settings.trees)
    ]


@pytest.mark.parametrize("depth", [0, 1, 4, 20])
def test_subtree_matches_reference_tree(depth):
    x, y = sample(150)
    weights = np.arange(150) % 3 + 1
    bins = Bins([np.arange(30.0), np.arange(30.0), np.arange(-1.0, 4)], numeric=2)
    rule = SplitRule(bins, depth, seed=1, lowest_label=y.min(), label_step=2.0**-40)
    samples = np.empty(150, rule.draw_type)
    samples["codes"], samples["weight"] = bins.codes(x.T).T, weights
    samples["total"] = weights * np.rint((y - y.min()) * 2**40)
    nodes = {node["node"]: node for node in rule.grow_branch(0, 1, samples).to_pylist()}
    assert [predict_with_tree(nodes, point) for point in x] == pytest.approx(
        reference_tree_predictions(x, y, weights, depth)
    )


@pytest.mark.parametrize(("branch_rows", "depth"), [(10_000, 5), (40, 5), (1, 2)])
def test_trees_match_reference_for_any_subtree_row_limit(
    spark, tmp_path, monkeypatch, branch_rows, depth
):
    monkeypatch.setattr(crown, "MAX_BRANCH_ROWS", branch_rows)
    # Sample every row exactly once so the bootstrap is known. A third of it duplicates one row.
    monkeypatch.setattr(
        "lintel.models.bootstrap._poisson", lambda n: (np.array([n]), np.ones(1))
    )
    x, y = (np.concatenate([values, values[[0] * 100]]) for values in sample(200))
    model = fit_forest(
        make_training_df(spark, x, y),
        INPUTS,
        "y",
        str(tmp_path),
        ForestSettings(2, depth),
    )
    expected = reference_tree_predictions(x, y, np.ones(len(y)), depth)
    for nodes in extract_trees(model):
        assert [predict_with_tree(nodes, point) for point in x] == pytest.approx(
            expected
        )


@pytest.fixture(scope="module")
def saved(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("forest"))
    fit_forest(
        make_training_df(spark, *sample(600)),
        INPUTS,
        "y",
        path,
        ForestSettings(trees=12),
    )
    return Forest.load(spark, path)


@pytest.mark.parametrize("block_rows", [10_000, 10])
def test_prediction_is_mean_of_tree_predictions(spark, saved, monkeypatch, block_rows):
    monkeypatch.setattr(forest, "SCORING_BLOCK_ROWS", block_rows)
    predictions_df = saved.estimate(
        make_training_df(spark, *sample(200, seed=1)), "estimate"
    )
    assert "Exchange" not in get_physical_plan(predictions_df)
    with settings_of(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        scored = predictions_df.toPandas()
    trees = extract_trees(saved)
    expected = [
        np.mean([predict_with_tree(nodes, point) for nodes in trees])
        for point in scored.to_numpy()
    ]
    assert list(scored.estimate) == pytest.approx(expected)
    assert ((scored.estimate - scored.y) ** 2).mean() < 0.1 * scored.y.var()
    assert len({nodes[1].value for nodes in trees}) == len(trees)


def test_prediction_is_null_only_for_missing_numeric_feature(spark, saved):
    df = table(spark, SCHEMA, [(None, 1.0, 0, None), (1e300, -1e300, -1, None)])
    incomplete, extreme = collect_column(saved.estimate(df, "estimate"), "estimate")
    assert incomplete is None and np.isfinite(extreme)
    assert saved.estimate(df.where("kind > 9"), "estimate").isEmpty()


def test_informative_features_have_higher_importance(saved):
    importances = saved.importances()
    assert sum(importances.values()) == pytest.approx(1)
    assert importances["a"] > importances["kind"] > 5 * importances["b"]


def test_forest_is_independent_of_batching_and_partitioning(
    spark, saved, tmp_path, monkeypatch
):
    monkeypatch.setattr(forest, "TASKS_PER_CORE", 1)
    monkeypatch.setattr(
        forest, "DRAWS_PER_TASK", 4500 // spark.sparkContext.defaultParallelism
    )
    repartitioned_df = make_training_df(spark, *sample(600)).repartition(3)
    refitted = fit_forest(repartitioned_df, INPUTS, "y", str(tmp_path), saved.settings)
    assert len(list(tmp_path.glob("nodes_*"))) == 2
    assert_same_rows(refitted.nodes.collect(), saved.nodes.collect())


def test_continuous_splits_are_independent_of_node_size_and_partitioning(
    spark, tmp_path, monkeypatch
):
    x, y = sample(4000)
    x[:, :2] += np.random.default_rng(1).random((4000, 2))
    train_df = make_training_df(spark, x[:3000], y[:3000])
    test_df = make_training_df(spark, x[3000:], y[3000:])
    local_model = fit_forest(
        train_df.coalesce(1), INPUTS, "y", f"{tmp_path}/a", ForestSettings(trees=3)
    )

    monkeypatch.setattr(crown, "MAX_BRANCH_ROWS", 150)
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "13",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings_of(spark, shuffle_conf):
        distributed_model = fit_forest(
            train_df.repartition(13), INPUTS, "y", f"{tmp_path}/b", local_model.settings
        )
    assert collect_sorted_rows(distributed_model.nodes) == collect_sorted_rows(
        local_model.nodes
    )
    expected, actual = (
        collect_column(model.estimate(test_df, "e"), "e")
        for model in (local_model, distributed_model)
    )
    assert (
        expected == actual
        and y[:3000].min() <= min(expected) < max(expected) <= y[:3000].max()
    )


def test_bootstrap_samples_duplicate_rows_independently():
    counts = np.array([1000, 10**9, *[1] * 500, *[3] * 500])
    bootstrap = Bootstrap(np.arange(len(counts)), counts)
    weights = np.array([bootstrap.weights(tree_id) for tree_id in range(200)])
    assert 850 < weights[:, 0].min() and weights[:, 0].max() < 1150
    for count in (1, 3, 1000, 10**9):
        group_weights = weights[:, counts == count]
        assert group_weights.mean() == pytest.approx(count, rel=0.01)
        assert group_weights.var() == pytest.approx(count, rel=0.25)
        assert (group_weights == 0).mean() == pytest.approx(np.exp(-count), abs=0.01)


def test_heavily_duplicated_row_is_sampled_by_every_tree(spark, tmp_path):
    rows = [
        *[(0.0, 0.0, 0, 10.0)] * 1000,
        *[(float(n), 1.0, 0, 20.0) for n in range(30)],
    ]
    model = fit_forest(table(spark, SCHEMA, rows), INPUTS, "y", str(tmp_path))
    root_values = collect_column(model.nodes.where("node = 1"), "value")
    assert len(root_values) == 200 and 10 < min(root_values) < max(root_values) < 10.6
    assert collect_column(model.estimate(table(spark, SCHEMA, rows[:1]), "e"), "e") == [
        10
    ]


def test_constant_labels_produce_single_leaf_trees(spark, tmp_path):
    train_df = make_training_df(spark, sample(50)[0], [12.3] * 50)
    model = fit_forest(train_df, INPUTS, "y", str(tmp_path), ForestSettings(trees=3))
    assert (model.node_count, set(model.importances().values())) == (3, {0})


def test_single_row_is_predicted_by_trees_that_sampled_it(spark, tmp_path):
    df = table(spark, SCHEMA, [(1.0, 2.0, 0, 12.5)])
    model = fit_forest(df, INPUTS, "y", str(tmp_path), ForestSettings(trees=20))
    assert collect_column(model.estimate(df, "estimate"), "estimate") == [12.5]


@pytest.mark.parametrize("partitions", [1, 50])
def test_large_forest_scores_with_one_partition_per_core(spark, saved, partitions):
    df = make_training_df(spark, *sample(200, seed=1)).repartition(partitions)
    predictions_df = replace(saved, node_count=10**8).estimate(df, "estimate")
    assert (
        predictions_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    )
    assert collect_sorted_rows(predictions_df) == collect_sorted_rows(
        saved.estimate(df.coalesce(1), "estimate")
    )


def test_tree_traversal_has_bounded_memory_overhead():
    values = np.random.default_rng(0).integers(4, size=(2, 500_000)).astype(float)
    tree = [[1, 2, 3, 6, 7], [0, LEAF, 1, LEAF, LEAF], [1.0, 0, 2, 0, 0]]
    leaf_indices, peak_bytes = measure_peak_memory(
        lambda: subtrees.find_leaf_indices(values, *map(np.array, tree), 1)
    )
    assert (
        leaf_indices == np.select([values[0] <= 1, values[1] == 2], [1, 3], 4)
    ).all()
    assert peak_bytes < 2 * leaf_indices.nbytes


def test_subtree_is_independent_of_chunk_size(monkeypatch):
    x, y = sample(500)
    bins = Bins([np.arange(30.0), np.arange(30.0), np.arange(-1.0, 4)], numeric=2)
    rule = SplitRule(bins, 7, seed=1, lowest_label=y.min(), label_step=2.0**-40)
    samples = np.ones(500, rule.draw_type)
    samples["codes"], samples["total"] = bins.codes(x.T).T, np.rint(
        (y - y.min()) * 2**40
    )
    expected = rule.grow_branch(0, 1, samples).sort_by("node")
    monkeypatch.setattr(subtrees, "CACHED_ROWS", 20)
    assert rule.grow_branch(0, 1, samples).sort_by("node") == expected


def test_histogram_splits_match_row_level_splits_for_large_nodes(monkeypatch):
    x, y = sample(20_000)
    bins = Bins([np.arange(30.0), np.arange(30.0), np.arange(-1.0, 4)], numeric=2)
    rule = SplitRule(bins, 9, seed=1, lowest_label=y.min(), label_step=2.0**-40)
    samples = np.ones(len(y), rule.draw_type)
    samples["codes"], samples["total"] = bins.codes(x.T).T, np.rint(
        (y - y.min()) * 2**40
    )
    original_best_splits = SplitRule.best_splits
    candidate_counts = []

    def spy_best_splits(rule, tree, nodes, sizes, *args):
        candidate_counts.append(sizes.sum())
        return original_best_splits(rule, tree, nodes, sizes, *args)

    monkeypatch.setattr(SplitRule, "best_splits", spy_best_splits)
    histogram_nodes = rule.grow_branch(0, 1, samples).sort_by("node")
    assert sum(candidate_counts) < x.size
    monkeypatch.setattr(subtrees, "SORTED_VALUES_PER_BIN", len(y))
    assert rule.grow_branch(0, 1, samples).sort_by("node") == histogram_nodes


def test_bootstrap_weights_match_poisson_inverse_cdf_with_bounded_memory():
    fingerprints = np.arange(-200_000, 200_000)
    counts = np.where(fingerprints % 50, 1, 700)
    bootstrap = Bootstrap(fingerprints, counts)
    weights, peak_bytes = measure_peak_memory(lambda: bootstrap.weights(3))
    uniform = subtrees.hash_keys(fingerprints, 3) / 2.0**64
    for count in (1, 700):
        (outcomes, cdf), mask = _poisson(count), counts == count
        assert (weights[mask] == outcomes[cdf.searchsorted(uniform[mask])]).all()
    assert peak_bytes < 2 * weights.nbytes
