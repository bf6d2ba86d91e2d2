"""Histogram gradient boosting with squared error loss, tuned by cross-validation.

A model starts from the mean label, and every tree, including the first, is scaled by the learning
rate. Multiple models train together: one pass over the binned rows aggregates the histograms for
the next level of all their trees. A full grid search thus takes as many passes as its largest fit.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from dataclasses import asdict, dataclass, field, replace
from statistics import fmean

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, map_from_arrays, struct

from lintel.functions.errors import variance
from lintel.models.binning import Bins, learn_bins, value_matrix
from lintel.models.boosting_rows import BoostingRows
from lintel.models.histograms import TreeGrower, HistogramRequest, Tree
from lintel.models.inputs import FeatureSpec
from lintel.operators.splitting import NUM_FOLDS
from lintel.sources import files
from lintel.workspace import get_checkpoint_dir

# Depth is capped because each level's histograms (two values per bin per node) go to the driver.
MAX_DEPTH = 10


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters. Training uses no randomness, so no seed is needed."""

    rounds: int
    max_depth: int
    learning_rate: float
    min_leaf_rows: int = 1
    bins: int = 255

    def __post_init__(self) -> None:
        if self.rounds < 1 or not 1 <= self.max_depth <= MAX_DEPTH:
            raise ValueError(
                f"boosting needs a round, and a depth from 1 to {MAX_DEPTH}"
            )


HISTOGRAM_BOOSTING = BoostingSettings(
    rounds=100, max_depth=5, learning_rate=0.1, min_leaf_rows=20
)

TUNING_GRID = tuple(
    BoostingSettings(rounds, max_depth, learning_rate)
    for rounds in (100, 200)
    for max_depth in (3, 6)
    for learning_rate in (0.01, 0.1)
)


@dataclass(frozen=True)
class Booster:
    """A fitted boosting model that predicts ``base`` plus the summed outputs of its ``trees``."""

    base: float
    trees: Sequence[Tree]
    inputs: FeatureSpec
    settings: BoostingSettings

    @property
    def mean_estimate(self) -> float:
        """The mean prediction over the training rows."""
        return self.base + float(sum(tree.value[1] for tree in self.trees))

    def estimate(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add predictions as ``output_col``, null if any feature is null. Supports streaming."""
        base = self.base
        trees = self.trees
        num_numeric = len(self.inputs.numeric)

        def predict(values: np.ndarray, has_nulls: np.ndarray) -> pa.Array:
            tree_sum = sum(
                tree.value.take(tree.leaves(values, num_numeric)) for tree in trees
            )
            return pa.array(base + tree_sum, mask=has_nulls)

        return df.withColumn(output_col, self._of_inputs(predict, "double"))

    def explain(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a map column of feature contributions relative to :attr:`mean_estimate`.

        Each split on a row's decision path attributes the child's value minus the parent's to the
        split feature. The map is null if any feature is null.
        """
        trees = self.trees
        num_numeric = len(self.inputs.numeric)
        depth = self.settings.max_depth

        def compute_contribs(values: np.ndarray, has_nulls: np.ndarray) -> pa.Array:
            contribs = np.zeros(values.T.shape)
            rows = np.arange(values.shape[1])
            for tree in trees:
                nodes = np.ones(len(rows), int)
                for _ in range(depth):
                    children = tree.step(values, nodes, num_numeric)
                    contribs[rows, tree.feature[nodes]] += (
                        tree.value[children] - tree.value[nodes]
                    )
                    nodes = children
            offsets = np.arange(len(rows) + 1) * len(values)
            return pa.ListArray.from_arrays(
                offsets, contribs.ravel(), mask=pa.array(has_nulls)
            )

        contribs = self._of_inputs(compute_contribs, "array<double>")
        return df.withColumn(
            output_col, map_from_arrays(lit(self.inputs.columns), contribs)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single JSON file in the directory ``path``."""
        state = asdict(self)
        state["trees"] = [
            {name: arr.tolist() for name, arr in tree.items()}
            for tree in state["trees"]
        ]
        files.write_json(spark, f"{path}/model.json", state)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Booster":
        """Read a model written by :meth:`save`."""
        state = files.read_json(spark, f"{path}/model.json")
        trees = [
            Tree(**{name: np.array(arr) for name, arr in tree.items()})
            for tree in state["trees"]
        ]
        return cls(
            state["base"],
            trees,
            FeatureSpec(**state["inputs"]),
            BoostingSettings(**state["settings"]),
        )

    def _of_inputs(
        self, compute: Callable[[np.ndarray, np.ndarray], pa.Array], return_type: str
    ) -> Column:
        def evaluate_batch(features: pa.Array) -> pa.Array:
            values = value_matrix(features.flatten())
            return compute(values, np.isnan(values).any(axis=0))

        # Mark the UDF nondeterministic so the optimizer does not re-evaluate it in each filter.
        return arrow_udf(evaluate_batch, return_type).asNondeterministic()(
            struct(*self.inputs.columns)
        )


@dataclass(frozen=True)
class Trial:
    """Per-fold R-squared for one configuration; ``None`` for folds with too few rows to score."""

    settings: BoostingSettings
    fold_r2: Sequence[float | None]

    @property
    def mean_r2(self) -> float | None:
        """The mean R-squared over the folds that could be scored."""
        scores = [r2 for r2 in self.fold_r2 if r2 is not None]
        return fmean(scores) if scores else None


@dataclass(frozen=True)
class RoundLoss:
    """Training and validation loss (half the mean squared error) after a boosting round."""

    round_no: int
    fit_rows: int
    validation_rows: int
    fit_loss: float | None
    validation_loss: float | None


def fit_booster(
    train: DataFrame, inputs: FeatureSpec, label: str, settings: BoostingSettings
) -> Booster:
    """Fit boosted trees. The training rows must not contain nulls."""
    data = _TrainingSet(train, inputs, label, lit(0))
    run = data.run(settings)
    data.fit([run])
    return run.booster(inputs)


def fit_with_folds(
    train: DataFrame, inputs: FeatureSpec, label: str, settings: BoostingSettings
) -> tuple[Booster, dict[int, Booster]]:
    """Fit a full model and, given multiple folds, one per held-out ``fold`` in the same passes."""
    data = _TrainingSet(train, inputs, label, col("fold"))
    full_run, *fold_runs = runs = [
        data.run(settings, fold) for fold in (None, *data.separable_folds)
    ]
    data.fit(runs)
    return full_run.booster(inputs), {
        run.held_fold: run.booster(inputs) for run in fold_runs
    }


def fit_with_early_stopping(
    train: DataFrame,
    inputs: FeatureSpec,
    label: str,
    settings: BoostingSettings,
    is_validation: Column,
    patience: int = 10,
    tolerance: float = 1e-7,
) -> tuple[Booster, list[RoundLoss]]:
    """Fit on the non-validation rows and return the model and its loss history from round 0.

    Training stops early once ``patience`` consecutive rounds fail to improve the validation loss
    by more than ``tolerance``, compared with the loss just before those rounds.
    """
    data = _TrainingSet(train, inputs, label, is_validation.cast("int"))
    run = data.run(settings, held_fold=1)
    counts = data.counts[:2]
    history = []
    for round_no, rows in data.rounds([run]):
        (errors,) = rows.squared_errors(2).tolist()
        losses = [
            error / count / 2 if count else None
            for error, count in zip(errors, counts, strict=True)
        ]
        history.append(RoundLoss(round_no, *counts, *losses))
        baseline, *recent_losses = [
            entry.validation_loss for entry in history[-patience - 1 :]
        ]
        if (
            counts[1]
            and len(recent_losses) == patience
            and baseline - min(recent_losses) <= tolerance
        ):
            run.rounds = round_no
    return run.booster(inputs), history


def cross_validate(
    train: DataFrame,
    inputs: FeatureSpec,
    label: str,
    grid: Sequence[BoostingSettings] = TUNING_GRID,
) -> list[Trial]:
    """Evaluate every configuration on each ``fold`` of ``train`` after fitting on the other folds.

    All fits share their passes, so the configurations must use the same ``bins``. A shorter run is
    a prefix of a longer one, so configurations that differ only in ``rounds`` share one fit.
    """
    data = _TrainingSet(train, inputs, label, col("fold"))
    folds = [fold for fold in data.separable_folds if data.variances[fold] > 0]

    def with_max_rounds(settings: BoostingSettings) -> BoostingSettings:
        variants = [
            other
            for other in grid
            if replace(other, rounds=settings.rounds) == settings
        ]
        return max(variants, key=lambda other: other.rounds)

    fits = list(
        dict.fromkeys(
            (with_max_rounds(settings), fold) for settings in grid for fold in folds
        )
    )
    r2 = {}
    for round_no, rows in data.rounds([data.run(*fit) for fit in fits]) if fits else ():
        if completed := [settings for settings in grid if settings.rounds == round_no]:
            errors = rows.squared_errors(NUM_FOLDS).tolist()
            for settings in completed:
                for fold in folds:
                    error = errors[fits.index((with_max_rounds(settings), fold))][fold]
                    r2[settings, fold] = 1 - error / (
                        data.counts[fold] * data.variances[fold]
                    )
    return [
        Trial(settings, [r2.get((settings, fold)) for fold in range(NUM_FOLDS)])
        for settings in grid
    ]


def best_settings(trials: Sequence[Trial]) -> BoostingSettings:
    """Return the settings with the highest mean R-squared.

    Ties are broken by lowest learning rate, then smallest depth, then fewest rounds.
    """

    def sort_key(trial: Trial) -> tuple[float, ...]:
        settings = trial.settings
        return (
            -(trial.mean_r2 or 0),
            settings.learning_rate,
            settings.max_depth,
            settings.rounds,
        )

    return min(trials, key=sort_key).settings


@dataclass
class _TrainingRun:
    """The state of one model being trained on all folds except ``held_fold``."""

    settings: BoostingSettings
    held_fold: int | None
    base: float
    rounds: int
    trees: list[Tree] = field(default_factory=list)

    def grower(self, bins: Bins) -> TreeGrower:
        settings = self.settings
        return TreeGrower(
            bins, settings.max_depth, settings.min_leaf_rows, settings.learning_rate
        )

    def booster(self, inputs: FeatureSpec) -> Booster:
        return Booster(self.base, self.trees, inputs, self.settings)


class _TrainingSet:
    """Training rows in up to ``NUM_FOLDS`` folds, with per-fold label count, sum and variance."""

    def __init__(
        self, train: DataFrame, inputs: FeatureSpec, label: str, fold: Column
    ) -> None:
        self._inputs = inputs
        self._rows = train.select(
            *inputs.columns, fold.alias("fold"), col(label).alias("label")
        )
        stats_df = self._rows.groupBy("fold").agg(
            F.count("*"), F.sum("label"), variance(col("label"))
        )
        stats_by_fold = {row[0]: row[1:] for row in stats_df.collect()}
        padded_stats = [
            stats_by_fold.get(fold_id, (0, 0.0, 0.0)) for fold_id in range(NUM_FOLDS)
        ]
        self.counts, self._sums, self.variances = zip(*padded_stats, strict=True)
        self.separable_folds = sorted(stats_by_fold) if len(stats_by_fold) > 1 else []

    def run(
        self, settings: BoostingSettings, held_fold: int | None = None
    ) -> _TrainingRun:
        """Create a run initialized with the mean label of its training folds."""
        train_folds = [fold for fold in range(NUM_FOLDS) if fold != held_fold]
        if not (count := sum(self.counts[fold] for fold in train_folds)):
            raise ValueError("boosting needs at least one training row")
        return _TrainingRun(
            settings,
            held_fold,
            sum(self._sums[fold] for fold in train_folds) / count,
            settings.rounds,
        )

    def fit(self, runs: Sequence[_TrainingRun]) -> None:
        """Train all runs to completion."""
        for _ in self.rounds(runs):
            pass

    def rounds(
        self, runs: Sequence[_TrainingRun]
    ) -> Iterator[tuple[int, BoostingRows]]:
        """Add a tree to each unfinished run per round, yielding at the start and after each round."""
        if len({run.settings.bins for run in runs}) > 1:
            raise ValueError(
                "models that share their passes must have the same number of bins"
            )
        get_checkpoint_dir(self._rows.sparkSession)
        bins = learn_bins(self._rows, self._inputs, runs[0].settings.bins)
        base_scores, round_no = [run.base for run in runs], 0
        with closing(
            BoostingRows(self._rows, sum(self.counts), bins, base_scores)
        ) as rows:
            yield round_no, rows
            while growers := {
                i: run.grower(bins)
                for i, run in enumerate(runs)
                if run.rounds > round_no
            }:
                while requests := [
                    HistogramRequest(i, runs[i].held_fold, grower.tree, grower.wanted)
                    for i, grower in growers.items()
                    if len(grower.wanted)
                ]:
                    for request, histograms in zip(
                        requests, rows.histograms(requests), strict=True
                    ):
                        growers[request.run].grow(histograms)
                rows.subtract({i: grower.tree for i, grower in growers.items()})
                for i, grower in growers.items():
                    runs[i].trees.append(grower.finished())
                round_no += 1
                yield round_no, rows
