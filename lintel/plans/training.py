"""Training: fit three price models, tune one, blend two, and evaluate all four on the test set."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lintel.models import evaluation
from lintel.models.boosting import (
    HISTOGRAM_BOOSTING,
    TUNING_GRID,
    Booster,
    BoostingSettings,
    RoundLoss,
    Trial,
    best_settings,
    cross_validate,
    fit_booster,
    fit_with_early_stopping,
)
from lintel.models.forest import Forest, ForestSettings, fit_forest
from lintel.models.inputs import FeatureSpec
from lintel.models.registry import Registry
from lintel.operators.encoding import MAX_LEVELS
from lintel.operators.splitting import key_hash
from lintel.plans.features import LABEL, FeatureTable
from lintel.plans.matrix import ModelMatrix, Preparation
from lintel.workspace import checkpoint, run_jobs_concurrently

log = logging.getLogger(__name__)

# Model names in the registry.
HIST_BOOSTING = "hist_boosting"
RANDOM_FOREST = "random_forest"
TUNED_BOOSTING = "tuned_boosting"

HOLDOUT_MODULUS = 10


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters for the three models, and the cardinality limit for type and state."""

    hist_boosting: BoostingSettings = HISTOGRAM_BOOSTING
    forest: ForestSettings = ForestSettings()
    grid: tuple[BoostingSettings, ...] = TUNING_GRID
    max_levels: int = MAX_LEVELS


@dataclass(frozen=True)
class Trainer:
    """Fits models on one matrix and saves each under ``folder`` with its preprocessing state."""

    spark: SparkSession
    matrix: ModelMatrix
    preparation: Preparation
    folder: str
    settings: TrainingSettings

    @classmethod
    def prepare(
        cls,
        features: FeatureTable,
        registry_dir: str,
        settings: TrainingSettings = TrainingSettings(),
    ) -> "Trainer":
        """Build the model matrix from a checkpointed feature projection shared by all models."""
        spark = features.table.sparkSession
        feature_spec = features.encoder.inputs
        projected_df = features.table.select(
            "property_id", "price", LABEL, *feature_spec.columns
        )
        matrix = ModelMatrix.of(projected_df, stored=True)
        preparation = Preparation(features.encoder, matrix.caps, matrix.train_count)
        return cls(spark, matrix, preparation, registry_dir, settings)

    @property
    def inputs(self) -> FeatureSpec:
        """The numeric and categorical features used by the models."""
        return self.preparation.encoder.inputs

    def hist_boosting(self, model_name: str = HIST_BOOSTING) -> Booster:
        """Fit boosted trees with fixed hyperparameters and save them under ``model_name``."""
        return self._booster(self.settings.hist_boosting, model_name)

    def early_stopped_boosting(self) -> tuple[Booster, list[RoundLoss]]:
        """Fit like :meth:`hist_boosting`, with early stopping on a 10% validation split."""
        is_validation = key_hash(col("property_id")) % HOLDOUT_MODULUS == 0
        booster, history = fit_with_early_stopping(
            self.matrix.train,
            self.inputs,
            LABEL,
            self.settings.hist_boosting,
            is_validation,
        )
        with self._saving(HIST_BOOSTING) as path:
            booster.save(self.spark, path)
        return booster, history

    def random_forest(self) -> Forest:
        """Fit and save the random forest."""
        with self._saving(RANDOM_FOREST) as path:
            return fit_forest(
                self.matrix.train, self.inputs, LABEL, path, self.settings.forest
            )

    def grid_search(self) -> list[Trial]:
        """Cross-validate every boosting configuration in the grid on the training set."""
        return cross_validate(self.matrix.train, self.inputs, LABEL, self.settings.grid)

    def tuned_boosting(self, trials: list[Trial]) -> Booster:
        """Refit on the full training set with the best trial's settings and save the model."""
        best_params = best_settings(trials)
        log.info("best boosting setting: %s", best_params)
        return self._booster(best_params, TUNED_BOOSTING)

    def _booster(self, settings: BoostingSettings, model_name: str) -> Booster:
        booster = fit_booster(self.matrix.train, self.inputs, LABEL, settings)
        with self._saving(model_name) as path:
            booster.save(self.spark, path)
        return booster

    @contextmanager
    def _saving(self, model_name: str) -> Iterator[str]:
        """Yield a new model directory with the preprocessing state, and publish it on success."""
        registry = Registry(self.spark, self.folder)
        path = registry.new_fit()
        self.preparation.save(self.spark, path)
        yield path
        registry.publish(model_name, path)


@dataclass(frozen=True)
class TrainingResult:
    """The four predictions for each test row, and one row of metrics per model."""

    predictions: DataFrame
    metrics: DataFrame


def train_models(
    features: FeatureTable,
    output_dir: str,
    settings: TrainingSettings = TrainingSettings(),
) -> TrainingResult:
    """Run training and write ``models``, ``predictions`` and ``metrics`` under ``output_dir``."""
    trainer = Trainer.prepare(features, f"{output_dir}/models", settings)
    # Run the grid search alone. Its partitions stay cached on whichever executors had free cores
    # in the first pass, so concurrent fits could skew their placement and slow every pass.
    trials = trainer.grid_search()
    jobs = [
        trainer.hist_boosting,
        trainer.random_forest,
        lambda: trainer.tuned_boosting(trials),
    ]
    models = run_jobs_concurrently(trainer.spark, jobs)
    scored_df = trainer.matrix.test
    for model, score_col in zip(models, evaluation.SCORE_TO_PRICE_COLUMN, strict=True):
        scored_df = model.estimate(scored_df, score_col)

    predictions_df = evaluation.write_predictions(
        evaluation.with_predictions(scored_df),
        f"{output_dir}/predictions",
        keys=["property_id"],
    )
    metrics_df = checkpoint(
        evaluation.model_metrics(predictions_df).select(
            "model",
            lit(trainer.matrix.train_count).cast("long").alias("train_rows"),
            col("score_count").alias("test_rows"),
            "rmse",
            "r2",
        )
    )
    evaluation.write_metrics_report(metrics_df, f"{output_dir}/metrics")
    for row in metrics_df.collect():
        log.info("%s on held-out homes: RMSE %s, R2 %s", row.model, row.rmse, row.r2)
    return TrainingResult(predictions_df, metrics_df)
