"""Retrain on new data and promote the candidate only if it outperforms the serving model."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from lintel.functions.errors import r2, rmse
from lintel.models.registry import Registry
from lintel.operators.splitting import get_test_rows
from lintel.plans.features import FeatureTable, with_label, with_size_features
from lintel.plans.matrix import complete_cases
from lintel.plans.training import Trainer, TrainingSettings
from lintel.plans.valuation import CANDIDATE, SERVING, Valuer
from lintel.workspace import checkpoint_with_metrics


class ModelEvaluation(NamedTuple):
    """A model's metrics on the new test set, and whether it is now the serving model."""

    model: str
    train_rows: int
    test_rows: int
    rmse: float | None = None
    r2: float | None = None
    is_serving: bool = False


def evaluate_challenger(
    gold_df: DataFrame, registry_dir: str, settings: TrainingSettings
) -> list[ModelEvaluation]:
    """Train a candidate on ``gold_df`` and compare it with the serving model in ``registry_dir``.

    Both models are reloaded and preprocess the same test set with their own caps, levels and
    centroids. Promotion requires a strictly lower RMSE and is the final write.
    """
    spark = gold_df.sparkSession
    registry = Registry(spark, registry_dir)
    trainer = Trainer.prepare(
        FeatureTable.derive(gold_df, settings.max_levels), registry_dir, settings
    )
    if trainer.preparation.train_rows:
        trainer.hist_boosting(CANDIDATE)
    test_df = get_test_rows(complete_cases(with_size_features(with_label(gold_df))))
    test_df, counts = checkpoint_with_metrics(test_df, rows=count("*"))

    def evaluate(role: str, model_name: str, is_fitted: bool) -> ModelEvaluation:
        if not is_fitted:
            return ModelEvaluation(role, 0, counts["rows"])
        valuer = Valuer.load(spark, registry_dir, model_name)
        price_cols = col("actual_price"), col("predicted_price")
        metrics = (
            valuer.with_price(test_df).agg(rmse(*price_cols), r2(*price_cols)).first()
        )
        return ModelEvaluation(
            role, valuer.preparation.train_rows, counts["rows"], *metrics
        )

    incumbent = evaluate("incumbent", SERVING, registry.fit_of(SERVING) is not None)
    candidate = evaluate("candidate", CANDIDATE, trainer.preparation.train_rows > 0)
    is_better = (
        None not in (candidate.rmse, incumbent.rmse) and candidate.rmse < incumbent.rmse
    )
    if is_better:
        registry.publish(SERVING, registry.fit_of(CANDIDATE))
    return [
        incumbent._replace(is_serving=not is_better),
        candidate._replace(is_serving=is_better),
    ]
