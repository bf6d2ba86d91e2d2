"""Predict prices for unpriced homes using a model saved by the training stage."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expm1, isnull, lit, when

from lintel.models.boosting import Booster
from lintel.models.forest import Forest
from lintel.models.registry import Registry
from lintel.plans.matrix import Preparation
from lintel.plans.training import HIST_BOOSTING, RANDOM_FOREST, TUNED_BOOSTING

# Registry names for the serving boosted model and the latest candidate trained to replace it.
SERVING, CANDIDATE = "serving", "candidate"

MODEL_KINDS = {
    HIST_BOOSTING: Booster,
    RANDOM_FOREST: Forest,
    TUNED_BOOSTING: Booster,
    SERVING: Booster,
    CANDIDATE: Booster,
}


@dataclass(frozen=True)
class Valuer:
    """A saved model and the preprocessing state it was trained with."""

    preparation: Preparation
    model: Booster | Forest

    @staticmethod
    def is_saved(
        spark: SparkSession, registry_dir: str, model_name: str = HIST_BOOSTING
    ) -> bool:
        """Return whether ``registry_dir`` contains a published model named ``model_name``."""
        return Registry(spark, registry_dir).fit_of(model_name) is not None

    @classmethod
    def load(
        cls, spark: SparkSession, registry_dir: str, model_name: str = HIST_BOOSTING
    ) -> "Valuer":
        """Load a published model from ``registry_dir`` without refitting."""
        if (path := Registry(spark, registry_dir).fit_of(model_name)) is None:
            raise FileNotFoundError(
                f"{registry_dir} holds no finished model named {model_name}"
            )
        return cls(
            Preparation.load(spark, path), MODEL_KINDS[model_name].load(spark, path)
        )

    def with_price(self, df: DataFrame) -> DataFrame:
        """Add the model features and ``predicted_price``, which is null if any feature is null."""
        scored_df = self.model.estimate(self.preparation.apply(df), "predicted_price")
        return scored_df.withColumn("predicted_price", expm1("predicted_price"))

    def value(self, requests_df: DataFrame) -> DataFrame:
        """Score each request, or mark it 'incomplete' if a required feature is missing.

        Requests are scored independently, and ``requests_df`` may be a streaming DataFrame.
        """
        status = when(isnull("predicted_price"), "incomplete").otherwise("scored")
        scored_df = self.with_price(requests_df)
        return scored_df.select("request_id", status.alias("status"), "predicted_price")

    def explain(self, requests_df: DataFrame) -> DataFrame:
        """Return feature contributions to each scorable request's log price (boosted trees only)."""
        return self.model.explain(self.with_price(requests_df), "contributions").select(
            "request_id",
            explode("contributions").alias("feature", "contribution"),
            lit(self.model.mean_estimate).alias("base_log_price"),
            "predicted_price",
        )
