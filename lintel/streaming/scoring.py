"""Streaming transformations that score valuation requests and compute metrics on logged scores."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from lintel.functions.errors import mean_error, r2, rmse
from lintel.models.evaluation import filter_evaluable_rows, with_predictions
from lintel.plans.valuation import Valuer
from lintel.streaming.runtime import deduplicate_messages


def valuations(requests: DataFrame, valuer: Valuer) -> DataFrame:
    """Deduplicate retried requests and return one valuation per request."""
    return valuer.value(deduplicate_messages(requests, "request_id"))


def daily_model_metrics(scores: DataFrame) -> DataFrame:
    """Compute the ensemble's bias, RMSE and R-squared per ``score_day`` and ``model_version``."""
    actual = col("actual_price")
    predicted = col("predicted_ensemble")
    day = col("scored_at").cast("date").alias("score_day")
    predictions = with_predictions(filter_evaluable_rows(scores))
    return (
        deduplicate_messages(
            predictions.select("score_id", day, "model_version", actual, predicted),
            "score_id",
        )
        .groupBy("score_day", "model_version")
        .agg(
            count("*").alias("score_count"),
            mean_error(actual, predicted).alias("mean_error"),
            rmse(actual, predicted).alias("rmse"),
            r2(actual, predicted).alias("r2"),
        )
    )
