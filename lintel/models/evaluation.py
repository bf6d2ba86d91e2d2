"""Convert log-price predictions to prices, ensemble them and compute evaluation metrics."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expm1

from lintel.functions.arithmetic import all_of, mean_of
from lintel.functions.errors import r2, rmse
from lintel.functions.parsing import finite_or_null
from lintel.operators.aggregates import explode_named_rows
from lintel.sources.csv_files import write_csv
from lintel.workspace import checkpoint_with_metrics

log = logging.getLogger(__name__)

# Maps each model's ln(1 + price) score column to its predicted price column.
SCORE_TO_PRICE_COLUMN = {
    "log_hgb": "predicted_hgb",
    "log_rf": "predicted_rf",
    "log_gbt": "predicted_gbt",
}

# Maps each prediction column to its model name in metrics reports.
MODEL_NAMES = {
    "predicted_hgb": "HistGradientBoosting",
    "predicted_rf": "RandomForest",
    "predicted_gbt": "TunedGBT",
    "predicted_ensemble": "Ensemble",
}
PREDICTIONS = tuple(MODEL_NAMES)


def with_predictions(scored_df: DataFrame) -> DataFrame:
    """Add each model's predicted price and the ensemble mean of the random forest and tuned GBT.

    The ensemble averages prices, not log prices. A non-finite score produces a null price.
    """
    prices = {
        price: expm1(finite_or_null(col(score)))
        for score, price in SCORE_TO_PRICE_COLUMN.items()
    }
    ensemble = mean_of(col("predicted_rf"), col("predicted_gbt"))
    return scored_df.withColumns(prices).withColumn("predicted_ensemble", ensemble)


def filter_evaluable_rows(scored_df: DataFrame) -> DataFrame:
    """Keep rows with a finite price and three finite scores, so all models can be compared."""
    required = ["actual_price", *SCORE_TO_PRICE_COLUMN]
    return scored_df.filter(
        all_of(finite_or_null(col(name)).isNotNull() for name in required)
    )


def model_metrics(predictions: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ``score_count``, ``rmse`` and ``r2`` per group and ``model`` in a single pass."""
    actual = col("actual_price")
    metrics = {
        model: {
            "score_count": count("*"),
            "rmse": rmse(actual, col(column)),
            "r2": r2(actual, col(column)),
        }
        for column, model in MODEL_NAMES.items()
    }
    return predictions.groupBy(*group_cols).agg(explode_named_rows("model", metrics))


def cache_and_log_metrics(predictions: DataFrame, model_name: str) -> DataFrame:
    """Checkpoint the predictions and log the RMSE and R2 of ``predicted_price`` from that pass."""
    actual = col("actual_price")
    predicted = col("predicted_price")
    checkpointed_df, metrics = checkpoint_with_metrics(
        predictions, rmse=rmse(actual, predicted), r2=r2(actual, predicted)
    )
    log.info(
        "%s on held-out homes: RMSE %s, R2 %s",
        model_name,
        metrics["rmse"],
        metrics["r2"],
    )
    return checkpointed_df


def write_metrics_report(metrics: DataFrame, path: str) -> DataFrame:
    """Export one row per model as a CSV with the header ``Model,RMSE,R2``."""
    return write_csv(
        metrics.select("model", "rmse", "r2").toDF("Model", "RMSE", "R2"), path
    )


def write_predictions(
    predictions: DataFrame, path: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Export any ``keys`` columns, the actual price and the four predictions as CSV."""
    return write_csv(predictions.select(*keys, "actual_price", *PREDICTIONS), path)
