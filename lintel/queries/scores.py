"""Evaluate past model versions using their logged scores."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, lit, row_number

from lintel.functions.errors import mae, mean_error, r2, rmse
from lintel.functions.parsing import finite_or_null
from lintel.models import evaluation
from lintel.operators.aggregates import explode_named_rows
from lintel.operators.quantiles import discrete_quantiles
from lintel.operators.ranking import top_per_group
from lintel.sources.csv_files import write_csv
from lintel.sources.tables import read_table
from lintel.workspace import checkpoint, resolve_output_dir

PRICE_BANDS = 10
FOREST_PERCENTS = range(0, 101, 10)
WORST_PREDICTIONS_PER_VERSION = 20


def load_logged_predictions(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Load deduplicated logged scores as price predictions, along with any ``extra_columns``."""
    score_log = read_table(spark, data_dir, "score_log")
    deduplicated = score_log.select(
        "score_id", "actual_price", *evaluation.SCORE_TO_PRICE_COLUMN, *extra_columns
    ).distinct()
    cleaned = deduplicated.withColumn(
        "actual_price", finite_or_null(col("actual_price"))
    )
    return evaluation.with_predictions(cleaned)


def load_complete_predictions(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Return :func:`load_logged_predictions` rows with an actual price and every model's score."""
    return evaluation.filter_evaluable_rows(
        load_logged_predictions(spark, data_dir, *extra_columns)
    )


def blend_logged_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export and return the three model predictions and their ensemble for each logged score.

    Non-finite scores and prices become null, as does any ensemble prediction that depends on them.
    """
    predictions = load_logged_predictions(spark, data_dir, "property_id")
    path = f"{resolve_output_dir(spark, output)}/predictions"
    return evaluation.write_predictions(
        predictions, path, keys=["score_id", "property_id"]
    )


def logged_score_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the RMSE and R-squared of the three models and their ensemble by model version.

    Only rows scored by every model are included, so that the models are compared on the same homes.
    """
    predictions = load_complete_predictions(spark, data_dir, "model_version")
    metrics = evaluation.model_metrics(predictions, ["model_version"])
    return write_csv(metrics, f"{resolve_output_dir(spark, output)}/metrics")


def error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ensemble's bias and error metrics by state and property type.

    A positive ``mean_error`` means overprediction. All model versions are pooled, and null keys
    form their own segments.
    """
    group_keys = ["state", "property_type"]
    actual = col("actual_price")
    predicted = col("predicted_ensemble")
    return (
        load_complete_predictions(spark, data_dir, *group_keys)
        .groupBy(*group_keys)
        .agg(
            count("*").alias("score_count"),
            mean_error(actual, predicted).alias("mean_error"),
            mae(actual, predicted).alias("mae"),
            rmse(actual, predicted).alias("rmse"),
            r2(actual, predicted).alias("r2"),
        )
    )


def error_by_price_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ensemble predictions with actual prices by decile to reveal price-dependent bias.

    Tied prices share a band, so bands can be uneven or absent.
    """
    actual = col("actual_price")
    predicted = col("predicted_ensemble")
    predictions = checkpoint(
        load_complete_predictions(spark, data_dir).select(actual, predicted)
    )
    probabilities = [band / PRICE_BANDS for band in range(1, PRICE_BANDS)]
    deciles = discrete_quantiles(predictions, ["actual_price"], probabilities)[
        "actual_price"
    ]
    # Assign bands by counting the deciles below each price; this avoids a sort and keeps ties together.
    band = 1 + sum((actual > lit(decile)).cast("int") for decile in deciles)
    return predictions.groupBy(band.alias("band")).agg(
        count("*").alias("score_count"),
        F.min(actual).alias("min_price"),
        F.max(actual).alias("max_price"),
        avg(actual).alias("avg_price"),
        avg(predicted).alias("avg_predicted"),
        rmse(actual, predicted).alias("rmse"),
    )


def blend_weight_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search random forest and tuned GBT weights per model version, flagging the best RMSE."""
    predicted_rf = col("predicted_rf")
    predicted_gbt = col("predicted_gbt")
    metrics_by_weight = {
        percent: {
            "score_count": count("*"),
            "rmse": rmse(
                col("actual_price"),
                predicted_gbt + percent / 100 * (predicted_rf - predicted_gbt),
            ),
        }
        for percent in FOREST_PERCENTS
    }
    rank_window = Window.partitionBy("model_version").orderBy("rmse", "forest_percent")
    return (
        load_complete_predictions(spark, data_dir, "model_version")
        .groupBy("model_version")
        .agg(explode_named_rows("forest_percent", metrics_by_weight))
        .withColumn("is_best", row_number().over(rank_window) == 1)
    )


def worst_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty largest absolute ensemble errors per model version for manual review."""
    abs_error = F.abs(col("predicted_ensemble") - col("actual_price")).alias(
        "abs_error"
    )
    output_columns = ["score_id", "property_id", "actual_price", "predicted_ensemble"]
    predictions = load_complete_predictions(
        spark, data_dir, "model_version", "property_id"
    )
    ranked = top_per_group(
        predictions.select("model_version", *output_columns, abs_error),
        ["model_version"],
        [desc("abs_error"), "score_id"],
        WORST_PREDICTIONS_PER_VERSION,
    )
    return ranked.select("model_version", "place", *output_columns, "abs_error")
