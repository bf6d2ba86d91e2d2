"""Run each streaming job over all available input and return its output table.

Rerunning with the same ``output`` resumes from the checkpoint and processes only new files.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lintel.plans.training import TrainingSettings
from lintel.plans.valuation import Valuer
from lintel.queries.markets import regional_price_averages
from lintel.queries.training import FULL_SIZE, trainer_for
from lintel.sources.exports import CSV_OPTIONS, restore_new_files
from lintel.sources.tables import read_table
from lintel.streaming import scoring, updates
from lintel.streaming.exports import stream_export
from lintel.streaming.runtime import append_to_table, stream_table, upsert_to_table
from lintel.workspace import resolve_output_dir


def stream_bronze_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append each export file's rows to the bronze table exactly once."""
    output = resolve_output_dir(spark, output)
    landing_dir = f"{output}/inbox"
    restore_new_files(read_table(spark, data_dir, "export_lines"), landing_dir)
    return _append(
        stream_export(spark, landing_dir, **CSV_OPTIONS), output, "streamed_bronze"
    )


def stream_enrich_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Enrich listing updates with unit prices and stored regional averages from ``homes``.

    Each update for a single home with a plausible price is appended once. The average is null for
    regions missing from ``homes``.
    """
    output = resolve_output_dir(spark, output)
    averages = regional_price_averages(spark, data_dir, output)
    enriched = updates.enriched_updates(
        stream_table(spark, data_dir, "listing_updates"), averages
    )
    return _append(enriched, output, "enriched_updates")


def stream_daily_state_prices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate asking prices by state and crawl day; late rows count toward their crawl day."""
    prices = updates.daily_state_prices(
        stream_table(spark, data_dir, "listing_updates")
    )
    return _upsert(prices, ["crawl_day", "state"], output, "daily_state_prices")


def stream_listing_tracker(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track each property's first, latest and lowest price and its current status.

    An out-of-order update can change the first and lowest price, but never the latest values.
    """
    tracked = updates.tracked_listings(stream_table(spark, data_dir, "listing_updates"))
    return _upsert(tracked, ["property_id"], output, "tracked_listings")


def stream_delivery_quality(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count duplicates, late rows and invalid prices or locations per arrival day.

    A message is late if it arrives more than 24 hours after its crawl.
    """
    quality = updates.delivery_quality(stream_table(spark, data_dir, "listing_updates"))
    return _upsert(quality, ["arrival_day"], output, "delivery_quality")


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: TrainingSettings = FULL_SIZE,
) -> DataFrame:
    """Score incoming requests with the model saved in ``output``, training it first if missing."""
    output = resolve_output_dir(spark, output)
    if not Valuer.is_saved(spark, f"{output}/models"):
        trainer_for(spark, data_dir, output, settings).hist_boosting()
    valuer = Valuer.load(spark, f"{output}/models")
    scored = scoring.valuations(
        stream_table(spark, data_dir, "valuation_requests"), valuer
    )
    return _append(scored, output, "valuations")


def stream_model_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the ensemble's daily bias, RMSE and R-squared for each model version."""
    metrics = scoring.daily_model_metrics(stream_table(spark, data_dir, "score_log"))
    return _upsert(
        metrics, ["score_day", "model_version"], output, "daily_model_metrics"
    )


def _append(df: DataFrame, output: str, name: str) -> DataFrame:
    return append_to_table(df, f"{output}/{name}", f"{output}/_checkpoints/{name}")


def _upsert(
    df: DataFrame, keys: Sequence[str], output: str | None, name: str
) -> DataFrame:
    output = resolve_output_dir(df.sparkSession, output)
    return upsert_to_table(
        df, keys, f"{output}/{name}", f"{output}/_checkpoints/{name}"
    )
