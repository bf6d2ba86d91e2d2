"""Individual pipeline steps exposed as standalone jobs, so each can be inspected in isolation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lintel.layouts import (
    COORDINATES,
    REGION_LEVELS,
    ROOM_COUNTS,
    SIZES,
    UNUSED_COLUMNS,
)
from lintel.models import evaluation
from lintel.operators import aggregates, filters, profile
from lintel.plans import gold
from lintel.plans.features import with_size_features
from lintel.plans.rules import EXCLUDED_TYPES, CleaningRules
from lintel.queries.features import load_deduplicated_requests
from lintel.queries.imputation import load_listing_measures
from lintel.queries.profiling import typed_listings
from lintel.queries.scores import load_complete_predictions
from lintel.sources.csv_files import read_text_csv
from lintel.sources.exports import CSV_OPTIONS, ensure_export_restored
from lintel.sources.tables import read_table, write_table
from lintel.workspace import resolve_output_dir


def csv_scan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read the columns used for cleaning from the CSV export as strings."""
    export_path = ensure_export_restored(
        spark, data_dir, f"{resolve_output_dir(spark, output)}/export"
    )
    return read_text_csv(spark, export_path, **CSV_OPTIONS).drop(*UNUSED_COLUMNS)


def verify_write(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a copy of the homes table, and report the written row count and the shape read back."""
    homes = read_table(spark, data_dir, "homes")
    write_result = write_table(homes, f"{resolve_output_dir(spark, output)}/homes")
    shape = profile.table_shape(write_result.table)
    return shape.withColumn("rows_written", lit(write_result.row_count).cast("long"))


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of the raw listings."""
    return profile.table_shape(read_table(spark, data_dir, "listings"))


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic five-row preview of the homes table."""
    homes = read_table(spark, data_dir, "homes")
    return profile.preview(homes, order_by=homes.columns)


def exclude_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the raw listings to single homes and drop the columns that are unused downstream."""
    listings = read_table(spark, data_dir, "listings").drop(*UNUSED_COLUMNS)
    return filters.exclude_values(listings, "property_type", EXCLUDED_TYPES)


def require_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw listings with a non-null postcode, city and state."""
    locations = read_table(spark, data_dir, "listings").select(
        "property_id", *REGION_LEVELS
    )
    return filters.require_not_null(locations, REGION_LEVELS)


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop score log rows where the actual price or any score is null or NaN."""
    measures = ["actual_price", *evaluation.SCORE_TO_PRICE_COLUMN]
    scores = read_table(spark, data_dir, "score_log").select("score_id", *measures)
    return filters.drop_missing(scores, measures)


def quantile_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep prices from the price floor to the 95th percentile inclusive, across all listing types."""
    rules = CleaningRules()
    prices = typed_listings(spark, data_dir).select("property_id", "price")
    return filters.quantile_trim(
        prices, "price", rules.price_floor, rules.price_quantile
    )


def iqr_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings whose room counts and living space are all non-null and within IQR bounds."""
    sizes = typed_listings(spark, data_dir).select("property_id", *SIZES)
    return filters.iqr_filter(filters.require_not_null(sizes, SIZES), SIZES)


def group_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean coordinates per postcode, used to impute missing coordinates."""
    return aggregates.group_means(
        load_listing_measures(spark, data_dir), COORDINATES, ["postcode"]
    )


def group_rounded_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rounded mean bedroom count per living space value, used to impute bedrooms."""
    listings = load_listing_measures(spark, data_dir)
    return aggregates.group_means(
        listings, ["bedroom_number"], ["living_space"], rounded=True
    )


def group_mean_multikey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean living space by bedroom and bathroom count, used to impute living space."""
    return aggregates.group_means(
        load_listing_measures(spark, data_dir), ["living_space"], ROOM_COUNTS
    )


def unit_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three unit prices for every home, including homes without bedrooms."""
    ratios = gold.unit_prices()
    return (
        read_table(spark, data_dir, "homes")
        .withColumns(ratios)
        .select("property_id", *ratios)
    )


def request_size_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute size features for requests, which can have nulls, zero bedrooms or negative areas."""
    return with_size_features(load_deduplicated_requests(spark, data_dir)).select(
        "request_id",
        "bedroom_number",
        "living_space",
        "land_space_sqft",
        "living_space_log",
        "land_space_sqft_log",
        "living_space_per_bedroom",
    )


def metrics_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the four-row ``Model,RMSE,R2`` report over the logged scores of all model versions."""
    metrics = evaluation.model_metrics(load_complete_predictions(spark, data_dir))
    return evaluation.write_metrics_report(
        metrics, f"{resolve_output_dir(spark, output)}/metrics"
    )
