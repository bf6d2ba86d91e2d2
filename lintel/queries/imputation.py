"""Standalone imputation jobs over all rows, and a backtest of their accuracy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import log1p, try_divide

from lintel.layouts import COORDINATES, ROOM_COUNTS, SIZES
from lintel.operators.backtest import MeanFill, backtest_fills
from lintel.operators.filters import lenient_cast
from lintel.operators.imputation import impute_group_mean, impute_group_median
from lintel.plans.rules import normalized_land_sqft, with_land_defaults
from lintel.sources.tables import read_table

CLEANING_FILLS = (
    MeanFill("latitude", ["postcode"]),
    MeanFill("longitude", ["postcode"]),
    MeanFill("bedroom_number", ["living_space"], rounded=True),
    MeanFill("living_space", ROOM_COUNTS),
)


def load_listing_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all raw listings, casting coordinates, sizes and land area to double."""
    column_types = dict.fromkeys([*COORDINATES, *SIZES, "land_space"], "double")
    return lenient_cast(read_table(spark, data_dir, "listings"), column_types)


def impute_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing coordinates with the mean for the listing's postcode.

    Each coordinate is imputed and flagged separately. Postcodes are compared as strings, so '00417'
    does not match '417'.
    """
    locations = load_listing_measures(spark, data_dir).select(
        "property_id", "postcode", *COORDINATES
    )
    return impute_group_mean(locations, COORDINATES, ["postcode"])


def impute_bedrooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute bedroom counts with the rounded mean of listings with identical living space."""
    listings = load_listing_measures(spark, data_dir)
    sizes_df = listings.select("property_id", "living_space", "bedroom_number")
    imputed_df = impute_group_mean(
        sizes_df, ["bedroom_number"], ["living_space"], rounded=True
    )
    return imputed_df.withColumnRenamed("bedroom_number_filled", "filled")


def impute_living_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute living space with the mean of listings with the same bedroom and bathroom counts."""
    sizes_df = load_listing_measures(spark, data_dir).select("property_id", *SIZES)
    imputed_df = impute_group_mean(sizes_df, ["living_space"], ROOM_COUNTS)
    return imputed_df.withColumnRenamed("living_space_filled", "filled")


def standardize_land_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert land area to square feet, applying defaults for missing areas and units."""
    return (
        with_land_defaults(load_listing_measures(spark, data_dir))
        .select("property_id", "property_type", "land_space", "land_space_unit")
        .withColumn("land_space_sqft", normalized_land_sqft())
        .withColumn("land_space_sqft_log", log1p("land_space_sqft"))
    )


def impute_land_price_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute price per land unit for homes without a land area using their property type's median.

    This is an alternative to defaulting to 0. The median is an observed ratio (the lower middle
    value for an even count). Land units are not normalized, so the ratios use mixed units.
    """
    ratio_col = "price_per_land_space_unit"
    homes = read_table(spark, data_dir, "homes").select(
        "property_id",
        "property_type",
        try_divide("price", "land_space").alias(ratio_col),
    )
    imputed_df = impute_group_median(homes, [ratio_col], ["property_type"])
    return imputed_df.withColumnRenamed(f"{ratio_col}_filled", "filled")


def imputation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure group-mean imputation error on known values, leaving out one property at a time.

    Returns one row per imputed column. Values with no other property in their group are not scored.
    """
    return backtest_fills(
        load_listing_measures(spark, data_dir), CLEANING_FILLS, owner="property_id"
    )
