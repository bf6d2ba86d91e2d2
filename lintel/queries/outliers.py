"""Outlier detection jobs for sizes, prices and coordinates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, sqrt, try_divide, when

from lintel.functions.arithmetic import squared_distance
from lintel.layouts import COORDINATES, MEASURE_TYPES, SIZES
from lintel.operators.aggregates import explode_named_rows
from lintel.operators.filters import (
    QUARTILES,
    iqr_bounds,
    within_iqr_bounds,
    lenient_cast,
    require_not_null,
)
from lintel.operators.lookup import lookup_join
from lintel.operators.quantiles import group_quantiles, discrete_quantiles
from lintel.sources.tables import read_table

SEGMENT_COLUMNS = ("state", "property_type")
MAX_DEGREES_FROM_POSTCODE = 1.0


def outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quartiles, IQR bounds and outlier counts for each size column.

    Only listings with all three sizes are included. ``rows_kept`` counts the rows that are within
    the bounds for every column.
    """
    typed = lenient_cast(read_table(spark, data_dir, "listings"), MEASURE_TYPES)
    sizes = require_not_null(typed, SIZES)
    quartiles = discrete_quantiles(sizes, SIZES, QUARTILES)

    def build_outlier_stats(name: str) -> dict[str, Column]:
        q1, q3 = (lit(quartile).cast("double") for quartile in quartiles[name])
        lower, upper = iqr_bounds(q1, q3)
        return {
            "q1": q1.cast("int"),
            "q3": q3.cast("int"),
            "lower_fence": lower,
            "upper_fence": upper,
            "rows_below": count_if(col(name) < lower),
            "rows_above": count_if(col(name) > upper),
            "rows_kept": count_if(within_iqr_bounds(quartiles)),
        }

    return sizes.select(
        explode_named_rows(
            "column_name", {name: build_outlier_stats(name) for name in SIZES}
        )
    )


def segment_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return homes whose price per sqft is outside the IQR bounds of their state and property type.

    The nationwide price filter misses homes that are outliers only within their own segment.
    """
    unit_price = col("price_per_sqft")
    homes = (
        read_table(spark, data_dir, "homes")
        .filter(col("living_space") > 0)
        .withColumn("price_per_sqft", try_divide("price", "living_space"))
        .select("property_id", *SEGMENT_COLUMNS, unit_price)
    )
    quantile_specs = {"q1": ("price_per_sqft", 0.25), "q3": ("price_per_sqft", 0.75)}
    lower, upper = iqr_bounds(col("q1"), col("q3"))
    outlier_side = when(unit_price < lower, "low").when(unit_price > upper, "high")
    return (
        lookup_join(
            homes,
            group_quantiles(homes, SEGMENT_COLUMNS, quantile_specs),
            SEGMENT_COLUMNS,
        )
        .withColumns({"lower_fence": lower, "upper_fence": upper, "side": outlier_side})
        .filter(col("side").isNotNull())
        .drop(*quantile_specs)
    )


def misplaced_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings more than one degree from their postcode's median coordinates.

    These outliers would distort imputation. Unlike the mean, the median is robust to (0, 0) or
    mirrored coordinates.
    """
    listings = read_table(spark, data_dir, "listings")
    listings = listings.select("property_id", "postcode", *COORDINATES)
    locations = require_not_null(
        lenient_cast(listings, dict.fromkeys(COORDINATES, "double")),
        ["postcode", *COORDINATES],
    )
    quantile_specs = {f"median_{name}": (name, 0.5) for name in COORDINATES}
    distance = sqrt(squared_distance(*map(col, [*COORDINATES, *quantile_specs])))
    return (
        lookup_join(
            locations,
            group_quantiles(locations, ["postcode"], quantile_specs),
            ["postcode"],
        )
        .withColumn("distance_degrees", distance)
        .filter(col("distance_degrees") > MAX_DEGREES_FROM_POSTCODE)
    )
