"""Business rules for filtering listings and normalizing their values."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from lintel.functions.arithmetic import clip_lower, convert_units
from lintel.operators.filters import IQR_MULTIPLIER
from lintel.operators.imputation import fill_constants, fill_where

# Property types that are not a single home.
EXCLUDED_TYPES = ("MULTI_FAMILY", "LOT")

# Property types that usually have no land of their own.
LANDLESS_TYPES = ("CONDO", "TOWNHOUSE", "APARTMENT", "MANUFACTURED")

# Conversion factors from each known land area unit to square feet.
SQFT_PER_UNIT = {"acres": 43560, "sqft": 1}

# Asking prices below this are placeholders or rents.
PRICE_FLOOR = 5000


@dataclass(frozen=True)
class CleaningRules:
    """Thresholds for the cleaning stage.

    A ``rank_error`` above 0 allows an approximate price cutoff, which saves a scan. The size
    quartiles need no extra scan and are always exact.
    """

    price_floor: int = PRICE_FLOOR
    price_quantile: float = 0.95
    fence_width: float = IQR_MULTIPLIER
    rank_error: float = 0.0


def is_single_home() -> Column:
    """Return a predicate for single dwellings. A null type yields null and is filtered out."""
    return ~col("property_type").isin(*EXCLUDED_TYPES)


def has_bedrooms() -> Column:
    """Return a predicate for a nonzero bedroom count, which gold requires for price per bedroom."""
    return col("bedroom_number") != 0


def with_land_defaults(df: DataFrame) -> DataFrame:
    """Fill missing land area with 0, and missing units with 'N/A' (landless types) or 'Unknown'."""
    is_landless = col("property_type").isin(*LANDLESS_TYPES)
    filled_df = fill_where(df, is_landless, {"land_space_unit": "N/A"})
    return fill_constants(filled_df, {"land_space": 0.0, "land_space_unit": "Unknown"})


def land_square_feet(unknown_unit: float | None) -> Column:
    """Convert land area to square feet. Units without an exact match yield ``unknown_unit``."""
    return convert_units(
        col("land_space"), col("land_space_unit"), SQFT_PER_UNIT, unknown_unit
    )


def normalized_land_sqft() -> Column:
    """Return the land area feature in square feet, using 0 for unknown units and negative areas."""
    return clip_lower(land_square_feet(unknown_unit=0.0), 0.0)
