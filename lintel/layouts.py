"""Schemas of the tables that the jobs read and write."""

from collections.abc import Iterable

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()

# Timestamps are stored as UTC without a zone, so results do not depend on the session time zone.
UTC_TIME = TimestampNTZType()


def make_schema(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def make_string_schema(columns: Iterable[str]) -> StructType:
    """Build a schema in which every column is a string."""
    return make_schema(**dict.fromkeys(columns, TEXT))


def quoted(name: str) -> str:
    """Quote and escape a column name, since CSV headers may contain dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


# The header of the crawler's CSV export.
LISTING_COLUMNS = (
    "property_id",
    "property_url",
    "address",
    "street_name",
    "apartment",
    "city",
    "state",
    "latitude",
    "longitude",
    "postcode",
    "price",
    "bedroom_number",
    "bathroom_number",
    "price_per_unit",
    "living_space",
    "land_space",
    "land_space_unit",
    "broker_id",
    "property_type",
    "property_status",
    "year_build",
    "total_num_units",
    "listing_age",
    "run_date",
    "agency_name",
    "agent_name",
    "agent_phone",
    "is_owned_by_portal",
)

# Target types for the raw string columns that hold numbers.
MEASURE_TYPES = {
    "price": "int",
    "postcode": "int",
    "bedroom_number": "int",
    "bathroom_number": "int",
    "living_space": "int",
    "latitude": "double",
    "longitude": "double",
    "land_space": "double",
}

COORDINATES = ("latitude", "longitude")
REGION_LEVELS = ("postcode", "city", "state")
ROOM_COUNTS = ("bedroom_number", "bathroom_number")
SIZES = (*ROOM_COUNTS, "living_space")

_LISTING_FIELDS = {**dict.fromkeys(LISTING_COLUMNS, TEXT), "property_id": LONG}
_PROPERTY_FIELDS = {
    "city": TEXT,
    "state": TEXT,
    "postcode": INT,
    "latitude": DOUBLE,
    "longitude": DOUBLE,
    "bedroom_number": INT,
    "bathroom_number": INT,
    "living_space": INT,
    "land_space": DOUBLE,
    "land_space_unit": TEXT,
    "property_type": TEXT,
}

BRONZE = make_string_schema(LISTING_COLUMNS)
SILVER = make_schema(property_id=LONG, price=INT, **_PROPERTY_FIELDS)
SILVER_COLUMNS = tuple(SILVER.names)
UNUSED_COLUMNS = tuple(name for name in LISTING_COLUMNS if name not in SILVER_COLUMNS)

TABLES = {
    "listings": make_schema(**_LISTING_FIELDS),
    "listing_updates": make_schema(
        update_id=LONG, delivery_no=INT, arrived_at=UTC_TIME, **_LISTING_FIELDS
    ),
    "export_lines": make_schema(file_id=LONG, line_no=LONG, line=TEXT),
    "feed_files": make_schema(
        file_id=LONG, file_name=TEXT, received_at=UTC_TIME, body=TEXT
    ),
    "homes": SILVER,
    "valuation_requests": make_schema(
        request_id=LONG, requested_at=UTC_TIME, **_PROPERTY_FIELDS
    ),
    "score_log": make_schema(
        score_id=LONG,
        model_version=INT,
        scored_at=UTC_TIME,
        property_id=LONG,
        state=TEXT,
        property_type=TEXT,
        actual_price=DOUBLE,
        log_hgb=DOUBLE,
        log_rf=DOUBLE,
        log_gbt=DOUBLE,
    ),
}
