"""Maintain the latest version of each property, regardless of arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc_nulls_last, struct
from pyspark.sql.types import StructField, StructType

from lintel.functions.parsing import valid_date_text
from lintel.incremental.deliveries import Delivery
from lintel.layouts import LISTING_COLUMNS, LONG, TABLES, TEXT, make_schema
from lintel.operators.ranking import first_per_group, first_per_key
from lintel.sources.versioned import VersionedTable

DETAILS = ("price", "property_status", "state", "city", "postcode")

# Versions are compared by these columns in order, with nulls lowest. The greatest is the latest.
PRECEDENCE = make_schema(run_date=TEXT, update_id=LONG, **dict.fromkeys(DETAILS, TEXT))

SCHEMA = StructType(
    [
        *TABLES["listings"],
        StructField("update_id", LONG),
        StructField("replaced", PRECEDENCE),
    ]
)


def open_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the current listings table. ``replaced`` holds each row's previous version."""
    return VersionedTable(spark, path, SCHEMA, ["property_id"])


def get_latest_listings(
    listings: DataFrame, shuffle_duplicates_only: bool = False
) -> DataFrame:
    """Return the latest row for each property, with an invalid ``run_date`` set to null.

    Ties in precedence are broken by the remaining columns in descending order. With
    ``shuffle_duplicates_only``, properties that have a single row are not shuffled.
    """
    validated = listings.withColumn("run_date", valid_date_text(col("run_date")))
    sort_columns = dict.fromkeys([*PRECEDENCE.names, *listings.columns])
    deduplicate = first_per_key if shuffle_duplicates_only else first_per_group
    return deduplicate(
        validated, ["property_id"], [desc_nulls_last(name) for name in sort_columns]
    )


def merge_delivery(table: VersionedTable, delivery: Delivery) -> None:
    """Upsert a delivery's latest listings. Do nothing if this edition is already merged.

    Only new or newer rows are written, and only the key and precedence columns are read back.
    """
    if table.holds(delivery.number, delivery.edition):
        return
    # Only the initial load can avoid a shuffle; later ones need it to join to the existing rows.
    is_initial_load = not table.commits()
    incoming = get_latest_listings(
        delivery.rows.select("update_id", *LISTING_COLUMNS), is_initial_load
    )
    version = struct(*PRECEDENCE.names)
    existing = table.read(matching=delivery.rows.select("property_id"))
    existing = existing.select("property_id", version.alias("replaced"))
    is_newer = col("replaced").isNull() | (version > col("replaced"))
    upserts = incoming.join(existing, "property_id", "left").filter(is_newer)
    table.upsert(delivery.number, upserts, delivery.edition)
