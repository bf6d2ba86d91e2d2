"""Incremental load jobs. Rerunning with the same ``output`` merges only new data."""

from pyspark.sql import DataFrame, SparkSession

from lintel.incremental import (
    current_listings,
    price_cut,
    price_history,
    regional_totals,
)
from lintel.incremental.deliveries import Delivery, list_deliveries
from lintel.sources.tables import read_table
from lintel.sources.versioned import VersionedTable
from lintel.workspace import resolve_output_dir


def listing_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert all batches, keeping only the latest version of each property.

    Versions are ordered by crawl time (invalid timestamps sort as oldest), then by ``update_id``.
    The latest version replaces the entire row. The stored table has all listing columns.
    """
    listings = build_merged_listings(spark, data_dir, resolve_output_dir(spark, output))
    return listings.read().select(
        "property_id", "update_id", "run_date", *current_listings.DETAILS
    )


def incremental_regional_averages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return regional mean prices after each batch of inserts, price changes and region changes.

    Each property contributes its latest version, provided that version has a valid price. It is
    removed from its previous regions if its location changes or its price is no longer valid.
    Batch 0 is the initial crawl.
    """
    output = resolve_output_dir(spark, output)
    timelines = regional_totals.open_timelines(spark, f"{output}/property_timelines")
    for batch in _load_batches(spark, data_dir):
        regional_totals.merge_delivery(timelines, batch)
    totals = regional_totals.open_table(spark, f"{output}/regional_changes")
    regional_totals.apply_pending_changes(totals, timelines)
    return regional_totals.averages_by_delivery(totals)


def listing_price_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 asking price history per property, handling late-arriving rows.

    Each period runs from the first crawl with a given price to the next crawl with a different
    price. Rows with an invalid crawl time or price are ignored.
    """
    history = price_history.open_table(
        spark, f"{resolve_output_dir(spark, output)}/price_history"
    )
    for batch in _load_batches(spark, data_dir):
        price_history.merge_delivery(history, batch)
    return price_history.build_price_periods(history)


def approx_running_price_cut(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate the running 95th-percentile price per batch without rescanning earlier batches.

    Every version of a single-home listing contributes its price. The cutoff is an observed price
    with at most 1% rank error.
    """
    sketches = price_cut.open_table(
        spark, f"{resolve_output_dir(spark, output)}/price_sketches"
    )
    for batch in _load_batches(spark, data_dir):
        price_cut.add_delivery(sketches, batch)
    return price_cut.compute_price_cutoffs(sketches)


def _load_batches(spark: SparkSession, data_dir: str) -> list[Delivery]:
    listings = read_table(spark, data_dir, "listings")
    return list_deliveries(listings, read_table(spark, data_dir, "listing_updates"))


def build_merged_listings(
    spark: SparkSession, data_dir: str, output: str
) -> VersionedTable:
    """Merge all batches into the current listings table under ``output`` and return it."""
    listings = current_listings.open_table(spark, f"{output}/current_listings")
    for batch in _load_batches(spark, data_dir):
        current_listings.merge_delivery(listings, batch)
    return listings
