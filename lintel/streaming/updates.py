"""Views of the listing update stream. Delivery is at-least-once and may be out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, expr, lit, struct

from lintel.functions.parsing import (
    parse_timestamp,
    number,
    valid_date_text,
    whole_number,
)
from lintel.layouts import MEASURE_TYPES, REGION_LEVELS
from lintel.operators.filters import lenient_cast, all_not_null
from lintel.plans.gold import REGIONAL_AVERAGES, unit_prices, with_regional_averages
from lintel.plans.rules import PRICE_FLOOR, is_single_home
from lintel.streaming.runtime import deduplicate_messages

LATE_ARRIVAL_THRESHOLD = "INTERVAL 24 HOURS"


def _filter_valid_prices(updates: DataFrame) -> DataFrame:
    return lenient_cast(updates, MEASURE_TYPES).filter(col("price") >= PRICE_FLOOR)


def enriched_updates(updates: DataFrame, averages: DataFrame) -> DataFrame:
    """Add unit prices and stored regional averages to deduplicated, priced single-home updates."""
    unit_price_cols = ["price_per_sqft_living_space", "price_per_bedroom"]
    update_cols = ["update_id", "property_id", "price", *unit_price_cols]
    homes = (
        _filter_valid_prices(updates)
        .filter(is_single_home())
        .withColumns(unit_prices())
    )
    messages = deduplicate_messages(
        homes.select(*update_cols, *REGION_LEVELS), "update_id"
    )
    return with_regional_averages(messages, averages).select(
        *update_cols, *REGIONAL_AVERAGES
    )


def daily_state_prices(updates: DataFrame) -> DataFrame:
    """Aggregate single-home asking prices by ``crawl_day`` and ``state``."""
    crawl_day = parse_timestamp(col("run_date")).cast("date")
    homes = (
        _filter_valid_prices(updates)
        .filter(is_single_home())
        .select("update_id", crawl_day.alias("crawl_day"), "state", "price")
        .filter(all_not_null(["crawl_day", "state"]))
    )
    return (
        deduplicate_messages(homes, "update_id")
        .groupBy("crawl_day", "state")
        .agg(
            count("*").alias("update_count"),
            avg("price").alias("avg_price"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
    )


def tracked_listings(updates: DataFrame) -> DataFrame:
    """Return each property's first, latest and lowest price, by crawl time, not arrival time."""
    run_date = valid_date_text(col("run_date")).alias("run_date")
    dated_updates = (
        _filter_valid_prices(updates)
        .select("update_id", "property_id", run_date, "price", "property_status")
        .filter(col("run_date").isNotNull())
    )
    property_stats = (
        deduplicate_messages(dated_updates, "update_id")
        .groupBy("property_id")
        .agg(
            count("*").alias("update_count"),
            F.min(struct("run_date", "update_id", "price")).alias("first"),
            F.max(struct("run_date", "update_id", "price", "property_status")).alias(
                "latest"
            ),
            F.min("price").alias("lowest_price"),
        )
    )
    return property_stats.select(
        "property_id",
        "update_count",
        col("first.price").alias("first_price"),
        col("latest.price").alias("latest_price"),
        "lowest_price",
        col("latest.property_status").alias("latest_status"),
        col("latest.run_date").alias("latest_run_date"),
    )


def delivery_quality(updates: DataFrame) -> DataFrame:
    """Count rows, distinct messages and messages with each defect per ``arrival_day``."""
    crawled_at = parse_timestamp(col("run_date"))
    price = whole_number(col("price"))
    defects = {
        "undated": crawled_at.isNull(),
        "late": col("arrived_at") > crawled_at + expr(LATE_ARRIVAL_THRESHOLD),
        "bad_price": coalesce(price < PRICE_FLOOR, lit(True)),
        "no_location": ~all_not_null(REGION_LEVELS),
        "no_coordinates": number(col("latitude")).isNull()
        | number(col("longitude")).isNull(),
    }
    day = col("arrived_at").cast("date").alias("arrival_day")
    flagged = updates.select(
        "update_id", day, *[flag.alias(name) for name, flag in defects.items()]
    )
    # Union raw rows (null update_id) with deduplicated messages so one aggregation counts both.
    return (
        deduplicate_messages(flagged, "update_id")
        .unionByName(updates.select(day), allowMissingColumns=True)
        .groupBy("arrival_day")
        .agg(
            count_if(col("update_id").isNull()).alias("row_count"),
            count("update_id").alias("message_count"),
            *[count_if(name).alias(name) for name in defects],
        )
    )
