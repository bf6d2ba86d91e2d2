"""Track each property's asking price as validity periods (SCD Type 2), handling late-arriving rows.

A late row can split a period or merge two, depending on the adjacent observations. The table
therefore stores every observation. Those that start a period hold its number, end and price change.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lag,
    lit,
    max_by,
    min_by,
    struct,
    substring,
    when,
)

from lintel.functions.parsing import valid_date_text, whole_number
from lintel.incremental.deliveries import Delivery
from lintel.layouts import INT, LONG, TEXT, make_schema
from lintel.plans.rules import PRICE_FLOOR
from lintel.sources.versioned import VersionedTable
from lintel.workspace import checkpoint

_KEYS = ["property_id", "run_date"]
_DAY = ["property_id", "day"]

SCHEMA = make_schema(
    property_id=LONG,
    run_date=TEXT,
    update_id=LONG,
    price=INT,
    spell_no=INT,
    valid_to=TEXT,
    price_change=INT,
)


def open_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the price history table, which holds one observation per property and crawl time."""
    return VersionedTable(spark, path, SCHEMA, _KEYS)


def build_price_periods(history: VersionedTable) -> DataFrame:
    """Return one row per period of constant price. The current period has a null ``valid_to``."""
    period_starts = history.read().filter(col("spell_no").isNotNull())
    valid_from = col("run_date").alias("valid_from")
    return period_starts.select(
        "property_id", "spell_no", "price", valid_from, "valid_to", "price_change"
    )


def merge_delivery(history: VersionedTable, delivery: Delivery) -> None:
    """Recompute price periods for the properties in a new delivery and upsert the changed rows."""
    if history.holds(delivery.number, delivery.edition):
        return
    incoming = delivery.rows.select(
        "property_id",
        valid_date_text(col("run_date")).alias("run_date"),
        "update_id",
        whole_number(col("price")).alias("price"),
    ).filter(col("run_date").isNotNull() & (col("price") >= PRICE_FLOOR))

    payload = struct(*[name for name in SCHEMA.names if name not in _KEYS])
    existing = history.read(matching=delivery.rows.select("property_id")).withColumn(
        "stored", payload
    )
    observations = checkpoint(
        existing.unionByName(incoming, allowMissingColumns=True)
        .groupBy(*_KEYS)
        .agg(
            F.max(struct("update_id", "price")).alias("kept"),
            F.max("stored").alias("stored"),
        )
        .select(*_KEYS, "kept.*", "stored")
    )
    upserts = _mark_price_periods(observations).filter(
        ~payload.eqNullSafe(col("stored"))
    )
    history.upsert(delivery.number, upserts, delivery.edition)


def _before(window: WindowSpec, order: Column | str) -> WindowSpec:
    return window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)


def _mark_price_periods(observations: DataFrame) -> DataFrame:
    """Populate the period columns on rows whose price differs from the property's previous price.

    The data may be skewed toward one property, so no window spans all of a property's observations.
    Windows run within a day (at most one row per second), or across days using daily aggregates.
    """
    day_window = Window.partitionBy(*_DAY)
    rows = observations.withColumn("day", substring("run_date", 1, 10)).withColumn(
        "previous", lag("price").over(day_window.orderBy("run_date"))
    )
    previous_price = coalesce("previous", "price_before")
    joined = rows.join(_day_boundaries(rows), _DAY).withColumns(
        {
            "opened_at": when(
                ~col("price").eqNullSafe(previous_price), col("run_date")
            ),
            "change": col("price") - previous_price,
        }
    )
    prior_start_count = count("opened_at").over(_before(day_window, "run_date"))
    next_start = F.min("opened_at").over(_before(day_window, desc("run_date")))
    period_columns = {
        "spell_no": (col("spells_before") + prior_start_count + 1).cast("int"),
        "valid_to": coalesce(next_start, "opening_after"),
        "price_change": col("change"),
    }
    is_start = col("opened_at").isNotNull()
    return joined.withColumns(
        {name: when(is_start, value) for name, value in period_columns.items()}
    )


def _day_boundaries(rows: DataFrame) -> DataFrame:
    """Return the previous price, prior period count and next period start per property and day."""
    changed_at = when(col("price") != col("previous"), col("run_date"))
    daily = rows.groupBy(*_DAY).agg(
        F.min("run_date").alias("first_seen"),
        min_by("price", "run_date").alias("first_price"),
        max_by("price", "run_date").alias("last_price"),
        count(changed_at).alias("changes"),
        F.min(changed_at).alias("first_change"),
    )
    property_window = Window.partitionBy("property_id")
    daily = daily.withColumn(
        "price_before", lag("last_price").over(property_window.orderBy("day"))
    )
    starts_period = ~col("first_price").eqNullSafe(col("price_before"))
    prior_start_count = F.sum(col("changes") + starts_period.cast("int")).over(
        _before(property_window, "day")
    )
    first_start = when(starts_period, col("first_seen")).otherwise(col("first_change"))
    return daily.select(
        *_DAY,
        "price_before",
        coalesce(prior_start_count, lit(0)).alias("spells_before"),
        F.min(first_start)
        .over(_before(property_window, desc("day")))
        .alias("opening_after"),
    )
