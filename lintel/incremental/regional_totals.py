"""Maintain average prices per region as of each delivery, without rescanning the listings.

Late-arriving rows from an earlier delivery can change the totals of every delivery since. Each
property therefore has a timeline of the deliveries that introduced a newer version of it. A merge
stores both the old and new values of each changed timeline, and their difference is applied to the
net delta for each delivery and region.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    exists,
    explode,
    flatten,
    get,
    inline,
    lit,
    struct,
    transform,
)
from pyspark.sql.types import ArrayType, DecimalType

from lintel.incremental.current_listings import PRECEDENCE, get_latest_listings
from lintel.incremental.deliveries import Delivery
from lintel.layouts import INT, LONG, REGION_LEVELS, TEXT, make_schema
from lintel.operators.aggregates import roll_up_levels
from lintel.operators.filters import lenient_cast
from lintel.plans.rules import PRICE_FLOOR
from lintel.sources.versioned import VersionedTable

# Use exact decimals so that retracting a price introduces no rounding error.
_TOTAL_TYPE = DecimalType(28, 0)
_KEYS = ["delivery_no", "region_level", "region"]
_MEASURES = ["property_count", "price_total"]
_TIMELINE = ArrayType(make_schema(since=INT, version=PRECEDENCE))

SCHEMA = make_schema(
    delivery_no=INT,
    region_level=TEXT,
    region=TEXT,
    property_count=LONG,
    price_total=_TOTAL_TYPE,
)


def open_timelines(spark: SparkSession, path: str) -> VersionedTable:
    """Open the table of current and previous property timelines (at most one entry per delivery)."""
    schema = make_schema(property_id=LONG, timeline=_TIMELINE, replaced=_TIMELINE)
    return VersionedTable(spark, path, schema, ["property_id"])


def open_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the totals table, which holds the net delta for each delivery and region."""
    return VersionedTable(spark, path, SCHEMA, _KEYS)


def merge_delivery(timelines: VersionedTable, delivery: Delivery) -> None:
    """Add each version to its timeline if it is newer than all entries up to this delivery."""
    if timelines.holds(delivery.number, delivery.edition):
        return
    incoming = get_latest_listings(
        delivery.rows.select("property_id", *PRECEDENCE.names)
    )
    existing = timelines.read(matching=delivery.rows.select("property_id"))
    delivery_no = lit(delivery.number)
    version = struct(*PRECEDENCE.names)
    old_timeline = coalesce("timeline", array())
    is_stale = exists(
        old_timeline,
        lambda entry: (entry.since <= delivery_no) & (entry.version >= version),
    )
    new_timeline = concat(
        F.filter(old_timeline, lambda entry: entry.since < delivery_no),
        array(struct(delivery_no.alias("since"), version.alias("version"))),
        F.filter(old_timeline, lambda entry: entry.version > version),
    )
    upserts = incoming.join(existing.drop("replaced"), "property_id", "left").filter(
        ~is_stale
    )
    upserts = upserts.select(
        "property_id", new_timeline.alias("timeline"), old_timeline.alias("replaced")
    )
    timelines.upsert(delivery.number, upserts, delivery.edition)


def apply_pending_changes(totals: VersionedTable, timelines: VersionedTable) -> None:
    """Apply every ``timelines`` commit that is not yet reflected in ``totals``."""
    for commit in timelines.commits()[len(totals.commits()) :]:
        deltas = concat(
            _timeline_deltas(col("timeline"), 1), _timeline_deltas(col("replaced"), -1)
        )
        delta_rows = (
            timelines.written_by(commit).select(inline(deltas)).select("*", "version.*")
        )
        typed_rows = lenient_cast(delta_rows, {"price": "int", "postcode": "int"})
        region_deltas = roll_up_levels(
            typed_rows.filter(col("price") >= PRICE_FLOOR),
            REGION_LEVELS,
            by=["delivery_no"],
            property_count=col("sign"),
            price_total=(col("sign") * col("price")).cast(_TOTAL_TYPE),
        )
        totals.replace(
            commit.batch,
            _sum_deltas(region_deltas.unionByName(totals.read())),
            commit.edition,
        )


def averages_by_delivery(totals: VersionedTable) -> DataFrame:
    """Return each region's ``property_count`` and ``avg_price`` as of each delivery."""
    delivery_numbers = lit(sorted(set(totals.batches())))
    as_of_delivery = explode(
        F.filter(delivery_numbers, lambda n: n >= col("delivery_no"))
    )
    running_totals = _sum_deltas(
        totals.read().withColumn("delivery_no", as_of_delivery)
    )
    avg_price = col("price_total").cast("double") / col("property_count")
    non_empty_regions = running_totals.filter(col("property_count") > 0)
    return non_empty_regions.withColumn("avg_price", avg_price).drop("price_total")


def _timeline_deltas(timeline: Column, sign: int) -> Column:
    """Return signed deltas that add each version at its delivery and retract the previous one."""

    def entry_deltas(entry: Column, index: Column) -> Column:
        delivery_no = entry.since.alias("delivery_no")
        previous = get(timeline, index - 1)
        return array(
            struct(
                delivery_no, lit(sign).alias("sign"), entry.version.alias("version")
            ),
            struct(
                delivery_no, lit(-sign).alias("sign"), previous.version.alias("version")
            ),
        )

    return flatten(transform(timeline, entry_deltas))


def _sum_deltas(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy(*_KEYS).agg(*[F.sum(name).alias(name) for name in _MEASURES])
