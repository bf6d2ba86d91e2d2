"""Maintain the cleaning stage's price cutoff incrementally, using sketches of a few kilobytes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    when,
)
from pyspark.sql.types import BinaryType

from lintel.functions.parsing import whole_number
from lintel.incremental.deliveries import FIRST_CRAWL, Delivery
from lintel.layouts import INT, make_schema
from lintel.plans.rules import CleaningRules, is_single_home
from lintel.sources.versioned import VersionedTable

# A KLL sketch (Karnin, Lang and Liberty, 2016) of this size has a rank error near 0.1%.
SKETCH_SIZE = 2048

SCHEMA = make_schema(delivery_no=INT, sketch=BinaryType())


def open_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the sketch table, which holds one price sketch per delivery."""
    return VersionedTable(spark, path, SCHEMA, ["delivery_no"])


def add_delivery(sketches: VersionedTable, delivery: Delivery) -> None:
    """Upsert a delivery's price sketch, ignoring duplicate updates. Late rows trigger a rebuild."""
    if sketches.holds(delivery.number, delivery.edition):
        return
    price = whole_number(col("price")).cast("long")
    prices = delivery.rows.filter(is_single_home()).select(
        "update_id", price.alias("price")
    )
    if delivery.number != FIRST_CRAWL:
        prices = prices.distinct()
    sketch = prices.agg(
        lit(delivery.number).alias("delivery_no"),
        kll_sketch_agg_bigint("price", SKETCH_SIZE).alias("sketch"),
    )
    sketches.upsert(delivery.number, sketch, delivery.edition)


def compute_price_cutoffs(
    sketches: VersionedTable, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Return the cumulative exact ``price_count`` and approximate ``price_cut`` per delivery."""
    delivery_numbers = lit(sorted(set(sketches.batches())))
    as_of_delivery = explode(
        F.filter(delivery_numbers, lambda n: n >= col("delivery_no"))
    )
    count = kll_sketch_get_n_bigint("sketch")
    cutoff = kll_sketch_get_quantile_bigint("sketch", lit(rules.price_quantile))
    return (
        sketches.read()
        .withColumn("delivery_no", as_of_delivery)
        .groupBy("delivery_no")
        .agg(kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"))
        .select(
            "delivery_no",
            count.alias("price_count"),
            when(count > 0, cutoff).cast("int").alias("price_cut"),
        )
    )
