"""Interleave sources into a single training order using time-varying mixture weights.

Training progress runs from position 0 to position 1. Each source has a piecewise linear weight
schedule. The integral of the schedule, scaled to the source's target, is the cumulative number of
words required from that source. The source's documents are shuffled and given cumulative offsets,
and each is placed where the integral reaches its midpoint. Sorting by position then interleaves
the sources in the scheduled proportions throughout training.

All steps are DataFrame operations, and no source is ever processed by a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count_if,
    element_at,
    greatest,
    least,
    lit,
    posexplode,
    posexplode_outer,
    regexp_count,
    sequence,
    shiftright,
    spark_partition_id,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from lintel.llm.tables import (
    restore_input_columns,
    nest_input_columns,
    shuffle_partitions,
)
from lintel.llm.words import WORD_PATTERN
from lintel.operators.lookup import Lookup
from lintel.workspace import checkpoint

SCHEDULE_TYPE = "array<struct<position: double, weight: double>>"


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace. Null text counts as 0."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def shuffle_key(seed: int = 42) -> Column:
    """Return a deterministic sort key for shuffling documents within a source."""
    return xxhash64(lit(seed), "doc_id", "text")


def schedule(*knots: tuple[float, float]) -> Column:
    """Build a schedule from ``(position, weight)`` knots. Two knots at one position form a step."""
    positions, weights = zip(*knots, strict=True)
    if (positions[0], positions[-1]) != (0, 1) or list(positions) != sorted(positions):
        raise ValueError("the positions of a schedule must rise from 0 to 1")
    if min(weights) < 0:
        raise ValueError("the weights of a schedule must not be negative")
    pairs = [
        struct(lit(float(position)), lit(float(weight))) for position, weight in knots
    ]
    return array(*pairs).cast(SCHEDULE_TYPE)


def source_sizes(documents: DataFrame, size: Column) -> DataFrame:
    """Sum document sizes per ``source`` as ``source_size``. A null source is its own group."""
    return documents.groupBy("source").agg(
        F.sum(_non_negative_size(size)).alias("source_size")
    )


def assign_schedules_round_robin(
    sources: DataFrame, schedules: Sequence[Column]
) -> DataFrame:
    """Assign each source a ``schedule`` round-robin, in code point order with nulls last."""
    order = col("source").asc_nulls_last()
    bucketed = checkpoint(sources.repartitionByRange(order)).withColumn(
        "bucket", spark_partition_id()
    )
    ranked = _add_exclusive_prefix_sum(bucketed.withColumn("size", lit(1)), [], [order])
    schedule_index = (col("before") % len(schedules)).cast("int")
    return ranked.select(
        *sources.columns, array(*schedules)[schedule_index].alias("schedule")
    )


def allocate_budget(sources: DataFrame, epochs: float, max_epochs: float) -> DataFrame:
    """Append each source's ``target``, given its ``source_size`` and ``schedule``.

    The budget is ``epochs`` times the total size, split in proportion to mean schedule weight.
    Each target is capped at ``max_epochs`` times the source size, and the excess is redistributed
    in the same way.
    """
    sources = checkpoint(sources)
    weight = element_at(_integrate(col("schedule")), -1)["area"]
    cap = col("source_size") * float(max_epochs)

    # Water-filling: raise the words per unit of weight until no more sources reach their cap.
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = cap <= weight * words_per_weight
        num_capped, budget, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size") * float(epochs)
            - F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", least(cap, weight * words_per_weight))
        words_per_weight = max(words_per_weight, budget / uncapped_weight)
        prev_num_capped = num_capped


def plan_curriculum(
    documents: DataFrame, targets: DataFrame, size: Column, sort_key: Column
) -> DataFrame:
    """Append each document's ``size``, training ``positions`` and total words sampled (``taken``).

    ``targets`` comes from :func:`allocate_budget`; the source's ``source_size`` and ``target`` are
    also appended. ``sort_key`` is a hash, such as :func:`shuffle_key`. Documents are never split,
    so a source misses its target by at most half a document. No document is repeated until all
    others in its source have been sampled equally often.

    Documents with a null or non-positive size, or whose source has no target, are never sampled.
    Long documents are positioned by their midpoint. Duplicate rows are treated as separate
    documents and are adjacent in the order. Empty input gives empty output, and existing columns
    with any of the five output names are overwritten.
    """
    buckets_log2 = shuffle_partitions(documents.sparkSession).bit_length() + 2
    keyed = nest_input_columns(
        documents, source=struct("source"), size=_non_negative_size(size), draw=sort_key
    )
    bucketed = keyed.withColumn("bucket", shiftright("draw", 64 - buckets_log2))
    with_offsets = _add_exclusive_prefix_sum(
        bucketed, ["source"], [col("draw"), col("size")]
    )

    source_targets = targets.select(
        struct("source").alias("source"),
        "source_size",
        "target",
        _integrate(col("schedule")).alias("demand"),
    )
    source_size = col("source_size")
    target = col("target")
    integral = col("demand")
    midpoint = col("before") + col("size") / 2

    def compute_position(epoch: Column) -> Column:
        fraction = (midpoint + epoch * source_size) / target
        return _invert_integral(integral, fraction * element_at(integral, -1)["area"])

    epochs = sequence(lit(0), ceil((target - midpoint) / source_size) - 1)
    positions = when(
        (col("size") > 0) & (midpoint < target), transform(epochs, compute_position)
    )
    planned = (
        Lookup.of(source_targets, ["source"])
        .attach(with_offsets)
        .withColumn("positions", coalesce(positions, array()))
        .withColumn("taken", col("size") * F.size("positions"))
    )
    return restore_input_columns(
        planned, "size", "source_size", "target", "taken", "positions"
    )


def explode_in_training_order(
    planned: DataFrame, with_untaken: bool = False
) -> DataFrame:
    """Explode documents into one row per ``epoch`` and ``position``, range-sorted by position.

    Ties are broken by id. ``with_untaken`` appends unsampled documents, which have no position.
    """
    explode_fn = posexplode_outer if with_untaken else posexplode
    nested = nest_input_columns(planned, positions=col("positions"))
    exploded = nested.select("row", explode_fn("positions").alias("epoch", "position"))
    rows = restore_input_columns(exploded, "epoch", "position").drop("positions")
    return rows.orderBy(asc_nulls_last("position"), "doc_id", "source")


def _non_negative_size(size: Column) -> Column:
    return greatest(size.cast("long"), lit(0))


def _add_exclusive_prefix_sum(
    df: DataFrame, group_cols: list[str], order_cols: list[Column]
) -> DataFrame:
    """Append the sum of ``size`` over the preceding rows of each group as ``before``.

    The ``bucket`` column must be non-decreasing in sort order. One window runs within each bucket
    and another over the bucket totals, so a large group spans as many tasks as it has buckets.
    """

    def sum_preceding(keys: list[str], *order_by: Column | str) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("size").over(window) - col("size")

    keys = [*group_cols, "bucket"]
    totals = df.groupBy(*keys).agg(F.sum("size").alias("size"))
    offsets = totals.select(*keys, sum_preceding(group_cols, "bucket").alias("before"))
    return df.join(offsets, keys).withColumn(
        "before", col("before") + sum_preceding(keys, *order_cols)
    )


def _integrate(knots: Column) -> Column:
    """Add the cumulative ``area`` under the schedule to each knot, using the trapezoidal rule."""

    def append_knot(acc: Column, knot: Column) -> Column:
        prev = element_at(acc, -1)
        segment_area = (
            (knot["position"] - prev["position"])
            * (knot["weight"] + prev["weight"])
            / 2
        )
        return array_append(acc, knot.withField("area", prev["area"] + segment_area))

    initial = array(knots[0].withField("area", lit(0.0)))
    return aggregate(F.slice(knots, 2, F.size(knots)), initial, append_knot)


def _invert_integral(integral: Column, area: Column) -> Column:
    """Solve a quadratic for the position at which the integral reaches ``area``."""
    high_index = F.size(F.filter(integral, lambda knot: knot["area"] < area))
    low = integral[high_index - 1]
    high = integral[high_index]
    slope = (high["weight"] - low["weight"]) / (high["position"] - low["position"])
    remaining = area - low["area"]
    weight = sqrt(
        greatest(low["weight"] * low["weight"] + 2 * slope * remaining, lit(0.0))
    )
    return low["position"] + 2 * remaining / (low["weight"] + weight)
