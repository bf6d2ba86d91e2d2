"""Exact and approximate quantiles, over whole columns or per group.

Three definitions are supported, all ignoring nulls and NaN:

* discrete (``observed``): the ``ceil(p * n)``-th smallest of ``n`` values;
* interpolated: linear between the sorted values around zero-based position ``p * (n - 1)``;
* approximate: an input value whose rank is within ``rank_error * n`` of ``p * n``.

Spark's exact ``percentile`` collects a group's distinct values in one task. This module instead
builds a histogram per group and refines only the bucket containing the target rank. That takes
two map-side aggregations in all but extreme cases, and no task ever sorts a whole group.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    call_function,
    ceil,
    col,
    explode,
    floor,
    greatest,
    isnan,
    lit,
    log1p,
    nanvl,
    percentile_approx,
    posexplode,
    sequence,
    signum,
    transform,
    when,
)

from lintel.functions.arithmetic import all_of
from lintel.operators.lookup import Lookup, estimate_table_bytes
from lintel.workspace import checkpoint_with_metrics

BUCKETS = 4096

# A bucket with more rows than this is subdivided before its values are ranked.
MAX_ROWS_TO_RANK = 1_000_000

# Maps a group's value count to an array of target ranks.
_RankFunction = Callable[[Column], Column]


@dataclass(frozen=True)
class Quantiles:
    """A column's exact quantiles, keyed by probability; all ``None`` if it has no values."""

    count: int
    observed: dict[float, float | None]
    interpolated: dict[float, float | None]


def approximate_quantile(
    value: Column, p: float | Sequence[float], rank_error: float
) -> Column:
    """Build an aggregate for one quantile, or an array of them, accurate to ``rank_error``."""
    # Use twice the requested sketch accuracy to allow for rank rounding.
    return percentile_approx(value, p, math.ceil(2 / rank_error))


def exact_quantiles(
    table: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    weight: str | None = None,
) -> dict[str, Quantiles]:
    """Compute exact quantiles of several columns in shared passes.

    ``weight`` names an optional column of frequency weights.
    """
    decimal_probs = [_to_decimal(p) for p in probabilities]

    def target_ranks(count: Column) -> Column:
        # The discrete quantile is always one of the two values around the interpolated one.
        lower_indices = [
            floor(lit(prob) * (count - 1)).cast("long") for prob in decimal_probs
        ]
        return array(
            *[position + offset for position in lower_indices for offset in (1, 2)]
        )

    rows = _values_at_ranks(
        _unpivot_and_bucket(table, columns, [], weight), ["_column"], target_ranks
    ).collect()
    counts = {row["_column"]: row["_count"] for row in rows}
    values = {(row["_column"], row["_rank"]): row["_low"] for row in rows}

    def build_quantiles(index: int) -> Quantiles:
        count = counts.get(index, 0)
        observed = dict.fromkeys(probabilities)
        interpolated = dict.fromkeys(probabilities)
        for p, decimal_p in (
            zip(probabilities, decimal_probs, strict=True) if count else ()
        ):
            position = decimal_p * (count - 1)
            low = values[index, math.floor(position) + 1]
            high = values[index, math.ceil(position) + 1]
            observed[p] = values[index, max(math.ceil(decimal_p * count), 1)]
            interpolated[p] = (
                low if low == high else low + float(position % 1) * (high - low)
            )
        return Quantiles(count, observed, interpolated)

    return {name: build_quantiles(index) for index, name in enumerate(columns)}


def discrete_quantiles(
    table: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float = 0.0,
) -> dict[str, list[float | None]]:
    """Compute the discrete quantiles of each column.

    Results are exact by default, or approximated in a single pass if ``rank_error`` is set.
    """
    if not rank_error:
        exact = exact_quantiles(table, columns, probabilities)
        return {
            name: [exact[name].observed[p] for p in probabilities] for name in columns
        }
    values = [nanvl(col(name).cast("double"), lit(None)) for name in columns]
    row = table.agg(
        *[approximate_quantile(v, probabilities, rank_error) for v in values]
    ).first()
    missing = [None] * len(probabilities)
    return {
        name: quantiles or missing for name, quantiles in zip(columns, row, strict=True)
    }


def quantile_bin_edges(
    table: DataFrame, columns: Sequence[str], num_bins: int
) -> list[list[float]]:
    """Return each column's distinct exact discrete quantiles at multiples of ``1 / num_bins``."""

    def target_ranks(count: Column) -> Column:
        # There are many target ranks, so generate only those that could fall in each bucket.
        def bin_index(rank: Column) -> Column:
            return call_function("div", rank * num_bins, count)

        bins = sequence(
            bin_index(col("_before")), bin_index(col("_before") + col("_rows"))
        )
        return transform(
            bins,
            lambda n: call_function("div", n * count + num_bins - 1, lit(num_bins)),
        )

    ranked_df = _values_at_ranks(
        _unpivot_and_bucket(table, columns, [], None), ["_column"], target_ranks
    )
    edges = sorted(set(ranked_df.select("_column", "_low").collect()))
    return [
        [edge for column, edge in edges if column == index]
        for index in range(len(columns))
    ]


def group_quantiles(
    table: DataFrame, by: Sequence[str], specs: Mapping[str, tuple[str, float]]
) -> DataFrame:
    """Compute exact discrete quantiles per group.

    ``specs`` maps each output column to an input column and a probability. Rows with a null
    grouping key and groups with no values are excluded.
    """
    columns = sorted({column for column, _ in specs.values()})
    probabilities = sorted({p for _, p in specs.values()})

    def target_rank(p: float, count: Column) -> Column:
        return greatest(ceil(lit(_to_decimal(p)) * count).cast("long"), lit(1))

    def quantile(column: str, p: float) -> Column:
        is_target_column = col("_column") == columns.index(column)
        is_target_rank = col("_rank") == target_rank(p, col("_count"))
        return F.max(when(is_target_column & is_target_rank, col("_low")))

    valid_df = table.filter(all_of(col(key).isNotNull() for key in by))
    ranked_df = _values_at_ranks(
        _unpivot_and_bucket(valid_df, columns, by, None),
        [*by, "_column"],
        lambda count: array(*[target_rank(p, count) for p in probabilities]),
    )
    return ranked_df.groupBy(*by).agg(
        *[quantile(*spec).alias(name) for name, spec in specs.items()]
    )


def _to_decimal(p: float) -> Decimal:
    """Convert ``p`` to a decimal so that a rank such as 0.07 * 100 is not rounded up to 8."""
    if not 0 <= p <= 1:
        raise ValueError(f"a probability must lie between 0 and 1, not {p}")
    return Decimal(str(p))


def _unpivot_and_bucket(
    table: DataFrame, columns: Sequence[str], by: Sequence[str], weight: str | None
) -> DataFrame:
    """Unpivot to one row per value, with its column index and log-scale bucket."""
    value = col("_value")
    doubles = array(*[col(name).cast("double") for name in columns])
    return (
        table.select(
            *by,
            (col(weight) if weight else lit(1)).alias("_weight"),
            posexplode(doubles).alias("_column", "_value"),
        )
        .filter(value.isNotNull() & ~isnan(value))
        .withColumn("_bucket", floor(signum(value) * log1p(F.abs(value)) * BUCKETS))
    )


def _histogram(values: DataFrame, groups: list[str], cell: Column) -> DataFrame:
    """Compute each bucket's row count, range and preceding row count (``_before``) per group."""
    buckets_df = values.groupBy(*groups, cell).agg(
        F.sum("_weight").alias("_rows"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    )
    window = (
        Window.partitionBy(*groups)
        .orderBy("_low")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return buckets_df.withColumn("_before", F.sum("_rows").over(window) - col("_rows"))


def _select_bucket_for_rank(buckets_df: DataFrame) -> DataFrame:
    """Select the bucket containing rank ``_within`` and make that rank relative to the bucket."""
    rank_in_bucket = col("_within") - col("_before")
    matched_df = buckets_df.filter(rank_in_bucket.between(1, col("_rows")))
    return matched_df.withColumn("_within", rank_in_bucket).drop("_before")


def _values_at_ranks(
    values: DataFrame, groups: list[str], rank_fn: _RankFunction
) -> DataFrame:
    """Return the value (``_low``) at each target ``_rank`` per group, with the group ``_count``."""
    low = col("_low")
    high = col("_high")
    value = col("_value")
    brackets_df = _select_bucket_for_rank(
        _histogram(values, groups, col("_bucket"))
        .withColumn("_count", F.sum("_rows").over(Window.partitionBy(*groups)))
        .withColumn("_rank", explode(array_distinct(rank_fn(col("_count")))))
        .withColumn("_within", col("_rank"))
    )
    while True:
        brackets_df, metrics = checkpoint_with_metrics(
            brackets_df,
            size=estimate_table_bytes(brackets_df),
            widest=F.max(when(low < high, col("_rows"))),
        )
        if metrics["widest"] is None:
            return brackets_df
        is_last_pass = metrics["widest"] <= MAX_ROWS_TO_RANK
        cell = value if is_last_pass else floor((value - low) / (high - low) * BUCKETS)
        unresolved = Lookup(
            brackets_df.filter(low < high), [*groups, "_bucket"], metrics["size"]
        )
        brackets_df = brackets_df.filter(low == high).unionByName(
            _narrow_brackets(unresolved, values, cell)
        )
        if is_last_pass:
            return brackets_df


def _narrow_brackets(brackets: Lookup, values: DataFrame, cell: Column) -> DataFrame:
    """Narrow each bracket's value range to the sub-bucket (``cell``) containing its target rank.

    A frequent value spans many ranks, so ranges are deduplicated and counted only once.
    """
    low = col("_low")
    high = col("_high")
    keys = [*brackets.keys, "_range"]
    ranges = replace(
        brackets, table=brackets.table.select(*brackets.keys, low, high).distinct()
    )
    in_range_df = ranges.attach(values, "inner").filter(
        col("_value").between(low, high)
    )
    buckets_df = _histogram(
        in_range_df.withColumn("_range", low), keys, cell.alias("_cell")
    )
    ranks_df = brackets.table.withColumn("_range", low).select(
        *keys, "_count", "_rank", "_within"
    )
    joined_df = buckets_df.join(
        broadcast(ranks_df) if brackets.is_small else ranks_df.hint("merge"), keys
    )
    return _select_bucket_for_rank(joined_df).drop("_range", "_cell")
