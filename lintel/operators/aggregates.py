"""Grouped means and aggregations across multiple region levels."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, inline, lit, struct, try_divide, when

from lintel.functions.arithmetic import all_of
from lintel.operators.lookup import Lookup


def explode_named_rows(
    key_column: str, rows: Mapping[object, Mapping[str, Column]]
) -> Column:
    """Build a generator expression that emits one row per entry, with its key in ``key_column``.

    Use it with aggregate expressions to produce a multi-row report in a single pass.
    """
    structs = [
        struct(
            lit(key).alias(key_column),
            *[value.alias(name) for name, value in row.items()],
        )
        for key, row in rows.items()
    ]
    return inline(array(*structs))


def group_means(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    rounded: bool = False,
    weight: str | None = None,
) -> DataFrame:
    """Compute the mean of each column's non-null values per group, as ``mean_<column>``.

    Rows with a null grouping key are excluded. ``rounded`` rounds to whole numbers, with ties away
    from zero. ``weight`` names an optional column of row weights.
    """

    def mean(value: Column) -> Column:
        if weight is None:
            return avg(value)
        row_weight = when(value.isNotNull(), col(weight))
        return try_divide(F.sum(value.cast("double") * row_weight), F.sum(row_weight))

    means = {name: mean(col(name)) for name in columns}
    agg_exprs = [
        (F.round(m) if rounded else m).alias(f"mean_{name}")
        for name, m in means.items()
    ]
    return (
        df.filter(all_of(col(key).isNotNull() for key in by))
        .groupBy(*by)
        .agg(*agg_exprs)
    )


def roll_up_levels(
    df: DataFrame, levels: Sequence[str], by: Sequence[str] = (), **measures: Column
) -> DataFrame:
    """Sum the named ``measures`` for each ``region_level`` and ``region``, in one scan.

    Each column in ``levels`` is grouped separately, and ``region`` is its value cast to string.
    A null excludes a row from that level only. ``by`` adds grouping keys to every level.
    """
    sums = [F.sum(measure).alias(name) for name, measure in measures.items()]
    preaggregated_df = df.groupBy(*by, *levels).agg(*sums)
    regions = {level: {"region": col(level).cast("string")} for level in levels}
    return (
        preaggregated_df.select(
            *by, explode_named_rows("region_level", regions), *measures
        )
        .filter(col("region").isNotNull())
        .groupBy(*by, "region_level", "region")
        .agg(*[F.sum(name).alias(name) for name in measures])
    )


def compute_level_means(df: DataFrame, column: str, levels: Sequence[str]) -> DataFrame:
    """Compute ``value_count`` and ``mean`` of ``column`` per ``region_level`` and ``region``."""
    value = col(column).cast("double")
    totals_df = roll_up_levels(
        df, levels, value_count=value.isNotNull().cast("int"), total=value
    )
    return totals_df.withColumn("mean", try_divide("total", "value_count")).drop(
        "total"
    )


def attach_level_means(
    df: DataFrame, means_df: DataFrame, levels: Sequence[str], prefix: str
) -> DataFrame:
    """Join the output of :func:`compute_level_means` to ``df`` as ``<prefix><level>`` columns."""
    means = Lookup.of(
        means_df.select("region_level", "region", "mean"), ["region_level", "region"]
    )
    for level in levels:
        level_df = means.table.filter(col("region_level") == level).select(
            col("region").try_cast(df.schema[level].dataType).alias(level),
            col("mean").alias(f"{prefix}{level}"),
        )
        lookup = Lookup(level_df, [level], means.size_bytes)
        if not lookup.is_small:
            # Size each level separately so a high-cardinality one does not block other broadcasts.
            lookup = Lookup.of(level_df, [level])
        df = lookup.attach(df)
    return df
