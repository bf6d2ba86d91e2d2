"""Impute nulls with group statistics or constants, preserving non-null values and row count."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from lintel.operators.aggregates import group_means
from lintel.operators.lookup import Lookup
from lintel.operators.quantiles import approximate_quantile, group_quantiles


def fit_group_means(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    rounded: bool = False,
    weight: str | None = None,
) -> Lookup:
    """Build a reusable lookup of group means for :func:`impute_from_lookup`."""
    return Lookup.of(group_means(df, columns, by, rounded, weight), by)


def fit_group_medians(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], rank_error: float = 0.0
) -> Lookup:
    """Build a lookup of discrete group medians for :func:`impute_from_lookup`.

    The medians are approximate if ``rank_error`` is set.
    """
    specs = {f"median_{name}": (name, 0.5) for name in columns}
    if not rank_error:
        return Lookup.of(group_quantiles(df, by, specs), by)
    approx_medians = [
        approximate_quantile(col(column), p, rank_error).alias(name)
        for name, (column, p) in specs.items()
    ]
    return Lookup.of(df.groupBy(*by).agg(*approx_medians), by)


def impute_from_lookup(df: DataFrame, lookup: Lookup) -> DataFrame:
    """Replace nulls with their group's statistic and flag imputed values in ``<column>_filled``.

    Besides its join keys, ``lookup`` has one ``<statistic>_<column>`` for each column to impute.
    A value stays null if the row's key is null or its group has no statistic.
    """
    stat_columns = [name for name in lookup.table.columns if name not in lookup.keys]
    updates = {}
    for stat_column in stat_columns:
        _, column = stat_column.split("_", 1)
        updates[column] = coalesce(column, stat_column)
        updates[f"{column}_filled"] = (
            col(column).isNull() & col(stat_column).isNotNull()
        )
    return lookup.attach(df).withColumns(updates).drop(*stat_columns)


def impute_group_mean(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], rounded: bool = False
) -> DataFrame:
    """Fill nulls in each column with its mean per ``by`` group, optionally rounded."""
    return impute_from_lookup(df, fit_group_means(df, columns, by, rounded))


def impute_group_median(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], rank_error: float = 0.0
) -> DataFrame:
    """Fill nulls in each column with its median per ``by`` group."""
    return impute_from_lookup(df, fit_group_medians(df, columns, by, rank_error))


def fill_where(
    df: DataFrame, condition: Column, values: Mapping[str, object]
) -> DataFrame:
    """Fill nulls with per-column constants in rows that match ``condition``."""
    return df.withColumns(
        {name: coalesce(name, when(condition, value)) for name, value in values.items()}
    )


def fill_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Fill nulls with per-column constants. Unlike ``fillna``, this preserves NaN."""
    return fill_where(df, lit(True), values)
