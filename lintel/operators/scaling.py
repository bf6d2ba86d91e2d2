"""Outlier capping and z-score standardization, fitted on one DataFrame and applied to others."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, lit, sqrt

from lintel.functions.arithmetic import clip_upper
from lintel.functions.errors import variance
from lintel.operators.quantiles import exact_quantiles, discrete_quantiles

CAP_QUANTILE = 0.95


class ScalerStats(NamedTuple):
    """A column's mean and population standard deviation; ``None`` if it has no values."""

    mean: float | None
    deviation: float | None


def learn_caps(
    table: DataFrame,
    columns: Sequence[str],
    quantile: float = CAP_QUANTILE,
    rank_error: float = 0.0,
) -> dict[str, float | None]:
    """Compute each column's interpolated ``quantile``; approximate it if ``rank_error`` is set."""
    if rank_error:
        approximate = discrete_quantiles(table, columns, [quantile], rank_error)
        return {name: cap for name, (cap,) in approximate.items()}
    exact = exact_quantiles(table, columns, [quantile])
    return {name: result.interpolated[quantile] for name, result in exact.items()}


def apply_caps(table: DataFrame, caps: Mapping[str, float | None]) -> DataFrame:
    """Cast each column to double and clip it at its cap, preserving all rows and nulls."""
    return table.withColumns(
        {name: clip_upper(col(name).cast("double"), cap) for name, cap in caps.items()}
    )


def fit_scaler_stats(
    table: DataFrame, columns: Sequence[str]
) -> dict[str, ScalerStats]:
    """Compute the mean and standard deviation of each column in a single pass."""
    agg_exprs = [array(avg(name), sqrt(variance(col(name)))) for name in columns]
    row = table.agg(*agg_exprs).first()
    return {
        name: ScalerStats(*values) for name, values in zip(columns, row, strict=True)
    }


def standardize(table: DataFrame, col_stats: Mapping[str, ScalerStats]) -> DataFrame:
    """Convert each column to z-scores. Columns with zero variance at fit time become 0."""

    def z_score(name: str, stats: ScalerStats) -> Column:
        if stats.deviation == 0:
            return lit(0.0)
        return ((col(name) - lit(stats.mean)) / lit(stats.deviation)).cast("double")

    return table.withColumns(
        {name: z_score(name, stats) for name, stats in col_stats.items()}
    )
