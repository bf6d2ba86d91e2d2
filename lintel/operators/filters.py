"""Row filters and lenient casts."""

from collections.abc import Mapping, Sequence
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from lintel.functions.arithmetic import all_of
from lintel.functions.parsing import number, whole_number
from lintel.operators.quantiles import discrete_quantiles

QUARTILES = (0.25, 0.75)
IQR_MULTIPLIER = 1.5

_PARSERS = {"int": whole_number, "double": number}

_Bound = TypeVar("_Bound", float, Column)


def lenient_cast(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast string columns to 'int' or 'double'; values that cannot be cast become null."""
    return df.withColumns(
        {name: _PARSERS[dtype](col(name)) for name, dtype in types.items()}
    )


def all_not_null(columns: Sequence[str]) -> Column:
    """Check that all ``columns`` are non-null. NaN counts as non-null."""
    return all_of(col(name).isNotNull() for name in columns)


def require_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``."""
    return df.filter(all_not_null(columns))


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null or NaN in any of ``columns``."""
    return df.dropna(subset=list(columns))


def exclude_values(df: DataFrame, column: str, values: Sequence[object]) -> DataFrame:
    """Drop rows where ``column`` is null or in ``values``."""
    return df.filter(~col(column).isin(*values) & col(column).isNotNull())


def quantile_trim(
    df: DataFrame,
    column: str,
    lower: float,
    upper_quantile: float,
    rank_error: float = 0.0,
) -> DataFrame:
    """Keep rows where ``column`` is between ``lower`` and its ``upper_quantile``, inclusive.

    The quantile is computed over all values, including those below ``lower``.
    """
    (upper,) = discrete_quantiles(df, [column], [upper_quantile], rank_error)[column]
    return df.filter(col(column).between(lower, lit(upper)))


def iqr_bounds(
    q1: _Bound, q3: _Bound, multiplier: float = IQR_MULTIPLIER
) -> tuple[_Bound, _Bound]:
    """Return Tukey's fences: ``multiplier`` interquartile ranges below ``q1`` and above ``q3``."""
    margin = multiplier * (q3 - q1)
    return q1 - margin, q3 + margin


def within_iqr_bounds(
    quartiles: Mapping[str, Sequence[float | None]], multiplier: float = IQR_MULTIPLIER
) -> Column:
    """Check that every column is within the inclusive IQR bounds given by its ``quartiles``."""
    return all_of(
        lit(False) if q1 is None else col(name).between(*iqr_bounds(q1, q3, multiplier))
        for name, (q1, q3) in quartiles.items()
    )


def iqr_filter(
    df: DataFrame,
    columns: Sequence[str],
    multiplier: float = IQR_MULTIPLIER,
    rank_error: float = 0.0,
) -> DataFrame:
    """Keep rows within the IQR bounds of all ``columns``; bounds come from the unfiltered input."""
    quartiles = discrete_quantiles(df, columns, QUARTILES, rank_error)
    return df.filter(within_iqr_bounds(quartiles, multiplier))
