"""Ratio, clipping and unit conversion expressions with explicit zero and null handling."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import add, and_

from pyspark.sql import Column
from pyspark.sql.functions import lit, try_divide, when


def all_of(conditions: Iterable[Column]) -> Column:
    """Return the logical AND of ``conditions``, or true if there are none."""
    return reduce(and_, conditions, lit(True))


def mean_of(*values: Column) -> Column:
    """Return the row-wise mean of the columns, or null if any of them is null."""
    return reduce(add, values) / len(values)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or 0 if the denominator is 0 or null."""
    return when(denominator != 0, try_divide(numerator, denominator)).otherwise(0.0)


def clip_lower(value: Column, lower_bound: float) -> Column:
    """Clip ``value`` at ``lower_bound``. Unlike ``greatest``, this preserves nulls."""
    return when(value < lower_bound, lower_bound).otherwise(value)


def clip_upper(value: Column, upper_bound: float | None) -> Column:
    """Clip ``value`` at ``upper_bound``, if given. Unlike ``least``, this preserves nulls."""
    return when(value > lit(upper_bound), upper_bound).otherwise(value)


def replace_value(value: Column, old: float, new: float) -> Column:
    """Replace ``old`` with ``new``, leaving other values unchanged."""
    return when(value == old, new).otherwise(value)


def convert_units(
    amount: Column, unit: Column, factors: Mapping[str, float], default: float | None
) -> Column:
    """Multiply ``amount`` by its unit's factor. Return ``default`` for a null or unknown unit."""
    converted = lit(default).cast("double")
    for unit_name, factor in factors.items():
        converted = when(unit == unit_name, amount * float(factor)).otherwise(converted)
    return converted


def squared_distance(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Return the squared Euclidean distance between two 2D points."""
    return (x1 - x2) ** 2 + (y1 - y2) ** 2
