"""One-hot encoding with category levels that are fitted once and reused on new data."""

import hashlib
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_insert,
    array_position,
    array_repeat,
    coalesce,
    col,
    expr,
    lit,
    posexplode,
)

MAX_LEVELS = 10_000


def fit_levels(
    df: DataFrame, columns: Sequence[str], max_levels: int = MAX_LEVELS
) -> dict[str, list[str]]:
    """Collect the distinct values of each string column in one pass, sorted by code point.

    Raises ``ValueError`` if a column exceeds ``max_levels``. Each level becomes an output column,
    and such high cardinality indicates an identifier rather than a category.
    """
    distinct_df = df.select(posexplode(array(*columns))).dropna().distinct()
    # Limit the collect: reaching this many pairs already means some column exceeds max_levels.
    pairs = distinct_df.take(len(columns) * max_levels + 1)
    levels = {
        name: sorted(level for position, level in pairs if position == index)
        for index, name in enumerate(columns)
    }
    for name, column_levels in levels.items():
        if len(column_levels) > max_levels:
            raise ValueError(f"{name} has more than {max_levels} levels to encode")
    return levels


def indicator_array(index: Column, size: int) -> Column:
    """Build a one-hot array of length ``size`` with a 1 at ``index``, or all zeros for index -1."""
    return F.slice(array_insert(array_repeat(lit(0), size), index + 2, 1), 2, size)


@dataclass(frozen=True)
class OneHot:
    """One-hot encoder for a single column. Null and unseen values encode as all zeros.

    :meth:`locate` maps values to level indices. :meth:`expand` converts indices to indicator
    columns, and :meth:`fold` converts them back.
    """

    column: str
    levels: Sequence[str | int]
    prefix: str | None = None

    @property
    def names(self) -> list[str]:
        """The indicator column names, in level order."""
        prefix = self.prefix or self.column
        return [f"{prefix}_{_case_safe_name(str(level))}" for level in self.levels]

    def locate(self, df: DataFrame) -> DataFrame:
        """Replace each value with its zero-based level index, or -1 if it is null or unseen."""
        levels = lit([str(level) for level in self.levels]).cast("array<string>")
        position = array_position(levels, col(self.column).cast("string")).cast("int")
        return df.withColumn(self.column, coalesce(position, lit(0)) - 1)

    def expand(self, indexed_df: DataFrame) -> DataFrame:
        """Replace the index column with one 0/1 column per level."""
        indicators = {
            name: expr(f"int(`{self.column}` <=> {index})")
            for index, name in enumerate(self.names)
        }
        return indexed_df.withColumns(indicators).drop(self.column)

    def fold(self, encoded_df: DataFrame) -> DataFrame:
        """Replace the indicator columns with the index of the one that is set."""
        position = array_position(array(*self.names).cast("array<int>"), 1).cast("int")
        return encoded_df.withColumn(self.column, position - 1).drop(*self.names)


def _case_safe_name(value: str) -> str:
    """Return a name for ``value`` that stays unique under case-insensitive column resolution."""
    if re.fullmatch(r"[A-Z0-9]+(?:_[A-Z0-9]+)*", value):
        return value
    slug = re.sub(r"[^A-Za-z0-9]+", "_", value)
    return f"{slug}__{hashlib.sha256(value.encode()).hexdigest()[:8]}"
