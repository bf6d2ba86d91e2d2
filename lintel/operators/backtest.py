"""Backtest group-mean imputation against known values."""

from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide

from lintel.functions.errors import mae, rmse
from lintel.operators.filters import require_not_null
from lintel.operators.lookup import lookup_join
from lintel.workspace import run_jobs_concurrently


class MeanFill(NamedTuple):
    """A rule for imputing ``column`` with its mean per ``by`` group, optionally ``rounded``."""

    column: str
    by: Sequence[str]
    rounded: bool = False


def backtest_fills(
    table: DataFrame, fills: Sequence[MeanFill], owner: str
) -> DataFrame:
    """Compute error metrics for each imputation rule using leave-one-owner-out validation.

    Excluding all rows with the same ``owner`` prevents leakage from duplicate rows. The mean is
    derived by subtracting the owner's totals from the group's, which avoids a pairwise self-join.
    """
    jobs = [partial(_backtest_fill, table, fill, owner) for fill in fills]
    return reduce(DataFrame.union, run_jobs_concurrently(table.sparkSession, jobs))


def _backtest_fill(table: DataFrame, fill: MeanFill, owner: str) -> DataFrame:
    value = col(fill.column)
    known_df = table.select(owner, *fill.by, value).filter(value.isNotNull())

    def sum_by(keys: list[str], prefix: str) -> DataFrame:
        groups = require_not_null(known_df, keys).groupBy(*keys)
        return groups.agg(
            count("*").alias(f"{prefix}_rows"), F.sum(value).alias(f"{prefix}_sum")
        )

    by, by_owner = list(fill.by), [*fill.by, owner]
    # Most owners have one row, whose value is the total, so only multi-row owners need a lookup.
    owner_df = sum_by(by_owner, "own").filter(col("own_rows") > 1)
    joined_df = lookup_join(
        lookup_join(known_df, sum_by(by, "group"), by), owner_df, by_owner
    )
    mean = try_divide(
        col("group_sum") - coalesce("own_sum", value),
        col("group_rows") - coalesce("own_rows", lit(1)),
    )
    estimate = col("estimate")
    return joined_df.withColumn(
        "estimate", F.round(mean) if fill.rounded else mean
    ).agg(
        lit(fill.column).alias("column_name"),
        count("*").alias("known_rows"),
        count(estimate).alias("tested_rows"),
        mae(value, estimate).alias("mae"),
        rmse(value, estimate).alias("rmse"),
    )
