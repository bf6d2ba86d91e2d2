"""Select the top rows per group without shuffling an entire group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from lintel.operators.lookup import Lookup


def top_per_group(
    table: DataFrame, by: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the top ``count`` rows per group, with a 1-based row number in ``place``.

    Spark applies this limit within each input partition before the shuffle, so even a skewed group
    shuffles at most ``count`` rows per partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return table.withColumn("place", row_number).filter(col("place") <= count)


def first_per_group(
    table: DataFrame, by: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group according to ``order``."""
    return top_per_group(table, by, order, 1).drop("place")


def first_per_key(
    table: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate like :func:`first_per_group`, for a wide materialized table with few duplicates.

    Key hashes are counted first. If the duplicate hashes are small enough to broadcast, only their
    rows are shuffled and ranked; all other rows skip the shuffle.
    """
    hashed_df = table.withColumn("_key_hash", xxhash64(*keys))
    counts_df = hashed_df.groupBy("_key_hash").count()
    duplicates = Lookup.of(
        counts_df.filter(col("count") > 1).drop("count"), ["_key_hash"]
    )
    if not duplicates.is_small:
        return first_per_group(table, keys, order)
    unique_df = hashed_df.join(broadcast(duplicates.table), "_key_hash", "left_anti")
    deduplicated_df = first_per_group(
        duplicates.attach(hashed_df, "inner"), keys, order
    )
    return unique_df.unionByName(deduplicated_df).drop("_key_hash")
