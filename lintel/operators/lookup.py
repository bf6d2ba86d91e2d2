"""Lookup joins that broadcast small tables and use salting to handle key skew with large ones."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    to_json,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from lintel.workspace import checkpoint, checkpoint_with_metrics

MAX_BROADCAST_BYTES = 64 * 2**20
ROWS_PER_SALT = 500_000

# Only the most frequent keys are salted. Any other key holds under 1/10,000 of the rows and is
# joined without salting.
MAX_SALTED_KEYS = 10_000

# A stream's hot keys are not known in advance, so every key gets this many salt values.
STREAM_SALTS = 16

_SLOT_BYTES = 8


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column | int:
    if isinstance(data_type, StringType | BinaryType):
        return _SLOT_BYTES + coalesce(octet_length(value), lit(0))
    if isinstance(data_type, ArrayType | MapType | StructType):
        # Every nested value takes at least two characters of JSON, including its separator.
        return _SLOT_BYTES // 2 * coalesce(octet_length(to_json(value)), lit(2))
    return _SLOT_BYTES


def estimate_table_bytes(
    table: DataFrame, columns: Sequence[str] | None = None
) -> Column:
    """Build an aggregate estimating the in-memory size of ``table`` or the given ``columns``."""
    schema = table.schema
    sizes = [
        _estimate_value_bytes(table[name], schema[name].dataType)
        for name in columns or schema.names
    ]
    return coalesce(F.sum(lit(sum(sizes, _SLOT_BYTES))), lit(0))


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with its join keys and estimated size."""

    table: DataFrame
    keys: Sequence[str]
    size_bytes: int

    @classmethod
    def of(cls, table: DataFrame, keys: Sequence[str]) -> "Lookup":
        """Checkpoint ``table`` and estimate its size."""
        checkpointed_df, metrics = checkpoint_with_metrics(
            table, size=estimate_table_bytes(table)
        )
        return cls(checkpointed_df, keys, metrics["size"])

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast, avoiding a shuffle."""
        return self.size_bytes <= MAX_BROADCAST_BYTES

    def attach(self, rows: DataFrame, how: str = "left") -> DataFrame:
        """Append the lookup's non-key columns to ``rows`` using a left or inner join.

        Null join keys never match.
        """
        keys = list(self.keys)
        if self.is_small:
            joined_df = rows.join(broadcast(self.table), keys, how)
        elif rows.isStreaming:
            joined_df = _uniform_salted_join(rows, self.table, keys, how)
        else:
            joined_df = salted_join(rows, self.table, keys, how)
        value_columns = [name for name in self.table.columns if name not in keys]
        return joined_df.select(*rows.columns, *value_columns)


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join ``rows`` to ``lookup_df``, broadcasting it if small and salting otherwise."""
    return Lookup.of(lookup_df, keys).attach(rows)


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run a shuffle join, salting each hot key (including null) in proportion to its row count."""
    key_hash = xxhash64(*[col(key).try_cast(rows.schema[key].dataType) for key in keys])
    hot_keys_df = checkpoint(
        rows.groupBy(key_hash.alias("_key_hash"))
        .agg(ceil(count("*") / ROWS_PER_SALT).cast("int").alias("_salts"))
        .filter(col("_salts") > 1)
        .orderBy(desc("_salts"))
        .limit(MAX_SALTED_KEYS)
    )

    def with_salt_counts(table: DataFrame) -> DataFrame:
        hashed_df = table.withColumn("_key_hash", key_hash)
        return hashed_df.join(broadcast(hot_keys_df), "_key_hash", "left").fillna(
            {"_salts": 1}
        )

    # Salt by input partition ID because a row hash would give all exact duplicates the same salt.
    salt = spark_partition_id() % col("_salts")
    salts = explode(sequence(lit(0), col("_salts") - 1))
    left_df = (
        with_salt_counts(rows).withColumn("_salt", salt).drop("_key_hash", "_salts")
    )
    right_df = (
        with_salt_counts(lookup_df)
        .withColumn("_salt", salts)
        .drop("_key_hash", "_salts")
    )
    return left_df.join(right_df.hint("merge"), [*keys, "_salt"], how)


def _uniform_salted_join(
    rows: DataFrame, lookup_df: DataFrame, keys: list[str], how: str
) -> DataFrame:
    left_df = rows.withColumn("_salt", pmod(F.hash("*"), lit(STREAM_SALTS)))
    right_df = lookup_df.withColumn("_salt", explode(lit(list(range(STREAM_SALTS)))))
    return left_df.join(right_df, [*keys, "_salt"], how)
