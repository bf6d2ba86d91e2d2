"""Helpers for reading corpus tables and preserving input columns through an operator."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from lintel.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def ensure_parallelism(table: DataFrame) -> DataFrame:
    """Repartition a source table if it has too few input splits to use all cores."""
    cores = table.sparkSession.sparkContext.defaultParallelism
    return table if table.rdd.getNumPartitions() >= cores else table.repartition(cores)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def nest_input_columns(table: DataFrame, **working_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add ``working_cols`` alongside it.

    This prevents name collisions between the caller's columns and an operator's.
    """
    aliased_cols = [column.alias(name) for name, column in working_cols.items()]
    return table.select(struct("*").alias("row"), *aliased_cols)


def restore_input_columns(table: DataFrame, *result_cols: str) -> DataFrame:
    """Undo :func:`nest_input_columns` and append ``result_cols``, replacing same-named columns."""
    input_cols = [
        name
        for name in table.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return table.select(
        *[col("row")[name].alias(name) for name in input_cols], *result_cols
    )
