"""Sources, deduplication and exactly-once sinks shared by all streaming jobs.

Each job processes all available data and stops; rerunning it with the same checkpoint resumes
where it left off. No job sets a watermark, because late data must never be dropped.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from lintel.layouts import TABLES
from lintel.sources.tables import table_path
from lintel.sources.versioned import VersionedTable

BATCH_BYTES = 64 * 2**30

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_STATE_ON_DISK = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_STARTING = Lock()


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table's Parquet files as a stream."""
    # The braces make the path a glob, which the file source accepts even for a single file.
    pattern = table_path(data_dir, f"{{{name}}}")
    reader = spark.readStream.schema(TABLES[name]).option(
        "maxBytesPerTrigger", BATCH_BYTES
    )
    return reader.parquet(pattern)


def deduplicate_messages(messages: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate messages by ``id_col``, regardless of how far apart the duplicates arrive.

    Streaming deduplication has no map-side step, so a retry storm would be shuffled to one task.
    To limit this skew, duplicates are dropped within each Arrow batch first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[id_col].to_numpy(), return_index=True)
            yield batch.take(first_indices)

    return messages.mapInArrow(deduplicate_batches, messages.schema).dropDuplicates(
        [id_col]
    )


def append_to_table(rows: DataFrame, path: str, checkpoint: str) -> DataFrame:
    """Append a stream to a Parquet table, exactly once, and return the table."""
    spark = rows.sparkSession
    _run(spark, rows.writeStream.format("parquet").option("path", path), checkpoint)
    return spark.read.schema(rows.schema).parquet(path)


def upsert_to_table(
    aggregates: DataFrame, keys: Sequence[str], path: str, checkpoint: str
) -> DataFrame:
    """Upsert each micro-batch's updated aggregates into a table and return its current rows."""
    spark = aggregates.sparkSession
    table = VersionedTable(spark, path, aggregates.schema, keys)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.holds(batch_id):
            # The batch was committed before a restart, but must still run to rebuild its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_id, batch_df)

    _run(
        spark,
        aggregates.writeStream.outputMode("update").foreachBatch(upsert_batch),
        checkpoint,
    )
    return table.read()


def _run(spark: SparkSession, writer: DataStreamWriter, checkpoint: str) -> None:
    with _default_to_rocksdb_state_store(spark):
        query = (
            writer.option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _default_to_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB unless a state store is configured, since deduplication state outgrows memory.

    A query copies the session config on startup, so the setting is reverted immediately afterwards.
    The lock serializes startup so that one query cannot unset it while another is starting.
    """
    with _STARTING:
        if spark.conf.get(_STATE_STORE, None):
            yield
            return
        spark.conf.set(_STATE_STORE, _STATE_ON_DISK)
        try:
            yield
        finally:
            spark.conf.unset(_STATE_STORE)
