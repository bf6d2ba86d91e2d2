"""Reliable checkpointing and other Spark session utilities.

Intermediate results are written to the shared directory set by ``spark.checkpoint.dir``, so an
executor failure loses only its running tasks, never a result that downstream steps depend on.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Thread
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

OBSERVATION_WAIT_SECONDS = 30

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="lintel-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the checkpoint directory."""
    return output_dir or f"{get_checkpoint_dir(spark)}/lintel-{uuid.uuid4().hex}"


def checkpoint(table: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``table`` to reliable storage and return the checkpointed DataFrame."""
    get_checkpoint_dir(table.sparkSession)
    return table.checkpoint()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files when each query ends instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


class ObservedTable:
    """Wrap ``table`` so its first action also computes the named metrics without an extra pass."""

    def __init__(self, table: DataFrame, **metrics: Column) -> None:
        self._source = table
        self._metrics = [metric.alias(name) for name, metric in metrics.items()]
        self._observation = Observation()
        self.table = table.observe(self._observation, *self._metrics)

    def figures(self) -> dict[str, Any]:
        """Return the observed metrics. Call this after the first action has finished.

        Metrics arrive as a listener event, which a busy cluster may drop. To avoid blocking
        forever, they are recomputed after a timeout.
        """
        results = []
        thread = Thread(
            target=lambda: results.append(self._observation.get), daemon=True
        )
        thread.start()
        thread.join(OBSERVATION_WAIT_SECONDS)
        return (
            results[0]
            if any(results)
            else self._source.agg(*self._metrics).first().asDict()
        )


def checkpoint_with_metrics(
    table: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``table`` and compute the named aggregates in the same pass."""
    observed = ObservedTable(table, **metrics)
    return checkpoint(observed.table), observed.figures()


def create_summary_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame of summary rows, using Arrow to avoid starting a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_jobs_concurrently(
    spark: SparkSession,
    jobs: Sequence[Callable[[], Any]],
    max_workers: int | None = None,
) -> list[Any]:
    """Run independent Spark jobs concurrently and return their results in input order.

    The jobs inherit the caller's job group, tags and scheduler pool.
    """
    with ThreadPoolExecutor(max_workers or len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
