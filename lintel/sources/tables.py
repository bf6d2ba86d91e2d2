"""Read Parquet tables with a declared schema, and overwrite them with post-write verification."""

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, struct, to_json

from lintel.layouts import TABLES, quoted
from lintel.sources import files
from lintel.workspace import ObservedTable

log = logging.getLogger(__name__)

SAMPLE_ROWS = 5

_REPORT_FILE = "_report.json"


class WriteVerificationError(RuntimeError):
    """Raised when a stored table's columns or row count differ from what was written."""


@dataclass(frozen=True)
class StoredTable:
    """A table read back from storage, with the metrics collected during the write."""

    path: str
    table: DataFrame
    row_count: int
    null_counts: dict[str, int]

    def report(self) -> None:
        """Log the shape, schema, null counts and sample rows, and save them with the table."""
        log.info(
            "%s: %d rows, %d columns",
            self.path,
            self.row_count,
            len(self.table.columns),
        )
        log.info("schema: %s", self.table.schema.simpleString())
        log.info("nulls: %s", self.null_counts)
        log.info("sample rows: %s", self._sample)
        self.store_report()

    def store_report(self, rows_in: int | None = None) -> None:
        """Save the report for :func:`read_report`, including the stage's input row count."""
        report = {
            "rows_in": rows_in,
            "row_count": self.row_count,
            "columns": [
                {"name": name, "type": dtype, "null_count": self.null_counts[name]}
                for name, dtype in self.table.dtypes
            ],
            "sample": self._sample,
        }
        files.write_json(self.table.sparkSession, f"{self.path}/{_REPORT_FILE}", report)

    @cached_property
    def _sample(self) -> list[dict[str, Any]]:
        as_json = to_json(struct("*"), {"ignoreNullFields": "false"})
        return [
            json.loads(row) for (row,) in self.table.select(as_json).take(SAMPLE_ROWS)
        ]


def read_report(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read the report saved by :meth:`StoredTable.report`. Overwriting the table removes it."""
    return files.read_json(spark, f"{path}/{_REPORT_FILE}")


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the input table ``name`` under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> StoredTable:
    """Overwrite the whole table at ``path``, read it back and verify its columns and row count.

    Rows and nulls are counted during the write and verification reads only Parquet footers, so
    neither needs an extra scan. With ``partition_by``, each value gets a partition directory; a
    rebalance hint splits large partitions across tasks and coalesces small ones.
    """
    files.require_replaceable(df.sparkSession, path)
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    observed = ObservedTable(
        df,
        rows=F.count("*"),
        values=array(*[F.count(quoted(name)) for name in df.columns]),
    )
    writer = observed.table.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    )
    writer.parquet(path, partitionBy=list(partition_by) or None)
    metrics = observed.figures()
    row_count = metrics["rows"]
    non_null_counts = metrics["values"]

    reader = df.sparkSession.read
    if partition_by:
        # Partition paths carry no types, and an empty partitioned table has no files to infer from.
        reader = reader.schema(df.schema)
    stored = reader.parquet(path)
    verify_shape(stored, row_count, df.columns)
    null_counts = {
        name: row_count - count
        for name, count in zip(df.columns, non_null_counts, strict=True)
    }
    return StoredTable(path, stored, row_count, null_counts)


def verify_shape(stored: DataFrame, expected_rows: int, columns: Sequence[str]) -> None:
    """Raise :class:`WriteVerificationError` if the columns or row count are not as expected."""
    if sorted(stored.columns) != sorted(columns):
        raise WriteVerificationError(
            f"wrote the columns {list(columns)} but read back {stored.columns}"
        )
    actual_rows = stored.count()
    if actual_rows != expected_rows:
        raise WriteVerificationError(
            f"wrote {expected_rows} rows but read back {actual_rows}"
        )
