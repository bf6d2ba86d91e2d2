"""Helpers for small state files stored on the same file system as the Spark tables."""

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64

# Entries that Spark writers create in a table directory, including after an interrupted write.
_TABLE_ENTRY = re.compile(
    r"part-.*|\w+=.*|_temporary|_\w+\.json|\..*\.crc|\.spark-staging-.*"
)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so it resolves identically on every node."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


@contextmanager
def scratch_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a temporary directory under ``parent`` and delete it on exit."""
    path = f"{parent}/scratch-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        file_system.delete(hadoop_path, True)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` holds anything but a complete or partial table."""
    if exists(spark, f"{path}/_SUCCESS"):
        return
    for name in list_names(spark, path):
        if not _TABLE_ENTRY.fullmatch(name):
            raise FileExistsError(f"{path} holds {name}, which is not part of a table")


def list_data_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list each data file's path, length and modification time without reading it."""
    return (
        spark.read.format("binaryFile")
        .load(path, recursiveFileLookup=True)
        .drop("content")
    )


def version(spark: SparkSession, path: str) -> str:
    """Return a metadata fingerprint that changes when a data file under ``path`` changes."""
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return list_data_files(spark, path).agg(F.hex(digest)).first()[0] or "empty"


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write ``content`` as a single JSON file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(json.dumps(content, indent=2).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a file written by :func:`write_json`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()
