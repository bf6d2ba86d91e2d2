"""Write a table as sorted, deterministic shards whose bytes depend only on its rows.

Tasks write each file to a temporary path and rename it on commit. The manifest is committed last,
in the same way, and readers only use the files it lists. Writes are therefore idempotent: a retried
or speculative task overwrites a file with identical content, and an interrupted job never leaves
partial output that looks committed.
"""

import hashlib
import json
import math
import uuid
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_set,
    from_json,
    lit,
    pmod,
    size,
    sort_array,
    to_json,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from lintel.sources import files
from lintel.sources.task_files import resolve_arrow_path
from lintel.workspace import resolve_output_dir

MANIFEST = "manifest.json"

# Schema of the row that a task emits for each committed file.
FILE_COLUMNS = "name string, bytes long, sha256 string"

_SAMPLED_KEYS_PER_SHARD = 32


class CorruptFileError(ValueError):
    """A stored file does not match its checksums."""


@dataclass(frozen=True)
class KeyRanges:
    """``count`` contiguous key ranges; each key in ``bounds`` starts a new range."""

    count: int
    bounds: Column

    @classmethod
    def balance(
        cls, key_sizes: DataFrame, shard_bytes: int | None = None
    ) -> "KeyRanges":
        """Build ranges of about ``shard_bytes`` each from a table of ``key`` structs and ``bytes``.

        By default, the shard count and shard size in MB are both the square root of the total MB:
        32 shards for 1 GB, 10,000 for 100 TB. Spark's range partitioning samples randomly, whereas
        this samples by key hash, so the bounds do not depend on input partitioning or row order.
        """
        total_bytes = key_sizes.agg(F.sum("bytes")).first()[0] or 0
        shard_bytes = shard_bytes or math.isqrt(total_bytes * 2**20)
        stride = max(shard_bytes // _SAMPLED_KEYS_PER_SHARD, 1)
        sampled = key_sizes.filter(pmod(xxhash64("key"), lit(stride)) < col("bytes"))
        bounds = F.filter(
            sort_array(collect_set("key")),
            lambda _, index: (index + 1) % _SAMPLED_KEYS_PER_SHARD == 0,
        )
        n_bounds, bounds_json = sampled.agg(size(bounds), to_json(bounds)).first()
        return cls(
            n_bounds + 1,
            from_json(lit(bounds_json), ArrayType(key_sizes.schema["key"].dataType)),
        )

    def deal(self, table: DataFrame) -> DataFrame:
        """Assign each row a ``shard`` by ``key`` and repartition to one partition per shard."""

        def bisect(index: Column, step: Column) -> Column:
            should_advance = try_element_at(self.bounds, index + step) <= col("key")
            return when(should_advance, index + step).otherwise(index)

        steps = lit([2**power for power in reversed(range(self.count.bit_length()))])
        sharded = table.withColumn("shard", aggregate(steps, lit(0), bisect))
        return sharded.repartitionById(self.count, "shard")


class AtomicFile:
    """A file that is written to a temporary path and renamed on commit."""

    def __init__(self, folder: str, name: str) -> None:
        self._file_system, root = resolve_arrow_path(folder)
        self._file_system.create_dir(root)
        self._temporary = f"{root}/_{name}.{uuid.uuid4().hex}.tmp"
        self._final = f"{root}/{name}"
        self._stream = self._file_system.open_output_stream(
            self._temporary, None, 2**20
        )
        self._digest = hashlib.sha256()
        self.name = name
        self.size = 0

    def write(self, data: bytes) -> None:
        """Append ``data``."""
        self._stream.write(data)
        self._digest.update(data)
        self.size += len(data)

    def commit(self) -> dict[str, Any]:
        """Rename the file to its final path and return its manifest entry."""
        self._stream.close()
        self._file_system.move(self._temporary, self._final)
        return {
            "name": self.name,
            "bytes": self.size,
            "sha256": self._digest.hexdigest(),
        }


def write_file(folder: str, name: str, content: bytes) -> dict[str, Any]:
    """Write and commit a file, and return its manifest entry."""
    writer = AtomicFile(folder, name)
    writer.write(content)
    return writer.commit()


def open_file(folder: str, name: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, root = resolve_arrow_path(folder)
    return file_system.open_input_file(f"{root}/{name}")


def read_file(folder: str, entry: dict[str, Any]) -> bytes:
    """Read the entire file for a manifest entry and verify its checksum."""
    with open_file(folder, entry["name"]) as stream:
        content = stream.read()
    if hashlib.sha256(content).hexdigest() != entry["sha256"]:
        raise CorruptFileError(
            f"{entry['name']} differs from the file that was committed"
        )
    return content


def resolve_output_folder(spark: SparkSession, chosen: str | None) -> str:
    """Resolve the shard output URI. Only uncommitted output may be overwritten."""
    folder = resolve_output_dir(spark, chosen)
    if files.exists(spark, f"{folder}/{MANIFEST}"):
        raise FileExistsError(f"{folder} already holds finished output")
    return files.qualify_path(spark, folder)


def collect_manifest_entries(write_results: DataFrame) -> list[dict[str, Any]]:
    """Trigger the write tasks and collect one manifest entry per file, sorted by name."""
    entries = [row.asDict() for row in write_results.collect()]
    return sorted(entries, key=lambda entry: entry["name"])


def commit_manifest(folder: str, manifest: dict[str, Any]) -> None:
    """Write the manifest, marking the output in ``folder`` as committed."""
    write_file(
        folder, MANIFEST, json.dumps(manifest, indent=1, sort_keys=True).encode()
    )


def read_manifest(folder: str) -> dict[str, Any]:
    """Read the manifest, raising :class:`FileNotFoundError` if the output is uncommitted."""
    with open_file(folder, MANIFEST) as stream:
        return json.loads(stream.read())
