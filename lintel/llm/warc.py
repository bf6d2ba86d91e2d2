"""Store web pages in sharded, byte-for-byte reproducible WARC archives.

Records are range-partitioned and sorted by ``page_id``. Each shard is written by one task, which
rolls over to a new file when the next compressed record would exceed the size limit. Headers,
record ids and digests are derived from the rows, never from the clock or the input partitioning.
"""

import gzip
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    first,
    isnull,
    octet_length,
    sha1,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lintel.llm import shards
from lintel.llm.shards import CorruptFileError, KeyRanges, AtomicFile, open_file
from lintel.llm.tasks import SLICE_BYTES, or_empty, slice_by_size
from lintel.llm.warc_records import build_warcinfo_record, build_page_record, read_pages
from lintel.operators.lookup import salted_join
from lintel.sources import files
from lintel.workspace import checkpoint, create_summary_df

# The file size that the WARC standard recommends.
MAX_FILE_BYTES = 10**9

UNKNOWN_CAPTURE_TIME = datetime(1970, 1, 1, tzinfo=UTC)

# Approximate per-record overhead, which keeps shards balanced even when pages are tiny.
_HEADER_BYTES = 512

_RECORD_COLUMNS = """
    page_id long, url string, record_type string, record_id string, refers_to long,
    refers_to_record string, payload_bytes long, payload_digest string, payload binary, file string
"""


def write_warc(
    pages: DataFrame,
    output: str | None = None,
    captured_at: datetime = UNKNOWN_CAPTURE_TIME,
    min_revisit_bytes: int = 0,
    max_file_bytes: int = MAX_FILE_BYTES,
    shard_bytes: int | None = None,
) -> "WarcArchive":
    """Write one record per ``page_id, url, html`` row, with the UTF-8 HTML as its payload.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    the ``response`` and the rest are ``revisit`` records that refer to it. Ties on id are broken by
    URL, and for duplicate rows the first is the response. Null ids sort first in the files, but a
    non-null id is preferred as the response. Null HTML becomes an empty payload, and a null or
    empty URL becomes ``about:blank``. A file exceeds ``max_file_bytes`` only if it contains a
    single oversized page. Other columns are ignored, and empty input produces an archive with no
    files. A naive ``captured_at`` is treated as UTC.
    """
    spark = pages.sparkSession
    folder = shards.resolve_output_folder(spark, output)
    captured_at_utc = captured_at.replace(tzinfo=captured_at.tzinfo or UTC).astimezone(
        UTC
    )
    date = captured_at_utc.strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row_slice in slice_by_size(pc.binary_length(batch["payload"]))
            for row in batch[row_slice].to_pylist()
        )
        for entry in _write_shard(rows, folder, date, max_file_bytes):
            yield pa.RecordBatch.from_pylist([entry])

    records_df = _sorted_records(pages, min_revisit_bytes, shard_bytes)
    entries_df = records_df.mapInArrow(
        write_partition, f"{shards.FILE_COLUMNS}, pages long"
    )
    shards.commit_manifest(
        folder, {"date": date, "files": shards.collect_manifest_entries(entries_df)}
    )
    return WarcArchive(spark, folder, shards.read_manifest(folder))


@dataclass(frozen=True)
class WarcArchive:
    """Reader for the files committed by :func:`write_warc`."""

    spark: SparkSession
    folder: str
    manifest: dict[str, Any]

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "WarcArchive":
        """Open the committed archive at ``path``."""
        folder = files.qualify_path(spark, path)
        return cls(spark, folder, shards.read_manifest(folder))

    def read(self) -> DataFrame:
        """Return one row per page, streaming each file in its own task.

        A digest mismatch fails the job. A revisit has a null ``payload``; its ``payload_bytes``
        and ``payload_digest`` describe the page that it ``refers_to``.
        """
        folder = self.folder
        schema = StructType.fromDDL(_RECORD_COLUMNS)
        arrow_schema = to_arrow_schema(schema)

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for entry in batch.to_pylist():
                    for rows in _read_file(folder, entry):
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

        file_rows = [
            (index, e["name"], e["pages"])
            for index, e in enumerate(self.manifest["files"])
        ]
        entries_df = create_summary_df(
            self.spark, file_rows, "index int, name string, pages long"
        )
        return entries_df.repartitionById(max(len(file_rows), 1), "index").mapInArrow(
            read_partition, schema
        )


def _sorted_records(
    pages: DataFrame, min_revisit_bytes: int, shard_bytes: int | None
) -> DataFrame:
    """Shard and sort the pages, adding each revisit's ``original`` and a ``copy`` index.

    Duplicate payloads are detected from digests alone. The results are unioned with the pages as
    marker rows that sort next to the pages they describe, so payloads are shuffled only once.
    """
    records_df = (
        pages.select(col("page_id").cast("long"), "url", or_empty("html").alias("html"))
        .select("page_id", "url", col("html").cast("binary").alias("payload"))
        .withColumn("payload_bytes", octet_length("payload"))
        .withColumn("sha1", unhex(sha1("payload")))
        .withColumn("key", struct("page_id", xxhash64("url", "sha1").alias("tie")))
    )
    digests_df = checkpoint(records_df.drop("payload"))
    sizes_df = digests_df.select(
        "key", (col("payload_bytes") + _HEADER_BYTES).alias("bytes")
    )

    page_ref = struct(isnull("page_id").alias("has_no_id"), "page_id", "url")
    originals_df = (
        digests_df.where(col("payload_bytes") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(F.min(page_ref).alias("original"), count("*").alias("pages"))
        .where(col("pages") > 1)
    )
    markers_df = salted_join(
        digests_df.select("key", "url", "sha1"), originals_df, ["sha1"], "inner"
    )

    # Marker rows have a null payload_bytes, so they sort before the pages they describe.
    is_page = col("payload").isNotNull()
    page_window = Window.partitionBy("shard", "key", "url", "sha1").orderBy(
        col("payload_bytes")
    )
    running_window = page_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        KeyRanges.balance(sizes_df, shard_bytes)
        .deal(records_df.unionByName(markers_df, allowMissingColumns=True))
        .withColumns(
            {
                "original": first("original").over(running_window),
                "copy": count("payload_bytes").over(running_window) - 1,
            }
        )
        .where(is_page)
        .withColumn(
            "original",
            when((col("original") != page_ref) | (col("copy") > 0), col("original")),
        )
        .sortWithinPartitions("shard", "key", "url", "sha1", "copy")
        .drop("key")
    )


def _write_shard(
    pages: Iterable[dict[str, Any]], folder: str, date: str, max_file_bytes: int
) -> Iterator[dict[str, Any]]:
    """Write one shard's pages and yield a manifest entry for each file."""
    warc_file, num_files, num_pages = None, 0, 0
    for page in pages:
        record = build_page_record(page, date)
        if warc_file is not None and warc_file.size + len(record) > max_file_bytes:
            yield warc_file.commit() | {"pages": num_pages}
            warc_file = None
        if warc_file is None:
            warc_file = AtomicFile(
                folder, f"pages-{page['shard']:06d}-{num_files:05d}.warc.gz"
            )
            warc_file.write(build_warcinfo_record(warc_file.name, date))
            num_files, num_pages = num_files + 1, 0
        warc_file.write(record)
        num_pages += 1
    if warc_file is not None:
        yield warc_file.commit() | {"pages": num_pages}


def _read_file(folder: str, entry: dict[str, Any]) -> Iterator[list[dict[str, Any]]]:
    """Yield one file's pages in batches of bounded byte size."""
    buffer, buffered_bytes, num_pages = [], 0, 0
    with open_file(folder, entry["name"]) as compressed, gzip.open(
        compressed
    ) as stream:
        for page in read_pages(stream):
            buffer.append(page | {"file": entry["name"]})
            buffered_bytes, num_pages = (
                buffered_bytes + page["payload_bytes"] + _HEADER_BYTES,
                num_pages + 1,
            )
            if buffered_bytes >= SLICE_BYTES:
                yield buffer
                buffer, buffered_bytes = [], 0
    if num_pages != entry["pages"]:
        raise CorruptFileError(
            f"{entry['name']} holds {num_pages} pages instead of {entry['pages']}"
        )
    if buffer:
        yield buffer
