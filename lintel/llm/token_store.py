"""Store token ids in entropy-coded files that any number of tasks can decode in parallel.

A store is a folder; all numbers in its files are little-endian.

* ``frequencies.bin`` is the corpus-wide frequency table shared by all blocks.
* ``tokens-NNNNNN.rans`` are the shards, in ascending ``doc_id`` order. Each has the magic bytes,
  its blocks, one checkpoint per block, and a trailer with the checkpoints' length and checksum.
* A block contains whole documents: a header, the lane states, the document ids, lengths and id
  validity flags, then the encoded words. The header includes a checksum of the decoded token ids.
* A checkpoint records a block's byte range, its token range within the shard and a checksum of
  its bytes, which is all a task needs to start decoding at that block.
* ``manifest.json`` lists the shards with their global token offsets.
"""

import os
import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, xxhash64

from lintel.llm import rans, shards
from lintel.llm.encoders import Encoder
from lintel.llm.rans import EncodedBlock, RansCoder
from lintel.llm.shards import CorruptFileError, KeyRanges, AtomicFile, open_file
from lintel.llm.tasks import (
    WorkerSingleton,
    to_binary_array,
    to_list_array,
    flatten_bytes,
    or_empty,
    slice_by_size,
)
from lintel.sources import files
from lintel.workspace import get_checkpoint_dir, create_summary_df

BLOCK_TOKENS = 2**20

# Larger batches contain more repeated words, so tokenization needs fewer lookups overall.
_TEXT_BATCH_BYTES = 2**22

_MAGIC = b"LNTRANS1"

# Document count, token count, lane count and the CRC-32 of the token ids.
_BLOCK_HEADER = "<IIII"

# Byte length of the checkpoint index, its CRC-32 and the magic bytes.
_TRAILER = "<QI8s"

_CHECKPOINT = np.dtype(
    [(name, "<i8") for name in ("offset", "bytes", "start", "tokens", "crc32")]
)


def write_tokens(
    documents: DataFrame,
    encoder: Encoder,
    end_id: int,
    output: str | None = None,
    block_tokens: int = BLOCK_TOKENS,
    shard_bytes: int | None = None,
) -> "TokenStore":
    """Tokenize each ``text``, append ``end_id``, and write the ids in ascending ``doc_id`` order.

    Texts are tokenized once and only their packed ids are shuffled. The output is byte-for-byte
    deterministic. A null or empty text is stored as just ``end_id``, and a very long text extends
    its block rather than being split. Null ``doc_id`` values sort first. Rows with a duplicate
    ``doc_id`` are all stored, ordered by a hash of their tokens. Other columns are ignored, and
    empty input produces a store with no shards.
    """
    spark = documents.sparkSession
    folder = shards.resolve_output_folder(spark, output)
    if end_id < 0:
        raise ValueError(f"end_id must not be negative, not {end_id}")
    num_symbols = max(encoder.vocabulary_size, end_id + 1)
    id_dtype = np.dtype("<u2" if num_symbols <= 2**16 else "<u4")

    with files.scratch_folder(spark, get_checkpoint_dir(spark)) as scratch:
        packed_df = _tokenize(documents, encoder, end_id, id_dtype)
        packed_df.write.parquet(f"{scratch}/ids", compression="zstd")
        packed_df = spark.read.schema(packed_df.schema).parquet(f"{scratch}/ids")
        frequencies = rans.scale_counts(_count_ids(packed_df, num_symbols, id_dtype))
        coder = WorkerSingleton(spark, RansCoder, frequencies)

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks = _rebatch_into_blocks(batches, block_tokens * id_dtype.itemsize)
            yield from _write_shard(blocks, coder.get(), id_dtype, folder)

        sorted_df = (
            KeyRanges.balance(packed_df, shard_bytes)
            .deal(packed_df)
            .sortWithinPartitions("key")
        )
        shard_entries = shards.collect_manifest_entries(
            sorted_df.select("key.doc_id", "ids").mapInArrow(
                write_partition, f"{shards.FILE_COLUMNS}, tokens long, blocks long"
            )
        )

    token_offsets = accumulate((shard["tokens"] for shard in shard_entries), initial=0)
    frequency_bytes = frequencies.astype("<u4").tobytes()
    manifest = {
        "end_id": end_id,
        "frequencies": shards.write_file(folder, "frequencies.bin", frequency_bytes),
        "shards": [shard | {"start": next(token_offsets)} for shard in shard_entries],
    }
    shards.commit_manifest(folder, manifest)
    return TokenStore(spark, folder, shards.read_manifest(folder))


@dataclass(frozen=True)
class TokenStore:
    """Reader for the files committed by :func:`write_tokens`."""

    spark: SparkSession
    folder: str
    manifest: dict[str, Any]

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "TokenStore":
        """Open the committed store at ``path``."""
        folder = files.qualify_path(spark, path)
        return cls(spark, folder, shards.read_manifest(folder))

    def checkpoints(self) -> DataFrame:
        """Return one row per block: ``name, offset, bytes, start, tokens, crc32``."""
        folder = self.folder

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard in batch.to_pylist():
                    yield _read_checkpoints(folder, shard["name"], shard["start"])

        shard_rows = [
            (shard["name"], shard["start"]) for shard in self.manifest["shards"]
        ]
        columns = ", ".join(f"{name} long" for name in _CHECKPOINT.names)
        return create_summary_df(
            self.spark, shard_rows, "name string, start long"
        ).mapInArrow(read_partition, f"name string, {columns}")

    def read(self, from_token: int = 0, packed: bool = False) -> DataFrame:
        """Read documents starting at or after ``from_token``, without decoding earlier blocks.

        The columns are ``doc_id``, ``start`` (the document's global token offset), ``n_tokens``
        and ``token_ids`` (an array, or binary unsigned 32-bit integers if ``packed``). A checksum
        mismatch in a block fails the job.
        """
        folder = self.folder
        frequency_bytes = shards.read_file(folder, self.manifest["frequencies"])
        coder = WorkerSingleton(
            self.spark, RansCoder, np.frombuffer(frequency_bytes, "<u4")
        )

        def decode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for checkpoint in batch.to_pylist():
                    yield _read_block(folder, checkpoint, coder.get(), packed)

        shard_entries = self.manifest["shards"]
        num_blocks = sum(shard["blocks"] for shard in shard_entries)
        num_partitions = min(
            num_blocks,
            max(len(shard_entries), self.spark.sparkContext.defaultParallelism),
        )
        checkpoints_df = self.checkpoints().filter(
            col("start") + col("tokens") > from_token
        )
        token_ids_type = "binary" if packed else "array<int>"
        return (
            checkpoints_df.repartition(max(num_partitions, 1))
            .mapInArrow(
                decode_partition,
                f"doc_id long, start long, n_tokens long, token_ids {token_ids_type}",
            )
            .filter(col("start") >= from_token)
        )


def _tokenize(
    documents: DataFrame, encoder: Encoder, end_id: int, id_dtype: np.dtype
) -> DataFrame:
    """Return each document's sort ``key``, packed token ``ids`` and their size in ``bytes``."""

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(
                pc.binary_length(batch["text"]), _TEXT_BATCH_BYTES
            ):
                token_lists = encoder.encode(batch["text"][row_slice])
                lengths = np.asarray(token_lists.value_lengths())
                token_ids = np.insert(
                    np.asarray(token_lists.flatten()), np.cumsum(lengths), end_id
                )
                packed_ids = to_binary_array(token_ids.astype(id_dtype), lengths + 1)
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][row_slice], "ids": packed_ids}
                )

    texts_df = documents.select(
        col("doc_id").cast("long"), or_empty("text").alias("text")
    )
    return texts_df.mapInArrow(tokenize_partition, "doc_id long, ids binary").select(
        F.struct("doc_id", xxhash64("ids").alias("tie")).alias("key"),
        octet_length("ids").alias("bytes"),
        "ids",
    )


def _count_ids(
    packed_df: DataFrame, num_symbols: int, id_dtype: np.dtype
) -> np.ndarray:
    """Count each token id in the corpus. Each task pre-aggregates to at most one row per id."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_symbols, np.int64)
        for batch in batches:
            for row_slice in slice_by_size(pc.binary_length(batch["ids"])):
                token_ids = flatten_bytes(batch["ids"][row_slice])[0].view(id_dtype)
                counts += np.bincount(token_ids, minlength=num_symbols)
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts_df = packed_df.select("ids").mapInArrow(
        count_partition, "id long, n long"
    )
    totals = partial_counts_df.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(num_symbols, np.int64)
    counts[totals["id"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _rebatch_into_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Group whole documents into blocks, flushing each once it reaches ``block_bytes``."""
    buffer, remaining_bytes = [], block_bytes
    for batch in batches:
        while len(batch):
            cumulative_bytes = np.cumsum(pc.binary_length(batch["ids"]), dtype=np.int64)
            num_rows = min(
                int(cumulative_bytes.searchsorted(remaining_bytes)) + 1, len(batch)
            )
            buffer.append(batch[:num_rows])
            batch = batch[num_rows:]
            remaining_bytes = remaining_bytes - cumulative_bytes[num_rows - 1]
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffer)
                buffer, remaining_bytes = [], block_bytes
    if buffer:
        yield pa.concat_batches(buffer)


def _write_shard(
    blocks: Iterable[pa.RecordBatch], coder: RansCoder, id_dtype: np.dtype, folder: str
) -> Iterator[pa.RecordBatch]:
    """Write a partition's blocks, if any, to a shard and yield its manifest entry."""
    shard, checkpoints, num_tokens = None, [], 0
    for block in blocks:
        if shard is None:
            shard = AtomicFile(
                folder, f"tokens-{TaskContext.get().partitionId():06d}.rans"
            )
            shard.write(_MAGIC)
        data, offsets = flatten_bytes(block["ids"])
        token_ids = data.view(id_dtype)
        content = _encode_block(
            block["doc_id"], np.diff(offsets) // id_dtype.itemsize, token_ids, coder
        )
        checkpoints.append(
            (shard.size, len(content), num_tokens, len(token_ids), zlib.crc32(content))
        )
        shard.write(content)
        num_tokens += len(token_ids)
    if shard is not None:
        index = np.array(checkpoints, _CHECKPOINT).tobytes()
        shard.write(
            index + struct.pack(_TRAILER, len(index), zlib.crc32(index), _MAGIC)
        )
        entry = shard.commit() | {"tokens": num_tokens, "blocks": len(checkpoints)}
        yield pa.RecordBatch.from_pylist([entry])


def _encode_block(
    doc_ids: pa.Array, lengths: np.ndarray, token_ids: np.ndarray, coder: RansCoder
) -> bytes:
    encoded = coder.encode(token_ids)
    checksum = zlib.crc32(token_ids.astype("<u4"))
    sections = (
        encoded.states.astype("<i8"),
        np.asarray(doc_ids.fill_null(0), "<i8"),
        lengths.astype("<u4"),
        np.asarray(doc_ids.is_valid(), "?"),
        encoded.words.astype("<u4"),
    )
    header = struct.pack(
        _BLOCK_HEADER, len(doc_ids), len(token_ids), len(encoded.states), checksum
    )
    return header + b"".join(section.tobytes() for section in sections)


def _read_checkpoints(folder: str, name: str, shard_start: int) -> pa.RecordBatch:
    with open_file(folder, name) as shard:
        trailer_offset = shard.seek(-struct.calcsize(_TRAILER), os.SEEK_END)
        index_length, checksum, magic = struct.unpack(_TRAILER, shard.read())
        if magic != _MAGIC or index_length > trailer_offset:
            raise CorruptFileError(f"{name} does not end like a shard of tokens")
        index = shard.read_at(index_length, trailer_offset - index_length)
    if zlib.crc32(index) != checksum:
        raise CorruptFileError(f"the checkpoints of {name} fail their checksum")
    checkpoints = np.frombuffer(index, _CHECKPOINT).copy()
    checkpoints["start"] += shard_start
    columns = {field: checkpoints[field] for field in _CHECKPOINT.names}
    return pa.record_batch({"name": [name] * len(checkpoints), **columns})


def _read_block(
    folder: str, checkpoint: dict[str, Any], coder: RansCoder, packed: bool
) -> pa.RecordBatch:
    location = f"the block at byte {checkpoint['offset']} of {checkpoint['name']}"
    with open_file(folder, checkpoint["name"]) as shard:
        content = shard.read_at(checkpoint["bytes"], checkpoint["offset"])
    if zlib.crc32(content) != checkpoint["crc32"]:
        raise CorruptFileError(f"{location} fails its checksum")

    reader = pa.BufferReader(content)
    header = reader.read(struct.calcsize(_BLOCK_HEADER))
    num_documents, num_tokens, num_lanes, checksum = struct.unpack(
        _BLOCK_HEADER, header
    )
    states = np.frombuffer(reader.read(8 * num_lanes), "<i8")
    doc_ids = np.frombuffer(reader.read(8 * num_documents), "<i8")
    lengths = np.frombuffer(reader.read(4 * num_documents), "<u4").astype(np.int64)
    has_id = np.frombuffer(reader.read(num_documents), "?")
    token_ids = coder.decode(
        EncodedBlock(num_tokens, states, np.frombuffer(reader.read(), "<u4"))
    )
    token_ids = token_ids.astype("<i4", copy=False)
    if zlib.crc32(token_ids) != checksum:
        raise CorruptFileError(f"{location} decodes to other ids than were stored")
    return pa.record_batch(
        {
            "doc_id": pa.array(doc_ids, mask=~has_id),
            "start": checkpoint["start"] + np.cumsum(lengths) - lengths,
            "n_tokens": lengths,
            "token_ids": (
                to_binary_array(token_ids, lengths)
                if packed
                else to_list_array(token_ids, lengths)
            ),
        }
    )
