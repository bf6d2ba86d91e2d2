"""Helpers for running vectorised Python UDFs on full texts in Spark tasks with bounded memory."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit

# Intermediate arrays are tens of times larger than the text, so batches are processed in slices.
SLICE_BYTES = 2**20


class WorkerSingleton:
    """An object built once per Python worker from broadcast arguments and reused across tasks.

    The instance is cached in the worker's copy of the broadcast, so it is freed when the worker
    starts a stage that does not use it.
    """

    def __init__(
        self, spark: SparkSession, build: Callable[..., Any], *arguments: Any
    ) -> None:
        self._build = build
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Any:
        """Return this worker's instance, building it on first use."""
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["arguments"])
        return cache["built"]


def slice_by_size(
    sizes: pa.Array | np.ndarray, target_size: int = SLICE_BYTES
) -> list[slice]:
    """Group rows into contiguous slices of about ``target_size`` each, never splitting a row."""
    sizes = np.asarray(sizes, np.int64) + 1
    slice_ids = (np.cumsum(sizes) - sizes) // target_size
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(sizes)])]


def or_empty(text: Column | str) -> Column:
    """Replace nulls in a text column with empty strings."""
    return coalesce(text, lit(""))


def map_texts(
    func: Callable[[pa.Array], pa.Array], text: Column | str, return_type: str
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, treating nulls as empty strings."""

    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in slice_by_size(pc.binary_length(texts)):
                yield func(texts[rows])

    # Mark as nondeterministic so the optimizer does not repeat the UDF in each filter and column.
    return arrow_udf(apply_in_slices, return_type).asNondeterministic()(or_empty(text))


def summarize_texts(
    func: Callable[..., pa.Array],
    text: Column | str,
    return_type: str,
    *extra_cols: Column
) -> Column:
    """Like :func:`map_texts`, but for small results that may also depend on ``extra_cols``.

    Returning one array per batch lets all such UDFs in a projection share a Python worker.
    """

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        slices = slice_by_size(pc.binary_length(columns[0]))
        return pa.concat_arrays(
            [func(*[column[rows] for column in columns]) for rows in slices]
        )

    return arrow_udf(apply_in_slices, return_type).asNondeterministic()(
        or_empty(text), *extra_cols
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def bytes_isin(data: np.ndarray, values: bytes) -> np.ndarray:
    """Test whether each byte is in ``values``. ``translate`` is faster than NumPy indexing."""
    lookup_table = bytes(byte in values for byte in range(256))
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` by ``lengths`` into an Arrow list array."""
    return pa.ListArray.from_arrays(
        pa.array(np.r_[0, np.cumsum(lengths)], pa.int32()), values
    )


def to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split ``values`` by ``lengths`` into an Arrow binary array of their raw bytes."""
    offsets = pa.array(np.r_[0, np.cumsum(lengths)] * values.itemsize, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def pack_numbers(*columns: np.ndarray | int) -> bytes:
    """Compress integer columns, splitting them into byte planes because most bytes are zero."""
    matrix = np.array(np.broadcast_arrays(*columns), "<i8")
    byte_width = max(-(-int(matrix.view("<u8").max(initial=0)).bit_length() // 8), 1)
    planes = (
        matrix.view(np.uint8).reshape(*matrix.shape, 8).transpose(2, 0, 1)[:byte_width]
    )
    header = np.array(planes.shape, "<u4").tobytes()
    return header + pa.compress(planes.copy().ravel(), "zstd", asbytes=True)


def unpack_numbers(packed: bytes) -> np.ndarray:
    """Decompress :func:`pack_numbers` output into a matrix with one row per original column."""
    byte_width, n_columns, length = np.frombuffer(packed, "<u4", 3).tolist()
    planes = np.frombuffer(
        pa.decompress(packed[12:], byte_width * n_columns * length, "zstd"), np.uint8
    )
    matrix = np.zeros((n_columns, length, 8), np.uint8)
    for byte_index, plane in enumerate(planes.reshape(byte_width, n_columns, length)):
        matrix[..., byte_index] = plane
    return matrix.view("<i8")[..., 0]


def to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert Arrow lists of length ``width`` to a float64 matrix."""
    return np.asarray(pc.list_flatten(lists), np.float64).reshape(len(lists), width)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))
