"""Count n-grams with Spark and apply modified Kneser-Ney smoothing (Chen and Goodman, 1998).

The model is byte-level, so it needs no tokenizer, handles scripts without spaces, has no
out-of-vocabulary symbols, and stays small enough to keep every n-gram.

An n-gram is packed into a long as a sentinel 1 bit followed by its bytes. Shifting out the last
byte gives its context. Each language has its own model and is identified by the XXH64 of its name.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    element_at,
    least,
    lit,
    shiftright,
    try_divide,
    when,
)

from lintel.llm.tasks import flatten_bytes, slice_by_size
from lintel.operators.lookup import Lookup
from lintel.workspace import checkpoint, checkpoint_with_metrics

MAX_ORDER = 5
ALPHABET_SIZE = 256

# Start padding and end-of-text marker. Neither byte occurs in valid UTF-8.
BEGIN, END = 0xFE, 0xFF

# Discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# A task flushes its partial counts once it has buffered this many distinct n-grams.
_MAX_HELD_GRAMS = 1_000_000

_GRAMS_PER_TASK = 1_000_000

# The bits above an n-gram store a task-local language index.
_LANGUAGE_SHIFT = 8 * MAX_ORDER + 1


class NgramExtractor:
    """Extracts n-grams from texts as packed keys that also encode the language."""

    def __init__(self, order: int) -> None:
        self._order = order
        self._languages: dict[int, int] = {}

    def keys(
        self, texts: pa.Array, languages: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram keys ending at each byte and end marker, and the key count per text."""
        order, (data, offsets) = self._order, flatten_bytes(texts)
        lengths = np.diff(offsets) + 1
        padded = np.r_[np.zeros(7, np.uint8), np.insert(data, offsets[1:], END)]
        keys = np.ndarray(len(padded) - 7, ">i8", padded, strides=1) & (
            2 ** (8 * order) - 1
        )

        starts = np.cumsum(lengths) - lengths
        for prefix_length in range(1, order):
            indices = (starts + prefix_length - 1)[lengths >= prefix_length]
            padding = (
                int.from_bytes(bytes([BEGIN]) * (order - prefix_length))
                << 8 * prefix_length
            )
            keys[indices] = keys[indices] & (2 ** (8 * prefix_length) - 1) | padding

        id_map = self._languages
        language_ids = np.array(
            [
                id_map.setdefault(language, len(id_map))
                for language in languages.to_pylist()
            ]
        )
        keys |= np.repeat(language_ids << _LANGUAGE_SHIFT | 1 << 8 * order, lengths)
        return keys, lengths

    def unpack(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split each key into its language and n-gram."""
        languages = np.fromiter(self._languages, np.int64)
        return languages[keys >> _LANGUAGE_SHIFT], keys & (2**_LANGUAGE_SHIFT - 1)


def ngram_suffix(gram: Column, count: int) -> Column:
    """Return the last ``count`` bytes of an n-gram as a packed n-gram."""
    return gram.bitwiseAND(lit(2 ** (8 * count) - 1)).bitwiseOR(lit(2 ** (8 * count)))


def ngram_context(gram: Column) -> Column:
    """Return the n-gram without its last byte."""
    return shiftright(gram, 8)


def count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    """Return the ``count`` of each ``gram`` per language, given ``language`` and ``text`` rows."""
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 1 to {MAX_ORDER}, not {order}")

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[rows]
            for batch in batches
            for rows in slice_by_size(pc.binary_length(batch["text"]))
        )
        while len(batch_counts := _count_ngram_batch(chunks, order)):
            yield batch_counts

    partial_counts = texts.select("language", "text").mapInArrow(
        count_partition, "language long, gram long, count long"
    )
    return partial_counts.groupBy("language", "gram").agg(F.sum("count").alias("count"))


def _count_ngram_batch(chunks: Iterator[pa.RecordBatch], order: int) -> pa.RecordBatch:
    extractor = NgramExtractor(order)
    keys = np.empty(0, np.int64)
    counts = np.empty(0, np.int64)
    for chunk in chunks:
        chunk_keys, chunk_counts = np.unique(
            extractor.keys(chunk["text"], chunk["language"])[0], return_counts=True
        )
        keys = np.r_[keys, chunk_keys]
        counts = np.r_[counts, chunk_counts]
        sort_indices = keys.argsort(kind="stable")
        starts = np.flatnonzero(np.diff(keys[sort_indices], prepend=-1))
        keys = keys[sort_indices[starts]]
        counts = np.add.reduceat(counts[sort_indices], starts)
        if len(keys) >= _MAX_HELD_GRAMS:
            break
    return pa.record_batch(
        [*extractor.unpack(keys), counts], ["language", "gram", "count"]
    )


def smooth(counts: DataFrame, order: int, min_occurrences: int) -> DataFrame:
    """Build the interpolated model from the output of :func:`count_ngrams`.

    The result has one row per observed n-gram of any ``length``, with its ``count``, the
    conditional ``probability`` of its last byte, and the ``backoff`` weight of its context. N-grams
    seen fewer than ``min_occurrences`` times are fully discounted. A context has at most 256
    continuations and an n-gram at most 256 extensions, so no step suffers from data skew.
    """
    counts, metrics = checkpoint_with_metrics(counts, grams=F.count("*"))
    # The session's shuffle partitions are sized for the corpus, and the model is far smaller.
    cores = counts.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(metrics["grams"] // _GRAMS_PER_TASK, cores)
    adjusted = checkpoint(
        _adjusted_counts(counts.coalesce(num_partitions), order, num_partitions)
    )
    base_cols = ["language", "gram", "length", "count"]
    count = col("count")
    base_discount = element_at("discounts", least(count, lit(3)).cast("int"))
    discount = when(col("occurrences") < min_occurrences, count).otherwise(
        base_discount
    )
    context_window = Window.partitionBy("language", ngram_context(col("gram")))
    total = F.sum(count).over(context_window)
    discounted = checkpoint(
        Lookup.of(estimate_discounts(adjusted), ["language", "length"])
        .attach(adjusted)
        .select(*base_cols, discount.alias("discount"))
        .select(
            *base_cols,
            ((count - col("discount")) / total).alias("own"),
            (F.sum("discount").over(context_window) / total).alias("backoff"),
        )
        .coalesce(num_partitions)
    )

    levels = []
    for length in range(1, order + 1):
        level = discounted.filter(col("length") == length)
        if levels:
            lower_order = levels[-1].select(
                "language",
                col("gram").alias("suffix"),
                col("probability").alias("lower"),
            )
            level = level.withColumn("suffix", ngram_suffix(col("gram"), length - 1))
            level = level.join(lower_order, ["language", "suffix"]).coalesce(
                num_partitions
            )
        else:
            level = level.withColumn("lower", lit(1 / ALPHABET_SIZE))
        probability = col("own") + col("backoff") * col("lower")
        levels.append(
            level.select(*base_cols, probability.alias("probability"), "backoff")
        )
    return reduce(DataFrame.unionByName, levels)


def _adjusted_counts(counts: DataFrame, order: int, num_partitions: int) -> DataFrame:
    """Return raw counts for the highest order and continuation counts for the lower orders.

    N-grams at the start of a text have no preceding byte, so they keep their raw counts.
    """
    levels = [counts.withColumns({"occurrences": col("count"), "length": lit(order)})]
    for length in range(order - 1, 0, -1):
        is_text_start = shiftright("gram", 8 * (length - 1)) == ALPHABET_SIZE + BEGIN
        levels.append(
            levels[-1]
            .withColumn("gram", ngram_suffix(col("gram"), length))
            .groupBy("language", "gram")
            .agg(
                when(is_text_start, F.sum("count"))
                .otherwise(F.count("*"))
                .alias("count"),
                F.sum("occurrences").alias("occurrences"),
            )
            .withColumn("length", lit(length))
            .coalesce(num_partitions)
        )
    return reduce(DataFrame.unionByName, levels)


def estimate_discounts(adjusted: DataFrame, grams: Column | int = 1) -> DataFrame:
    """Estimate the three ``discounts`` per language and length from the counts of counts.

    ``grams`` is the row weight: the number of n-grams with that ``count`` the row represents.
    """
    count_of_counts = {
        k: F.sum(when(col("count") == k, grams).otherwise(0)) for k in (1, 2, 3, 4)
    }
    ratio = try_divide(count_of_counts[1], count_of_counts[1] + 2 * count_of_counts[2])
    discounts = []
    for k, fallback in enumerate(_FALLBACK_DISCOUNTS, 1):
        estimate = k - (k + 1) * ratio * try_divide(
            count_of_counts[k + 1], count_of_counts[k]
        )
        discounts.append(
            when((estimate > 0) & (estimate < k), estimate).otherwise(fallback)
        )
    return adjusted.groupBy("language", "length").agg(
        array(*discounts).alias("discounts")
    )
