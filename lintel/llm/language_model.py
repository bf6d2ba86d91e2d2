"""A Kneser-Ney model of any size, stored as sorted hash arrays and queried by binary search.

The model is hash-partitioned into shards, each a file of two arrays: sorted 64-bit hashes and their
costs. The most frequent n-grams are also stored in a size-bounded head that every worker caches,
so nearly all bytes are scored locally. Misses are deduplicated by n-gram and looked up in the
shards, backing off to shorter n-grams as needed. Costs are integers, so a text's perplexity does
not depend on which lookup path was used.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    exp,
    floor,
    inline,
    lit,
    log,
    log2,
    monotonically_increasing_id,
    pmod,
    posexplode,
    rint,
    size,
    when,
    xxhash64,
)

from lintel.llm import shards
from lintel.llm.kneser_ney import (
    ALPHABET_SIZE,
    NgramExtractor,
    ngram_context,
    count_ngrams,
    ngram_suffix,
    smooth,
)
from lintel.llm.shards import read_file, write_file
from lintel.llm.tables import restore_input_columns, nest_input_columns
from lintel.llm.tasks import WorkerSingleton, to_list_array, or_empty, summarize_texts
from lintel.operators.lookup import Lookup
from lintel.sources import files
from lintel.workspace import checkpoint_with_metrics

# A cost is a negative natural log probability, quantized to this step size.
COST_UNIT = 2.0**-20

_HEAD = -1
_ABSENT = -1
_TASKS_PER_SHARD = 32

# The five XXH64 primes and Spark's XXH64 seed.
_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)
_SPARK_SEED = 42


@dataclass(frozen=True)
class ModelSettings:
    """The n-gram ``order`` and the head and shard sizes. The sizes affect only speed and memory.

    An n-gram seen fewer than ``min_occurrences`` times is no more likely than an unseen one.
    Otherwise, garbled text would score well just because it was in the training data.
    """

    order: int = 5
    head_entries: int = 2**21
    shard_entries: int = 2**20
    min_occurrences: int = 2


@dataclass(frozen=True)
class HashArray:
    """Sorted ``hashes`` and their ``costs``, using 12 bytes per entry."""

    hashes: np.ndarray
    costs: np.ndarray

    @classmethod
    def read(cls, folder: str, entry: dict[str, Any] | None) -> "HashArray":
        """Load the arrays for a manifest entry. A shard that was never written is empty."""
        content = read_file(folder, entry) if entry else b""
        count = len(content) // 12
        return cls(
            np.frombuffer(content, "<i8", count),
            np.frombuffer(content, "<i4", count, 8 * count),
        )

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the cost of each hash, or ``_ABSENT``. Sorted lookups reduce CPU cache misses."""
        costs = np.full(len(hashes), _ABSENT)
        if len(self.hashes):
            order = hashes.argsort()
            idx = self.hashes[:-1].searchsorted(hashes[order])
            costs[order] = np.where(
                self.hashes[idx] == hashes[order], self.costs[idx], _ABSENT
            )
        return costs


@dataclass(frozen=True)
class LanguageModel:
    """A model backed by the files committed by :func:`fit_language_model`."""

    folder: str
    manifest: dict[str, Any]

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Open the committed model at ``path``."""
        folder = files.qualify_path(spark, path)
        return cls(folder, shards.read_manifest(folder))

    def score(self, documents: DataFrame, **extra_cols: Column) -> DataFrame:
        """Replace ``text`` with the per-byte ``perplexity`` of the full text in its ``lang``.

        The end-of-text marker counts as a byte, so null and empty texts are also scored. A null
        language is treated as its own language; languages missing from the model use a uniform
        distribution over the 256 bytes. Duplicate rows are preserved, empty input gives empty
        output, and other columns pass through. ``extra_cols`` are computed in the same pass.
        """
        language = xxhash64("lang")
        head = self._search_head(documents.sparkSession, language)
        head_scores = nest_input_columns(
            documents, language=language, head=head, **extra_cols
        )
        without_text = col("row").dropFields("text").alias("row")
        projected = head_scores.select(without_text, "language", "head.*", *extra_cols)
        scored, metrics = checkpoint_with_metrics(
            projected, misses=F.sum(size("missed"))
        )
        cost = col("cost")
        if metrics["misses"]:
            scored = scored.withColumn("number", monotonically_increasing_id())
            misses = scored.select("number", "language", inline("missed"))
            join_keys = ["language", "gram"]
            miss_costs = (
                Lookup.of(self.costs(misses.select(*join_keys).distinct()), join_keys)
                .attach(misses, "inner")
                .groupBy("number")
                .agg(F.sum(col("times") * col("cost")).alias("rest"))
            )
            scored = scored.drop("missed").join(miss_costs, "number", "left")
            cost += coalesce("rest", lit(0))
        perplexity = exp(cost * COST_UNIT / col("symbols"))
        return restore_input_columns(
            scored.withColumn("perplexity", perplexity), "perplexity", *extra_cols
        )

    def costs(self, grams: DataFrame) -> DataFrame:
        """Return the last byte's ``cost`` per distinct ``language`` and highest-order ``gram``."""
        lengths = range(1, self.manifest["order"] + 1)
        suffixes = [ngram_suffix(col("gram"), length) for length in lengths]
        hashes = [*map(_gram_hash, suffixes), *map(_context_hash, suffixes)]
        probes = grams.select(
            "language", "gram", posexplode(F.array(*hashes)).alias("probe", "hash")
        )

        def get_probe_cost(probe: int) -> Column:
            return F.max(when(col("probe") == probe, col("cost")))

        cost = _quantized_cost(lit(1 / ALPHABET_SIZE))
        for probe in range(len(lengths)):
            backoff = coalesce(get_probe_cost(len(lengths) + probe), lit(0))
            cost = coalesce(get_probe_cost(probe), backoff + cost)
        return (
            self._search_shards(probes)
            .groupBy("language", "gram")
            .agg(cost.alias("cost"))
        )

    def _entries(self) -> dict[int, dict[str, Any]]:
        return {entry["shard"]: entry for entry in self.manifest["files"]}

    def _search_head(self, spark: SparkSession, language: Column) -> Column:
        """Return each text's ``symbols`` count, ``cost`` of head hits, and ``missed`` n-grams."""
        order = self.manifest["order"]
        head = WorkerSingleton(
            spark, HashArray.read, self.folder, self._entries().get(_HEAD)
        )

        def search(texts: pa.Array, languages: pa.Array) -> pa.Array:
            return _score_texts_with_head(
                head.get(), NgramExtractor(order), texts, languages
            )

        schema = (
            "symbols long, cost long, missed array<struct<gram: long, times: long>>"
        )
        return summarize_texts(search, "text", schema, language)

    def _search_shards(self, probes: DataFrame) -> DataFrame:
        """Look up the ``cost`` of each ``hash``, or null. A task loads one shard at a time."""
        folder, entries = self.folder, self._entries()

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            loaded_shard, hash_array = None, None
            for batch in batches:
                for shard in pc.unique(batch["shard"]).to_pylist():
                    if shard != loaded_shard:
                        loaded_shard = shard
                        hash_array = HashArray.read(folder, entries.get(shard))
                    shard_probes = batch.filter(pc.equal(batch["shard"], shard))
                    costs = hash_array.find(np.asarray(shard_probes["hash"]))
                    cost_col = pa.array(costs, mask=costs == _ABSENT)
                    yield shard_probes.select(
                        ["language", "gram", "probe"]
                    ).append_column("cost", cost_col)

        # Short suffixes are hot keys, so salt each shard's probes across several tasks.
        salt = pmod(xxhash64("gram"), lit(_TASKS_PER_SHARD))
        return (
            probes.withColumn("shard", _shard_id(col("hash"), self.manifest["shards"]))
            .repartition("shard", salt)
            .sortWithinPartitions("shard")
            .mapInArrow(search, "language long, gram long, probe int, cost long")
        )


def fit_language_model(
    documents: DataFrame,
    output: str | None = None,
    settings: ModelSettings = ModelSettings(),
) -> LanguageModel:
    """Count all n-grams in each full ``text``, by ``lang``, and write the smoothed model.

    There is no sampling or pruning, and duplicate rows are counted each time. Null text is treated
    as empty. Empty input produces a model with no languages.
    """
    folder = shards.resolve_output_folder(documents.sparkSession, output)
    texts = documents.select(
        xxhash64("lang").alias("language"), or_empty("text").alias("text")
    )
    frequency_bucket = when(col("length") == settings.order, floor(8 * log2("count")))
    counts = count_ngrams(texts, settings.order)
    model, metrics = checkpoint_with_metrics(
        smooth(counts, settings.order, settings.min_occurrences).select(
            _gram_hash(col("gram")).alias("hash"),
            _quantized_cost(col("probability")).alias("cost"),
            _context_hash(col("gram")).alias("context"),
            _quantized_cost(col("backoff")).alias("backoff"),
            frequency_bucket.alias("commonness"),
        ),
        grams=F.count("*"),
    )
    shard_count = max(math.ceil(metrics["grams"] / settings.shard_entries), 1)
    backoffs = model.groupBy(col("context").alias("hash")).agg(
        F.max("backoff").alias("cost")
    )
    all_entries = model.select("hash", "cost").unionByName(backoffs)
    head = model.filter(
        col("commonness") >= _head_threshold(model, settings.head_entries)
    )

    def write_shard(entries: pa.Table) -> pa.Table:
        shard = entries["shard"][0].as_py()
        entries = entries.sort_by("hash")
        arrays = np.asarray(entries["hash"], "<i8"), np.asarray(entries["cost"], "<i4")
        name = "head.bin" if shard == _HEAD else f"shard-{shard:06d}.bin"
        entry = write_file(folder, name, b"".join(array.tobytes() for array in arrays))
        return pa.Table.from_pylist([entry | {"shard": shard}])

    written_files = (
        all_entries.withColumn("shard", _shard_id(col("hash"), shard_count))
        .unionByName(head.select("hash", "cost", lit(_HEAD).alias("shard")))
        .groupBy("shard")
        .applyInArrow(write_shard, f"{shards.FILE_COLUMNS}, shard long")
    )
    manifest = {
        "order": settings.order,
        "shards": shard_count,
        "files": shards.collect_manifest_entries(written_files),
    }
    shards.commit_manifest(folder, manifest)
    return LanguageModel(folder, manifest)


def hash_longs(*columns: np.ndarray) -> np.ndarray:
    """Hash columns of longs in NumPy, matching Spark's ``xxhash64``."""

    def rotate_left(bits: np.ndarray, shift: int) -> np.ndarray:
        return bits << shift | bits >> (64 - shift)

    prime1, prime2, prime3, prime4, prime5 = _PRIMES
    state = np.full(len(columns[0]), _SPARK_SEED, np.uint64)
    for column in columns:
        state = (
            state + (prime5 + 8)
            ^ rotate_left(column.view(np.uint64) * prime2, 31) * prime1
        )
        state = rotate_left(state, 27) * prime1 + prime4
        state = (state ^ state >> 33) * prime2
        state = (state ^ state >> 29) * prime3
        state ^= state >> 32
    return state.view(np.int64)


def _score_texts_with_head(
    head: HashArray, extractor: NgramExtractor, texts: pa.Array, languages: pa.Array
) -> pa.Array:
    keys, lengths = extractor.keys(texts, languages)
    keys = pa.array(keys).dictionary_encode()
    language, gram = extractor.unpack(np.asarray(keys.dictionary))
    key_indices = np.asarray(keys.indices)
    ends = np.cumsum(lengths)
    costs = head.find(hash_longs(language, gram))[key_indices]

    misses = np.flatnonzero(costs == _ABSENT)
    costs[misses] = 0
    text_gram_pairs, counts = np.unique(
        ends.searchsorted(misses, "right") << 32 | key_indices[misses],
        return_counts=True,
    )
    missed = pa.StructArray.from_arrays(
        [gram[text_gram_pairs & 0xFFFFFFFF], counts], ["gram", "times"]
    )
    missed_by_text = to_list_array(
        missed, np.bincount(text_gram_pairs >> 32, minlength=len(texts))
    )
    columns = [lengths, np.add.reduceat(costs, ends - lengths), missed_by_text]
    return pa.StructArray.from_arrays(columns, ["symbols", "cost", "missed"])


def _head_threshold(model: DataFrame, head_entries: int) -> float:
    """Return the lowest frequency bucket that fits in the head along with all higher buckets."""
    descending_window = Window.orderBy(desc("commonness"))
    head_buckets = (
        model.filter(col("commonness").isNotNull())
        .groupBy("commonness")
        .count()
        .withColumn("entries", F.sum("count").over(descending_window))
        .filter(col("entries") <= head_entries)
    )
    return head_buckets.agg(coalesce(F.min("commonness"), lit(math.inf))).first()[0]


def _gram_hash(gram: Column) -> Column:
    return xxhash64("language", gram)


def _context_hash(gram: Column) -> Column:
    """Hash the n-gram's context, negated to avoid colliding with the n-gram of the same bytes."""
    return xxhash64("language", -ngram_context(gram))


def _quantized_cost(probability: Column) -> Column:
    return rint(-log(probability) / COST_UNIT).cast("long")


def _shard_id(hash_value: Column, shard_count: int) -> Column:
    return pmod(hash_value, lit(shard_count))
