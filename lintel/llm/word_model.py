"""Modified Kneser-Ney word bigram model, capturing word order that short byte n-grams miss.

Each word is identified by the XXH64 hash of its bytes, seeded by language. The empty word marks the
start and end of each text. All bigrams are counted and the counts stay in distributed tables, so
vocabulary size is unbounded.

Most bigrams occur once, so one row per bigram would be many times larger than the corpus. Instead,
texts are stored in blocks, and each row packs all of a block's values for one group. A language's
words are hash-partitioned into shards, and its bigrams into cells keyed by the shards of both
words, which spreads the bigrams of a very frequent word over many cells to limit skew.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    exp,
    lit,
    monotonically_increasing_id,
    posexplode,
    sqrt,
    xxhash64,
)
from xxhash import xxh64_intdigest

from lintel.llm.kneser_ney import estimate_discounts
from lintel.llm.shards import open_file, write_file
from lintel.llm.tasks import (
    to_list_array,
    or_empty,
    pack_numbers,
    slice_by_size,
    unpack_numbers,
)
from lintel.llm.words import Words
from lintel.operators.lookup import lookup_join
from lintel.sources import files
from lintel.workspace import checkpoint, get_checkpoint_dir, short_lived_shuffles

# Text buffered per task and target bigrams per cell. These affect partitioning only, not results.
HELD_TEXT_BYTES = 12 * 2**20
CELL_PAIRS = 2_000_000

# Discounts are estimated from bigrams seen up to four times; higher counts share one bucket.
_COMMON = 5

_WORDS = "language long, block long, shard long, data binary"
_PAIRS = "language long, block long, word_shard long, context_shard long, data binary"
_COUNTED = f"{_PAIRS}, shard long, tally array<long>"
_SCORED = "digest long, pairs long, ordered double, unordered double, squares double"


def compute_word_perplexities(texts: DataFrame) -> DataFrame:
    """Compute each text's perplexity under a word model trained on ``texts``.

    The input columns are ``digest`` (long), ``lang`` and ``text`` (strings). For each ``digest``,
    ``word_perplexity`` is the bigram perplexity and ``unordered_perplexity`` is the unigram
    perplexity. Scoring is leave-one-out: each bigram is removed from its context's counts so it
    cannot inflate its own probability. ``error`` is the standard error of the log ratio of the two
    perplexities. Null text is treated as empty.

    The result is computed eagerly, and intermediate tables are deleted.
    """
    spark = texts.sparkSession
    texts = texts.select(
        "digest", xxhash64("lang").alias("language"), or_empty("text").alias("text")
    )
    with short_lived_shuffles(spark), files.scratch_folder(
        spark, get_checkpoint_dir(spark)
    ) as scratch:
        folder = files.qualify_path(spark, scratch)
        words, num_partitions = _assign_word_ids(texts, folder)
        counts = _count_bigrams(words, folder, num_partitions)
        totals = (
            words.unionByName(
                counts.filter(col("shard").isNotNull()).select(*words.columns)
            )
            .repartition(num_partitions, "language", "shard")
            .groupBy("language", "shard")
            .applyInArrow(_add_shard_totals, _WORDS)
        )
        scores = _score_texts(
            _materialize_to_parquet(totals, f"{folder}/totals"),
            counts,
            folder,
            num_partitions,
        )
        num_bigrams = F.sum("pairs")
        return checkpoint(
            scores.groupBy("digest").agg(
                exp(-F.sum("ordered") / num_bigrams).alias("word_perplexity"),
                exp(-F.sum("unordered") / num_bigrams).alias("unordered_perplexity"),
                (sqrt(F.sum("squares")) / num_bigrams).alias("error"),
            )
        )


def _materialize_to_parquet(table: DataFrame, path: str) -> DataFrame:
    """Write ``table`` to Parquet and read it back. Rows are wide, so row groups hold only a few."""
    options = {"parquet.block.size": 2**23, "parquet.page.size.row.check.min": 1}
    table.write.options(**options).option("parquet.enable.dictionary", False).parquet(
        path
    )
    return table.sparkSession.read.schema(table.schema).parquet(path)


def _assign_word_ids(texts: DataFrame, folder: str) -> tuple[DataFrame, int]:
    """Write the blocks and return their word IDs per shard, plus the shuffle partition count."""
    spark = texts.sparkSession
    blocks = texts.withColumn("row", monotonically_increasing_id()).mapInArrow(
        partial(_store_blocks, folder),
        "language long, block long, pairs long, hashes binary",
    )
    with files.scratch_folder(spark, get_checkpoint_dir(spark)) as scratch:
        blocks = _materialize_to_parquet(blocks, f"{scratch}/hashes")
        num_cells = F.sum("pairs") / CELL_PAIRS
        num_partitions = max(
            int(blocks.agg(num_cells).first()[0] or 0),
            spark.sparkContext.defaultParallelism,
        )
        shard_counts = blocks.groupBy("language").agg(
            ceil(sqrt(num_cells)).alias("shards")
        )
        word_ids = (
            lookup_join(blocks, shard_counts, ["language"])
            .mapInArrow(_partition_hashes, _WORDS)
            .repartition(num_partitions, "language", "shard")
            .groupBy("language", "shard")
            .applyInArrow(_assign_shard_word_ids, _WORDS)
        )
        return _materialize_to_parquet(word_ids, f"{folder}/words"), num_partitions


def _count_bigrams(words: DataFrame, folder: str, num_partitions: int) -> DataFrame:
    """Apply :func:`_count_cell_bigrams` to every cell and materialize the result."""
    counts = (
        words.repartition(num_partitions, "block")
        .groupBy("block")
        .applyInArrow(lambda rows: _partition_bigrams(folder, rows), _PAIRS)
        .repartition(num_partitions, "language", "word_shard", "context_shard")
        .groupBy("language", "word_shard", "context_shard")
        .applyInArrow(_count_cell_bigrams, _COUNTED)
    )
    return _materialize_to_parquet(counts, f"{folder}/counted")


def _score_texts(
    totals: DataFrame, counts: DataFrame, folder: str, num_partitions: int
) -> DataFrame:
    """Group word totals and bigram counts by block, and score each block's texts."""
    count_of_counts = counts.select(
        "language", posexplode("tally").alias("count", "pairs")
    )
    discounts = estimate_discounts(
        count_of_counts.withColumn("length", lit(2)), col("pairs")
    )
    sizes = count_of_counts.groupBy("language").agg(F.sum("pairs").alias("pairs"))
    block_counts = counts.filter(col("block").isNotNull()).drop("tally")
    block_stats = totals.unionByName(block_counts, allowMissingColumns=True)
    return (
        lookup_join(
            block_stats, discounts.drop("length").join(sizes, "language"), ["language"]
        )
        .repartition(num_partitions, "block")
        .groupBy("block")
        .applyInArrow(lambda rows: _score_block(folder, rows), _SCORED)
    )


def _store_blocks(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Buffer texts by language, flushing the largest buffer as a block when over the size limit."""
    buffers, sizes = defaultdict(list), Counter()
    for batch in batches:
        for chunk in (
            batch[rows] for rows in slice_by_size(pc.binary_length(batch["text"]))
        ):
            for language in pc.unique(chunk["language"]).to_pylist():
                buffers[language].append(
                    chunk.filter(pc.equal(chunk["language"], language))
                )
                sizes[language] += buffers[language][-1].nbytes
            while sizes.total() > HELD_TEXT_BYTES:
                largest = max(sizes, key=sizes.get)
                del sizes[largest]
                yield _store_block(folder, pa.concat_batches(buffers.pop(largest)))
    for chunks in buffers.values():
        yield _store_block(folder, pa.concat_batches(chunks))


def _store_block(folder: str, texts: pa.RecordBatch) -> pa.RecordBatch:
    """Write texts of one language, encoded as indices into their sorted word ``hashes``."""
    words = Words(texts["text"])
    language = texts["language"][0].as_py()
    vocab = [*np.asarray(words.distinct.cast(pa.large_binary())), b""]
    seed = language % 2**64
    hashes = np.array([xxh64_intdigest(word, seed) for word in vocab], np.uint64)
    hashes, indices = np.unique(hashes, return_inverse=True)
    lengths = words.count()
    indices = indices.astype(np.int32)[
        np.insert(words.index, np.cumsum(lengths), len(vocab) - 1)
    ]

    stream = pa.BufferOutputStream()
    pq.write_table(
        pa.table(
            {"digest": texts["digest"], "places": to_list_array(indices, lengths + 1)}
        ),
        stream,
        compression="zstd",
        use_dictionary=False,
        column_encoding="BYTE_STREAM_SPLIT",
    )
    # Blocks are content-addressed, so a retried task never overwrites one with different data.
    content = stream.getvalue().to_pybytes()
    block = xxh64_intdigest(content, texts["row"][0].as_py()) >> 1
    write_file(f"{folder}/blocks", f"{block}.parquet", content)
    row = {
        "language": language,
        "block": block,
        "pairs": len(indices),
        "hashes": hashes.tobytes(),
    }
    return pa.RecordBatch.from_pylist([row])


def _partition_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            hashes = np.frombuffer(row["hashes"], np.uint64)
            block_key = {"language": row["language"], "block": row["block"]}
            runs = _iter_runs((hashes >> 32) * row["shards"] >> 32)
            yield pa.RecordBatch.from_pylist(
                [
                    block_key | {"shard": shard, "data": hashes[run].tobytes()}
                    for shard, run in runs
                ]
            )


def _assign_shard_word_ids(rows: pa.Table) -> pa.Table:
    """Replace hashes with word IDs. Words that occur in the most blocks get the lowest IDs."""
    parts = [np.frombuffer(data.as_buffer(), np.uint64) for data in rows["data"]]
    codes = np.asarray(pa.array(np.concatenate(parts)).dictionary_encode().indices)
    word_ids = (-np.bincount(codes)).argsort().argsort()
    return _with_data(
        rows, [pack_numbers(word_ids[idx]) for idx in _split_like(codes, parts)]
    )


class _Block:
    """A block loaded from storage, with its ``word_ids`` for each of the sorted ``shards``.

    ``keys`` has one entry per bigram occurrence. Sorting the keys groups them by cell.
    """

    def __init__(
        self,
        folder: str,
        block: int,
        shards: pa.ChunkedArray,
        word_ids: list[np.ndarray],
    ) -> None:
        with open_file(f"{folder}/blocks", f"{block}.parquet") as stream:
            self.texts = pq.ParquetFile(stream).read(use_threads=False)
        self.shard = np.repeat(np.asarray(shards), [len(part) for part in word_ids])
        self.number = np.concatenate(word_ids)
        self._order = np.lexsort([self.number, self.shard])
        self._shape = self.shard[-1] + 1, len(self.shard), len(self.shard)
        word = self._order.argsort()[np.asarray(pc.list_flatten(self.texts["places"]))]
        self.keys = np.ravel_multi_index(
            [self.shard[word], np.roll(word, 1), word], self._shape
        )

    def places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of each key's context and word in the block's vocabulary."""
        vocab_size = len(self._order)
        return (
            self._order[keys // vocab_size % vocab_size],
            self._order[keys % vocab_size],
        )


def _partition_bigrams(folder: str, words: pa.Table) -> pa.Table:
    """Pack a block's distinct bigrams by cell as delta-encoded context IDs, word IDs and counts."""
    words = words.sort_by("shard")
    (block_key,) = words.select(["language", "block"])[:1].to_pylist()
    word_ids = [part[0] for part in _unpack_data(words)]
    block = _Block(folder, block_key["block"], words["shard"], word_ids)
    keys, counts = np.unique(block.keys, return_counts=True)
    context, word = block.places(keys)
    rows = []
    for cell, run in _iter_runs(block.shard[word] << 32 | block.shard[context]):
        context_deltas = np.diff(block.number[context[run]], prepend=0)
        data = pack_numbers(context_deltas, block.number[word[run]], counts[run])
        cell_key = {"word_shard": cell >> 32, "context_shard": cell & 0xFFFFFFFF}
        rows.append(block_key | cell_key | {"data": data})
    return pa.Table.from_pylist(rows)


def _count_cell_bigrams(rows: pa.Table) -> pa.Table:
    """Count the bigrams in one cell and return three kinds of row.

    ``block`` rows hold the corpus-wide counts of each block's bigrams. The two ``shard`` rows hold
    the cell's partial context and word totals for :func:`_add_shard_totals`. The ``tally`` row
    holds the number of distinct bigrams with each count.
    """
    keys, partial_counts = [], []
    for context_deltas, words, block_counts in _unpack_data(rows):
        keys.append(context_deltas.cumsum() << 32 | words)
        partial_counts.append(block_counts.astype(float))
    bigrams, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    counts = np.bincount(inverse, np.concatenate(partial_counts)).astype(np.int64)
    block_rows = _with_data(
        rows, [pack_numbers(counts[idx]) for idx in _split_like(inverse, keys)]
    )

    contexts, starts = np.unique(bigrams >> 32, return_index=True)
    stats = counts, counts == 1, counts == 2, counts > 2
    sums = [np.add.reduceat(stat, starts, dtype=np.int64) for stat in stats]
    context_totals = pack_numbers(np.diff(contexts, prepend=0), *sums, 0)
    words, continuation_counts = np.unique(bigrams & 0xFFFFFFFF, return_counts=True)
    word_totals = pack_numbers(
        np.diff(words, prepend=0), 0, 0, 0, 0, continuation_counts
    )
    summaries = {
        "language": [rows["language"][0].as_py()] * 3,
        "shard": [
            rows["context_shard"][0].as_py(),
            rows["word_shard"][0].as_py(),
            None,
        ],
        "data": [context_totals, word_totals, None],
        "tally": [None, None, np.bincount(np.minimum(counts, _COMMON))],
    }
    return pa.concat_tables(
        [block_rows, pa.table(summaries)], promote_options="default"
    )


def _add_shard_totals(rows: pa.Table) -> pa.Table:
    """Attach five corpus-wide totals to every word ID in each block.

    The totals are the word's frequency, the number of distinct words that follow it once, twice
    and more than twice, and its continuation count (the number of distinct preceding words).
    """
    blocks, cells = (
        rows.filter(pred(rows["block"])) for pred in (pc.is_valid, pc.is_null)
    )
    totals = np.zeros(
        (5, max(part.max() for part in _unpack_data(blocks)) + 1), np.int64
    )
    for part in _unpack_data(cells):
        totals[:, part[0].cumsum()] += part[1:]
    return _with_data(
        blocks, [pack_numbers(ids, *totals[:, ids]) for (ids,) in _unpack_data(blocks)]
    )


def _score_block(folder: str, rows: pa.Table) -> pa.Table:
    """Sum each text's log probabilities and the squared deviations of their differences."""
    words = rows.filter(pc.is_valid(rows["shard"])).sort_by("shard")
    cells = rows.filter(pc.is_null(rows["shard"]))
    cells = cells.sort_by([("word_shard", "ascending"), ("context_shard", "ascending")])
    totals = list(_unpack_data(words))
    block = _Block(
        folder, rows["block"][0].as_py(), words["shard"], [part[0] for part in totals]
    )
    _, freq, *successors, predecessors = np.hstack(totals)
    keys, inverse = np.unique(block.keys, return_inverse=True)
    context, word = block.places(keys)
    (count,) = np.hstack(list(_unpack_data(cells)))

    discounts = np.array([0.0, *rows["discounts"][0].as_py()])
    unigram_prob = predecessors[word] / rows["pairs"][0].as_py()
    context_count = freq[context] - 1
    held_out_discount = discounts.take(count - 1, mode="clip")
    discount_mass = sum(
        discount * n for discount, n in zip(discounts[1:], successors, strict=True)
    )
    backoff = (
        discount_mass[context] - discounts.take(count, mode="clip") + held_out_discount
    )
    mass = count - 1 - held_out_discount + backoff * unigram_prob
    bigram_prob = np.divide(
        mass, context_count, out=unigram_prob.copy(), where=context_count > 0
    )

    lengths = np.asarray(pc.list_value_length(block.texts["places"]), np.int64)
    sum_by_text = partial(np.add.reduceat, indices=np.cumsum(lengths) - lengths)
    bigram_log_prob = np.log(bigram_prob)[inverse]
    unigram_log_prob = np.log(unigram_prob)[inverse]
    deviations = unigram_log_prob - bigram_log_prob
    deviations -= np.repeat(sum_by_text(deviations) / lengths, lengths)
    return pa.table(
        {
            "digest": block.texts["digest"],
            "pairs": lengths,
            "ordered": sum_by_text(bigram_log_prob),
            "unordered": sum_by_text(unigram_log_prob),
            "squares": sum_by_text(deviations**2),
        }
    )


def _iter_runs(rising: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Iterate over ``(value, slice)`` for each run of equal values in a sorted array."""
    starts = [0, *(np.flatnonzero(np.diff(rising)) + 1)]
    return zip(
        rising[starts].tolist(), map(slice, starts, [*starts[1:], None]), strict=True
    )


def _split_like(values: np.ndarray, parts: list[np.ndarray]) -> list[np.ndarray]:
    return np.split(values, np.cumsum([len(part) for part in parts])[:-1])


def _unpack_data(rows: pa.Table) -> Iterator[np.ndarray]:
    return (unpack_numbers(data.as_py()) for data in rows["data"])


def _with_data(rows: pa.Table, data: list[bytes]) -> pa.Table:
    return rows.drop_columns("data").append_column("data", pa.array(data))
