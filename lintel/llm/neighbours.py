"""Approximate nearest-neighbour search by cosine similarity, using multiprobe p-stable LSH.

On unit vectors, maximising cosine similarity is equivalent to minimising Euclidean distance, which
the hashes preserve. Each vector is shuffled to its cell in every hash table, and each query to the
cells it probes. Candidates in the probed buckets are ranked by exact cosine similarity, and the top
matches are merged across tables. Skewed cells are split into tiles, so no bucket is truncated.

The number of hashes and probes needed for a target recall depends on the data. Both are tuned on a
bounded sample of rows, whose exact neighbours are computed in one pass over all vectors.
"""

import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from lintel.llm.pstable import HashTables
from lintel.llm.tables import shuffle_partitions
from lintel.llm.tasks import to_list_array, to_matrix
from lintel.operators.lookup import Lookup
from lintel.workspace import checkpoint, checkpoint_with_metrics, create_summary_df

log = logging.getLogger(__name__)

_MATCH_COLUMNS = "query_id long, vec_id long, score double"
_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)

# Slot width, as a multiple of the 90th-percentile neighbour distance.
_SLOT_WIDTH = 2.5
_MIN_DISTANCE = 0.01
_MAX_HASHES = 64

# Bound per-task memory by limiting the similarities computed and the queries probed per batch.
_COSINE_BATCH_SIZE = 2**20
_QUERY_BATCH_SIZE = 256

# Matrix products round differently per row, so similarities this close to a tie are recomputed.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class SearchSettings:
    """Tuning targets and resource limits for the index.

    Tuning samples ``sample_rows`` vectors. It targets a bucket size of ``bucket_rows``, and uses
    larger buckets if ``max_probes`` per table cannot reach the target ``recall``. A tile holds at
    most roughly ``tile_rows`` vectors and the same number of queries.
    """

    recall: float = 0.98
    tables: int = 4
    sample_rows: int = 256
    bucket_rows: int = 128
    max_probes: int = 512
    tile_rows: int = 16_384
    seed: int = 42


@dataclass(frozen=True)
class _Vectors:
    """A batch of vectors, scaled by powers of two to keep squares finite and cosines unchanged."""

    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch, dimension: int) -> "_Vectors":
        values = to_matrix(rows["embedding"], dimension)
        values = np.ldexp(values, -np.frexp(np.abs(values).max(1, keepdims=True))[1])
        return cls(
            np.asarray(rows["vec_id"]), values, np.sqrt((values * values).sum(1))
        )

    def __getitem__(self, rows: np.ndarray | slice) -> "_Vectors":
        return _Vectors(self.ids[rows], self.values[rows], self.norms[rows])

    def units(self) -> np.ndarray:
        return self.values / self.norms[:, None]


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return each query's approximate ``k`` nearest vectors as ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The score is the exact
    cosine similarity in double precision, and ties go to the smaller id. A query never matches its
    own id, and gets fewer than ``k`` neighbours only if no more exist.

    Rows are dropped if the id or vector is null, or if the vector is zero, contains a null or
    non-finite value, or does not have the most common dimension. Rows sharing an id are treated as
    one item with their highest score. If either input is empty, the result is empty.
    """
    spark = vectors.sparkSession
    lengths = (
        _filter_valid_vectors(vectors)
        .groupBy(size("embedding").alias("length"))
        .count()
    )
    most_common = lengths.orderBy(desc("count"), "length").first()
    if most_common is None:
        return _merge_top_k(create_summary_df(spark, [], _MATCH_COLUMNS), k)
    dimension = most_common["length"]
    has_dimension = size("embedding") == dimension

    # Among duplicate vectors only the k smallest ids can match; keep one extra for a self-match.
    id_rank = dense_rank().over(Window.partitionBy("embedding").orderBy("vec_id"))
    ranked = (
        _filter_valid_vectors(vectors)
        .filter(has_dimension)
        .withColumn("number", id_rank)
    )
    indexed, metrics = checkpoint_with_metrics(
        ranked.filter(col("number") <= k + 1).drop("number").distinct(), rows=count("*")
    )
    tables, num_probes = _fit_index(indexed, metrics["rows"], dimension, k, settings)
    valid_queries = _filter_valid_vectors(queries).filter(has_dimension).distinct()
    matches = checkpoint(
        _search(valid_queries, indexed, tables, num_probes, k, settings.tile_rows)
    )

    # Outlier queries may get fewer than k matches. Fall back to a single-bucket exhaustive search.
    complete_ids = matches.filter(col("rank") == k).select(
        col("query_id").alias("vec_id")
    )
    incomplete_queries, metrics = checkpoint_with_metrics(
        valid_queries.join(complete_ids, "vec_id", "left_anti"), rows=count("*")
    )
    if not metrics["rows"]:
        return matches
    single_bucket = HashTables.draw(
        dimension, tables=1, hashes=0, width=1.0, seed=settings.seed
    )
    fallback_matches = _search(
        incomplete_queries, indexed, single_bucket, 1, k, settings.tile_rows
    )
    return _merge_top_k(matches.union(fallback_matches), k)


def _search(
    queries: DataFrame,
    indexed: DataFrame,
    tables: HashTables,
    num_probes: int,
    k: int,
    tile_rows: int,
) -> DataFrame:
    def rank_tile(query_rows: pa.Table, vector_rows: pa.Table) -> pa.Table:
        return _streaming_top_k(
            _rank_buckets(query_rows, vector_rows, tables.dimension, k), k
        )

    probes = checkpoint(_probe(queries, tables, num_probes))
    query_tiles, vector_tiles = _group_by_tile(
        probes, _assign_buckets(indexed, tables), tile_rows
    )
    return _merge_top_k(
        query_tiles.cogroup(vector_tiles).applyInArrow(rank_tile, _MATCH_COLUMNS), k
    )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    is_finite = forall(
        "embedding", lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    is_nonzero = exists("embedding", lambda value: value != 0)
    valid_rows = rows.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)
    return valid_rows.select(col("vec_id").cast("long"), "embedding")


def _fit_index(
    indexed: DataFrame, rows: int, dimension: int, k: int, settings: SearchSettings
) -> tuple[HashTables, int]:
    """Return hash tables and the probes per table needed to reach the target recall on a sample."""
    shuffled = indexed.orderBy(xxhash64(lit(settings.seed), "vec_id", "embedding"))
    sample = _Vectors.of(shuffled.limit(settings.sample_rows).toArrow(), dimension)
    queries, targets = _find_exact_neighbour_pairs(sample, indexed, k)
    distances = np.linalg.norm(queries - targets, axis=1)
    width = _SLOT_WIDTH * max(np.quantile(distances, 0.9), _MIN_DISTANCE)

    # Each extra hash scales bucket size by the probability that two unrelated rows share a slot.
    trial_table = HashTables.draw(dimension, 1, _MAX_HASHES, width, settings.seed)
    slots = np.floor(trial_table.places(0, sample.units()))
    collision_rate = np.clip(np.mean(slots == np.roll(slots, 1, 0)), 0.01, 0.95)

    def estimate_hashes(target_rows: int) -> int:
        return int(
            np.clip(
                math.ceil(math.log(target_rows / rows, collision_rate)), 0, _MAX_HASHES
            )
        )

    # With zero hashes a table is a single bucket, which meets any recall target.
    for num_hashes in range(estimate_hashes(settings.bucket_rows), -1, -1):
        tables = HashTables.draw(
            dimension, settings.tables, num_hashes, width, settings.seed
        )
        required_probes = np.sort(
            tables.probes_to_reach(queries, targets, settings.max_probes)
        )
        num_probes = required_probes[
            math.ceil(settings.recall * len(required_probes)) - 1
        ]
        if num_probes <= settings.max_probes:
            break
    log.info(
        "index of %d vectors: %d hashes, %d probes in each table",
        rows,
        num_hashes,
        num_probes,
    )
    return replace(tables, cell_hashes=estimate_hashes(settings.tile_rows)), int(
        num_probes
    )


def _find_exact_neighbour_pairs(
    sample: _Vectors, indexed: DataFrame, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return row-aligned unit vectors for the sampled queries and their exact neighbours."""
    dimension = sample.values.shape[1]

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        streams = (_rank(sample, _Vectors.of(batch, dimension), k) for batch in batches)
        yield from _streaming_top_k(
            (matches for stream in streams for matches in stream), k
        ).to_batches()

    nearest = _merge_top_k(indexed.mapInArrow(scan_partition, _MATCH_COLUMNS), k)
    grouped_pairs = indexed.join(broadcast(nearest), "vec_id").groupBy(
        "query_id", "vec_id"
    )
    pairs = grouped_pairs.agg(F.min("embedding").alias("embedding")).toArrow()
    if not len(pairs):
        return sample.units(), sample.units()
    query_idx = np.asarray(pc.index_in(pairs["query_id"], pa.array(sample.ids)))
    return sample[query_idx].units(), _Vectors.of(pairs, dimension).units()


def _assign_buckets(indexed: DataFrame, tables: HashTables) -> DataFrame:
    """Return one row per vector and hash ``table``, with its ``cell`` and ``bucket`` keys."""

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit_vectors = _Vectors.of(batch, tables.dimension).units()
            for table in range(len(tables)):
                key_cols = [
                    np.full(len(batch), table),
                    *tables.locate(table, unit_vectors),
                ]
                yield pa.record_batch(
                    [*batch.columns, *key_cols],
                    [*batch.column_names, "table", "cell", "bucket"],
                )

    return indexed.mapInArrow(
        hash_partition, f"{indexed.schema.toDDL()}, table long, cell long, bucket long"
    )


def _probe(queries: DataFrame, tables: HashTables, num_probes: int) -> DataFrame:
    """Return one row per query, ``table`` and probed ``cell``, listing the ``buckets`` to probe."""

    def probe_batch(batch: pa.RecordBatch, table: int) -> pa.RecordBatch:
        unit_vectors = _Vectors.of(batch, tables.dimension).units()
        cells, buckets = tables.probe(table, unit_vectors, num_probes)
        cell_order = cells.argsort(1, kind="stable")
        cells, buckets = (
            np.take_along_axis(keys, cell_order, 1) for keys in (cells, buckets)
        )
        is_new_cell = np.ones(cells.shape, bool)
        is_new_cell[:, 1:] = cells[:, 1:] != cells[:, :-1]
        query_idx, _ = is_new_cell.nonzero()
        bucket_lists = to_list_array(
            buckets.ravel(), np.diff(np.flatnonzero(is_new_cell), append=cells.size)
        )
        key_cols = [np.full(len(query_idx), table), cells[is_new_cell], bucket_lists]
        return pa.record_batch(
            [*batch.take(query_idx).columns, *key_cols],
            [*batch.column_names, "table", "cell", "buckets"],
        )

    def probe_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _QUERY_BATCH_SIZE):
                for table in range(len(tables)):
                    yield probe_batch(batch[start : start + _QUERY_BATCH_SIZE], table)

    return queries.mapInArrow(
        probe_partition,
        f"{queries.schema.toDDL()}, table long, cell long, buckets array<long>",
    )


def _group_by_tile(
    queries: DataFrame, vectors: DataFrame, tile_rows: int
) -> tuple[GroupedData, GroupedData]:
    """Salt and group both sides by tile, pairing each query and vector block within a cell."""
    cell_keys = ["table", "cell"]
    sides = {"visitor_block": queries, "resident_block": vectors}
    query_blocks, vector_blocks = (
        df.groupBy(*cell_keys).agg(ceil(count("*") / tile_rows).alias(block_col))
        for block_col, df in sides.items()
    )
    block_counts = Lookup.of(query_blocks.join(vector_blocks, cell_keys), cell_keys)
    num_partitions = shuffle_partitions(queries.sparkSession)
    tile_keys = [*cell_keys, *sides]

    def salt_and_group(salt_col: str, replica_col: str) -> GroupedData:
        return (
            block_counts.attach(sides[salt_col], "inner")
            .withColumn(salt_col, pmod(xxhash64("vec_id", "embedding"), col(salt_col)))
            .withColumn(replica_col, explode(sequence(lit(0), col(replica_col) - 1)))
            # Tile cost is queries times vectors, so AQE must not coalesce partitions by byte size.
            .repartition(num_partitions, *tile_keys)
            .groupBy(*tile_keys)
        )

    return salt_and_group("visitor_block", "resident_block"), salt_and_group(
        "resident_block", "visitor_block"
    )


def _rank_buckets(
    query_rows: pa.Table, vector_rows: pa.Table, dimension: int, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield the top matches in each bucket of a tile for the queries that probe it."""
    if not len(query_rows) or not len(vector_rows):
        return
    vector_rows = vector_rows.sort_by("bucket")
    bucket_lists = query_rows["buckets"].combine_chunks()
    queries = _Vectors.of(query_rows, dimension)
    vectors = _Vectors.of(vector_rows, dimension)
    vector_keys = np.asarray(vector_rows["bucket"])
    probe_keys = np.asarray(bucket_lists.flatten())
    order = probe_keys.argsort()
    probe_keys = probe_keys[order]
    query_idx = np.asarray(pc.list_parent_indices(bucket_lists))[order]

    def find_slice(bucket: int, sorted_keys: np.ndarray) -> slice:
        return slice(
            sorted_keys.searchsorted(bucket), sorted_keys.searchsorted(bucket, "right")
        )

    for bucket in np.intersect1d(vector_keys, probe_keys):
        yield from _rank(
            queries[query_idx[find_slice(bucket, probe_keys)]],
            vectors[find_slice(bucket, vector_keys)],
            k,
        )


def _rank(queries: _Vectors, vectors: _Vectors, k: int) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``k`` vectors, including ties, with exact cosine similarities."""
    unit_vectors = vectors.units()
    batch_size = max(_COSINE_BATCH_SIZE // len(vectors.ids), 1)
    kth = -min(k, len(vectors.ids))
    for start in range(0, len(queries.ids), batch_size):
        batch = queries[start : start + batch_size]
        is_not_self = batch.ids[:, None] != vectors.ids
        cosines = np.where(is_not_self, batch.units() @ unit_vectors.T, -np.inf)
        threshold = np.partition(cosines, kth, 1)[:, kth, None] - _ROUNDING_TOLERANCE
        query_idx, vector_idx = (is_not_self & (cosines >= threshold)).nonzero()
        left = batch[query_idx]
        right = vectors[vector_idx]
        exact_scores = (left.values * right.values).sum(1) / (left.norms * right.norms)
        yield pa.record_batch([left.ids, right.ids, exact_scores], _MATCH_SCHEMA)


def _streaming_top_k(matches: Iterable[pa.RecordBatch], k: int) -> pa.Table:
    """Return each query's top ``k`` matches from a stream, pruning periodically to limit memory."""

    def prune(batches: list[pa.RecordBatch]) -> pa.Table:
        pairs = pa.Table.from_batches(batches, _MATCH_SCHEMA).group_by(
            ["query_id", "vec_id"], use_threads=False
        )
        deduplicated = pairs.aggregate([("score", "max")]).rename_columns(
            {"score_max": "score"}
        )
        deduplicated = deduplicated.sort_by(
            [
                ("query_id", "ascending"),
                ("score", "descending"),
                ("vec_id", "ascending"),
            ]
        )
        query_ids = np.asarray(deduplicated["query_id"])
        return deduplicated.filter(
            np.arange(len(query_ids)) - query_ids.searchsorted(query_ids) < k
        )

    buffer, rows_since_prune = [], 0
    for batch in matches:
        buffer.append(batch)
        rows_since_prune += len(batch)
        if rows_since_prune >= _COSINE_BATCH_SIZE // 2:
            buffer = prune(buffer).to_batches()
            rows_since_prune = 0
    return prune(buffer)


def _merge_top_k(matches: DataFrame, k: int) -> DataFrame:
    """Deduplicate matches across hash tables and rank the top ``k`` for each query."""
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        matches.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )
