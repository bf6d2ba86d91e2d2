"""Training data for boosting: binned once, cached in blocks, and shared across models.

Boosting makes a short pass over the same rows for every level of every tree. Query planning would
cost more than the pass itself, so this is the only place where the library uses an RDD.
"""

import gc
import math
import pickle
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import astuple
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, Row

from lintel.models.binning import Bins, coalesce_batches, value_matrix
from lintel.models.histograms import HistogramRequest, Tree, sum_histograms

# In residuals (rows times models): the minimum that justifies a task, and the maximum per block.
MIN_TASK_RESIDUALS = 100_000
MAX_BLOCK_RESIDUALS = 1_000_000

# Tasks process one block at a time, so this only limits the size of a cached partition.
MAX_TASK_BLOCKS = 24

ROUNDS_PER_CHECKPOINT = 10

# Above this many partitions, aggregate with treeReduce, at the cost of a shuffle in every pass.
MAX_GATHERED_SUMS = 48

# Block layout: bin codes, fold IDs, then one residual array per model.
_Block = tuple[np.ndarray, ...]
_PACKED = ["codes", "folds", "labels"]


class _BlockOperations:
    """Executor-side block operations. Trees are passed as tuples to avoid serializing their code."""

    def __init__(self, bins: Bins) -> None:
        self._bins = bins

    def __setstate__(self, state: dict) -> None:
        vars(self).update(state)
        _freeze_worker_gc()

    def histograms(self, block: _Block, requests: Sequence[tuple]) -> np.ndarray:
        decoded = [
            HistogramRequest(run, fold, Tree(*tree), nodes)
            for run, fold, tree, nodes in requests
        ]
        return sum_histograms(self._bins, decoded, *block[:2], block[2:])

    def subtract(self, block: _Block, trees: Mapping[int, tuple]) -> _Block:
        codes, folds, *residuals = block
        for run, arrays in trees.items():
            tree = Tree(*arrays)
            leaves = tree.leaves(codes, self._bins.numeric)
            residuals[run] = residuals[run] - tree.value.take(leaves)
        return codes, folds, *residuals


def _freeze_worker_gc() -> None:
    """Exclude already loaded objects from cyclic garbage collection, once per worker process.

    Workers run the garbage collector after every task, and scanning all imported modules can take
    longer than the pass itself. Frozen objects are still freed by reference counting.
    """
    if not gc.get_freeze_count():
        gc.collect()
        gc.freeze()


class _PickleByValue:
    """Wrapper that includes an object's code in a broadcast, so it is not resent on every pass."""

    def __init__(self, value: object) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


class BoostingRows:
    """Caches ``count`` rows of features, fold and label, tracking one residual per base score."""

    def __init__(
        self, rows: DataFrame, count: int, bins: Bins, base_scores: Sequence[float]
    ) -> None:
        rows_per_block = max(
            MAX_BLOCK_RESIDUALS // max(len(base_scores), len(rows.columns)), 1
        )
        num_cores = rows.sparkSession.sparkContext.defaultParallelism
        target_parallelism = min(
            count * len(base_scores) / MIN_TASK_RESIDUALS, num_cores
        )
        num_partitions = math.ceil(
            max(target_parallelism, count / rows_per_block / MAX_TASK_BLOCKS)
        )
        if num_partitions > num_cores:
            num_partitions += -num_partitions % num_cores
        code_dtype = np.min_scalar_type(max(map(len, bins.thresholds)))

        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in coalesce_batches(batches, rows_per_block * 3 // 4):
                for start in range(0, len(batch), rows_per_block):
                    matrix = value_matrix(batch.slice(start, rows_per_block).columns)
                    codes = bins.codes(matrix[:-2])
                    folds = matrix[-2].astype(np.int8)
                    arrays = codes.astype(code_dtype), folds, matrix[-1]
                    yield pa.record_batch([[arr.tobytes()] for arr in arrays], _PACKED)

        def init_block(packed: Row) -> _Block:
            folds = np.frombuffer(packed.folds, np.int8)
            labels = np.frombuffer(packed.labels)
            codes = np.frombuffer(packed.codes, code_dtype).reshape(-1, len(folds))
            return codes, folds, *(labels - base for base in base_scores)

        schema = ", ".join(f"{name} binary" for name in _PACKED)
        blocks = (
            rows.repartition(num_partitions)
            .mapInArrow(pack_blocks, schema)
            .rdd.map(init_block)
        )
        self._steps = blocks.context.broadcast(_PickleByValue(_BlockOperations(bins)))
        self._rounds = 0
        self._block_arrays = 2 + len(base_scores)
        self._cached: list[RDD] = []
        self._cache(blocks)

    def histograms(self, requests: Sequence[HistogramRequest]) -> list[np.ndarray]:
        """Compute the requested histograms for all models in one pass."""
        ops = self._steps
        request_tuples = [astuple(req) for req in requests]
        totals = self._total(lambda block: ops.value.histograms(block, request_tuples))
        return np.hsplit(
            totals, np.cumsum([len(req.nodes) for req in requests[:-1]], dtype=int)
        )

    def squared_errors(self, num_folds: int) -> np.ndarray:
        """Return the sum of squared residuals for each model and fold."""
        return self._total(
            lambda block: np.array(
                [np.bincount(block[1], resid**2, num_folds) for resid in block[2:]]
            )
        )

    def subtract(self, trees: Mapping[int, Tree]) -> None:
        """Subtract each new tree's predictions from its model's residuals during the next pass.

        A reliable checkpoint every few rounds limits recomputation if an executor is lost.
        """
        ops = self._steps
        tree_tuples = {run: astuple(tree) for run, tree in trees.items()}
        self._cache(
            self._blocks().map(lambda block: ops.value.subtract(block, tree_tuples))
        )
        self._rounds += 1
        if self._rounds % ROUNDS_PER_CHECKPOINT == 0:
            self._cached[-1].checkpoint()

    def close(self) -> None:
        """Unpersist the cached blocks."""
        while self._cached:
            self._cached.pop().unpersist()

    def _cache(self, blocks: RDD) -> None:
        """Persist each array as a separate record, since tasks read small records much faster."""
        self._cached.append(blocks.flatMap(tuple).persist(StorageLevel.MEMORY_AND_DISK))

    def _blocks(self) -> RDD:
        arrays_per_block = self._block_arrays
        return self._cached[-1].mapPartitions(
            lambda arrays: batched(arrays, arrays_per_block)
        )

    def _total(self, aggregate_block: Callable[[_Block], np.ndarray]) -> np.ndarray:
        partial_sums = self._blocks().map(aggregate_block)
        reduce_on_driver = partial_sums.getNumPartitions() <= MAX_GATHERED_SUMS
        total = (
            partial_sums.reduce(np.add)
            if reduce_on_driver
            else partial_sums.treeReduce(np.add)
        )
        while len(self._cached) > 1:
            self._cached.pop(0).unpersist()
        return total
