"""A random forest of deep regression trees that is trained and stored as a table.

Two hundred trees of depth 20 have tens of millions of nodes. MLlib keeps them all in one process
and shuffles a histogram for each, so it does not scale to a forest of that size. This version
follows PLANET (Panda et al., 2009): large nodes are split by aggregation (see ``crown``), and a
subtree is assigned to a task only once its rows are known to fit (see ``subtrees``). Both use the
same split rule, so the forest depends only on the data and the seed. Nodes are stored as rows of a
Parquet table that is never fully loaded into a single process.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, lit, struct, xxhash64

from lintel.models.binning import LEAF, coalesce_batches, learn_bins, value_matrix
from lintel.models.crown import grow_trees
from lintel.models.inputs import FeatureSpec
from lintel.models.subtrees import NODE_SCHEMA, SplitRule, find_leaf_indices
from lintel.sources import files
from lintel.sources.tables import write_table
from lintel.sources.task_files import resolve_arrow_path
from lintel.workspace import checkpoint_with_metrics

# A scoring task holds one full tree in memory; this depth limits it to eight million nodes.
MAX_DEPTH = 22

DRAWS_PER_TASK = 1_000_000
TASKS_PER_CORE = 50

# Scoring this many rows with a tree costs more than loading even the largest tree.
SCORING_BLOCK_ROWS = 1_000_000

# Above this node count, loading the forest in every task costs more than repartitioning the rows.
MAX_NODES_IN_PLACE = 1_000_000

# Labels are quantized to this many bits over their range, or fewer if their sum could overflow.
_LABEL_BITS = 36
_SUM_BITS = 60


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. Every split considers all features at their bin edges."""

    trees: int = 200
    max_depth: int = 20
    seed: int = 42
    bins: int = 1024

    def __post_init__(self) -> None:
        if self.trees < 1 or not 0 <= self.max_depth <= MAX_DEPTH:
            raise ValueError(
                f"a forest needs a tree, and a depth from 0 to {MAX_DEPTH}"
            )


@dataclass(frozen=True)
class Forest:
    """A fitted forest: its node table and the input columns that its feature indices refer to."""

    nodes: DataFrame
    node_count: int
    inputs: FeatureSpec
    settings: ForestSettings

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Forest":
        """Load the forest that :func:`fit_forest` saved at ``path``."""
        metadata = files.read_json(spark, f"{path}/model.json")
        node_paths = [f"{path}/{name}" for name in metadata["node_counts"]]
        return cls(
            spark.read.schema(NODE_SCHEMA).parquet(*node_paths),
            sum(metadata["node_counts"].values()),
            FeatureSpec(**metadata["inputs"]),
            ForestSettings(**metadata["settings"]),
        )

    def estimate(self, rows: DataFrame, output: str) -> DataFrame:
        """Add the mean of the tree predictions as ``output``, or null if any feature is null.

        Each task loads the trees one at a time to score a large block of its rows, so nodes are
        never shuffled. For a large forest the rows are first repartitioned to one task per core:
        fewer partitions would leave cores idle, and each extra one would reload the forest.
        ``rows`` may be a streaming DataFrame.
        """
        if self.node_count > MAX_NODES_IN_PLACE:
            rows = rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)
        paths = sorted(self.nodes.inputFiles())
        num_numeric = len(self.inputs.numeric)

        def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for block in coalesce_batches(
                map(pa.RecordBatch.from_struct_array, batches), SCORING_BLOCK_ROWS
            ):
                values = value_matrix(block.columns)
                has_null = np.isnan(values).any(axis=0)
                yield pa.array(
                    _average_tree_predictions(paths, values, num_numeric), mask=has_null
                )

        # Mark the UDF nondeterministic so the optimizer does not rerun it in each filter on it.
        predict_udf = arrow_udf(predict_batches, "double").asNondeterministic()
        return rows.withColumn(output, predict_udf(struct(*self.inputs.columns)))

    def importances(self) -> dict[str, float]:
        """Return each feature's share of a tree's total gain, averaged over trees with splits."""
        splits = self.nodes.filter(col("feature") != LEAF)
        gains = splits.groupBy("tree", "feature").agg(F.sum("gain").alias("gain"))
        share = col("gain") / F.sum("gain").over(Window.partitionBy("tree"))
        sums = dict(
            gains.withColumn("share", share).groupBy("feature").sum("share").collect()
        )
        num_trees = sum(sums.values()) or 1
        return {
            name: sums.get(i, 0.0) / num_trees
            for i, name in enumerate(self.inputs.columns)
        }


def fit_forest(
    train: DataFrame,
    inputs: FeatureSpec,
    label: str,
    path: str,
    settings: ForestSettings = ForestSettings(),
) -> Forest:
    """Train a forest and save it at ``path``. The training rows must not contain nulls.

    Each tree shuffles its own bootstrap sample to its subtrees. For large tables, trees are trained
    in batches so that shuffle data does not fill the cluster's disks.
    """
    spark = train.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    points, stats = checkpoint_with_metrics(
        train.groupBy(*inputs.columns, col(label).cast("double").alias("label"))
        .count()
        .repartition(num_cores, *inputs.columns, "label")
        .withColumn(
            "fingerprint", xxhash64(*inputs.columns, "label", lit(settings.seed))
        ),
        points=count("*"),
        rows=F.sum("count"),
        lowest=F.min("label"),
        highest=F.max("label"),
    )
    if not stats["points"]:
        raise ValueError("a forest needs at least one training row")
    quantization_steps = 2 ** min(_LABEL_BITS, _SUM_BITS - stats["rows"].bit_length())
    rule = SplitRule(
        learn_bins(train, inputs, settings.bins),
        settings.max_depth,
        settings.seed,
        stats["lowest"],
        (stats["highest"] - stats["lowest"]) / quantization_steps or 1.0,
    )

    trees_per_batch = max(
        num_cores * TASKS_PER_CORE * DRAWS_PER_TASK // stats["points"], 1
    )
    node_counts = {}
    for start in range(0, settings.trees, trees_per_batch):
        trees = range(settings.trees)[start : start + trees_per_batch]
        num_tasks = max(
            math.ceil(stats["points"] * len(trees) / DRAWS_PER_TASK), num_cores
        )
        nodes_df = grow_trees(points, trees, rule, num_tasks)
        partitioned_df = nodes_df.repartitionById(min(num_tasks, len(trees)), "tree")
        sorted_df = partitioned_df.sortWithinPartitions("tree", "node")
        node_counts[f"nodes_{start}"] = write_table(
            sorted_df, f"{path}/nodes_{start}"
        ).row_count

    metadata = {
        "node_counts": node_counts,
        "inputs": asdict(inputs),
        "settings": asdict(settings),
    }
    files.write_json(spark, f"{path}/model.json", metadata)
    return Forest.load(spark, path)


def _average_tree_predictions(
    paths: Sequence[str], values: np.ndarray, numeric: int
) -> np.ndarray:
    """Average the tree predictions, sorting rows by their first-tree leaf for cache locality."""
    total = np.zeros(values.shape[1])
    order = None
    num_trees = 0
    for *splits, node_values in _load_trees(paths):
        if order is None:
            order = find_leaf_indices(values, *splits, numeric).argsort()
            values = values.T.take(order, axis=0).T
        total += node_values.take(find_leaf_indices(values, *splits, numeric))
        num_trees += 1
    return total[order.argsort()] / num_trees


def _load_trees(paths: Sequence[str]) -> Iterator[list[np.ndarray]]:
    """Yield the node, feature, threshold and value arrays of each tree."""
    columns = ["node", "feature", "threshold", "value"]

    def iter_tree_chunks() -> Iterator[pa.RecordBatch]:
        for path in paths:
            file_system, location = resolve_arrow_path(path)
            with file_system.open_input_file(location) as stream:
                for batch in pq.ParquetFile(stream).iter_batches(
                    columns=["tree", *columns], use_threads=False
                ):
                    tree_starts = np.flatnonzero(
                        np.diff(batch["tree"].to_numpy(), prepend=-1)
                    )
                    for start, end in pairwise([*tree_starts, len(batch)]):
                        yield batch[start:end]

    for _, chunks in groupby(
        iter_tree_chunks(), lambda chunk: chunk["tree"][0].as_py()
    ):
        tree = pa.concat_batches(chunks)
        yield [tree[name].to_numpy() for name in columns]
