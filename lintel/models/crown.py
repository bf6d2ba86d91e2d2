"""Distributed training of a forest's top levels, whose nodes have too many rows for one task.

All trees share the same training partitions. For each level, a task derives each tree's bootstrap
sample from its block of rows, routes it through the existing splits and builds a histogram for
every open node. Only those histograms are shuffled. Rows are shuffled just once, as packed bin
codes, when the top levels are complete and the subtrees are assigned to tasks.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lintel.models.binning import (
    LEAF,
    goes_left,
    coalesce_batches,
    iter_leaf_masks,
    value_matrix,
)
from lintel.models.bootstrap import Bootstrap
from lintel.models.histograms import feature_offsets
from lintel.models.subtrees import NODE_SCHEMA, SplitRule

# Controls only whether a node is grown in one task or distributed; it never affects the split.
MAX_BRANCH_ROWS = 250_000

# A block stores features only as bin codes, and emits one histogram per open node.
BLOCK_ROWS = 1_000_000


@dataclass(frozen=True)
class _TopNode:
    """A split or leaf in a tree's top levels. Open leaves are processed in the next data pass."""

    feature: int = LEAF
    code: int = 0
    is_open: bool = False


# Tree ID -> node ID -> node.
_TopNodesByTree = dict[int, dict[int, _TopNode]]


def grow_trees(
    points: DataFrame, trees: range, rule: SplitRule, num_tasks: int
) -> DataFrame:
    """Grow ``trees`` and return all of their nodes.

    ``points`` holds deduplicated rows: the features, then ``label, count, fingerprint``.

    Roots and nodes with more than ``MAX_BRANCH_ROWS`` rows are split by aggregation. A level has at
    most one large node per that many samples, which bounds the data collected and broadcast.
    """
    top_nodes: _TopNodesByTree = {tree: {} for tree in trees}
    large_nodes = [(tree, 1) for tree in trees]
    subtree_roots = []
    levels = []
    while large_nodes:
        level = _split_level(points, rule, _with_open_leaves(top_nodes, large_nodes))
        levels.append(level.drop_columns(["code", "left_rows", "right_rows"]))
        large_nodes = []
        for split in level.to_pylist():
            tree, node = split["tree"], split["node"]
            top_nodes[tree][node] = _TopNode(split["feature"], split["code"])
            if split["feature"] != LEAF:
                for child, size in enumerate(
                    [split["left_rows"], split["right_rows"]], 2 * node
                ):
                    top_nodes[tree][child] = _TopNode()
                    (large_nodes if size > MAX_BRANCH_ROWS else subtree_roots).append(
                        (tree, child)
                    )

    top_df = points.sparkSession.createDataFrame(pa.concat_tables(levels))
    return _grow_subtrees(
        points, rule, _with_open_leaves(top_nodes, subtree_roots), num_tasks
    ).unionByName(top_df)


def _with_open_leaves(
    top_nodes: _TopNodesByTree, leaves: list[tuple[int, int]]
) -> _TopNodesByTree:
    """Return copies of the trees that contain any of ``leaves``, with only those leaves open."""
    open_trees = {tree: dict(top_nodes[tree]) for tree in {tree for tree, _ in leaves}}
    for tree, node in leaves:
        open_trees[tree][node] = _TopNode(is_open=True)
    return open_trees


class _Sampler:
    """Runs on executors and yields the samples that reach each open leaf, per block and tree.

    Each item is a tuple of tree ID, node ID, bin codes, weights and weighted labels.
    """

    def __init__(
        self, points: DataFrame, rule: SplitRule, top_nodes: _TopNodesByTree
    ) -> None:
        tree_specs = {
            tree: (
                {node_id: (node.feature, node.code) for node_id, node in nodes.items()},
                [node_id for node_id, node in nodes.items() if node.is_open],
            )
            for tree, nodes in top_nodes.items()
        }
        self._crowns = points.sparkSession.sparkContext.broadcast(tree_specs)
        self._rule = rule

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for block in coalesce_batches(map(self._binned, batches), BLOCK_ROWS):
            *codes, labels, fingerprints, counts = (
                column.to_numpy() for column in block.columns
            )
            codes = np.array(codes)
            bootstrap = Bootstrap(fingerprints, counts)
            for tree, (splits, leaves) in self._crowns.value.items():
                weights = bootstrap.weights(tree)
                masks = iter_leaf_masks(
                    codes, splits, leaves, self._rule.bins.numeric, weights > 0
                )
                for node, mask in masks:
                    if len(rows := mask.nonzero()[0]):
                        weight = weights.take(rows)
                        yield tree, node, codes.take(
                            rows, axis=1
                        ), weight, weight * labels.take(rows)

    def _binned(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        rule = self._rule
        codes = rule.bins.codes(
            value_matrix(batch.columns[: len(rule.bins.thresholds)])
        )
        labels = np.rint(
            (batch["label"].to_numpy() - rule.lowest_label) / rule.label_step
        )
        columns = [
            *codes,
            labels.astype(np.int64),
            batch["fingerprint"],
            batch["count"],
        ]
        # Copy the columns, since a reference to one would keep its whole batch in memory.
        return pa.record_batch(
            {str(i): np.array(column) for i, column in enumerate(columns)}
        )


def _split_level(
    points: DataFrame, rule: SplitRule, top_nodes: _TopNodesByTree
) -> pa.Table:
    """Return a node row for each open leaf, with its split ``code`` and child row counts."""
    sampler = _Sampler(points, rule, top_nodes)
    offsets = feature_offsets(rule.bins)

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tree, node, *samples in sampler(batches):
            sums = _histogram(offsets, *samples).tobytes()
            yield pa.record_batch({"tree": [tree], "node": [node], "sums": [sums]})

    def find_best_split(group: pa.Table) -> pa.Table:
        tree = group["tree"][0].as_py()
        node = group["node"].to_numpy()[:1]
        sums = sum(
            np.frombuffer(part.as_py(), np.int64) for part in group["sums"]
        ).reshape(3, -1)
        (nonempty_bins,) = sums[0].nonzero()
        feature = offsets.searchsorted(nonempty_bins, "right") - 1
        code, (row_counts, weight, total) = (
            nonempty_bins - offsets[feature],
            sums[:, nonempty_bins],
        )
        best = rule.best_splits(tree, node, np.bincount(feature), code, weight, total)
        is_left = goes_left(code, feature, best.code, rule.bins.numeric)
        is_best_feature = feature == best.feature
        result = rule.node_rows(tree, best).append_column("code", [best.code])
        result = result.append_column(
            "left_rows", [[row_counts[is_best_feature & is_left].sum()]]
        )
        return result.append_column(
            "right_rows", [[row_counts[is_best_feature & ~is_left].sum()]]
        )

    return (
        points.mapInArrow(build_histograms, "tree long, node long, sums binary")
        .groupBy("tree", "node")
        .applyInArrow(
            find_best_split,
            f"{NODE_SCHEMA}, code long, left_rows long, right_rows long",
        )
        .toArrow()
    )


def _histogram(
    offsets: np.ndarray, codes: np.ndarray, weight: np.ndarray, total: np.ndarray
) -> np.ndarray:
    """Compute the row count, weight and weighted label sum for each bin of each feature."""
    sums = np.zeros((3, offsets[-1]), np.int64)
    for feature, (counts, weights, totals) in zip(
        codes, np.hsplit(sums, offsets[1:-1]), strict=True
    ):
        bin_indices = feature.astype(np.intp)
        counts += np.bincount(bin_indices, minlength=len(counts))
        np.add.at(weights, bin_indices, weight)
        np.add.at(totals, bin_indices, total)
    return sums


def _grow_subtrees(
    points: DataFrame, rule: SplitRule, top_nodes: _TopNodesByTree, num_tasks: int
) -> DataFrame:
    """Grow the subtree at each open leaf, shuffling that leaf's samples to a single task."""
    sampler = _Sampler(points, rule, top_nodes)

    def serialize_samples(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tree, node, codes, weight, total in sampler(batches):
            samples = np.empty(len(weight), rule.draw_type)
            samples["codes"], samples["weight"], samples["total"] = (
                codes.T,
                weight,
                total,
            )
            yield pa.record_batch(
                {"tree": [tree], "node": [node], "draws": [samples.tobytes()]}
            )

    def grow_subtree(group: pa.Table) -> pa.Table:
        samples = np.frombuffer(b"".join(group["draws"].to_pylist()), rule.draw_type)
        return rule.grow_branch(
            group["tree"][0].as_py(), group["node"][0].as_py(), samples
        )

    return (
        points.mapInArrow(serialize_samples, "tree long, node long, draws binary")
        .repartition(num_tasks, "tree", "node")
        .groupBy("tree", "node")
        .applyInArrow(grow_subtree, NODE_SCHEMA)
    )
