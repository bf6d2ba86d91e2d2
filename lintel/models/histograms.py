"""The two stages of a boosting pass: build per-block histograms, then find splits from their sums.

A tree is stored as three arrays indexed like a binary heap: the root is 1 and the children of ``n``
are ``2n`` and ``2n + 1``.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np

from lintel.models.binning import LEAF, Bins, goes_left, iter_leaf_masks

# Residuals are quantized to this step before summing. This makes the sums exact, so splits do not
# depend on the order in which partitions are aggregated.
_RESIDUAL_STEP = 2.0**-24

# Splits that reduce a node's mean squared error by less than this only fit quantization noise.
_MIN_GAIN = 1e-13


@dataclass(frozen=True)
class Tree:
    """A regression tree: each node's split and the ``value`` it adds to its rows' predictions."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def step(
        self, values: np.ndarray, nodes: np.ndarray, num_numeric: int
    ) -> np.ndarray:
        """Return the next node for each column of ``values``, or the same node if it is a leaf."""
        feature = self.feature.take(nodes)
        value = values.take(feature * len(nodes) + np.arange(len(nodes)))
        is_left = goes_left(value, feature, self.threshold.take(nodes), num_numeric)
        return np.where(feature == LEAF, nodes, 2 * nodes + ~is_left)

    def splits(self) -> dict[int, tuple[int, float]]:
        """Return the feature and threshold of each internal node."""
        nodes = np.flatnonzero(self.feature != LEAF)
        rules = zip(
            self.feature[nodes].tolist(), self.threshold[nodes].tolist(), strict=True
        )
        return dict(zip(nodes.tolist(), rules, strict=True))

    def leaves(self, values: np.ndarray, num_numeric: int) -> np.ndarray:
        """Return the leaf ID for each column of ``values``."""
        splits = self.splits()
        root_mask = np.ones(values.shape[1], bool)
        leaf_ids = {
            1,
            *(2 * node + side for node in splits for side in (0, 1)),
        } - splits.keys()
        nodes = np.zeros(len(root_mask), np.min_scalar_type(len(self.feature)))
        for leaf, mask in iter_leaf_masks(
            values, splits, leaf_ids, num_numeric, root_mask
        ):
            nodes += mask.view(np.uint8) * nodes.dtype.type(leaf)
        return nodes


@dataclass(frozen=True)
class HistogramRequest:
    """A request for histograms of ``nodes`` in a run's ``tree``, excluding any held-out fold."""

    run: int
    held_fold: int | None
    tree: Tree
    nodes: np.ndarray


def feature_offsets(bins: Bins) -> np.ndarray:
    """Return each feature's start offset in a histogram, followed by the total bin count."""
    return np.cumsum([0, *map(len, bins.thresholds)])


def sum_histograms(
    bins: Bins,
    requests: Sequence[HistogramRequest],
    codes: np.ndarray,
    folds: np.ndarray,
    residuals: Sequence[np.ndarray],
) -> np.ndarray:
    """Compute the row count and residual sum for each requested node and feature bin.

    Requests over the same rows, such as the roots of one fold, share row selection and counting.
    Values are packed in pairs into complex numbers, so two are accumulated for the cost of one.
    """
    offsets = feature_offsets(bins)
    ends = np.cumsum([len(request.nodes) for request in requests])
    histograms = np.empty((2, ends[-1], offsets[-1]))
    request_groups = defaultdict(list)
    for request, output in zip(requests, np.hsplit(histograms, ends[:-1]), strict=True):
        splits = tuple(request.tree.splits().items())
        nodes = tuple(request.nodes.tolist())
        request_groups[request.held_fold, splits, nodes].append(
            (residuals[request.run], output)
        )

    for (held_out_fold, splits, nodes), runs in request_groups.items():
        train_mask = (
            np.ones(len(folds), bool)
            if held_out_fold is None
            else folds != held_out_fold
        )
        # Tag rows with their node first, so finding them takes one scan instead of one per node.
        node_tags = np.zeros(len(folds), np.min_scalar_type(len(nodes)))
        for node, mask in iter_leaf_masks(
            codes, dict(splits), nodes, bins.numeric, train_mask
        ):
            node_tags += mask.view(np.uint8) * node_tags.dtype.type(
                nodes.index(node) + 1
            )
        (rows,) = (node_tags > 0).nonzero()
        node_offsets = (node_tags[rows] - 1).astype(np.intp) * offsets[-1]

        packed_values = np.ones((len(runs) // 2 + 1, len(rows)), complex)
        sums = np.zeros((len(packed_values), len(nodes), offsets[-1]), complex)
        for quantized, (run_residuals, _) in zip(
            _split_complex(packed_values)[1:], runs
        ):
            quantized[:] = np.rint(run_residuals[rows] / _RESIDUAL_STEP)
        pairs = list(zip(sums.reshape(len(sums), -1), packed_values, strict=True))
        for feature in np.flatnonzero(np.diff(offsets)):
            bin_indices = node_offsets + codes[feature].take(rows, mode="wrap")
            for target, pair in pairs:
                np.add.at(target[offsets[feature] :], bin_indices, pair)
        counts, *totals = _split_complex(sums)
        for quantized, (_, output) in zip(totals, runs):
            output[0], output[1] = counts, quantized * _RESIDUAL_STEP
    return histograms


def _split_complex(pairs: np.ndarray) -> list[np.ndarray]:
    return [part for pair in pairs for part in (pair.real, pair.imag)]


class TreeGrower:
    """Grows one tree level by level from aggregated histograms.

    Uses histogram subtraction: only the smaller sibling, listed in ``wanted``, is computed from the
    rows. The other sibling's histogram is the parent's minus the smaller one's.
    """

    def __init__(
        self, bins: Bins, max_depth: int, min_leaf_rows: int, learning_rate: float
    ) -> None:
        size = 2 ** (max_depth + 1)
        self.tree = Tree(np.full(size, LEAF), np.zeros(size, np.uint16), np.zeros(size))
        self.wanted = np.array([1])
        self._bins = bins
        self._min_leaf_rows = max(min_leaf_rows, 1)
        self._rate = learning_rate
        self._slots = feature_offsets(bins)
        self._parents = None

    def grow(self, histograms: np.ndarray) -> None:
        """Split the ``wanted`` nodes and their siblings, then request each one's smaller child."""
        nodes = self.wanted
        offsets = self._slots
        tree = self.tree
        if self._parents is not None:
            nodes = np.r_[nodes, nodes ^ 1]
            histograms = np.hstack([histograms, self._parents - histograms])
        left = histograms.copy()
        for start, end in zip(offsets, offsets[1 : self._bins.numeric + 1]):
            np.cumsum(left[..., start:end], axis=2, out=left[..., start:end])
        node_sums = histograms[..., : offsets[1]].sum(axis=2)
        count, total = node_sums[..., None]
        tree.value[nodes] = self._rate * node_sums[1] / node_sums[0]

        # Gain is the reduction in the node's mean squared error.
        right_count = count - left[0]
        gain = (left[1] - left[0] * (total / count)) ** 2 / np.maximum(
            left[0] * right_count, 1
        )
        gain *= np.minimum(left[0], right_count) >= self._min_leaf_rows
        (split,) = (gain.max(axis=1) > _MIN_GAIN).nonzero()
        best_bin = gain.argmax(axis=1)[split]
        nodes = nodes[split]
        feature = offsets.searchsorted(best_bin, "right") - 1
        tree.feature[nodes], tree.threshold[nodes] = (
            feature,
            best_bin - offsets[feature],
        )

        left = left[:, split, best_bin]
        right = node_sums[:, split] - left
        tree.value[2 * nodes] = self._rate * left[1] / left[0]
        tree.value[2 * nodes + 1] = self._rate * right[1] / right[0]
        smaller = 2 * nodes + (right[0] < left[0])
        self.wanted, self._parents = (
            smaller[2 * smaller < len(tree.value)],
            histograms[:, split],
        )

    def finished(self) -> Tree:
        """Return the tree with its thresholds converted from bin codes to feature values."""
        return replace(
            self.tree,
            threshold=self._bins.threshold(self.tree.feature, self.tree.threshold),
        )
