"""The forest's shared split rule, and local training of subtrees whose rows fit in one task.

Nodes are indexed like a binary heap: the root is 1 and the children of ``n`` are ``2n`` and
``2n + 1``. Labels are quantized to integers, so every sum is exact. A node therefore gets the same
split from individual rows as from a histogram, regardless of aggregation order.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from lintel.models.binning import LEAF, Bins, goes_left
from lintel.models.histograms import feature_offsets

NODE_SCHEMA = (
    "tree int, node int, feature int, threshold double, value double, gain double"
)

# Rows are processed in batches of about this size so their arrays stay in the CPU cache.
CACHED_ROWS = 8192

# Above this many values per bin, building a node's histogram is faster than keeping it sorted.
SORTED_VALUES_PER_BIN = 2


class Splits(NamedTuple):
    """The best split ``feature`` and bin ``code``, mean label and gain for a batch of nodes."""

    node: np.ndarray
    feature: np.ndarray
    code: np.ndarray
    mean: np.ndarray
    gain: np.ndarray


def hash_keys(keys: np.ndarray, salt: int) -> np.ndarray:
    """Hash 64-bit keys with the given ``salt``, using the SplitMix64 constants."""
    bits = keys.astype(np.uint64) + (salt + 1) * 0x9E3779B97F4A7C15 % 2**64
    bits = (bits ^ bits >> 30) * 0xBF58476D1CE4E5B9
    bits = (bits ^ bits >> 27) * 0x94D049BB133111EB
    return bits ^ bits >> 31


@dataclass(frozen=True)
class SplitRule:
    """Split settings and logic shared by all nodes.

    Labels are quantized as integer multiples of ``label_step`` above ``lowest_label``.
    """

    bins: Bins
    max_depth: int
    seed: int
    lowest_label: float
    label_step: float

    @property
    def draw_type(self) -> np.dtype:
        """The dtype used to shuffle a sampled row: bin codes, weight and weighted label."""
        return np.dtype(
            [
                ("codes", "<u2", (len(self.bins.thresholds),)),
                ("weight", "<i8"),
                ("total", "<i8"),
            ]
        )

    def best_splits(
        self,
        tree: int,
        nodes: np.ndarray,
        sizes: np.ndarray,
        code: np.ndarray,
        weight: np.ndarray,
        total: np.ndarray,
    ) -> Splits:
        """Find the split that most reduces each node's squared error.

        ``code``, ``weight`` and ``total`` hold one segment per feature and node, in that order,
        each sorted by ``code``; ``sizes`` gives the segment lengths. Ties between features are
        broken by hash, and numeric features are split midway between the bins on either side.
        """
        num_numeric = self.bins.numeric
        num_nodes = len(nodes)
        is_candidate = np.ones(len(code), bool)
        is_candidate[:-1] = code[1:] != code[:-1]
        is_candidate[sizes.cumsum() - 1] = True
        (candidates,) = is_candidate.nonzero()
        ends = candidates.searchsorted(sizes.cumsum())
        lengths = np.diff(ends, prepend=0)
        categorical = slice(ends[num_numeric * num_nodes - 1], None)

        def compute_split_sums(
            values: np.ndarray,
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            cumulative = values.cumsum()[candidates]
            sums = np.diff(cumulative[ends - 1], prepend=0)
            left = cumulative - (cumulative[ends - 1] - sums).repeat(lengths)
            left[categorical] = np.diff(cumulative[categorical.start - 1 :])
            return (
                left.astype(float),
                (sums.repeat(lengths) - left).astype(float),
                sums[:num_nodes],
            )

        left_weight, right_weight, node_weight = compute_split_sums(weight)
        left_total, right_total, node_total = compute_split_sums(total)
        mean_diff = left_total / left_weight - right_total / np.maximum(right_weight, 1)
        scores = mean_diff * mean_diff * (left_weight * right_weight)

        best_scores = np.maximum.reduceat(scores, ends - lengths)
        feature_scores = best_scores.reshape(-1, num_nodes)
        keys = np.arange(len(feature_scores))[:, None] << 32 | nodes
        tie_breakers = hash_keys(keys, self.seed << 32 | tree) | 1
        feature = (
            tie_breakers * (feature_scores == feature_scores.max(axis=0))
        ).argmax(axis=0)
        segment = feature * num_nodes + np.arange(num_nodes)
        (best_indices,) = (scores == best_scores.repeat(lengths)).nonzero()
        split_index = candidates[
            best_indices[best_indices.searchsorted((ends - lengths)[segment])]
        ]
        left_code = code[split_index].astype(int)
        next_code = code.take(split_index + 1, mode="clip")

        is_split = (best_scores[segment] > 0) & (nodes < 2**self.max_depth)
        return Splits(
            nodes,
            np.where(is_split, feature, LEAF),
            np.where(feature < num_numeric, (left_code + next_code - 1) // 2, left_code)
            * is_split,
            node_total / node_weight,
            best_scores[segment] / node_weight * is_split,
        )

    def node_rows(self, tree: int, splits: Splits) -> pa.Table:
        """Convert splits to :data:`NODE_SCHEMA` rows in the original feature and label units."""
        return pa.table(
            {
                "tree": np.full(len(splits.node), tree, np.int32),
                "node": splits.node.astype(np.int32),
                "feature": splits.feature.astype(np.int32),
                "threshold": self.bins.threshold(splits.feature, splits.code),
                "value": self.lowest_label + splits.mean * self.label_step,
                "gain": splits.gain * self.label_step**2,
            }
        )

    def grow_branch(self, tree: int, root: int, draws: np.ndarray) -> pa.Table:
        """Grow the subtree at ``root`` level by level from the samples in ``draws``.

        Large nodes are split from histograms. Only the smaller child's histogram is built from
        rows; its sibling's is derived by subtraction from the parent's. Small nodes are grown from
        sorted rows.
        """
        samples = _BranchSamples(draws, feature_offsets(self.bins))
        all_rows = np.arange(len(draws))
        max_sorted_rows = (
            SORTED_VALUES_PER_BIN * samples.slots[-1] // len(samples.codes)
        )
        large_nodes = [(root, all_rows, samples.histogram(all_rows))]
        levels = []
        while large_nodes:
            parents = large_nodes
            large_nodes = []
            small_nodes = []
            for batch in batched(parents, max(CACHED_ROWS // max_sorted_rows, 1)):
                nodes, row_sets, hists = zip(*batch, strict=True)
                level = self.best_splits(
                    tree, np.array(nodes), *samples.occupied_bins(hists)
                )
                levels.append(level)
                rules = level.feature.tolist(), level.code.tolist()
                for node, rows, parent_hist, feature, code in zip(
                    nodes, row_sets, hists, *rules
                ):
                    if feature == LEAF:
                        continue
                    values = samples.codes[feature].take(rows)
                    left = (
                        values <= code
                        if feature < self.bins.numeric
                        else values == code
                    )
                    children = (2 * node, rows.compress(left)), (
                        2 * node + 1,
                        rows.compress(~left),
                    )
                    smaller, larger = sorted(children, key=lambda child: len(child[1]))
                    if (
                        len(larger[1]) <= max_sorted_rows
                        or 2 * node >= 2**self.max_depth
                    ):
                        small_nodes += children
                        continue
                    smaller_hist = samples.histogram(smaller[1])
                    large_nodes.append((*larger, parent_hist - smaller_hist))
                    if len(smaller[1]) > max_sorted_rows:
                        large_nodes.append((*smaller, smaller_hist))
                    else:
                        small_nodes.append(smaller)
            for batch in _iter_node_batches(small_nodes):
                nodes, row_sets = zip(*batch, strict=True)
                sizes = np.array([*map(len, row_sets)])
                subset = samples.part(np.concatenate(row_sets))
                levels += self._grow_sorted(tree, np.array(nodes), sizes, *subset)
        return self.node_rows(
            tree, Splits(*map(np.concatenate, zip(*levels, strict=True)))
        )

    def _grow_sorted(
        self,
        tree: int,
        nodes: np.ndarray,
        sizes: np.ndarray,
        codes: np.ndarray,
        weight: np.ndarray,
        total: np.ndarray,
    ) -> list[Splits]:
        """Grow the subtrees of same-level ``nodes``, given a contiguous row segment for each."""
        if nodes[0] >= 2**self.max_depth:
            return [_make_leaves(nodes, sizes, weight, total)]
        # Sorting keys with the row index packed into the low bits is much faster than argsort.
        keys = np.arange(len(nodes)).repeat(sizes) << 48 | np.arange(len(weight))
        order = np.sort(codes.astype(np.int64) << 32 | keys) & 0xFFFFFFFF
        offsets = np.arange(len(codes))[:, None] * len(weight)
        row_sides = np.empty(len(weight), np.int8)
        levels = []
        while nodes[0] < 2**self.max_depth:
            rows = order[0]
            segments = (
                codes.take(order + offsets),
                weight.take(order),
                total.take(order),
            )
            level = self.best_splits(
                tree, nodes, np.tile(sizes, len(codes)), *map(np.ravel, segments)
            )
            levels.append(level)

            # Place all left children before all right children to avoid re-sorting.
            node_idx = np.arange(len(nodes)).repeat(sizes)
            feature, is_split = level.feature[node_idx], level.feature != LEAF
            left = goes_left(
                codes[feature, rows], feature, level.code[node_idx], self.bins.numeric
            )
            row_sides[rows] = np.where(is_split[node_idx], ~left, LEAF)
            ordered_sides = row_sides.take(order).ravel()
            children = [
                (
                    2 * nodes[is_split] + side,
                    np.bincount(node_idx, mask)[is_split].astype(int),
                    order.compress(ordered_sides == side).reshape(len(codes), -1),
                )
                for side, mask in enumerate([left, ~left])
            ]
            if not is_split.any():
                return levels
            nodes, sizes, order = map(np.hstack, zip(*children, strict=True))
        return [
            *levels,
            _make_leaves(nodes, sizes, weight.take(order[0]), total.take(order[0])),
        ]


class _BranchSamples:
    """A subtree's samples, stored feature-major for splitting and row-major for histograms."""

    def __init__(self, draws: np.ndarray, offsets: np.ndarray) -> None:
        self.codes = draws["codes"].T.copy()
        self.slots = offsets
        self._amounts = draws["weight"].copy(), draws["total"].copy()
        self._cells = draws["codes"] + offsets[:-1].astype(
            np.min_scalar_type(offsets[-1])
        )

    def part(self, rows: np.ndarray) -> list[np.ndarray]:
        """Return the bin codes, weights and weighted labels of ``rows``."""
        return [values.take(rows, axis=-1) for values in (self.codes, *self._amounts)]

    def histogram(self, rows: np.ndarray) -> np.ndarray:
        """Sum the weights and weighted labels of ``rows`` for each bin of each feature."""
        sums = np.zeros((2, self.slots[-1]), np.int64)
        for start in range(0, len(rows), CACHED_ROWS):
            batch = rows[start : start + CACHED_ROWS]
            bin_indices = self._cells.take(batch, axis=0).ravel().astype(np.intp)
            for target, values in zip(sums, self._amounts, strict=True):
                np.add.at(
                    target, bin_indices, values.take(batch).repeat(len(self.codes))
                )
        return sums

    def occupied_bins(self, histograms: Sequence[np.ndarray]) -> tuple[np.ndarray, ...]:
        """Return the non-empty bins as the segments that :meth:`SplitRule.best_splits` expects."""
        spans = [
            hist[:, start:end]
            for start, end in pairwise(self.slots)
            for hist in histograms
        ]
        weight, total = np.concatenate(spans, axis=1)
        (nonempty_bins,) = (weight > 0).nonzero()
        widths = np.diff(self.slots).repeat(len(histograms))
        sizes = np.diff(nonempty_bins.searchsorted(widths.cumsum()), prepend=0)
        code = nonempty_bins - (widths.cumsum() - widths).repeat(sizes)
        return sizes, code, weight.take(nonempty_bins), total.take(nonempty_bins)


def _iter_node_batches(
    nodes: list[tuple[int, np.ndarray]],
) -> Iterator[list[tuple[int, np.ndarray]]]:
    """Yield ``(node, rows)`` pairs in batches of about ``CACHED_ROWS`` rows."""
    batch, row_count = [], 0
    for node, rows in nodes:
        batch.append((node, rows))
        row_count += len(rows)
        if row_count >= CACHED_ROWS:
            yield batch
            batch, row_count = [], 0
    if batch:
        yield batch


def _make_leaves(
    nodes: np.ndarray, sizes: np.ndarray, weight: np.ndarray, total: np.ndarray
) -> Splits:
    starts = sizes.cumsum() - sizes
    zeros = np.zeros(len(nodes), int)
    mean = np.add.reduceat(total, starts) / np.add.reduceat(weight, starts)
    return Splits(nodes, zeros + LEAF, zeros, mean, zeros.astype(float))


def find_leaf_indices(
    values: np.ndarray,
    nodes: np.ndarray,
    feature: np.ndarray,
    threshold: np.ndarray,
    numeric: int,
) -> np.ndarray:
    """For each column of ``values``, return its leaf's index in one tree's ascending ``nodes``."""
    # The n-th split has its children at 2n - 1 and 2n. A leaf points to itself and never goes left.
    is_split = feature != LEAF
    right_child = np.where(is_split, 2 * is_split.cumsum(), np.arange(len(nodes)))
    upper = np.where(is_split, threshold, np.nan)
    lower = np.where(feature < numeric, -np.inf, upper)
    feature = np.where(is_split, feature, 0).astype(int)
    leaves = np.empty(values.shape[1], int)
    for start in range(0, len(leaves), CACHED_ROWS):
        batch = values[:, start : start + CACHED_ROWS].T.ravel()
        row_offsets = np.arange(0, len(batch), len(values))
        idx = np.zeros(len(row_offsets), int)
        for _ in range(int(nodes[-1]).bit_length() - 1):
            value = batch.take(row_offsets + feature.take(idx))
            idx = right_child.take(idx) - (
                (value <= upper.take(idx)) & (value >= lower.take(idx))
            )
        leaves[start : start + CACHED_ROWS] = idx
    return leaves
