"""Feature binning for tree models: a fixed set of candidate split thresholds per feature.

A numeric split sends a row left if its value is at most the threshold. A categorical split sends it
left if its value equals the threshold, which is equivalent to splitting on a one-hot indicator.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lintel.models.inputs import FeatureSpec
from lintel.operators.quantiles import quantile_bin_edges

# Sentinel feature index for leaf nodes.
LEAF = -1

_MAX_BINS = 2**16


@dataclass(frozen=True)
class Bins:
    """Sorted ``thresholds`` per feature. A value's bin code counts the thresholds below it."""

    thresholds: Sequence[np.ndarray]
    numeric: int

    def codes(self, values: np.ndarray) -> np.ndarray:
        """Return the bin codes for a matrix with one row per feature."""
        pairs = zip(self.thresholds, values, strict=True)
        return np.array(
            [edges[:-1].searchsorted(row) for edges, row in pairs], np.uint16
        )

    def threshold(self, feature: np.ndarray, code: np.ndarray) -> np.ndarray:
        """Look up the threshold for each feature and bin code, returning 0 for leaves."""
        offsets = np.cumsum([0, *map(len, self.thresholds[:-1])])
        thresholds = np.concatenate(self.thresholds).take(
            offsets[feature] + code, mode="clip"
        )
        return np.where(feature == LEAF, 0.0, thresholds)


def learn_bins(train: DataFrame, inputs: FeatureSpec, num_bins: int) -> Bins:
    """Compute up to ``num_bins`` quantile bins per numeric feature, and one per category level.

    The quantiles are exact, so the bins do not depend on how the rows are partitioned.
    """
    if max([num_bins - 1, *inputs.categories.values()]) >= _MAX_BINS:
        raise ValueError(f"an input can have {_MAX_BINS} bins at most")
    numeric = [
        np.array(edges) for edges in quantile_bin_edges(train, inputs.numeric, num_bins)
    ]
    categorical = [
        np.arange(-1.0, cardinality) for cardinality in inputs.categories.values()
    ]
    return Bins([*numeric, *categorical], len(numeric))


def goes_left(
    value: np.ndarray, feature: np.ndarray, threshold: np.ndarray, num_numeric: int
) -> np.ndarray:
    """Return whether each value goes to the left child. Works on raw values or bin codes."""
    return (value == threshold) | (value < threshold) & (feature < num_numeric)


def iter_leaf_masks(
    values: np.ndarray,
    splits: Mapping[int, tuple[int, float]],
    leaves: Iterable[int],
    num_numeric: int,
    root_mask: np.ndarray,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each of ``leaves`` with a mask of the samples in ``root_mask`` that reach it.

    ``values`` has one column per sample, and ``splits`` maps each node to its feature and
    threshold. For small trees, comparing all samples at every node is much faster than looking up
    the split for each sample.
    """
    leaves, stack = set(leaves), [(1, root_mask)]
    path_nodes = {
        leaf >> shift for leaf in leaves for shift in range(leaf.bit_length())
    }
    while stack:
        node, mask = stack.pop()
        if node in leaves:
            yield node, mask
        elif node in path_nodes:
            feature, threshold = splits[node]
            left = (np.less_equal if feature < num_numeric else np.equal)(
                values[feature], threshold
            )
            left &= mask
            stack += [(2 * node + 1, mask ^ left), (2 * node, left)]


def value_matrix(columns: Iterable[pa.Array]) -> np.ndarray:
    """Stack Arrow columns as the rows of a float64 matrix, converting nulls to NaN."""
    return np.array(
        [column.to_numpy(zero_copy_only=False) for column in columns], np.float64
    )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate Arrow batches so that all but the last have at least ``min_rows`` rows."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= min_rows:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)
