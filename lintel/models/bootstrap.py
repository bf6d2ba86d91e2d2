"""Deterministic bootstrap sampling, computed independently per task and reproducible on retry."""

import math
from itertools import pairwise

import numpy as np

from lintel.models.subtrees import CACHED_ROWS, hash_keys

# A Poisson draw falls more than this many standard deviations from its mean once in 1e20 draws.
_DEVIATIONS = 10

# A lookup on this many leading hash bits resolves nearly every draw, so few need a binary search.
_LEADING_BITS = 10
_UNRESOLVED = -1


class Bootstrap:
    """Poisson bootstrap: a distinct row occurring ``count`` times gets a Poisson(``count``) weight.

    This is equivalent to sampling each duplicate independently, so a heavily duplicated row appears
    in virtually every sample.
    """

    def __init__(self, fingerprints: np.ndarray, counts: np.ndarray) -> None:
        self._fingerprints = fingerprints
        means, self._group = np.unique(counts, return_inverse=True)
        self._laws = [_poisson(mean) for mean in means]
        edges = np.linspace(0, 1, 2**_LEADING_BITS + 1)
        lookup_tables = []
        for outcomes, cdf in self._laws:
            draws = outcomes[cdf.searchsorted(edges)]
            lookup_tables.append(
                np.where(draws[:-1] == draws[1:], draws[1:], _UNRESOLVED)
            )
        self._settled = np.concatenate(lookup_tables)

    def weights(self, tree: int) -> np.ndarray:
        """Return how many times each row appears in the bootstrap sample for ``tree``."""
        weights = np.empty(len(self._group), np.int64)
        for start in range(0, len(weights), CACHED_ROWS):
            chunk = slice(start, start + CACHED_ROWS)
            hash_prefix = (
                hash_keys(self._fingerprints[chunk], tree) >> 64 - _LEADING_BITS
            )
            indices = self._group[chunk] << _LEADING_BITS | hash_prefix.view(np.int64)
            weights[chunk] = self._settled.take(indices)

        unresolved = np.flatnonzero(weights == _UNRESOLVED)
        unresolved = unresolved[self._group[unresolved].argsort()]
        uniform = hash_keys(self._fingerprints[unresolved], tree) / 2.0**64
        groups, starts = np.unique(self._group[unresolved], return_index=True)
        for group, (start, end) in zip(
            groups, pairwise([*starts, len(uniform)]), strict=True
        ):
            outcomes, cdf = self._laws[group]
            weights[unresolved[start:end]] = outcomes[
                cdf.searchsorted(uniform[start:end])
            ]
        return weights


def _poisson(mean: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the support and CDF of a truncated Poisson distribution."""
    half_width = _DEVIATIONS * (math.isqrt(mean) + 2)
    outcomes = np.arange(max(mean - half_width, 0), mean + half_width)
    log_weights = np.r_[0, np.log(mean / outcomes[1:]).cumsum()]
    cumulative = np.exp(log_weights - log_weights.max()).cumsum()
    return outcomes, cumulative / cumulative[-1]
