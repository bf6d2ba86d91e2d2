"""p-stable hashing (Datar et al., 2004) with query-directed probing (Lv et al., 2007).

Each hash projects a unit vector onto a Gaussian direction and quantises the result into slots. A
bucket key combines the slots of all hashes in a table. Nearby vectors often share a bucket, and
otherwise usually fall just across the slot boundaries closest to the query. A query therefore also
probes buckets one slot away, in ascending order of summed squared distance to those boundaries.
"""

from dataclasses import dataclass

import numpy as np

# The slot perturbations a probe can apply to a single hash.
_MOVES = np.array([0, -1, 1])


@dataclass(frozen=True)
class HashTables:
    """LSH parameters of shape ``(tables, hashes)``; ``directions`` adds a vector dimension axis.

    A bucket key is the sum of the slots times ``mixers``, modulo 2 ** 64. The cell key is the same
    sum over the first ``cell_hashes`` slots only, so that a query's probes fall into few cells.
    """

    directions: np.ndarray
    offsets: np.ndarray
    mixers: np.ndarray
    cell_hashes: int = 0

    @classmethod
    def draw(
        cls, dimension: int, tables: int, hashes: int, width: float, seed: int
    ) -> "HashTables":
        """Generate random hash tables with the given slot ``width``."""
        rng = np.random.default_rng(seed)
        return cls(
            rng.standard_normal((tables, hashes, dimension)) / width,
            rng.random((tables, hashes)),
            rng.integers(-(2**63), 2**63, (tables, hashes)) | 1,
        )

    @property
    def dimension(self) -> int:
        """The dimension of the input vectors."""
        return self.directions.shape[2]

    def __len__(self) -> int:
        return len(self.offsets)

    def places(self, table: int, unit_vectors: np.ndarray) -> np.ndarray:
        """Project each unit vector onto a table's directions, in units of slot width."""
        return unit_vectors @ self.directions[table].T + self.offsets[table]

    def locate(
        self, table: int, unit_vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the cell and bucket keys of each unit vector."""
        terms = (
            np.floor(self.places(table, unit_vectors)).astype(np.int64)
            * self.mixers[table]
        )
        return terms[:, : self.cell_hashes].sum(1), terms.sum(1)

    def probe(
        self, table: int, unit_vectors: np.ndarray, num_probes: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the cell and bucket keys of each vector's top ``num_probes`` probes, best first.

        Penalties are additive, so pruning to ``num_probes`` after each hash loses no top probe.
        """
        projections = self.places(table, unit_vectors)
        slots = np.floor(projections).astype(np.int64)
        penalty = np.zeros((len(unit_vectors), 1))
        cells = buckets = np.zeros((len(unit_vectors), 1), np.int64)
        for index, multiplier in enumerate(self.mixers[table]):
            fraction = (projections[:, index] - slots[:, index])[:, None]
            candidates = np.hstack(
                [penalty, penalty + fraction**2, penalty + (1 - fraction) ** 2]
            )
            best_idx = candidates.argsort(1, kind="stable")[:, :num_probes]
            move_idx, parent_idx = np.divmod(best_idx, penalty.shape[1])
            penalty = np.take_along_axis(candidates, best_idx, 1)
            terms = (slots[:, index, None] + _MOVES[move_idx]) * multiplier
            buckets = np.take_along_axis(buckets, parent_idx, 1) + terms
            cells = (
                buckets
                if index < self.cell_hashes
                else np.take_along_axis(cells, parent_idx, 1)
            )
        return cells, buckets

    def probes_to_reach(
        self, queries: np.ndarray, targets: np.ndarray, max_probes: int
    ) -> np.ndarray:
        """Return the probes per table needed to find each target, or inf beyond ``max_probes``."""
        unique_queries, query_idx = np.unique(queries, axis=0, return_inverse=True)
        min_probes = np.full(len(queries), np.inf)
        for table in range(len(self)):
            _, probed_buckets = self.probe(table, unique_queries, max_probes)
            _, target_buckets = self.locate(table, targets)
            hits = probed_buckets[query_idx] == target_buckets[:, None]
            min_probes = np.minimum(
                min_probes, np.where(hits.any(1), hits.argmax(1) + 1, np.inf)
            )
        return min_probes
