"""Find 64-bit fingerprints within a given Hamming distance using pigeonring filtering.

The bits are split into ``distance + 1`` segments arranged in a ring. If two fingerprints differ in
at most ``distance`` bits, there is a segment from which every chain of ``n`` consecutive segments
differs in at most ``n * distance / segments`` bits (Qin and Xiao, 2018). Trying each segment as the
start of such a chain therefore finds every matching pair:

1. The first segment must match exactly, and the first two may differ in one bit, which lies in one
   of the second segment's parts. Fingerprints are shuffled by the first segment and all other parts
   of the second.
2. Within a bucket, the longer chains prune candidates one segment at a time.
3. The full Hamming distance is computed only for the remaining candidates.

Skewed buckets are split into tiles. Each task emits a spanning forest of the matches it finds, so
its output is never larger than its input.
"""

import math
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from lintel.llm.tables import shuffle_partitions
from lintel.operators.lookup import Lookup

BITS = 64

# Buckets are split into blocks of about this many fingerprints; a tile is a pair of blocks.
BLOCK_ROWS = 16_384

_ROWS_PER_CALL = 200_000


@dataclass(frozen=True)
class Ring:
    """Segment layout for a Hamming ``distance``; more ``parts`` give more and smaller buckets."""

    distance: int
    parts: int = 4

    def __post_init__(self) -> None:
        if not 0 < self.distance < BITS or self.parts < 1:
            raise ValueError(
                f"a ring needs a distance from 1 to {BITS - 1} and at least one part"
            )

    @property
    def segments(self) -> list[range]:
        """The bit positions of each segment."""
        return _split_bit_range(range(BITS), self.distance + 1)

    def budget(self, length: int) -> int:
        """Return the maximum Hamming distance allowed in a chain of ``length`` segments."""
        return length * self.distance // len(self.segments)

    def chain_masks(self, start: int) -> list[int]:
        """Return the bitmask of each chain beginning at segment ``start``, shortest first."""
        rotated = self.segments[start:] + self.segments[:start]
        return list(accumulate(_mask(segment) for segment in rotated))

    def bucket_masks(self) -> list[tuple[int, int]]:
        """Return the ``(start segment, bitmask)`` pairs used to derive bucket keys."""
        next_segments = self.segments[1:] + self.segments[:1]
        return [
            (start, self.chain_masks(start)[1] - _mask(part))
            for start, next_segment in enumerate(next_segments)
            for part in _split_bit_range(
                next_segment, min(self.parts, len(next_segment))
            )
        ]

    def viable(self, start: int, differences: np.ndarray) -> np.ndarray:
        """Return the indices of the XOR ``differences`` whose longer chains stay within budget."""
        indices = np.arange(len(differences))
        for length, mask in list(enumerate(self.chain_masks(start), 1))[2:-1]:
            within_budget = np.bitwise_count(
                differences & np.uint64(mask)
            ) <= self.budget(length)
            indices = indices[within_budget]
            differences = differences[within_budget]
        return indices


def find_spanning_edges(
    fingerprints: DataFrame,
    num_fingerprints: int,
    ring: Ring,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``(node, other)`` edges spanning each connected component of matching fingerprints.

    Two fingerprints match if they differ in at most ``ring.distance`` bits. ``fingerprints`` holds
    ``num_fingerprints`` distinct values in the column ``fingerprint``.
    """
    masks = ring.bucket_masks()
    keys = array(
        *[
            col("fingerprint").bitwiseAND(lit(_to_signed_long(mask)))
            for _, mask in masks
        ]
    )
    bucketed = fingerprints.select(
        "fingerprint", posexplode(keys).alias("mask", "bucket")
    )
    skewed_buckets = (
        bucketed.groupBy("mask", "bucket")
        .agg(ceil(count("*") / block_rows).alias("blocks"))
        .filter(col("blocks") > 1)
    )

    # Replicate each fingerprint to one tile per other block of its bucket, or one tile if unsplit.
    num_blocks = coalesce("blocks", lit(1))
    block = col("own")
    partner_block = col("partner")
    tiled = (
        Lookup.of(skewed_buckets, ["mask", "bucket"])
        .attach(bucketed)
        .withColumn("own", pmod(xxhash64("fingerprint"), num_blocks))
        .withColumn("partner", explode(sequence(lit(0), num_blocks - 1)))
        .filter((block != partner_block) | (num_blocks == 1))
        .select(
            "fingerprint",
            "mask",
            xxhash64(
                "bucket", least(block, partner_block), greatest(block, partner_block)
            ).alias("tile"),
        )
    )

    def find_edges(tiles: pa.Table) -> pa.Table:
        start, _ = masks[tiles["mask"][0].as_py()]
        tiles = tiles.sort_by("tile")
        nodes, roots = _spanning_forest(
            ring, start, tiles["tile"].to_numpy(), tiles["fingerprint"].to_numpy()
        )
        return pa.table({"node": nodes, "other": roots})

    min_calls_per_mask = 4 * shuffle_partitions(fingerprints.sparkSession) / len(masks)
    calls_per_mask = math.ceil(
        max(num_fingerprints / _ROWS_PER_CALL, min_calls_per_mask)
    )
    return (
        tiled.withColumn("call", pmod("tile", lit(calls_per_mask)))
        .groupBy("mask", "call")
        .applyInArrow(find_edges, "node long, other long")
    )


def _spanning_forest(
    ring: Ring, start: int, tile_ids: np.ndarray, fingerprints: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build a spanning forest of matches within each tile, in one vectorised pass per offset."""
    bits = fingerprints.view(np.uint64)
    rows = roots = np.arange(len(tile_ids))
    max_offsets = tile_ids.searchsorted(tile_ids, "right") - rows - 1
    for offset in range(1, max_offsets.max() + 1):
        rows = rows[max_offsets[rows] >= offset]
        differences = bits[rows] ^ bits[rows + offset]
        candidates = ring.viable(start, differences)
        matched = rows[
            candidates[np.bitwise_count(differences[candidates]) <= ring.distance]
        ]
        roots = _union_components(roots, matched, matched + offset)
    has_parent = roots != np.arange(len(tile_ids))
    return fingerprints[has_parent], fingerprints[roots[has_parent]]


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge each ``left`` and ``right`` pair with union-find and return every row's root."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def _split_bit_range(bits: range, num_parts: int) -> list[range]:
    boundaries = [index * len(bits) // num_parts for index in range(num_parts + 1)]
    return [bits[start:end] for start, end in pairwise(boundaries)]


def _mask(bits: range) -> int:
    return 2**bits.stop - 2**bits.start


def _to_signed_long(mask: int) -> int:
    return int.from_bytes(mask.to_bytes(BITS // 8), signed=True)
