"""Group and deduplicate near-duplicate documents with SimHash (Charikar, 2002).

Texts are scanned once to compute fingerprints. The fingerprints are then deduplicated, so all
copies of a text map to a single node in the graph built by :mod:`lintel.llm.pigeonring`.
"""

from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    row_number,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from lintel.llm.components import find_connected_components
from lintel.llm.pigeonring import BITS, BLOCK_ROWS, Ring, find_spanning_edges
from lintel.llm.tables import restore_input_columns, nest_input_columns
from lintel.llm.tasks import map_texts
from lintel.operators.lookup import salted_join
from lintel.workspace import checkpoint, checkpoint_with_metrics


@dataclass(frozen=True)
class SimHashSettings:
    """SimHash parameters. Fingerprints match at a Hamming distance of at most ``max_distance``."""

    shingle_words: int = 4
    max_distance: int = 4
    seed: int = 42
    block_rows: int = BLOCK_ROWS


def fingerprint(
    text: Column | str, settings: SimHashSettings = SimHashSettings()
) -> Column:
    """Compute the 64-bit SimHash as a long: the bitwise strict majority of XXH64 shingle hashes.

    A-Z are lowercased, words are split on ASCII whitespace, and each shingle's words are joined by
    spaces. Every occurrence of a shingle counts. A text shorter than a shingle is treated as one
    shingle, and null texts and texts without words have fingerprint 0.
    """

    def hash_text(content: bytes) -> bytes:
        words = content.lower().split()
        length = min(settings.shingle_words, len(words))
        shingles = map(
            b" ".join, zip(*[islice(words, offset, None) for offset in range(length)])
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(settings.seed)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS).sum(0, np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).tobytes()

    def hash_batch(texts: pa.Array) -> pa.Array:
        contents = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(np.frombuffer(b"".join(map(hash_text, contents)), np.int64))

    return map_texts(hash_batch, text, "long")


def near_duplicate_groups(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each document.

    ``component_id`` is the minimum id in the document's connected component, including its own.
    Texts are not truncated, and all texts without words form one group. Duplicate rows are
    preserved, and a shared id alone does not connect rows. ``component_id`` is null only if every
    id in the group is null. Other columns are ignored, and empty input returns no rows.
    """
    fingerprints = checkpoint(
        documents.select("doc_id", fingerprint("text", settings).alias("fingerprint"))
    )
    return group_fingerprints(fingerprints, "doc_id", settings).select(
        "doc_id", "fingerprint", col("first").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep exactly one row, with all columns, per group from :func:`near_duplicate_groups`.

    The row with the minimum id is kept, with ties broken by a content hash.
    """
    identity = struct(
        isnull("doc_id").alias("has_no_id"), "doc_id", xxhash64("text").alias("digest")
    )
    fingerprints = checkpoint(
        documents.select(
            identity.alias("identity"),
            fingerprint("text", settings).alias("fingerprint"),
        )
    )
    min_ids = _min_identity_by_component(
        _assign_component_roots(fingerprints, "identity", settings)
    )
    canonical_ids = min_ids.select(col("first").alias("identity"))

    metadata_json = to_json(col("row").dropFields("text"))
    row_num = row_number().over(
        Window.partitionBy("identity").orderBy(xxhash64(metadata_json))
    )
    ranked = nest_input_columns(documents, identity=identity).withColumn(
        "repeat", row_num
    )
    return restore_input_columns(
        ranked.filter(col("repeat") == 1).join(canonical_ids, "identity", "left_semi")
    )


def group_fingerprints(
    fingerprints: DataFrame, id_col: str, settings: SimHashSettings
) -> DataFrame:
    """Add ``first``, the minimum ``id_col`` in each ``fingerprint``'s connected component."""
    components = _assign_component_roots(fingerprints, id_col, settings)
    min_ids = (
        components.drop("first")
        .join(checkpoint(_min_identity_by_component(components)), "root")
        .drop("root")
    )
    return salted_join(fingerprints, min_ids, ["fingerprint"], "inner").select(
        *fingerprints.columns, "first"
    )


def _assign_component_roots(
    fingerprints: DataFrame, id_col: str, settings: SimHashSettings
) -> DataFrame:
    """Return each distinct ``fingerprint``, its minimum id (``first``) and component ``root``."""
    nodes, metrics = checkpoint_with_metrics(
        fingerprints.groupBy("fingerprint").agg(F.min(id_col).alias("first")),
        count=count("*"),
    )
    if not settings.max_distance:
        return nodes.withColumn("root", col("fingerprint"))
    edges = find_spanning_edges(
        nodes, metrics["count"], Ring(settings.max_distance), settings.block_rows
    )
    roots = find_connected_components(edges).withColumnRenamed("node", "fingerprint")
    components = nodes.join(roots, "fingerprint", "left")
    return components.withColumn("root", coalesce("root", "fingerprint"))


def _min_identity_by_component(components: DataFrame) -> DataFrame:
    return components.groupBy("root").agg(F.min("first").alias("first"))
