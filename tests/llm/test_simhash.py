"""Test SimHash fingerprints against a Python reference and components against brute force."""

import random

import numpy as np
import pytest
import xxhash

from lintel.llm import queries
from lintel.llm.components import find_connected_components
from lintel.llm.pigeonring import Ring
from lintel.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    group_fingerprints,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    assert_columns_unchanged,
    connect_corpus_db,
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, table

ROWS = [
    *make_edge_case_rows(),
    (
        3,
        prose("long", 40_000).upper().replace("Ü", "ü") + " and a little more",
        "en",
        "mirror",
    ),
    (500, prose("no id"), "en", "web"),
    *[(600 + n, prose("popular"), "en", "web") for n in range(12)],
]


def reference_fingerprint(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        b" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles if shingle],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def expected_component_ids(ids, fingerprints, max_distance):
    bits = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= max_distance
    min_ids = np.array([np.inf if doc_id is None else doc_id for doc_id in ids])
    while not np.array_equal(
        min_ids, next_ids := np.where(adjacency, min_ids, np.inf).min(1)
    ):
        min_ids = next_ids
    return [int(doc_id) if doc_id < np.inf else None for doc_id in min_ids]


def flip_random_bits(rng, bits, count, positions=range(64)):
    return bits ^ sum(1 << bit for bit in rng.sample(positions, count))


@pytest.mark.parametrize("distance", [1, 2, 4, 7, 20])
def test_chain_filter_has_no_false_negatives(distance):
    rng = random.Random(distance)
    ring = Ring(distance)
    differences = np.array(
        [flip_random_bits(rng, 0, distance) for _ in range(20_000)], np.uint64
    )
    is_candidate = np.zeros(len(differences), bool)
    for start, mask in ring.bucket_masks():
        same_bucket = np.flatnonzero(differences & np.uint64(mask) == 0)
        is_candidate[same_bucket[ring.viable(start, differences[same_bucket])]] = True
    assert is_candidate.all()


def test_chain_filter_prunes_nearly_all_unrelated_pairs_in_bucket():
    ring = Ring(4)
    start, mask = ring.bucket_masks()[0]
    differences = np.random.default_rng(0).integers(
        0, 2**64, 100_000, np.uint64
    ) & ~np.uint64(mask)
    assert len(ring.viable(start, differences)) < 10


@pytest.mark.parametrize(("distance", "block_rows"), [(4, 10_000), (3, 20), (0, 20)])
def test_components_match_brute_force(spark, distance, block_rows):
    rng, fingerprints = random.Random(1), [0, 2**64 - 1]
    for _ in range(500):
        fingerprints.append(
            flip_random_bits(rng, fingerprints[-1], rng.choice([0, 1, 3, 4, 4, 5, 30]))
        )
    fingerprints += [
        flip_random_bits(rng, fingerprints[0], 4, range(0, 64, 5)) for _ in range(250)
    ]
    ids = rng.sample(range(len(fingerprints)), len(fingerprints))
    rows = list(zip(ids, np.array(fingerprints, np.uint64).view(np.int64), strict=True))
    settings = SimHashSettings(max_distance=distance, block_rows=block_rows)
    actual = group_fingerprints(
        table(spark, "id long, fingerprint long", rows), "id", settings
    )
    expected = dict(
        zip(ids, expected_component_ids(ids, fingerprints, distance), strict=True)
    )
    assert dict(actual.select("id", "first").collect()) == expected


def test_connected_components_converge_on_path_and_star_graphs(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *[(999, n) for n in range(100, 400)] * 2,
        (7, 7),
        (500, 500),
        (1, None),
    ]
    expected = {
        **dict.fromkeys(range(1, 40), 0),
        **dict.fromkeys([*range(101, 400), 999], 100),
    }
    assert_same_rows(
        find_connected_components(
            table(spark, "node long, other long", edges)
        ).collect(),
        expected.items(),
    )


def test_groups_match_reference_on_edge_cases(spark):
    actual = near_duplicate_groups(
        with_conflicting_columns(documents(spark, ROWS), "fingerprint", "first", "root")
    )
    ids = [row[0] for row in ROWS]
    fingerprints = [reference_fingerprint(row[1]) for row in ROWS]
    expected = list(
        zip(
            ids, fingerprints, expected_component_ids(ids, fingerprints, 4), strict=True
        )
    )
    assert_same_rows(
        [
            (doc_id, bits % 2**64, group_id)
            for doc_id, bits, group_id in actual.collect()
        ],
        expected,
    )


def test_deduplication_keeps_one_row_per_group(spark):
    corpus = with_conflicting_columns(documents(spark, ROWS), "identity", "repeat")
    deduped = drop_near_duplicates(corpus).collect()
    dropped_ids = {None, 10, 20, 120, *range(601, 612)}
    assert_same_rows(
        [row[:4] for row in deduped], {row for row in ROWS if row[0] not in dropped_ids}
    )
    assert_columns_unchanged(deduped[0], "identity", "repeat")


@pytest.mark.parametrize("operator", [near_duplicate_groups, drop_near_duplicates])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(documents(spark, [])).collect() == []


def test_job_matches_brute_force(spark, data_dir):
    ids, texts = zip(
        *connect_corpus_db(data_dir)
        .sql("SELECT doc_id, text FROM documents")
        .fetchall(),
        strict=True,
    )
    fingerprints = [reference_fingerprint(text) for text in texts]
    expected = list(
        zip(
            ids,
            [f"{bits:016x}" for bits in fingerprints],
            expected_component_ids(ids, fingerprints, 4),
            strict=True,
        )
    )
    assert_same_rows(queries.simhash_components(spark, data_dir).collect(), expected)
