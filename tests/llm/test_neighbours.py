"""Test multi-probe LSH nearest-neighbour search against brute force."""

import itertools
import math

import numpy as np
import pytest

from lintel.llm import neighbours, queries
from lintel.llm.neighbours import SearchSettings, find_nearest_neighbours
from lintel.llm.pstable import HashTables
from tests.llm.corpus import connect_corpus_db, with_conflicting_columns
from tests.support import assert_same_rows, table

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def recall(results, vectors, query_ids, k):
    """Return recall@k against brute force, asserting that every score and rank is correct."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query_id in query_ids:
        cosines = (unit_vectors * unit_vectors[query_id]).sum(1)
        cosines[query_id] = -np.inf
        matches = sorted(row for row in results if row.query_id == query_id)
        assert [row.rank for row in matches] == list(range(1, k + 1))
        assert [row.score for row in matches] == pytest.approx(
            cosines[[row.vec_id for row in matches]], abs=1e-14
        )
        assert matches == sorted(matches, key=lambda row: (-row.score, row.vec_id))
        hits += len(
            {row.vec_id for row in matches} & set((-cosines).argsort(kind="stable")[:k])
        )
    return hits / (k * len(query_ids))


def test_probes_are_ordered_by_penalty():
    tables = HashTables.draw(dimension=6, tables=1, hashes=5, width=1.0, seed=0)
    query = np.full((1, 6), 6**-0.5)
    slots, offsets = np.divmod(tables.places(0, query)[0], 1)
    perturbations = np.array(list(itertools.product((-1, 0, 1), repeat=5)))
    penalties = (
        np.where(perturbations < 0, offsets, 1 - offsets) ** 2 * (perturbations != 0)
    ).sum(1)
    expected = (slots.astype(int) + perturbations[penalties.argsort()]) @ tables.mixers[
        0
    ]
    assert list(tables.probe(0, query, 40)[1][0]) == list(expected[:40])
    assert tables.locate(0, query)[1][0] == expected[0]


def test_skewed_clusters_reach_high_recall_with_few_candidates(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(100, 24)).repeat(30, 0) + rng.normal(size=(3000, 24)) / 5
    # A third of all rows are exact or near duplicates of one vector.
    vectors[::6], vectors[3::6] = (
        vectors[0],
        vectors[0] + rng.normal(size=(500, 24)) / 1000,
    )
    df = table(spark, EMBEDDINGS_SCHEMA, list(enumerate(vectors.tolist())))
    settings = SearchSettings(bucket_rows=8, tile_rows=150)
    actual = find_nearest_neighbours(
        df.filter("vec_id % 7 = 0"), df, 5, settings
    ).collect()
    assert recall(actual, vectors, range(0, 3000, 7), 5) >= 0.95

    tables, num_probes = neighbours._fit_index(df, len(vectors), 24, 5, settings)
    unit_vectors = vectors[1::3] / np.linalg.norm(vectors[1::3], axis=1, keepdims=True)
    candidate_fractions = [
        np.isin(tables.locate(0, unit_vectors)[1], buckets).mean()
        for buckets in tables.probe(0, unit_vectors, num_probes)[1]
    ]
    assert num_probes > 1 and np.mean(candidate_fractions) < 0.1


def test_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (9, [3.0, 4.0]),
        (8, [3.0, -4.0]),
        (8, [3.0, -4.0]),
        (7, [-1e300, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
        [1.0, 0.0, 0.0],
    ]
    rows = [
        *valid_rows,
        (9, [0.0, 1.0]),
        (None, [1.0, 0.0]),
        *enumerate(invalid_vectors, 100),
    ]
    df = with_conflicting_columns(
        table(spark, EMBEDDINGS_SCHEMA, rows), "score", "rank", "table", "cell"
    )
    result_df = find_nearest_neighbours(df.filter("vec_id NOT BETWEEN 1 AND 99"), df, 5)
    assert_same_rows(
        result_df.collect(), [(0, 1, 8, 0.6), (0, 2, 9, 0.6), (0, 3, 7, -1.0)]
    )


def test_finds_neighbours_for_outlier_query(spark):
    rng = np.random.default_rng(1)
    vectors = np.vstack([-np.ones(8), 1 + rng.normal(size=(1500, 8)) / 100])
    df = table(spark, EMBEDDINGS_SCHEMA, list(enumerate(vectors.tolist())))
    result_df = find_nearest_neighbours(
        df.filter("vec_id = 0"), df, 5, SearchSettings(sample_rows=64)
    )
    assert recall(result_df.collect(), vectors, [0], 5) == 1


@pytest.mark.parametrize(("rows", "asked"), [(0, 0), (1, 1), (2, 0)])
def test_returns_empty_result_without_queries_or_candidates(spark, rows, asked):
    df = table(spark, EMBEDDINGS_SCHEMA, [(n, [1.0, n]) for n in range(rows)])
    result_df = find_nearest_neighbours(df.limit(asked), df, 5)
    assert result_df.collect() == [] and result_df.columns == [
        "query_id",
        "rank",
        "vec_id",
        "score",
    ]


def test_job_meets_recall_target(spark, data_dir):
    embeddings = connect_corpus_db(data_dir).sql(
        "SELECT embedding FROM embeddings ORDER BY vec_id"
    )
    vectors = np.array([embedding for (embedding,) in embeddings.fetchall()])
    result_df = queries.embedding_neighbours(spark, data_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert recall(result_df.collect(), vectors, range(0, len(vectors), 50), 5) >= 0.9
