"""Test the quality classifier against exact kernels, direct solutions and held-out labels."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from lintel.llm import quality, queries
from lintel.llm.quality import (
    STATISTICS,
    FourierMap,
    QualitySettings,
    describe,
    fit_quality_model,
    fit_to_statistics,
    isotonic_knots,
)
from lintel.llm.tasks import matrix_to_list_array
from tests.llm.corpus import (
    assert_columns_unchanged,
    connect_corpus_db,
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, table

LABELS_SCHEMA = "doc_id long, label int"


def test_fourier_features_approximate_gaussian_kernel():
    stddev = np.array([1, 5, 0.0])
    points = np.random.default_rng(0).normal(size=(30, 3)) * stddev
    feature_map = FourierMap.draw(np.ones(3), stddev, QualitySettings(20_000, 1.5))
    features = feature_map(matrix_to_list_array(points))
    sq_distances = (((points[:, None] - points) / [1, 5, 1]) ** 2).sum(2)
    assert features[:, 1:] @ features[:, 1:].T == pytest.approx(
        np.exp(-sq_distances / 4.5), abs=0.03
    )


def test_distributed_fit_and_leave_one_out_calibration_match_direct_fits(spark):
    points = np.random.default_rng(1).normal(size=(60, len(STATISTICS)))
    labels = (np.abs(points[:, 0]) < 0.7).astype(int)
    rows = list(zip(points.tolist(), labels, strict=True))
    examples = table(spark, "statistics array<double>, label double", rows)
    settings = QualitySettings(features=16)
    model = fit_to_statistics(examples.repartition(5), settings)
    features = model.expand(matrix_to_list_array(points))

    def fit_ridge(subset):
        gram = features[subset].T @ features[subset] + settings.ridge * np.eye(17)
        return np.linalg.lstsq(gram, features[subset].T @ labels[subset])[0]

    assert model.weights == pytest.approx(fit_ridge(slice(None)))
    held_out_scores = np.array(
        [features[i] @ fit_ridge(np.arange(60) != i) for i in range(60)]
    )
    bin_ids = np.floor(held_out_scores * quality._CALIBRATION_STEPS)
    bin_totals = [
        (
            (bin_ids == b).sum(),
            held_out_scores[bin_ids == b].sum(),
            labels[bin_ids == b].sum(),
        )
        for b in np.unique(bin_ids)
    ]
    assert np.array([model.knots, model.probabilities]) == pytest.approx(
        np.array(isotonic_knots(bin_totals))
    )


def test_adjacent_violators_are_pooled():
    knots, probabilities = isotonic_knots(
        [(1, 0.0, 0), (1, 0.2, 1), (3, 1.2, 0), (2, 1.8, 2)]
    )
    assert (list(knots), list(probabilities)) == (
        pytest.approx([0, 0.35, 0.9]),
        [0, 0.25, 1],
    )


def test_text_statistics_match_hand_computed_values():
    texts = pa.array(["BUY BUY now 4$!\nBUY BUY now 4$!\n\nsplendid", "", " \n"])
    spam_stats, *empty_stats = describe(texts).to_pylist()
    word_ratios = np.array([8, 4, 4, 2, 8]) / 9
    expected = [
        *np.log1p([9, 32 / 9, 3]),
        *word_ratios,
        1 / 3,
        4 / 9,
        2 / 32,
        2 / 32,
        2 / 32,
        4 / 32,
    ]
    assert spam_stats == pytest.approx(expected)
    assert empty_stats == [[0] * len(STATISTICS)] * 2


def test_scores_edge_case_documents_and_detects_junk(spark):
    # Synthetic junk: all-caps text with exclamation marks, or a single repeated word.
    generators = (
        prose,
        prose,
        lambda n: prose(n).upper().replace(" ", "!! "),
        lambda n: "buy " * (n - 950),
    )
    rows = [
        *[(n, generators[n % 4](n), "en", "web") for n in range(1000, 1160)],
        *make_edge_case_rows(),
    ]
    labels = [
        *[(n, int(n % 4 < 2)) for n in range(1000, 1120)] * 2,
        (None, 0),
        (1000, None),
        (-5, 1),
    ]
    corpus = with_conflicting_columns(
        documents(spark, rows), "label", "Score", "statistics"
    )
    model = fit_quality_model(corpus, table(spark, LABELS_SCHEMA, labels))
    actual = model.score(corpus).collect()
    assert [tuple(row[:4]) for row in actual] == rows
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in actual
    )
    assert [row.predicted for row in actual[120:160]] == [1, 1, 0, 0] * 10
    assert actual[160].score == actual[161].score
    assert_columns_unchanged(actual[0], "label", "statistics")
    assert model.score(documents(spark, [])).collect() == []


def test_model_fitted_without_labels_accepts_all_documents(spark):
    model = fit_quality_model(documents(spark, []), table(spark, LABELS_SCHEMA, []))
    scored = model.score(documents(spark, [(1, "text")]))
    assert collect_sorted_rows(scored.select("score", "predicted")) == [(0.5, 1)]


def test_job_is_accurate_on_held_out_labels(spark, data_dir):
    actual = queries.quality_scores(spark, data_dir).toPandas()
    assert list(actual.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in actual.doc_id
    ]
    assert not set(queries.quality_labels(spark, data_dir).toPandas().doc_id) & set(
        actual.doc_id[actual.held_out]
    )
    held_out = actual[actual.held_out].merge(
        connect_corpus_db(data_dir).sql("FROM labels").df()
    )
    assert (held_out.predicted == held_out.quality).mean() > 0.97
    assert ((held_out.score - held_out.quality) ** 2).mean() < 0.03
