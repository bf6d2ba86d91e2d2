"""Test ordinal regression against a known model and toxicity on held-out synthetic documents."""

import os
import random

import numpy as np
import pytest

from lintel.llm import queries, toxicity
from lintel.llm.ordinal import (
    SparseFeatures,
    exceedance_probabilities,
    fit_cumulative_link,
)
from lintel.llm.tables import read_corpus_table
from lintel.llm.toxicity import fit_toxicity_model
from tests.llm.corpus import (
    INSULTS,
    assert_columns_unchanged,
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows, table

GRADES_SCHEMA = "doc_id long, grade int"
INSULT_COUNTS_BY_GRADE = (0, 2, 8, 25)


def graded(doc_ids):
    def make_text(doc_id):
        insults = random.Random(doc_id).choices(
            INSULTS, k=INSULT_COUNTS_BY_GRADE[doc_id % 4]
        )
        return f"{prose(doc_id, 40)} {' '.join(insults)}"

    return [(doc_id, make_text(doc_id)) for doc_id in doc_ids]


@pytest.fixture(scope="module")
def model(spark):
    labels = [
        *[(n, n % 4) for n in range(1000, 1400)],
        (None, 3),
        (1000, None),
        (1004, -1),
        (5, 3),
    ]
    df = with_conflicting_columns(
        documents(spark, graded(range(1000, 1400)) + make_edge_case_rows()),
        "grade",
        "order",
    )
    return fit_toxicity_model(df, table(spark, GRADES_SCHEMA, labels))


def test_fit_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(0)
    dense = rng.poisson(0.4, (20_000, 4))
    weights = np.array([2.0, 1.0, 0.5, 0.0])
    thresholds = np.array([0.5, 2.0, 4.0])
    grades = (
        rng.random((len(dense), 1))
        < exceedance_probabilities(dense @ weights, thresholds)
    ).sum(1)
    features = SparseFeatures(*dense.nonzero(), dense[dense > 0], 4)
    fitted_params = fit_cumulative_link(features, grades, lasso=0.0, ridge=0.0)
    assert np.concatenate(fitted_params) == pytest.approx(
        [*weights, *thresholds], abs=0.1
    )


def test_thresholds_stay_ordered_when_grade_has_no_examples():
    features = SparseFeatures(np.arange(10), np.zeros(10, int), np.ones(10), 1)
    _, thresholds = fit_cumulative_link(
        features, np.repeat([3, 0], 10), lasso=0.1, ridge=0.1
    )
    assert len(thresholds) == 3 and (np.diff(thresholds) > 0).all()


def test_predicts_grades_of_held_out_documents(spark, model):
    scored = model.score(documents(spark, graded(range(200))))
    actual = scored.toPandas()
    assert (actual.grade == actual.doc_id % 4).mean() > 0.95
    assert (actual.severity - actual.doc_id % 4).abs().mean() < 0.15
    assert (
        list(actual.toxic)
        == list(actual.doc_id % 4 > 0)
        == list(actual.toxic_probability > 0.5)
    )
    assert "Exchange" not in get_physical_plan(scored)


def test_edge_case_documents_are_toxic_only_with_appended_insults(spark, model):
    rows = [
        *make_edge_case_rows(),
        (1, prose("long", 40_000) + " “NITWIT”,dolt!", None, None),
    ]
    corpus = with_conflicting_columns(
        documents(spark, rows), "graded", "Toxic", "severity"
    )
    actual = model.score(corpus).collect()
    assert [tuple(row[:4]) for row in actual] == rows
    assert [row.doc_id for row in actual if row.toxic] == [1]
    assert (
        actual[0].severity == actual[1].severity == min(row.severity for row in actual)
    )
    assert_columns_unchanged(actual[0], "graded")
    assert model.score(documents(spark, [])).collect() == []


def test_training_examples_are_capped_and_deduplicated(spark):
    df = documents(spark, [(1, "b"), (1, "a"), (2, "a"), (3, None), *[(4, "c")] * 50])
    labels = table(
        spark, GRADES_SCHEMA, [(1, 0), (2, 1), (2, 2), (3, 0), (4, 0), (5, 1)]
    )
    assert collect_sorted_rows(toxicity._sample_examples(df, labels, 10)) == [
        ("", 0),
        ("a", 2),
        ("c", 0),
    ]
    assert toxicity._sample_examples(df, labels, 1).count() == 1


@pytest.mark.parametrize(("insults", "uses"), [(20, 1), (4200, 3)])
def test_learns_rare_insults_and_large_vocabularies(spark, insults, uses):
    # Each synthetic insult is a single ideograph, which is too short to have stems.
    words = [chr(0x4E00 + n) for n in range(insults)]
    toxic_texts = [
        word + "!" * occurrence for word in words for occurrence in range(uses)
    ]
    texts = [*toxic_texts, *[f"fine {n}" for n in range(3 * len(toxic_texts))]]
    labels = table(
        spark,
        GRADES_SCHEMA,
        [(n, int(n < len(toxic_texts))) for n in range(len(texts))],
    )
    model = fit_toxicity_model(documents(spark, list(enumerate(texts))), labels)
    unseen = documents(
        spark, list(enumerate(f"so {word}" for word in ["fine", *words]))
    )
    assert collect_sorted_rows(
        model.score(unseen).where("NOT toxic").select("text")
    ) == [("so fine",)]


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1)]])
def test_predicts_non_toxic_when_trained_on_fewer_than_two_classes(spark, labels):
    df = documents(spark, graded(range(4)))
    scored = fit_toxicity_model(df, table(spark, GRADES_SCHEMA, labels)).score(df)
    assert collect_sorted_rows(scored.select("severity", "toxic")) == [(0.0, False)] * 4


def test_learns_grades_from_binary_labels_and_detects_held_out_toxicity(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    corpus = read_corpus_table(spark, data_dir, "documents")
    labels = queries.toxicity_labels(spark, data_dir)
    model = fit_toxicity_model(corpus, labels.where("doc_id % 4 > 0"))
    held_out = labels.where("doc_id % 4 = 0").withColumnRenamed("grade", "flag")
    actual = model.score(corpus.join(held_out, "doc_id")).toPandas()
    assert len(model.thresholds) == 3 and set(actual.grade) == {0, 1, 2, 3}
    assert (
        actual.toxic[actual.flag == 1].mean() > 0.85
        and actual.toxic[actual.flag == 0].mean() < 0.01
    )


def test_job_grades_every_document(spark, data_dir):
    labels = queries.toxicity_labels(spark, data_dir).withColumnRenamed("grade", "flag")
    actual = (
        queries.toxicity_grades(spark, data_dir)
        .join(labels, "doc_id", "left")
        .toPandas()
    )
    assert len(actual) == read_corpus_table(spark, data_dir, "documents").count()
    assert (actual.dropna().toxic == actual.dropna().flag).mean() > 0.97
