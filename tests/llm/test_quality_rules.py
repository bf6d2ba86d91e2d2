"""Test base counts against a Python reference and perplexity bands on synthetic documents."""

import random
from collections import Counter

import numpy as np
import pytest

from lintel.llm import queries
from lintel.llm.quality_rules import QualityRules, apply_quality_rules
from lintel.operators import lookup
from tests.llm.corpus import (
    connect_corpus_db,
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows

# Synthetic outliers: garbled text, a template, and prose with the wrong language label.
GARBLED_ROW = (2001, " ".join(f"{n * 2654435761:x}" for n in range(80)), "en", "web")
TEMPLATE_ROW = (
    2002,
    " ".join(f"{word} {'x' * 60}" for word in split_words(prose("form", 60))),
    "en",
    "web",
)
WRONG_LANGUAGE_ROW = (2003, prose("misfiled")[::-1], "en", "web")

ROWS = [
    *[(1000 + n, prose(n), "en", "web") for n in range(40)],
    *[(1100 + n, prose(n)[::-1], None, "web") for n in range(40)],
    *[(1200 + n, prose(n), "fr", "web") for n in range(3)],
    (1300, prose("at the limit", 50), "en", "web"),
    (1301, prose("too short", 49), "en", "web"),
    GARBLED_ROW,
    TEMPLATE_ROW,
    WRONG_LANGUAGE_ROW,
    *make_edge_case_rows(),
]


def compute_base_counts(text):
    words, text = split_words(text), text or ""
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_words = len(
        {
            start + n
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for n in range(3)
        }
    )
    symbols = sum(map(text.count, "#*$%&|<>"))
    failed = len(words) < 50 or 100 * repeated_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbols,
        len(lines) - len(set(lines)),
        repeated_words,
        failed,
    )


@pytest.fixture(scope="module")
def verdicts(spark):
    df = with_conflicting_columns(
        documents(spark, ROWS), "n_words", "kept", "perplexity", "counts"
    )
    return apply_quality_rules(df, QualityRules(bands={"fr": (100, 200)})).collect()


def test_base_counts_match_reference_on_edge_cases(verdicts):
    assert_same_rows(
        [row[:7] for row in verdicts],
        [(row[0], *compute_base_counts(row[1])) for row in ROWS],
    )
    assert {row.kept for row in verdicts if row.base_failed} == {False}


def test_rejects_perplexity_above_or_below_language_band(verdicts):
    by_id = {row.doc_id: row for row in verdicts}
    assert all(
        by_id[doc_id].kept for doc_id in [*range(1000, 1040), *range(1100, 1140), 1300]
    )
    garbled, template, mislabeled = (
        by_id[row[0]] for row in (GARBLED_ROW, TEMPLATE_ROW, WRONG_LANGUAGE_ROW)
    )
    assert not any(
        row.kept or row.base_failed
        for row in (garbled, template, mislabeled, by_id[1200])
    )
    assert min(garbled.perplexity, mislabeled.perplexity) > garbled.max_perplexity
    assert template.perplexity < template.min_perplexity
    assert (by_id[1200].min_perplexity, by_id[1200].max_perplexity) == (100, 200)


@pytest.mark.parametrize("broadcast_bytes", [lookup.MAX_BROADCAST_BYTES, 0])
def test_skewed_duplicates_do_not_change_verdicts(
    spark, verdicts, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", broadcast_bytes)
    num_duplicates = len(ROWS) // 2
    df = documents(spark, ROWS + ROWS[:1] * num_duplicates)
    actual = apply_quality_rules(df, QualityRules(bands={"fr": (100, 200)})).collect()
    original = [row for row in verdicts if row.doc_id == ROWS[0][0]]
    assert_same_rows(actual, verdicts + original * num_duplicates)


def test_valid_words_in_scrambled_order_are_rejected(spark):
    # Synthetic data: texts built from stock phrases, plus a word-shuffled copy of the first.
    rng = random.Random(0)
    phrases = [prose(f"phrase {n}", 4) for n in range(200)]
    rows = [(n, "".join(rng.sample(phrases, 30))) for n in range(60)]
    scrambled_text = " ".join(rng.sample(split_words(rows[0][1]), 120))
    actual = apply_quality_rules(
        documents(spark, [*rows, (-1, scrambled_text)])
    ).collect()
    (rejected,) = [row for row in actual if not row.kept]
    assert rejected.doc_id == -1 and rejected.scrambled
    assert rejected.min_perplexity < rejected.perplexity < rejected.max_perplexity


def test_empty_input_returns_no_verdicts(spark):
    assert apply_quality_rules(documents(spark, [])).collect() == []


def test_job_keeps_good_documents_and_rejects_bad_ones(spark, data_dir):
    actual = queries.quality_rule_verdicts(spark, data_dir).toPandas()
    corpus = (
        connect_corpus_db(data_dir)
        .sql("FROM documents LEFT JOIN labels USING (doc_id)")
        .df()
    )
    expected = [
        (row.doc_id, *compute_base_counts(row.text)) for row in corpus.itertuples()
    ]
    assert_same_rows(list(actual.iloc[:, :7].itertuples(index=False)), expected)

    passing = actual[~actual.base_failed].merge(corpus)
    rules = QualityRules()
    assert passing.kept[passing.quality == 1].mean() > 0.98
    assert passing.kept[passing.quality == 0].mean() < 0.2
    for _, lang_group in passing.groupby("lang"):
        distinct = lang_group.drop_duplicates("text")
        q1, q3 = np.quantile(distinct.perplexity, [0.25, 0.75], method="inverted_cdf")
        margin = max((q3 / q1) ** rules.fence, np.exp(rules.min_margin))
        assert list(lang_group.max_perplexity.unique()) == pytest.approx([q3 * margin])
