"""Test the corpus pipeline on synthetic documents with injected insults, junk and duplicates."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    INSULTS,
    assert_columns_unchanged,
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import table

CONFLICTING_COLUMNS = (
    "toxic",
    "grade",
    "score",
    "statistics",
    "identity",
    "size",
    "position",
    "place",
)
CLEAN = range(1000, 1200)
TOXIC = range(2000, 2040)
JUNK = range(3000, 3040)
COPIES = range(4000, 4020)


def write_corpus(spark, corpus_dir, rows):
    with_conflicting_columns(
        documents(spark, rows), *CONFLICTING_COLUMNS
    ).write.parquet(f"{corpus_dir}/documents.parquet")
    labelled_ids = [
        doc_id for doc_id, *_ in rows if doc_id and doc_id >= 1000 and doc_id % 4
    ]
    labels = [
        (doc_id, int(doc_id not in JUNK), int(doc_id in TOXIC))
        for doc_id in labelled_ids
    ]
    labels_df = table(
        spark, "doc_id long, quality int, toxic int", [*labels, (None, None, None)]
    )
    labels_df.write.parquet(f"{corpus_dir}/labels.parquet")


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Run the pipeline and return each stage's output rows in file order."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = {
        **{n: prose(n, 60 + n % 100) for n in CLEAN},
        **{n: f"{prose(n)} {INSULTS[n % 3]} {INSULTS[3]}" for n in TOXIC},
        **{n: prose(n).replace(" ", "$$$ ") for n in JUNK},
        **{n: prose(n - 3000, 60 + n % 100).replace(" ", "  ", n % 2) for n in COPIES},
    }
    rows = [(n, text, "en", ["web", "books", None][n % 3]) for n, text in texts.items()]
    write_corpus(spark, corpus_dir, rows + make_edge_case_rows())
    result_df = corpus_pipeline.run(spark, str(corpus_dir), f"{corpus_dir}/out")
    stage_outputs = [
        pq.read_table(path).to_pylist()
        for path in sorted((corpus_dir / "out").iterdir())
    ]
    assert result_df.count() == len(stage_outputs[-1])
    return stage_outputs


def get_injected_doc_ids(rows):
    return sorted(row["doc_id"] for row in rows if (row["doc_id"] or 0) >= 1000)


def test_filters_remove_toxic_junk_and_duplicate_documents(stages):
    assert get_injected_doc_ids(stages[0]) == [*CLEAN, *JUNK, *COPIES]
    assert len(stages[0]) == len(get_injected_doc_ids(stages[0])) + len(
        make_edge_case_rows()
    )
    assert get_injected_doc_ids(stages[1]) == [*CLEAN, *COPIES]
    assert get_injected_doc_ids(stages[2]) == [*CLEAN]


def test_all_stages_preserve_input_columns(stages):
    assert len({tuple(rows[0]) for rows in stages[:4]}) == 1
    for rows in stages:
        assert_columns_unchanged(rows[0], *CONFLICTING_COLUMNS)


def test_mix_upsamples_to_one_and_a_half_epochs(stages):
    input_sizes, output_sizes = (
        [len(split_words(row["text"])) for row in rows] for rows in stages[2:4]
    )
    assert sum(output_sizes) == pytest.approx(
        1.5 * sum(input_sizes), abs=1.5 * max(input_sizes)
    )
    assert max(Counter(row["text"] for row in stages[3]).values()) == 2


def test_tokenize_preserves_training_order(stages):
    assert [row["doc_id"] for row in stages[4]] == [row["doc_id"] for row in stages[3]]
    assert all(
        row["round_trip"] and row["n_tokens"] == len(row["token_ids"]) > 0
        for row in stages[4]
    )


def test_tokenize_preserves_file_order_and_handles_edge_cases(spark, tmp_path):
    for part, rows in enumerate([make_edge_case_rows()[:3], make_edge_case_rows()[3:]]):
        pq.write_table(
            documents(spark, rows).toArrow(), tmp_path / f"part-{part}.parquet"
        )
    actual = corpus_pipeline.tokenize(
        spark, spark.read.parquet(str(tmp_path)), ""
    ).collect()
    assert [(row.doc_id, row.round_trip) for row in actual] == [
        (row[0], True) for row in make_edge_case_rows()
    ]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_corpus(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
