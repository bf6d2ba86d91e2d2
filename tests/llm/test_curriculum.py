"""Test the curriculum against hand-computed budgets and numerically integrated schedules."""

import re

import numpy as np
import pytest

from lintel.llm import curriculum, queries
from tests.llm.corpus import (
    assert_columns_unchanged,
    connect_corpus_db,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, get_physical_plan, table

SCHEDULES = {
    "rising": [(0.0, 0.0), (1.0, 4.0)],
    "paused": [(0.0, 3.0), (0.25, 3.0), (0.25, 0.0), (0.75, 0.0), (1.0, 2.0)],
    None: [(0.0, 1.0), (1.0, 1.0)],
}
SOURCES_SCHEMA = f"source string, source_size long, schedule {curriculum.SCHEDULE_TYPE}"


def allocate_capped_budget(sizes, weights, budget):
    """Split ``budget`` by weight, capping sources at twice their size and redistributing excess."""
    capped = np.zeros(len(sizes), bool)
    while True:
        targets = np.where(
            capped,
            2 * sizes,
            (budget - 2 * sizes[capped].sum()) * weights / weights[~capped].sum(),
        )
        if not (targets > 2 * sizes).any():
            return targets
        capped |= targets > 2 * sizes


def expected_cumulative_share(knots, positions):
    grid = np.linspace(0, 1, 100_001)
    area = np.cumsum(np.interp(grid, *zip(*knots, strict=True)))
    return np.interp(positions, grid, area / area[-1])


@pytest.mark.parametrize(
    ("epochs", "expected"),
    [
        (1.5, [20, 200, 1460, 0, 0]),
        (0.025, [12, 12, 4, 0, 0]),
        (9, [20, 200, 2000, 0, 0]),
    ],
)
def test_budget_allocation_matches_hand_computed_values(spark, epochs, expected):
    sources = [("a", 10, 3), ("b", 100, 3), ("c", 1000, 1), ("d", 0, 5), ("e", 10, 0)]
    rows = [
        (name, size, [(0.0, weight), (1.0, weight)]) for name, size, weight in sources
    ]
    targets = curriculum.allocate_budget(
        table(spark, SOURCES_SCHEMA, rows), epochs, max_epochs=2
    )
    assert [row.target for row in sorted(targets.collect())] == pytest.approx(expected)


def test_training_order_follows_schedules_regardless_of_partitioning(spark):
    rows = [
        (n, "word " * (1 + n % 7), "en", [*SCHEDULES, "unlisted"][n % 4])
        for n in range(2400)
    ]
    size = curriculum.word_count("text")
    sizes = dict(curriculum.source_sizes(documents(spark, rows), size).collect())
    sources = table(
        spark,
        SOURCES_SCHEMA,
        [(name, sizes[name], knots) for name, knots in SCHEDULES.items()],
    )
    targets = curriculum.allocate_budget(sources, epochs=1.2, max_epochs=1.5)

    def build_training_mix(corpus):
        planned = curriculum.plan_curriculum(
            corpus, targets, size, curriculum.shuffle_key()
        )
        return curriculum.explode_in_training_order(planned)

    ordered = build_training_mix(documents(spark, rows))
    actual = ordered.toPandas()
    assert actual.position.is_monotonic_increasing and set(actual.source) == set(
        SCHEDULES
    )
    for name, knots in SCHEDULES.items():
        source_rows = actual[
            actual.source.isna() if name is None else actual.source == name
        ]
        midpoints = source_rows["size"].cumsum() - source_rows["size"] / 2
        assert list(midpoints) == pytest.approx(
            list(
                source_rows.target
                * expected_cumulative_share(knots, source_rows.position)
            ),
            abs=0.2,
        )
        assert abs(source_rows["size"].sum() - source_rows.target.iat[0]) <= 3.5
    repeat_counts = actual[actual.source == "rising"].doc_id.value_counts()
    assert len(repeat_counts) == 600 and set(repeat_counts) == {1, 2}
    assert "rangepartitioning" in get_physical_plan(ordered)
    assert not re.search("Python|Arrow|SinglePartition", get_physical_plan(ordered))

    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        assert (
            build_training_mix(documents(spark, rows[::-1]).repartition(3))
            .toPandas()
            .equals(actual)
        )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


@pytest.mark.parametrize(
    "rows",
    [make_edge_case_rows(), [(1, None, None, None)], []],
    ids=["odd", "null", "empty"],
)
def test_plan_includes_all_edge_case_documents(spark, rows):
    corpus = with_conflicting_columns(
        documents(spark, rows), "before", "draw", "Size", "target", "positions"
    )
    size = curriculum.word_count("text")
    planned = curriculum.plan_curriculum(
        corpus, queries.mix_targets(corpus, size), size, curriculum.shuffle_key()
    )
    actual = planned.collect()
    assert_same_rows([row[:4] for row in actual], rows)
    for row in actual:
        assert row.size == len(split_words(row.text)) and len(row.positions) <= min(
            2 * row.size, 2
        )
        source_rows = [other for other in actual if other.source == row.source]
        sampled_size = sum(other.taken for other in source_rows)
        assert (
            abs(sampled_size - row.target)
            <= max(other.size for other in source_rows) / 2
        )
        assert_columns_unchanged(row, "before", "draw")


@pytest.mark.parametrize(
    "knots", [[(0, 1), (0.5, 1)], [(0, 1), (1, -1)], [(0, 1), (2, 1), (1, 1)]]
)
def test_schedule_rejects_invalid_knots(spark, knots):
    with pytest.raises(ValueError, match="schedule"):
        curriculum.schedule(*knots)


def test_job_meets_per_source_targets(spark, data_dir):
    corpus = connect_corpus_db(data_dir).sql("FROM documents").df()
    actual = queries.curriculum_mix(spark, data_dir).toPandas().merge(corpus)
    assert len(actual) == len(corpus) and (actual.taken <= 2 * actual["size"]).all()
    assert actual.position.fillna(1).is_monotonic_increasing
    assert list(actual.position.isna()) == list(actual.taken == 0)
    assert list(actual["size"]) == [len(split_words(text)) for text in actual.text]
    sources = actual.groupby("source")
    sizes = sources["size"].sum().to_numpy()
    targets = allocate_capped_budget(
        sizes, np.resize([3, 1, 2], len(sizes)), 1.5 * sizes.sum()
    )
    assert list(sources.source_size.max()) == list(sizes)
    assert list(sources.target.max()) == pytest.approx(targets)
    assert ((sources.taken.sum() - targets).abs() <= sources["size"].max() / 2).all()
