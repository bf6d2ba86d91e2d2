"""Test write verification, versioned tables and the shared checkpoint directory."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, when

from lintel.layouts import INT, TEXT, make_schema
from lintel.sources.tables import (
    WriteVerificationError,
    read_report,
    verify_shape,
    write_table,
)
from lintel.sources.versioned import VersionedTable
from lintel.workspace import (
    ObservedTable,
    checkpoint,
    resolve_output_dir,
    get_checkpoint_dir,
)
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    settings_of,
    table,
)

ID_TEXT_SCHEMA = "id int, text string"


def test_write_table_counts_rows_and_does_not_count_nan_as_null(spark, tmp_path):
    df = table(
        spark, "value double, `a.b` int", [(1.0, 1), (float("nan"), 2), (None, 3)]
    )
    result = write_table(df, f"{tmp_path}/table")
    assert (result.row_count, result.null_counts) == (3, {"value": 1, "a.b": 0})


def test_partitioned_write_overwrites_all_partitions(spark, tmp_path):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        write_table(
            table(spark, ID_TEXT_SCHEMA, [(1, "a"), (2, "b")]),
            f"{tmp_path}/table",
            ["text"],
        )
        result = write_table(
            table(spark, ID_TEXT_SCHEMA, [(3, "007")]), f"{tmp_path}/table", ["text"]
        )
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert collect_sorted_rows(result.table) == [(3, "007")]


@pytest.mark.parametrize("target", ["", "notes.txt"])
def test_write_table_does_not_overwrite_non_table_path(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        write_table(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


@pytest.mark.parametrize(("rows", "columns"), [(2, ["id", "text"]), (1, ["id"])])
def test_verify_shape_rejects_row_count_or_column_mismatch(spark, rows, columns):
    with pytest.raises(WriteVerificationError):
        verify_shape(table(spark, ID_TEXT_SCHEMA, [(1, "a")]), rows, columns)


@pytest.fixture
def versioned(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("lintel.sources.versioned.SNAPSHOT_EVERY", 3)
    return VersionedTable(spark, str(tmp_path), make_schema(id=INT, text=TEXT), ["id"])


def test_upsert_keeps_latest_write_across_snapshots(spark, versioned):
    expected = {}
    assert versioned.read().isEmpty()
    for batch_id in (5, 3, 9, 1, 7):
        changes = {
            batch_id: "new",
            batch_id % 3: f"from {batch_id}",
            None: f"null key {batch_id}",
        }
        versioned.upsert(batch_id, table(spark, ID_TEXT_SCHEMA, list(changes.items())))
        expected |= changes
        assert dict(versioned.written_by(batch_id).collect()) == changes
        assert_same_rows(versioned.read().collect(), expected.items())
    assert versioned.batches() == [5, 3, 9, 1, 7]
    assert len({path.rsplit("/", 1)[0] for path in versioned.read().inputFiles()}) == 2


def get_downstream_operators(plan, scan):
    """Return the plan lines for the given scan and every operator downstream of it."""
    lines = [(re.search(r"[\w*]", line).start(), line) for line in plan.splitlines()]
    (scan_index,) = [index for index, (_, line) in enumerate(lines) if scan in line]
    operators = [lines[scan_index]]
    for line in reversed(lines[:scan_index]):
        if line[0] < operators[-1][0]:
            operators.append(line)
    return "\n".join(line for _, line in operators)


def test_read_with_small_delta_does_not_sort_or_shuffle_snapshot(spark, versioned):
    versioned.upsert(0, spark.range(5000).withColumn("text", lit("old")))
    versioned.upsert(1, table(spark, ID_TEXT_SCHEMA, [(7, "new")]))
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "999",
    }
    with settings_of(spark, conf_overrides):
        matched_df = versioned.read(matching=table(spark, "id int", [7, 9]))
        assert "LessThanOrEqual(id,9)" in get_downstream_operators(
            get_physical_plan(matched_df), "00000000_snapshot"
        )
        for df in (versioned.read(), matched_df):
            assert not re.search(
                "Sort|Exchange",
                get_downstream_operators(get_physical_plan(df), "00000000_snapshot"),
            )
    assert collect_sorted_rows(matched_df) == [(7, "new"), (9, "old")]


def test_superseded_directories_are_not_read(spark, versioned):
    for batch_id in range(5):
        versioned.upsert(batch_id, table(spark, ID_TEXT_SCHEMA, [(batch_id, "kept")]))
    superseded_dirs = versioned.superseded()
    assert len(superseded_dirs) == 3 and versioned.read().count() == 5
    assert not any(
        directory in path
        for directory in superseded_dirs
        for path in versioned.read().inputFiles()
    )


def test_overwriting_table_replaces_report(spark, tmp_path):
    for rows in ([(1, "a")] * 9, [(2, None)]):
        write_table(table(spark, ID_TEXT_SCHEMA, rows), str(tmp_path)).report()
        report = read_report(spark, str(tmp_path))
        assert report["row_count"] == len(rows)
        assert [tuple(row.values()) for row in report["sample"]] == rows[:5]
    assert report["columns"][1] == {"name": "text", "type": "string", "null_count": 1}


def test_failed_upsert_is_not_committed_and_can_be_retried(spark, versioned):
    versioned.upsert(0, table(spark, ID_TEXT_SCHEMA, [(1, "old")]))
    failing_expr = when(col("id") == 99, raise_error(lit("lost"))).otherwise("torn")
    with pytest.raises(Exception, match="lost"):
        versioned.upsert(1, spark.range(100).withColumn("text", failing_expr))
    assert collect_sorted_rows(versioned.read()) == [(1, "old")]
    versioned.upsert(1, table(spark, ID_TEXT_SCHEMA, [(1, "new")]))
    assert collect_sorted_rows(versioned.read()) == [(1, "new")]
    with pytest.raises(ValueError, match="already"):
        versioned.upsert(1, table(spark, ID_TEXT_SCHEMA, [(1, "again")]))


def test_default_output_dirs_are_unique_and_under_checkpoint_dir(spark):
    first_dir = resolve_output_dir(spark)
    second_dir = resolve_output_dir(spark)
    assert first_dir != second_dir and first_dir.startswith(get_checkpoint_dir(spark))


def test_checkpoint_survives_source_overwrite_and_cache_eviction(spark, tmp_path):
    checkpointed_df = checkpoint(write_table(spark.range(3), f"{tmp_path}/table").table)
    write_table(spark.range(0), f"{tmp_path}/table")
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert collect_sorted_rows(checkpointed_df) == [(0,), (1,), (2,)]


def test_metrics_are_recomputed_after_observation_timeout(spark, monkeypatch):
    monkeypatch.setattr("lintel.workspace.OBSERVATION_WAIT_SECONDS", 0.1)
    observed_table = ObservedTable(spark.range(4), total=F.sum("id"))
    assert observed_table.figures() == {"total": 6}
    assert observed_table.table.count() == 4


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
