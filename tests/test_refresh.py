"""Test the refresh pipeline's stage rerun and skip logic, and its CLI."""

import logging
from dataclasses import replace

import pytest

from lintel import cli
from lintel.plans import refresh as stages
from lintel.plans.refresh import RefreshPipeline
from lintel.plans.rules import CleaningRules
from lintel.queries.refresh import csv_to_gold_refresh, csv_to_models_run, stage_reports
from lintel.queries.refresh_sql import CSV_TO_GOLD_REFRESH
from lintel.sources.exports import CSV_OPTIONS, ensure_export_restored
from tests.support import (
    FAST_TRAINING_SETTINGS,
    assert_matches_sql,
    collect_sorted_rows,
)


@pytest.fixture
def refresh(spark, odd_dir, tmp_path):
    export_path = ensure_export_restored(spark, odd_dir, f"{tmp_path}/export")
    return RefreshPipeline(spark, export_path, str(tmp_path), CSV_OPTIONS)


def test_interrupted_run_resumes_at_incomplete_stage(
    spark, refresh, odd_dir, monkeypatch
):
    def fail_after_partial_write(homes_df, path):
        homes_df.limit(3).write.parquet(path)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(stages, "build_gold", fail_after_partial_write)
        refresh.run(through="gold")
    completed_records = [refresh.record(stage) for stage in ("bronze", "silver")]
    assert all(completed_records) and not refresh.record("gold")

    gold_df = csv_to_gold_refresh(spark, odd_dir, refresh.output)
    assert_matches_sql(gold_df, CSV_TO_GOLD_REFRESH, odd_dir)
    assert [
        refresh.record(stage) for stage in ("bronze", "silver")
    ] == completed_records


def test_rule_change_reruns_only_affected_stages(refresh, caplog):
    caplog.set_level(logging.INFO, "lintel")
    first_run = refresh.run(through="silver")
    assert f"read {first_run['bronze']['rows']} listings" in caplog.text
    assert "sample rows" in caplog.text
    stricter_pipeline = replace(refresh, rules=CleaningRules(price_floor=200000))
    second_run = stricter_pipeline.run(through="silver")
    assert second_run["bronze"] == first_run["bronze"]
    assert 0 < second_run["silver"]["rows"] < first_run["silver"]["rows"]


def test_stage_rebuilds_on_new_file_modified_table_or_corrupt_record(spark, tmp_path):
    (tmp_path / "export").mkdir()
    (tmp_path / "export/1.csv").write_text("a,b\n1,2\n")
    pipeline = RefreshPipeline(spark, f"{tmp_path}/export", str(tmp_path))
    assert pipeline.run(through="bronze") == pipeline.run(through="bronze")

    (tmp_path / "export/2.csv").write_text("a,b\n3,4\n")
    assert pipeline.run(through="bronze")["bronze"]["rows"] == 2

    spark.range(1).write.parquet(pipeline.path("bronze"), mode="overwrite")
    rebuild_run = pipeline.run(through="bronze")
    assert collect_sorted_rows(pipeline.table("bronze")) == [("1", "2"), ("3", "4")]

    for truncated_json in ("", '{"rows": '):
        (tmp_path / "_stages/bronze.json").write_text(truncated_json)
        assert not pipeline.record("bronze")
        assert pipeline.run(through="bronze") != rebuild_run


def test_stage_reports_match_stored_tables(spark, refresh, odd_dir):
    actual = stage_reports(spark, odd_dir, refresh.output).collect()
    expected = []
    input_count = None
    for stage in ("bronze", "silver", "gold", "matrix"):
        stage_df = refresh.table(stage)
        rows = stage_df.collect()
        shape = input_count or len(rows), len(rows), len(stage_df.columns)
        for position, (name, dtype) in enumerate(stage_df.dtypes, start=1):
            expected.append(
                (
                    stage,
                    name,
                    position,
                    dtype,
                    *shape,
                    sum(row[name] is None for row in rows),
                )
            )
        input_count = len(rows)
        sample = refresh.report(stage)["sample"]
        assert [tuple(row.values()) in rows for row in sample] == [True] * 5
    assert actual == expected and len(actual) == 71
    assert {row.data_type for row in actual} == {"string", "int", "double"}


def test_stage_requires_completed_upstream_stage(refresh):
    with pytest.raises(ValueError, match="finished silver"):
        refresh.run_stage("gold")


def test_pipeline_and_cli_end_to_end(spark, odd_dir, tmp_path):
    output = str(tmp_path)
    metrics = csv_to_models_run(
        spark, odd_dir, output, FAST_TRAINING_SETTINGS
    ).collect()
    row_counts = [
        spark.read.parquet(f"{output}/{name}").count() for name in stages.STAGES[:3]
    ]
    assert len(metrics) == 4
    for row in metrics:
        assert [row.bronze_rows, row.silver_rows, row.gold_rows] == row_counts
        assert row.train_rows + row.test_rows == row.gold_rows and row.rmse > 0
    assert (
        csv_to_models_run(spark, odd_dir, output, FAST_TRAINING_SETTINGS).collect()
        == metrics
    )

    requests_path = f"{odd_dir}/valuation_requests.parquet"
    cli.main(["value", f"{output}/training/models", requests_path, f"{output}/valued"])
    assert spark.read.parquet(f"{output}/valued").count() == 80

    previous_record = (tmp_path / "_stages/gold.json").read_text()
    cli.main(["refresh", f"{output}/export", output, "--only", "gold"])
    assert (tmp_path / "_stages/gold.json").read_text() != previous_record


def test_cli_runs_job_by_name(spark, odd_dir, tmp_path):
    cli.main(["job", "markets.regional_price_averages", odd_dir, str(tmp_path)])
    stored_df = spark.read.parquet(f"{tmp_path}/regional_averages")
    result_df = spark.read.parquet(f"{tmp_path}/result")
    assert collect_sorted_rows(result_df) == collect_sorted_rows(stored_df)
    with pytest.raises(SystemExit):
        cli.main(["job", "markets.no_such_job", odd_dir, str(tmp_path)])
