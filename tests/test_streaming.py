"""Test that streaming matches batch results across restarts, replays and out-of-order data."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from lintel.layouts import LISTING_COLUMNS
from lintel.plans.valuation import Valuer
from lintel.queries import streams, streams_sql
from lintel.queries.features import load_deduplicated_requests
from lintel.sources.versioned import VersionedTable
from lintel.streaming import runtime
from lintel.streaming.exports import stream_export
from tests import odd_tables
from tests.support import (
    FAST_TRAINING_SETTINGS,
    assert_matches_sql,
    collect_sorted_rows,
)

ROWS = odd_tables.build()


def write_input_batches(input_dir, table_name, *batch_ids):
    """Write one third of a table per batch ID, with out-of-order rows and cross-batch duplicates."""
    for batch_id in batch_ids:
        odd_tables.write(
            input_dir, table_name, ROWS[table_name][batch_id::3], part=batch_id
        )


@pytest.fixture
def inbox(tmp_path, monkeypatch):
    monkeypatch.setattr(runtime, "BATCH_BYTES", 1)
    monkeypatch.setattr("lintel.sources.versioned.SNAPSHOT_EVERY", 2)
    odd_tables.write(tmp_path / "inbox", "homes", ROWS["homes"])
    return tmp_path / "inbox"


@pytest.mark.parametrize(
    ("job", "source"),
    [
        (streams.stream_enrich_updates, "listing_updates"),
        (streams.stream_daily_state_prices, "listing_updates"),
        (streams.stream_delivery_quality, "listing_updates"),
        (streams.stream_model_metrics, "score_log"),
    ],
)
def test_restart_processes_only_new_files(spark, inbox, tmp_path, odd_dir, job, source):
    write_input_batches(inbox, source, 2)
    job(spark, str(inbox), f"{tmp_path}/out")
    write_input_batches(inbox, source, 0, 1)
    result_df = job(spark, str(inbox), f"{tmp_path}/out")
    assert_matches_sql(result_df, getattr(streams_sql, job.__name__.upper()), odd_dir)
    assert len(list(tmp_path.glob("out/_checkpoints/*/commits/[0-9]"))) == 3


def test_batch_replay_after_failure_is_idempotent(
    spark, inbox, tmp_path, odd_dir, monkeypatch
):
    original_upsert = VersionedTable.upsert

    def upsert_then_fail(table, batch_id, df):
        original_upsert(table, batch_id, df)
        if batch_id == 1:
            raise InterruptedError

    monkeypatch.setattr(VersionedTable, "upsert", upsert_then_fail)
    write_input_batches(inbox, "listing_updates", 0, 1, 2)
    with pytest.raises(Exception, match="InterruptedError"):
        streams.stream_listing_tracker(spark, str(inbox), f"{tmp_path}/out")
    result_df = streams.stream_listing_tracker(spark, str(inbox), f"{tmp_path}/out")
    assert_matches_sql(result_df, streams_sql.STREAM_LISTING_TRACKER, odd_dir)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_concurrent_streams_all_use_rocksdb_state_store(spark):
    def get_provider(delay_seconds):
        with runtime._default_to_rocksdb_state_store(spark):
            time.sleep(delay_seconds)
            return spark.conf.get("spark.sql.streaming.stateStore.providerClass")

    with ThreadPoolExecutor(3) as pool:
        assert all(
            "RocksDB" in provider
            for provider in pool.map(get_provider, [0.05, 0.1, 0.15])
        )


def test_requests_are_scored_once_with_initially_saved_model(
    spark, inbox, tmp_path, odd_dir
):
    output = f"{tmp_path}/out"
    write_input_batches(inbox, "valuation_requests", 1)
    streams.stream_score_requests(spark, str(inbox), output, FAST_TRAINING_SETTINGS)
    valuer = Valuer.load(spark, f"{output}/models")
    expected = collect_sorted_rows(
        valuer.value(load_deduplicated_requests(spark, odd_dir))
    )
    odd_tables.write(inbox, "homes", [])
    write_input_batches(inbox, "valuation_requests", 0, 2)
    assert (
        collect_sorted_rows(
            streams.stream_score_requests(
                spark, str(inbox), output, FAST_TRAINING_SETTINGS
            )
        )
        == expected
    )


def test_bronze_ingest_appends_only_new_archive_files(spark, inbox, tmp_path, odd_dir):
    for part, file_ids in enumerate([{2}, {0, 1}]):
        lines = [row for row in ROWS["export_lines"] if row["file_id"] in file_ids]
        odd_tables.write(inbox, "export_lines", lines, part)
        bronze_df = streams.stream_bronze_ingest(spark, str(inbox), f"{tmp_path}/out")
    assert_matches_sql(bronze_df, streams_sql.STREAM_BRONZE_INGEST, odd_dir)


def test_each_export_file_is_ingested_once(spark, tmp_path):
    def ingest(files):
        for name, lines in files.items():
            (tmp_path / "inbox" / name).write_text(
                "\n".join([",".join(LISTING_COLUMNS), *lines])
            )
        stream_df = stream_export(spark, f"{tmp_path}/inbox")
        bronze_df = runtime.append_to_table(
            stream_df, f"{tmp_path}/bronze", f"{tmp_path}/checkpoint"
        )
        return collect_sorted_rows(bronze_df.select("file_id", "property_id"))

    (tmp_path / "inbox").mkdir()
    assert ingest({}) == []
    assert ingest({"7.csv": ["a", "a"], "8.csv": []}) == [(7, "a"), (7, "a")]
    assert ingest({"late.csv": ["b"]}) == [(None, "b"), (7, "a"), (7, "a")]
