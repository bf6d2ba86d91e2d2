"""Test that reordered, replayed or interrupted incremental loads produce the same tables."""

import pytest

from lintel.incremental import current_listings, price_history
from lintel.incremental.deliveries import Delivery, list_deliveries
from lintel.queries import deliveries as jobs
from lintel.queries import deliveries_sql
from lintel.sources import files
from lintel.sources.tables import read_table
from tests import odd_tables
from tests.support import assert_matches_sql, assert_same_rows


@pytest.mark.parametrize(
    ("module", "folder", "job"),
    [
        (current_listings, "current_listings", jobs.listing_upsert),
        (price_history, "price_history", jobs.listing_price_history),
    ],
)
def test_merge_is_order_independent_and_idempotent(
    spark, odd_dir, tmp_path, module, folder, job
):
    target_table = module.open_table(spark, f"{tmp_path}/{folder}")
    source_dfs = [
        read_table(spark, odd_dir, name) for name in ("listings", "listing_updates")
    ]
    for delivery in reversed(list_deliveries(*source_dfs)):
        module.merge_delivery(target_table, delivery)
    module.merge_delivery(target_table, Delivery(99, source_dfs[1]))
    assert target_table.written_by(99).isEmpty()

    expected_sql = getattr(deliveries_sql, job.__name__.upper())
    assert_matches_sql(job(spark, odd_dir, str(tmp_path)), expected_sql, odd_dir)
    assert target_table.batches() == [5, 2, 1, 0, 99]


@pytest.mark.parametrize(
    "job",
    [
        jobs.listing_upsert,
        jobs.incremental_regional_averages,
        jobs.listing_price_history,
        jobs.approx_running_price_cut,
    ],
)
def test_late_rows_and_out_of_order_delivery_match_full_refresh(
    spark, odd_dir, tmp_path, job
):
    rows = odd_tables.build()
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "out"

    def is_late(update):
        return update["delivery_no"] == 2 or (
            update["delivery_no"] == 1 and update["update_id"] % 2
        )

    for part in (0, 1):
        updates = [row for row in rows["listing_updates"] if is_late(row) == part]
        odd_tables.write(input_dir, "listings", rows["listings"][part::2], part)
        odd_tables.write(input_dir, "listing_updates", updates, part)
        incremental_df = job(spark, str(input_dir), str(output_dir))
    assert_same_rows(incremental_df.collect(), job(spark, odd_dir).collect())

    commits = set(output_dir.glob("*/commits/*"))
    job(spark, odd_dir, str(output_dir))
    assert set(output_dir.glob("*/commits/*")) == commits


def test_retry_after_failed_commit_applies_updates_exactly_once(
    spark, odd_dir, tmp_path, monkeypatch
):
    original_write_json = files.write_json
    failed_dirs = set()

    def fail_once_per_table(session, path, content):
        commit_dir, _ = path.rsplit("/", 1)
        if content["batch"] == 2 and commit_dir not in failed_dirs:
            failed_dirs.add(commit_dir)
            raise InterruptedError
        original_write_json(session, path, content)

    monkeypatch.setattr(files, "write_json", fail_once_per_table)
    for _ in ("listings", "totals"):
        with pytest.raises(InterruptedError):
            jobs.incremental_regional_averages(spark, odd_dir, str(tmp_path))
    averages_df = jobs.incremental_regional_averages(spark, odd_dir, str(tmp_path))
    assert_matches_sql(
        averages_df, deliveries_sql.INCREMENTAL_REGIONAL_AVERAGES, odd_dir
    )
