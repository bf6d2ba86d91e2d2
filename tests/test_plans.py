"""Test the physical plan properties that jobs rely on at scale."""

import pytest

from lintel.incremental.deliveries import list_deliveries
from lintel.layouts import UNUSED_COLUMNS
from lintel.plans.features import FeatureTable
from lintel.plans.silver import fit_cleaning_stats, validate_listings
from lintel.sources.tables import read_table
from tests.support import get_physical_plan


@pytest.fixture
def explained(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def assert_one_scan_and_no_shuffle(df):
    plan = get_physical_plan(df)
    assert plan.count("FileScan") == 1
    assert "Exchange" not in plan.replace("BroadcastExchange", "")
    assert "Python" not in plan


def test_validation_scans_once_without_shuffle_and_prunes_columns(
    spark, odd_dir, explained
):
    listings_df = read_table(spark, odd_dir, "listings")
    validated_df = validate_listings(listings_df, fit_cleaning_stats(listings_df))
    assert_one_scan_and_no_shuffle(validated_df)
    plan = explained(validated_df)
    assert [name for name in UNUSED_COLUMNS if name in plan] == []


def test_delivery_filter_is_pushed_down(spark, odd_dir, explained):
    tables = [
        read_table(spark, odd_dir, name) for name in ("listings", "listing_updates")
    ]
    assert "EqualTo(delivery_no,5)" in explained(list_deliveries(*tables)[-1].rows)
