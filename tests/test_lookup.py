"""Test that broadcast and salted shuffle lookup joins return the same rows."""

import pytest
from pyspark.sql.functions import col, count_distinct, spark_partition_id, when

from lintel.operators import lookup
from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    collect_sorted_rows,
    get_jobs_with_reference_sql,
    table,
)


@pytest.fixture
def nothing_is_small(monkeypatch):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 100)


@pytest.fixture
def skewed(spark):
    """Return rows split evenly between one hot key, null keys and many low-frequency keys."""
    bucket = col("id") % 3
    key = when(bucket == 0, 7).when(bucket == 1, col("id") % 500)
    return spark.range(6000, numPartitions=16).select(key.alias("key"))


@pytest.fixture
def names(spark):
    return table(
        spark, "key int, name string", [(key, f"#{key}") for key in [None, *range(300)]]
    )


def test_small_lookup_join_avoids_shuffle(skewed, names):
    joined_df = lookup.lookup_join(skewed, names, ["key"])
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(names, "key", "left")
    )
    assert "hashpartitioning" not in get_physical_plan(joined_df)


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("salted_keys", [1, 10])
def test_salted_join_matches_plain_join(skewed, names, how, salted_keys, monkeypatch):
    monkeypatch.setattr(lookup, "MAX_SALTED_KEYS", salted_keys)
    joined_df = lookup.Lookup.of(names, ["key"]).attach(skewed, how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(names, "key", how)
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_hot_keys_are_salted_across_partitions(spark, skewed, names):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined_df = lookup.lookup_join(skewed, names, ["key"])
        joined_df = joined_df.withColumn("task", spark_partition_id())
        partition_counts = dict(
            joined_df.groupBy("key").agg(count_distinct("task")).collect()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert (
        min(partition_counts[7], partition_counts[None]) >= 4
        and partition_counts[8] == 1
    )


def test_size_estimate_includes_string_and_array_lengths(spark):
    wide_df = table(spark, "key string, values array<int>", [("x" * 5000, [1] * 1000)])
    assert lookup.Lookup.of(wide_df, ["key"]).size_bytes >= 5000 + 4 * 1000


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize(
    "name",
    ["silver_clean", "gold_enrich", "misplaced_coordinates", "stream_enrich_updates"],
)
def test_jobs_match_reference_sql_without_broadcast(spark, odd_dir, name):
    job, sql = get_jobs_with_reference_sql()[name]
    assert_matches_sql(job(spark, odd_dir), sql, odd_dir)
