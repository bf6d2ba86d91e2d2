"""Test that retraining avoids shuffling the full crawl and recomputing the train/test split."""

from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, lit, when

from lintel.incremental import current_listings
from lintel.incremental.deliveries import Delivery
from lintel.layouts import LISTING_COLUMNS
from lintel.operators import lookup, ranking
from lintel.plans.features import LABEL, NUMERIC_FEATURES, CategoryEncoder, FeatureTable
from lintel.plans.matrix import ModelMatrix
from lintel.plans.training import Trainer
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    table,
)


def test_initial_load_ranks_only_duplicate_properties(spark, tmp_path, monkeypatch):
    prices = [(1, "5"), (2, "6"), (2, "7"), (3, "8")]
    df = table(spark, "property_id long, price string", prices)
    missing_columns = [
        name for name in ("update_id", *LISTING_COLUMNS) if name not in df.columns
    ]
    dtypes = {name: current_listings.SCHEMA[name].dataType for name in missing_columns}
    df = df.withColumns({name: lit(None).cast(dtype) for name, dtype in dtypes.items()})
    ranking_spy = Mock(wraps=ranking.top_per_group)
    monkeypatch.setattr(ranking, "top_per_group", ranking_spy)

    target = current_listings.open_table(spark, str(tmp_path))
    current_listings.merge_delivery(target, Delivery(0, df))
    assert collect_sorted_rows(target.read().select("property_id", "price")) == [
        (1, "5"),
        (2, "7"),
        (3, "8"),
    ]
    assert [call.args[0].count() for call in ranking_spy.call_args_list] == [2]


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0], ids=["in_place", "shuffled"])
def test_first_per_key_deduplicates_null_keys_and_identical_rows(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", broadcast_bytes)
    df = table(
        spark, "key int, n int", [(None, 2), (None, 1), (1, 3), (1, 3), (2, None)]
    )
    deduplicated_df = ranking.first_per_key(df, ["key"], ["n"])
    assert_same_rows(deduplicated_df.collect(), [(None, 1), (1, 3), (2, None)])


def test_trainer_reads_materialized_split(spark, tmp_path):
    encoder = CategoryEncoder([], [], [])
    property_id = col("property_id")
    columns = dict.fromkeys(
        ["price", LABEL, *encoder.inputs.columns], property_id * 1.0
    )
    homes_df = spark.range(60).toDF("property_id").withColumns(columns)
    homes_df = homes_df.withColumn(NUMERIC_FEATURES[0], when(property_id > 4, 1.0))
    matrix = Trainer.prepare(FeatureTable(homes_df, encoder), str(tmp_path)).matrix
    assert "md5" not in get_physical_plan(matrix.train)
    assert_same_rows(matrix.table.collect(), ModelMatrix.of(homes_df).table.collect())
    assert matrix.train_count == matrix.train.count() == 55 - matrix.test.count()
