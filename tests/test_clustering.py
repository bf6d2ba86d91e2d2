"""Test clustering results against brute-force distance calculations."""

import numpy as np
import pytest

from lintel.operators import clustering
from lintel.queries import clusters, features
from lintel.queries.features_sql import FEATURES_WITHOUT_CLUSTER
from tests.support import assert_matches_sql, connect_duckdb, table

COORDINATE_COLUMNS = ["latitude", "longitude"]
CENTROID_COLUMNS = ["centre_latitude", "centre_longitude"]


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_converged(points, centroids, k, tolerance):
    """Assert that each centroid is close to its cluster mean and return the squared distances."""
    assert len(centroids) == min(k, len(np.unique(points, axis=0)))
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    for cluster_id, centroid in enumerate(centroids):
        members = points[distances.argmin(axis=1) == cluster_id]
        assert (
            len(members)
            and np.linalg.norm(members.mean(axis=0) - centroid) <= tolerance
        )
    return distances


def assert_valid_cluster_summary(summary, homes, k, tolerance):
    summary = summary.sort_values("neighborhood_cluster")
    distances = assert_converged(
        homes[COORDINATE_COLUMNS].to_numpy(),
        summary[CENTROID_COLUMNS].to_numpy(),
        k,
        tolerance,
    )
    by_cluster = homes.assign(distance=distances.min(axis=1)).groupby(
        distances.argmin(axis=1)
    )
    assert list(summary.neighborhood_cluster) == list(range(len(summary)))
    assert list(summary.home_count) == list(by_cluster.size())
    assert list(summary.avg_price) == pytest.approx(list(by_cluster.price.mean()))
    if "squared_distance" in summary:
        assert list(summary.squared_distance) == pytest.approx(
            list(by_cluster.distance.sum())
        )


def test_homes_are_assigned_to_nearest_centroid(spark, folder):
    homes = clusters.geo_clusters(spark, folder).toPandas()
    centroids = (
        homes.groupby("neighborhood_cluster")[CENTROID_COLUMNS].first().to_numpy()
    )
    distances = assert_converged(
        homes[COORDINATE_COLUMNS].to_numpy(), centroids, 10, 0.05
    )
    assert list(homes.neighborhood_cluster) == list(distances.argmin(axis=1))
    assert len(homes) == len(connect_duckdb(folder).sql("FROM homes").df())


def test_sweep_summarizes_clusters_for_each_k(spark, folder):
    homes = connect_duckdb(folder).sql("FROM homes").df()
    sweep = clusters.geo_cluster_sweep(spark, folder).toPandas()
    assert len(sweep) == 35
    for k, summary in sweep.groupby("k"):
        assert_valid_cluster_summary(summary, homes, k, 0.05)


def test_states_are_clustered_independently(spark, folder):
    summary = clusters.state_geo_clusters(spark, folder).toPandas()
    for state, homes in connect_duckdb(folder).sql("FROM homes").df().groupby("state"):
        assert_valid_cluster_summary(summary[summary.state == state], homes, 10, 0.01)


def test_feature_table_contains_features_and_converged_clusters(
    spark, folder, tmp_path
):
    features_df = features.feature_table(spark, folder, str(tmp_path))
    assert_matches_sql(
        features_df.drop("neighborhood_cluster"), FEATURES_WITHOUT_CLUSTER, folder
    )
    homes = features_df.toPandas()
    encoder = features.FeatureTable.load(spark, f"{tmp_path}/features").encoder
    distances = assert_converged(
        homes[COORDINATE_COLUMNS].to_numpy(), np.array(encoder.centres), 10, 0.05
    )
    assert list(homes.neighborhood_cluster) == list(distances.argmin(axis=1))
    columns = set(spark.read.parquet(f"{tmp_path}/features").columns)
    assert {
        "avg_price_by_city",
        "state_QV",
        "property_type_CONDO",
        "cluster_9",
    } <= columns
    assert not {"state", "property_type", "neighborhood_cluster"} & columns


def test_points_in_same_grid_cell_leave_no_empty_clusters(spark):
    rng = np.random.default_rng(2)
    groups = {
        "one point": [(0.1, 0.7)] * 30,
        "three points": [(0, 0), (40, -100), (40, -100), (40.000001, -100)],
        "a speck and an outlier": [(0, 0), *(40 + rng.random((50, 2)) * 1e-5)],
    }
    rows = [
        (name, float(x), float(y)) for name, points in groups.items() for x, y in points
    ]
    points = table(
        spark, "name string, x double, y double", [*rows, ("one point", None, 1.0)]
    )
    centroid_rows = clustering.fit_centroids(
        points, ["x", "y"], [5], 1e-6, by=["name"]
    ).table.collect()
    assert len(centroid_rows) == len(groups)
    for name, k, centroids in centroid_rows:
        assert_converged(np.array(groups[name], float), np.array(centroids), k, 1e-6)
