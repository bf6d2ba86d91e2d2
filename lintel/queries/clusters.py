"""Cluster homes by geographic location."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from lintel.layouts import COORDINATES
from lintel.operators.clustering import cluster_points
from lintel.plans.features import CENTROID_TOLERANCE, LOCATION_CLUSTERS
from lintel.sources.tables import read_table

SWEEP_K_VALUES = (5, 10, 20)

# Per-state clusters are smaller than nationwide ones, so they use a tighter centroid tolerance.
LOCAL_CENTROID_TOLERANCE = 0.01

_CLUSTER_COLUMNS = ("neighborhood_cluster", "centre_latitude", "centre_longitude")


def geo_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each home to the nearest of ten nationwide location clusters.

    Uses Euclidean distance on unscaled degrees. Each duplicate row adds weight to its point.
    """
    return _cluster_homes(spark, data_dir).select(
        "property_id", *COORDINATES, *_CLUSTER_COLUMNS
    )


def geo_cluster_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cluster size, inertia and mean price for k = 5, 10 and 20 to validate k = 10."""
    return (
        _cluster_homes(spark, data_dir, sizes=SWEEP_K_VALUES)
        .groupBy("k", *_CLUSTER_COLUMNS)
        .agg(
            count("*").alias("home_count"),
            F.sum("squared_distance").alias("squared_distance"),
            avg("price").alias("avg_price"),
        )
    )


def state_geo_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ten clusters per state, which approximate neighborhoods better than nationwide ones.

    A state with fewer than ten distinct coordinate pairs gets one cluster per pair.
    """
    return (
        _cluster_homes(
            spark, data_dir, by=("state",), tolerance=LOCAL_CENTROID_TOLERANCE
        )
        .groupBy("state", *_CLUSTER_COLUMNS)
        .agg(count("*").alias("home_count"), avg("price").alias("avg_price"))
    )


def _cluster_homes(
    spark: SparkSession,
    data_dir: str,
    sizes: tuple[int, ...] = (LOCATION_CLUSTERS,),
    by: tuple[str, ...] = (),
    tolerance: float = CENTROID_TOLERANCE,
) -> DataFrame:
    homes = read_table(spark, data_dir, "homes")
    clustered_df = cluster_points(homes, COORDINATES, sizes, tolerance, by)
    cluster_exprs = [col("cluster"), col("centre.x"), col("centre.y")]
    return clustered_df.withColumns(
        dict(zip(_CLUSTER_COLUMNS, cluster_exprs, strict=True))
    )
