"""2D k-means that fits multiple groups and values of k in shared passes.

MLlib's ``KMeans`` fits one model at a time, scans the rows on every iteration and may leave a
cluster empty. This module first aggregates the rows onto a bounded grid to get near-final
centroids. It then runs Lloyd iterations over all rows until no cluster is empty and every centroid
is within a tolerance of its cluster mean, which usually takes one or two iterations.
"""

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    get,
    greatest,
    lit,
    rint,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from lintel.functions.arithmetic import squared_distance
from lintel.layouts import DOUBLE, make_schema
from lintel.operators.lookup import Lookup, lookup_join, estimate_table_bytes
from lintel.operators.seeding import init_centroids
from lintel.workspace import checkpoint_with_metrics

# Number of grid cells along the longer side of a group's bounding box, regardless of row count.
GRID_SIDE = 1024

MAX_STEPS = 300
SEED = 42

_CENTROIDS_TYPE = ArrayType(make_schema(x=DOUBLE, y=DOUBLE))


def fit_centroids(
    df: DataFrame,
    coordinates: Sequence[str],
    k_values: Sequence[int],
    tolerance: float,
    by: Sequence[str] = (),
    seed: int = SEED,
) -> Lookup:
    """Fit ``centres``, an array of ``x, y`` structs, for each group and ``k`` in ``k_values``.

    A group with fewer than ``k`` distinct points gets one centroid per point. Rows with a null key
    or coordinate are excluded.
    """
    keys = [*by, "k"]
    x, y = (col(name).cast("double") for name in coordinates)
    points_df = _explode_k_values(
        df.select(*by, x.alias("x"), y.alias("y")).dropna(), k_values
    )
    centroids = Lookup.of(_init_centroids(points_df, keys, seed), keys)
    for _ in range(MAX_STEPS):
        assigned_df = _assign_clusters(centroids.attach(points_df), ["x", "y"])
        updated_df = _lloyd_step(assigned_df, keys, tolerance)
        updated_df, metrics = checkpoint_with_metrics(
            updated_df,
            size=estimate_table_bytes(updated_df),
            moving=count_if(~col("settled")),
        )
        centroids = Lookup(updated_df.drop("settled"), keys, metrics["size"])
        if not metrics["moving"]:
            return centroids
    raise RuntimeError(f"k-means did not settle within {MAX_STEPS} steps")


def cluster_points(
    df: DataFrame,
    coordinates: Sequence[str],
    k_values: Sequence[int],
    tolerance: float,
    by: Sequence[str] = (),
    seed: int = SEED,
) -> DataFrame:
    """Return each row once per ``k``, with its ``cluster``, ``centre`` and ``squared_distance``."""
    centroids = fit_centroids(df, coordinates, k_values, tolerance, by, seed)
    joined_df = centroids.attach(_explode_k_values(df, k_values))
    return _assign_clusters(joined_df, coordinates).drop("centres")


def centroid_array(centroids: Sequence[Sequence[float]]) -> Column:
    """Convert saved coordinate pairs to the array column expected by :func:`with_cluster`."""
    return array(*[struct(lit(x), lit(y)) for x, y in centroids]).cast(_CENTROIDS_TYPE)


def with_cluster(
    df: DataFrame, coordinates: Sequence[str], centroids: Column, output_column: str
) -> DataFrame:
    """Add the index of the nearest centroid as ``output_column``.

    Ties resolve to the lowest index. Rows with null coordinates get -1.
    """
    x, y = (col(name) for name in coordinates)
    distances = transform(centroids, lambda c: squared_distance(x, y, c.x, c.y))
    nearest = array_position("_distances", array_min("_distances")).cast("int") - 1
    distances_df = df.withColumn("_distances", distances)
    return distances_df.withColumn(output_column, coalesce(nearest, lit(-1))).drop(
        "_distances"
    )


def _assign_clusters(df: DataFrame, coordinates: Sequence[str]) -> DataFrame:
    """Add ``cluster``, ``centre`` and ``squared_distance`` for the nearest entry in ``centres``."""
    x, y = (col(name) for name in coordinates)
    centroid = col("centre")
    return (
        with_cluster(df, coordinates, col("centres"), "cluster")
        .withColumn("centre", get("centres", "cluster"))
        .withColumn("squared_distance", squared_distance(x, y, centroid.x, centroid.y))
    )


def _point(x: Column, y: Column) -> Column:
    return struct(x.alias("x"), y.alias("y"))


def _explode_k_values(df: DataFrame, k_values: Sequence[int]) -> DataFrame:
    return df.withColumn("k", explode(lit(list(k_values))))


def _init_centroids(points_df: DataFrame, keys: list[str], seed: int) -> DataFrame:
    """Compute initial centroids by clustering each group's grid cells, weighted by row count."""
    extent = greatest(F.max("x") - F.min("x"), F.max("y") - F.min("y"))
    cell_sizes_df = points_df.groupBy(*keys).agg(
        (extent / GRID_SIDE).alias("cell_size")
    )
    cell = [
        rint(try_divide(axis, "cell_size")).alias(f"{axis}_cell") for axis in ("x", "y")
    ]
    grid_df = (
        lookup_join(points_df, cell_sizes_df, keys)
        .groupBy(*keys, *cell)
        .agg(avg("x").alias("x"), avg("y").alias("y"), count("*").alias("weight"))
    )

    def init_group_centroids(cells: pd.DataFrame) -> pd.DataFrame:
        centroids = init_centroids(
            cells[["x", "y"]].to_numpy(),
            cells["weight"].to_numpy(),
            cells["k"].iat[0],
            seed,
        )
        return (
            cells[keys]
            .head(1)
            .assign(centres=[[{"x": x, "y": y} for x, y in centroids]])
        )

    schema = StructType(
        [
            *(grid_df.schema[key] for key in keys),
            StructField("centres", _CENTROIDS_TYPE),
        ]
    )
    return grid_df.groupBy(*keys).applyInPandas(init_group_centroids, schema)


def _lloyd_step(assigned_df: DataFrame, keys: list[str], tolerance: float) -> DataFrame:
    """Update centroids to their cluster means, unless the group has converged (``settled``).

    A group with fewer than ``k`` clusters splits its widest ones by adding a centroid at the upper
    edge of their longer axis.
    """
    x, y = col("x"), col("y")
    width = F.max(x) - F.min(x)
    height = F.max(y) - F.min(y)
    edge = when(width > height, _point(F.max(x), avg(y))).otherwise(
        _point(avg(x), F.max(y))
    )
    extent = greatest(width, height)
    clusters_df = assigned_df.groupBy(*keys, "cluster").agg(
        _point(F.max("centre.x"), F.max("centre.y")).alias("centre"),
        F.max(size("centres")).alias("offered"),
        _point(avg(x), avg(y)).alias("mean"),
        when(extent > 0, struct(extent, edge.alias("point"))).alias("spare"),
    )
    centroid, mean = col("centre"), col("mean")
    groups_df = clusters_df.groupBy(*keys).agg(
        (count("*") == F.max("offered")).alias("none_empty"),
        sort_array(collect_list(struct("cluster", "centre")))["centre"].alias(
            "centres"
        ),
        sort_array(collect_list("mean")).alias("means"),
        sort_array(collect_list("spare"), asc=False).alias("spares"),
        F.max(squared_distance(centroid.x, centroid.y, mean.x, mean.y)).alias("shift"),
    )
    has_max_clusters = (size("means") == col("k")) | (size("spares") == 0)
    has_converged = (
        col("none_empty") & has_max_clusters & (col("shift") <= tolerance**2)
    )
    new_centroids = F.slice(concat("means", "spares.point"), 1, col("k"))
    return groups_df.select(
        *keys,
        when(has_converged, col("centres")).otherwise(new_centroids).alias("centres"),
        has_converged.alias("settled"),
    )
