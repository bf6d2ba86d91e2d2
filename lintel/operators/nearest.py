"""Exact 2D k-nearest-neighbour search at any distance or point density.

Points are indexed in a hierarchical grid whose cells store a point count and a bounding box. Each
query point traverses the levels through joins, pruning cells that cannot contain one of its
nearest neighbours, so it is only compared with the points in a few cells. Only dense cells are
subdivided, so a dense region does not add levels elsewhere.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    explode,
    floor,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    nanvl,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from lintel.functions.arithmetic import clip_lower, clip_upper
from lintel.operators.lookup import Lookup
from lintel.operators.ranking import top_per_group
from lintel.workspace import checkpoint, checkpoint_with_metrics

# Cells with at most this many points are leaves and are not subdivided.
MAX_CELL_POINTS = 64

# The grid covers coordinates up to this magnitude; points beyond it map to the outermost cells.
_EXTENT = 256.0
_CELLS_PER_SIDE = 8
_MAX_LEVELS = 18

# In-memory size of a cell, including its point count and bounding box.
_CELL_BYTES = 96


def find_nearest_points(
    positions: DataFrame, points: DataFrame, count: int
) -> DataFrame:
    """Find the ``count`` nearest points of the same ``kind`` for each distinct query position.

    Both inputs have ``kind``, ``x`` and ``y``; ``points`` also has a unique ``item``, whose order
    breaks ties. The result adds ``nearest``, an array of ``squared_distance, item`` structs sorted
    nearest first. Positions with a null field or no points of the same kind are omitted.
    """
    point_keys = ["kind", "x", "y"]
    # Only the first `count` points at the same location can appear in a result.
    points = checkpoint(
        top_per_group(points.dropna(subset=point_keys), point_keys, ["item"], count)
    )
    queries_df = positions.select(*point_keys).dropna().distinct()
    queries_df = queries_df.withColumns(
        {"cell": _cell(0), "radius": lit(None).cast("double")}
    )
    cell_keys, active_df, leaf_queries, leaf_points = ["kind", "cell"], points, [], []
    for level in range(1, _MAX_LEVELS + 1):
        is_dense = (col("points") > max(MAX_CELL_POINTS, count)) & lit(
            level < _MAX_LEVELS
        )
        child_cells = _build_child_cell_lookup(active_df, level)
        dense_cells = child_cells.table.select("kind", inline("inner")).filter(is_dense)
        dense_cells = Lookup.of(dense_cells.select(*cell_keys, "points"), cell_keys)
        candidate_cells_df = checkpoint(
            _promising(child_cells.attach(queries_df, "inner"), count)
        )
        leaf_queries.append(candidate_cells_df.filter(~is_dense).drop("points"))
        indexed_df = dense_cells.attach(active_df.withColumn("cell", _cell(level)))
        leaf_points.append(
            indexed_df.filter(isnull("points")).select(
                *cell_keys, struct("x", "y").alias("at"), "item"
            )
        )
        queries_df = candidate_cells_df.filter(is_dense).drop("points")
        if queries_df.isEmpty():
            break
        active_df = dense_cells.attach(
            points.withColumn("cell", _cell(level)), "inner"
        ).drop("points")

    leaf_queries, leaf_points = (
        reduce(DataFrame.unionByName, dfs) for dfs in (leaf_queries, leaf_points)
    )
    sq_dist = _sum_of_squares(col("x") - col("at.x"), col("y") - col("at.y"))
    joined_df = (
        Lookup.of(leaf_points, cell_keys)
        .attach(leaf_queries, "inner")
        .filter(_is_within_search_radius(sq_dist))
    )
    pairs_df = joined_df.select(
        *point_keys, struct(sq_dist.alias("squared_distance"), "item").alias("pair")
    )
    top_k_df = top_per_group(pairs_df, point_keys, ["pair"], count)
    return top_k_df.groupBy(*point_keys).agg(
        sort_array(collect_list("pair")).alias("nearest")
    )


def _cell(level: int) -> Column:
    """Return a point's grid cell at ``level``. Level 0 has a single root cell."""
    cells_per_side = _CELLS_PER_SIDE**level

    def axis_index(axis: str) -> Column:
        fraction = clip_upper(
            clip_lower((col(axis) + _EXTENT) / (2 * _EXTENT), 0.0), 1.0
        )
        return least(floor(fraction * cells_per_side), lit(cells_per_side - 1)).alias(
            axis
        )

    return struct(lit(level).alias("level"), axis_index("x"), axis_index("y"))


def _build_child_cell_lookup(points: DataFrame, level: int) -> Lookup:
    """Map each parent cell to ``inner``, an array of its non-empty child cells at ``level``."""
    boxes_df = points.groupBy(
        "kind", _cell(level - 1).alias("outer"), _cell(level).alias("cell")
    ).agg(
        F.count("*").alias("points"),
        *[F.min(axis).alias(f"{axis}_low") for axis in "xy"],
        *[F.max(axis).alias(f"{axis}_high") for axis in "xy"],
    )
    children = collect_list(struct(*boxes_df.drop("kind", "outer").columns)).alias(
        "inner"
    )
    row_bytes = (size("inner") + 1).cast("long") * _CELL_BYTES
    cells_df, metrics = checkpoint_with_metrics(
        boxes_df.groupBy("kind", col("outer").alias("cell")).agg(children),
        size=F.sum(row_bytes),
    )
    return Lookup(cells_df, ["kind", "cell"], metrics["size"] or 0)


def _promising(offered: DataFrame, count: int) -> DataFrame:
    """Prune child cells entirely outside a ``radius`` guaranteed to contain ``count`` points.

    Each row first tightens the radius using its own child cells, pruning most before the shuffle.
    """

    def radius_bound(cell: Column) -> Column:
        return when(cell["points"] >= count, _max_squared_distance(cell))

    single_cell_bound = array_min(transform("inner", radius_bound))
    kth_cell_bound = get(
        sort_array(transform("inner", _max_squared_distance)), count - 1
    )
    box = col("box")
    bounds = _min_squared_distance(box).alias("nearest"), _max_squared_distance(
        box
    ).alias("farthest")
    candidates_df = (
        offered.withColumn("radius", least("radius", single_cell_bound, kth_cell_bound))
        .select("kind", "x", "y", "radius", explode("inner").alias("box"))
        .select("kind", "x", "y", "radius", "box.cell", "box.points", *bounds)
        .filter(_is_within_search_radius(col("nearest")))
    )

    query_window = Window.partitionBy("kind", "x", "y")
    has_k_points = F.sum("points").over(query_window.orderBy("farthest")) >= count
    return (
        candidates_df.withColumn(
            "radius", least("radius", when(has_k_points, col("farthest")))
        )
        .withColumn("radius", F.min("radius").over(query_window))
        .filter(_is_within_search_radius(col("nearest")))
        .drop("nearest", "farthest")
    )


def _is_within_search_radius(squared_distance: Column) -> Column:
    """Check that the distance is within ``radius``, if set.

    The distance between two infinite coordinates is NaN and is never pruned.
    """
    return isnull("radius") | (nanvl(squared_distance, lit(0.0)) <= col("radius"))


def _axis_offsets(box: Column) -> list[tuple[Column, Column]]:
    return [
        (box[f"{axis}_low"] - col(axis), col(axis) - box[f"{axis}_high"])
        for axis in "xy"
    ]


def _min_squared_distance(box: Column) -> Column:
    return _sum_of_squares(
        *[greatest(*offsets, lit(0.0)) for offsets in _axis_offsets(box)]
    )


def _max_squared_distance(box: Column) -> Column:
    return _sum_of_squares(*[least(*offsets) for offsets in _axis_offsets(box)])


def _sum_of_squares(dx: Column, dy: Column) -> Column:
    return dx * dx + dy * dy
