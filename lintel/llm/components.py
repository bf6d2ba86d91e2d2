"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The edge count never grows, and long chains converge in a logarithmic number of steps. Each node's
minimum neighbour is aggregated map-side and joined back, so adaptive query execution can split the
skewed partitions of high-degree nodes. No task has to hold an entire neighbourhood.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, least, when

from lintel.workspace import checkpoint, checkpoint_with_metrics


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Given (``node``, ``other``) edges, map each ``node`` to its component's minimum, ``root``.

    Roots are omitted from the result. Self-loops and edges with a null endpoint are ignored.
    """
    node = col("node")
    other = col("other")
    min_node = col("lowest")
    directed_edges = edges.filter(node != other).select(
        greatest(node, other).alias("node"), least(node, other).alias("other")
    )
    while True:
        directed_edges = checkpoint(directed_edges.distinct())
        reversed_edges = directed_edges.select(other.alias("node"), node.alias("other"))
        neighbourhoods, metrics = checkpoint_with_metrics(
            directed_edges.union(reversed_edges)
            .groupBy("node")
            .agg(least(node, F.min(other)).alias("lowest"), count("*").alias("degree")),
            # At convergence, every non-root node has the root as its only neighbour.
            unsettled=count_if((min_node < node) & (col("degree") > 1)),
        )
        if not metrics["unsettled"]:
            return directed_edges.withColumnRenamed("other", "root")

        # AQE splits a skewed join only if neither side is aggregated in the same stage.
        joined = reversed_edges.join(neighbourhoods, "node")
        large_star = checkpoint(
            joined.select(other.alias("node"), min_node.alias("other"))
        )
        min_neighbours = checkpoint(
            large_star.groupBy("node").agg(F.min(other).alias("lowest"))
        )
        directed_edges = large_star.join(min_neighbours, "node").select(
            when(other == min_node, node).otherwise(other).alias("node"),
            min_node.alias("other"),
        )
