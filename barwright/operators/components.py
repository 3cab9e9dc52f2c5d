"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of steps
grows with the logarithm of a component's size, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from barwright.operators.joins import join_lookup
from barwright.workspace import materialize


def component_roots(input_edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each connected ``node`` to ``root``, its component's minimum node. Roots have no row."""
    edges = input_edges.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    root_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = join_lookup(edges, root_neighbours, ["root"], "left")
    return joined.select("node", coalesce("least", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined = join_lookup(edges, _min_neighbours(edges), ["node"])
    return joined.select(
        source_node.alias("node"), col("least").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a leaf with one edge to a root, or only a root."""
    endpoints = edges.unpivot([], ["node", "root"], "role", "vertex")
    is_unconverged = bool_or(col("role") == "node") & (count("*") > 1)
    return (
        endpoints.groupBy("vertex")
        .agg(is_unconverged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
