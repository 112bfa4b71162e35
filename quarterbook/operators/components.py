"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is polylogarithmic in the length of the longest path, and no step produces more edges
than the input. Neighbors are only ever aggregated to their minimum, never collected into a list,
so nodes of any degree are supported.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbook.operators.joins import lookup_join
from quarterbook.sources.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute ``(node, component)`` rows from an edge list.

    The component ID is the component's smallest node, which is itself omitted from the result.
    """
    endpoints = edges.columns
    edges = edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("neighbor")
    )
    edges = materialize(edges.filter("node != neighbor").distinct(), "component-edges")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "component-edges")
    return edges.withColumnRenamed("neighbor", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    min_neighbors = _min_neighbors(edges).withColumnRenamed("node", "neighbor")
    return lookup_join(edges, min_neighbors, ["neighbor"]).select(
        "node", F.coalesce("least", "neighbor").alias("neighbor")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to its minimum neighbor."""
    return (
        lookup_join(edges, _min_neighbors(edges), ["node"], "inner")
        .select(F.explode(F.array("node", "neighbor")), "least")
        .toDF("node", "neighbor")
        .filter("node != neighbor")
        .distinct()
    )


def _min_neighbors(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("neighbor").alias("least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "neighbor")).alias("side", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.count("*").alias("degree"), F.min("side").alias("side")
    )
    return degrees.filter("side = 0 AND degree > 1").isEmpty()
