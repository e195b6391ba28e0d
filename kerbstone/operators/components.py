"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
edges never grows, and long chains shrink geometrically. Neighbourhoods are reduced by aggregation
and joined back, so the edges of a high-degree node are never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.operators.joins import join_dimension
from kerbstone.sources.scratch import ScratchSpace


def connected_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Label each ``node`` in an edge list with the minimum node id of its ``component``.

    The minimum node itself is omitted. The result is only valid for the lifetime of ``scratch``.
    """
    current_edges = scratch.save(
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )
    while not _has_converged(current_edges):
        current_edges = scratch.save(_small_star(_large_star(current_edges)))
    return current_edges.toDF("node", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's minimum neighbour, if smaller."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    return join_dimension(edges, min_neighbours, ["low"], "left").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    return (
        join_dimension(edges, min_neighbours, ["high"])
        .selectExpr("if(low = lowest, high, low) AS high", "lowest AS low")
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node that is a ``high`` endpoint belongs to exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, points)")
    node_status = endpoints.groupBy("node").agg(
        F.expr("any(points) AND count(*) > 1").alias("unsettled")
    )
    return node_status.filter("unsettled").isEmpty()
