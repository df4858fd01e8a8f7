"""Connected components of a graph given as an edge list.

The method is the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). It rewires the graph until every component is a star around its minimum node. The
number of edges never grows, and the iteration count grows only logarithmically with path length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from starmart.operators.joins import lookup_join
from starmart.storage import materialize


def connected_components(
    edge_list: DataFrame, source_col: str, target_col: str
) -> DataFrame:
    """Return ``node`` and ``component`` for each node that is connected to a smaller one.

    A component is identified by its minimum node, which has no row of its own in the result.
    """
    edges = edge_list.filter(f"{source_col} <> {target_col}").selectExpr(
        f"greatest({source_col}, {target_col}) AS high",
        f"least({source_col}, {target_col}) AS low",
    )
    while True:
        edges = materialize(edges.distinct())
        if _is_star_forest(edges):
            return edges.toDF("node", "component")
        edges = _small_star(materialize(_large_star(edges)))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect the larger neighbours of each node to its minimum neighbour."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = lookup_join(edges, min_neighbours, "low", "left", spread_by="high")
    return joined.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node, and its other smaller neighbours, to its minimum neighbour."""
    joined = lookup_join(edges, _min_neighbours(edges), "high", spread_by="low")
    return joined.selectExpr("if(low = lowest, high, low) AS high", "lowest AS low")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has no other neighbour."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    node_status = endpoints.groupBy("node").agg(
        expr("bool_or(is_high) AND count(*) > 1 AS unsettled")
    )
    return node_status.filter("unsettled").isEmpty()
