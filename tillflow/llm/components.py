"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.tables import join_skewed_aggregate, stage
from tillflow.storage.filesystem import OwnPath


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = join_skewed_aggregate(edges, min_neighbours, "low", "left")
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its minimum neighbour."""
    node = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = join_skewed_aggregate(edges, _min_neighbours(edges), "high")
    return joined.select(node.alias("high"), F.col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("edges")
    )
    return nodes.filter("is_high = 1 AND edges > 1").isEmpty()


def connected_components(edge_list: DataFrame, workspace: OwnPath) -> DataFrame:
    """Compute the connected components of a two-column edge list.

    Returns ``node`` and ``component``, the smallest node reachable from it. The smallest node of
    each component is omitted. The number of iterations grows logarithmically with component size,
    and no task has to hold a whole component or adjacency list in memory.
    """
    endpoints = F.greatest(*edge_list.columns).alias("high"), F.least(
        *edge_list.columns
    ).alias("low")
    edges = stage(
        edge_list.select(*endpoints).filter("high > low").distinct(), workspace
    )
    while not _is_star_forest(edges):
        edges = stage(_small_star(_large_star(edges)), workspace)
    return edges.toDF("node", "component")
