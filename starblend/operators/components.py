"""Distributed connected components for graphs of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from starblend.operators.joins import lookup_join
from starblend.sources.scratch import IterationCheckpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the lowest id in its component. Edges must satisfy `high > low`.

    Alternates large-star and small-star steps until the graph is a star forest (Kiveris et al., SoCC 2014). The number
    of iterations is logarithmic in the path length, and no step collects a node's adjacency list.
    """
    checkpoint = IterationCheckpoint(edges.sparkSession, "edges")
    edges = checkpoint.replace(edges.select("high", "low").distinct())
    while not _is_star_forest(edges):
        edges = checkpoint.replace(_small_star(checkpoint.replace(_large_star(edges))))
    return edges.toDF("node", "root")


def _with_lowest_neighbor(edges: DataFrame, node_col: str) -> DataFrame:
    lowest_neighbors = edges.groupBy(col("high").alias(node_col)).agg(
        F.min("low").alias("lowest")
    )
    return lookup_join(edges, lowest_neighbors, [node_col])


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbors to the lowest node in its neighborhood, including itself."""
    return _with_lowest_neighbor(edges, "low").select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbors to the lowest of them."""
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return (
        _with_lowest_neighbor(edges, "high")
        .select(new_high.alias("high"), col("lowest").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbor has exactly one edge."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    node_status = endpoints.groupBy("node").agg(
        ((F.max("is_high") == 1) & (count("*") > 1)).alias("unsettled")
    )
    return node_status.filter("unsettled").isEmpty()
