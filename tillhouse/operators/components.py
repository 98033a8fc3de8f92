"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

The number of iterations grows with the logarithm of a component's size, not with its diameter.
Each edge is stored as a row of `high` and `low`, its larger and smaller endpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import prepare_for_skew_join
from tillhouse.runtime import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Given a two-column edge list, map each `node` to its `root`, the smallest node in its component.

    Roots and isolated nodes are omitted from the result.
    """
    endpoint_cols = edges.columns
    current_edges = edges.select(
        F.greatest(*endpoint_cols).alias("high"), F.least(*endpoint_cols).alias("low")
    )
    current_edges = materialize(current_edges.filter(F.col("high") != F.col("low")))
    while not _is_star_forest(current_edges):
        current_edges = materialize(_small_star(_large_star(current_edges)))
    return current_edges.toDF("node", "root")


def _min_neighbors(edges: DataFrame, node_col: str) -> DataFrame:
    return prepare_for_skew_join(
        edges.groupBy(F.col("high").alias(node_col)).agg(F.min("low").alias("lowest"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    joined = edges.join(_min_neighbors(edges, "low"), "low", "left")
    return joined.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum among them."""
    joined = edges.join(_min_neighbors(edges, "high"), "high")
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("is_high") == 1) & (F.col("links") > 1)).isEmpty()
