"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never grows, and a chain of n edges converges in about log n iterations rather than n. A node's
neighbours are only aggregated or joined, so a high-degree node does not have to fit in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from ridetide.operators.joins import join_group_aggregates
from ridetide.session import materialize_to_parquet


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the component's smallest id.

    Root nodes have no row of their own in the result.
    """
    id_cols = edge_list.columns
    edges = edge_list.select(
        greatest(*id_cols).alias("node"), least(*id_cols).alias("root")
    )
    edges = materialize_to_parquet(edges.filter(col("node") != col("root")).distinct())
    while not _has_converged(edges):
        # A checkpoint would retain the joins' size estimate, which multiplies on every iteration.
        edges = materialize_to_parquet(_small_star(_large_star(edges)))
    return edges


def _has_converged(edges: DataFrame) -> bool:
    """Return whether the edges form stars: every node that points to a smaller id has degree 1."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("points", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.max("points").alias("points"), count("*").alias("edges")
    )
    return degrees.filter((col("points") == 1) & (col("edges") > 1)).isEmpty()


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest id among it and its neighbours."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("node", "root")
    joined = join_group_aggregates(edges, min_neighbours, ["root"], "left")
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest id among them."""
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined = join_group_aggregates(edges, _get_min_neighbours(edges), ["node"])
    return joined.select(
        source_node.alias("node"), col("lowest").alias("root")
    ).distinct()
