"""Connected components of a graph given as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from tracetide.operators.joins import reshuffled
from tracetide.sources.workspace import materialize


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each ``node`` that has an edge to another node with the smallest reachable node as ``component``.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). The number of iterations grows with the logarithm of a component's size rather than with
    its diameter, the edge count never increases, and no adjacency list is ever collected.
    """
    parent_edges = edges.select(
        greatest(src_col, dst_col).alias("node"),
        least(src_col, dst_col).alias("parent"),
    )
    parent_edges = materialize(
        parent_edges.filter(col("node") != col("parent")).distinct()
    )
    while not _is_star_forest(parent_edges):
        parent_edges = materialize(
            _small_star_step(materialize(_large_star_step(parent_edges)))
        )
    roots = (
        parent_edges.select("parent")
        .distinct()
        .select(col("parent").alias("node"), "parent")
    )
    return parent_edges.unionByName(roots).withColumnRenamed("parent", "component")


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Redirect each edge's ``parent`` to that parent's smallest neighbour, if it has a smaller one."""
    min_neighbours = edges.groupBy("node").agg(F.min("parent")).toDF("parent", "least")
    joined = edges.join(reshuffled(min_neighbours, "parent"), "parent", "left")
    return joined.select("node", coalesce("least", "parent").alias("parent"))


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("parent").alias("least"))
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    return (
        edges.join(reshuffled(min_neighbours, "node"), "node")
        .select(child, "least")
        .toDF("node", "parent")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.selectExpr("stack(2, node, 1, parent, 0) AS (end, is_child)")
    node_status = endpoints.groupBy("end").agg(
        ((F.max("is_child") == 1) & (count("*") > 1)).alias("unsettled")
    )
    return node_status.filter("unsettled").isEmpty()
