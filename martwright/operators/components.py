"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). A path of n
edges converges in about log n iterations, and the edge count never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.joins import lookup_join
from martwright.sources.scratch import LoopState


def link_by_shared_value(
    df: DataFrame, node_column: str, value_column: str
) -> DataFrame:
    """Build edges from each node to the smallest node sharing its value, avoiding all pairs."""
    node_ranges = df.groupBy(value_column).agg(
        F.min(node_column).alias("root"), F.max(node_column).alias("largest")
    )
    shared_values = node_ranges.filter("root < largest").drop("largest")
    return lookup_join(df, shared_values, value_column, "inner").select(
        node_column, "root"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest node in its component.

    Root nodes, including isolated nodes, have no row of their own in the result.
    """
    state = LoopState()
    edges = state.advance(_orient_links(edges))
    while not _is_star_forest(edges):
        edges = state.advance(_small_star(_large_star(edges)))
    return edges


def _orient_links(edges: DataFrame) -> DataFrame:
    endpoints = edges.columns
    oriented = edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
    )
    return oriented.filter("node > root").distinct()


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's smallest neighbour, if smaller."""
    min_roots = _min_root_per_node(edges).withColumnRenamed("node", "root")
    joined = lookup_join(edges, min_roots, "root")
    return joined.select(
        "node", F.coalesce("smallest", "root").alias("root")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    joined = lookup_join(edges, _min_root_per_node(edges), "node")
    return _orient_links(
        joined.selectExpr("IF(root = smallest, node, root) AS member", "smallest")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every member node has exactly one root and is not itself a root."""
    endpoints = edges.selectExpr("node", "true AS is_member").union(
        edges.selectExpr("root", "false")
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("links"), F.max("is_member").alias("member")
    )
    return degrees.filter("member AND links > 1").isEmpty()
