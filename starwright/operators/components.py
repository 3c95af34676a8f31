"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). A path of length
n converges in about log(n) iterations, and the edge list never grows. Neighbourhoods are aggregated
with `min` and joined back rather than collected, so high-degree nodes are not a bottleneck.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.operators.joins import skew_join
from starwright.runtime import scratch


def find_connected_components(df: DataFrame, node_col: str, link_col: str) -> DataFrame:
    """Group nodes that are transitively connected by shared `link_col` values.

    Returns (`node_col`, `group_id`), where `group_id` is the minimum node in the component. That
    node itself and isolated nodes are omitted.
    """
    node_links = scratch.checkpoint(
        df.select(F.col(node_col).alias("high"), link_col).distinct()
    )
    min_nodes = node_links.groupBy(link_col).agg(
        F.min("high").alias("low"), F.count("*").alias("_holders")
    )
    joined_df = skew_join(node_links, min_nodes.filter("_holders > 1"), [link_col])
    edges = contract_to_stars(
        joined_df.select("high", "low").filter("high != low").distinct()
    )
    return edges.select(F.col("high").alias(node_col), F.col("low").alias("group_id"))


def contract_to_stars(edges: DataFrame) -> DataFrame:
    """Rewrite edges (`high` > `low`) so that each points to its component's minimum node."""
    edges = scratch.checkpoint(edges)
    while not _is_star_forest(edges):
        edges = scratch.checkpoint(_small_star(_large_star(edges)))
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's `low` endpoint with that node's smallest lower neighbour, if any."""
    min_neighbours_df = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined_df = skew_join(edges, min_neighbours_df, ["low"], "left")
    return joined_df.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the smallest of those neighbours."""
    joined_df = skew_join(edges, _min_neighbours(edges), ["high"])
    node = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    return joined_df.select(node.alias("high"), F.col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or has a single edge pointing to a root."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) as (node, points)")
    degrees = endpoints.groupBy("node").agg(
        F.bool_or("points").alias("points"), F.count("*").alias("n")
    )
    return degrees.filter("points and n > 1").isEmpty()
