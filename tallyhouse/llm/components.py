"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from tallyhouse.operators.skew import join_lookups
from tallyhouse.sources.workspace import stage


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to its `root`, the smallest id in its component.

    Roots have no row of their own. Each iteration links every node to its smallest neighbour's
    parent and moves its other edges to the parents, until every component is a star. Path lengths
    halve per iteration.
    """
    edges = _stored(input_edges)
    while True:
        parents = stage(edges.groupBy("node").agg(F.min("root").alias("parent")))
        lookups = {"node": parents, "root": parents.toDF("root", "grandparent")}
        joined_df = join_lookups(edges, lookups, "left")
        is_parent_edge = col("root") == col("parent")
        if joined_df.filter(~is_parent_edge | col("grandparent").isNotNull()).isEmpty():
            return edges
        new_source = when(is_parent_edge, col("node")).otherwise(col("parent"))
        edges = _stored(joined_df.select(new_source, coalesce("grandparent", "root")))


def _stored(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient edges from the larger id to the smaller, deduplicate and stage."""
    non_loop_edges = edges.toDF("a", "b").filter(col("a") != col("b"))
    directed_edges = non_loop_edges.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    return stage(directed_edges.distinct())
