"""Connected components of very large graphs, without a bound on rounds.

Edges are rewritten until every node points straight at the smallest node of
its component.  Each round lets every node hand its smallest neighbour to
its larger neighbours, then to its smaller ones, so long chains fold up in
about the logarithm of their length.  Both steps are aggregates and joins on
the node: no neighbour list is ever gathered in one place, and adaptive
execution splits the join partitions of very well connected nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlens.session import stored


def link_components(edges: DataFrame) -> DataFrame:
    """``edges(a, b)`` -> ``(node, label)`` for every node that has an edge
    to another one; label is the smallest node of its component.  Rows with
    a null end and loops are ignored."""
    edges = stored(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"),
                                                 F.least("a", "b").alias("b")).distinct(), "links")
    while not _is_settled(edges):
        edges = stored(_hand_down(_hand_up(edges)), "links")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("label")).unionByName(roots)


def _hand_up(edges: DataFrame) -> DataFrame:
    """Larger neighbours of a node get the node's smallest neighbour."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.filter("b > a").join(least, "a").select(
        F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _hand_down(edges: DataFrame) -> DataFrame:
    """A node and its smaller neighbours get the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").filter("b > m").select(F.col("b").alias("a"),
                                                           F.col("m").alias("b"))
    return moved.unionByName(least.withColumnRenamed("m", "b")).distinct()


def _is_settled(edges: DataFrame) -> bool:
    """Whether every node with a smaller one has just that one, a root."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")) \
        .unionByName(edges.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    open_nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")) \
        .filter("up > 1 or (up = 1 and down = 1)")
    return open_nodes.isEmpty()


def connected_components(nodes: DataFrame, edge_sets: list[tuple[DataFrame, list[str]]]) -> DataFrame:
    """Components of nodes that share attribute values.

    ``nodes(node)`` and edge sets ``(edges, attr_cols)``, each edges table
    having ``node`` and its attribute columns (which may be collated text)
    -> ``(node, label)``; label is the smallest node of the component.
    Each attribute value links its nodes to the smallest of them, so a very
    common value adds one edge a node, never a pair for every two nodes.
    """
    links = None
    for edges, cols in edge_sets:
        first = edges.groupBy(*cols).agg(F.min("node").alias("b"))
        found = edges.join(first, cols).select(F.col("node").alias("a"), "b")
        links = found if links is None else links.unionByName(found)
    labels = link_components(links)
    return nodes.select("node").distinct().join(labels, "node", "left").select(
        "node", F.coalesce("label", "node").alias("label"))
