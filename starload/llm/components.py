"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component's name is its
    smallest node.

    Each pass hangs every node that has a smaller neighbour under the smallest
    one, flattens the trees so made by pointer jumping, and keeps only links
    between different trees.  The link table shrinks with each pass, all steps
    are joins and minima, and a node with very many links is no special case.
    Self-links and repeated links do no harm; links with a null end are ignored.
    """
    edges = stored(_between(links.select("a", "b")), "links")
    labels = None
    while not edges.isEmpty():
        parent = stored(_flat(edges.groupBy(F.col("a").alias("node"))
                              .agg(F.min("b").alias("root"))), "trees")
        roots = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        tree = roots.join(parent, "node", "left").select(
            "node", F.coalesce("root", "node").alias("root"))
        if labels is None:
            labels = stored(tree, "labels")
        else:
            labels = stored(_through(labels, parent), "labels")
        edges = stored(_between(_relabelled(edges, parent)), "links")
    if labels is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels.select("node", F.col("root").alias("component"))


def _between(edges: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller end."""
    return (edges.where("a <> b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _through(labels: DataFrame, parent: DataFrame) -> DataFrame:
    """``labels`` with each root replaced by that root's own root."""
    up = parent.select(F.col("node").alias("root"), F.col("root").alias("top"))
    return labels.join(up, "root", "left").select("node", F.coalesce("top", "root").alias("root"))


def _relabelled(edges: DataFrame, parent: DataFrame) -> DataFrame:
    for end in ("a", "b"):
        up = parent.select(F.col("node").alias(end), "root")
        other = "b" if end == "a" else "a"
        edges = edges.join(up, end, "left").select(F.coalesce("root", end).alias(end), other)
    return edges


def _flat(parent: DataFrame) -> DataFrame:
    """Jump each node to its parent's parent until every parent is a root."""
    while True:
        parent = stored(parent, "jumps")
        inner = parent.select(F.col("node").alias("root")).join(parent.select("root"), "root",
                                                                "left_semi")
        if inner.isEmpty():
            return parent
        parent = _through(parent, parent)
