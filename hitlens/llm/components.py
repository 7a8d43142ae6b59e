"""Connected components of a graph of links, by alternating stars.

Every node hands its larger neighbours to its smallest one, then every node hands its
smaller neighbours to the smallest of them.  Both steps keep the components and turn
them into stars in about as many rounds as the logarithm of their size.  Nodes with
very many links are aggregated before the shuffle that finds their smallest neighbour; the
join that follows streams a node's links through one task unless adaptive execution splits it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitlens.session import checkpoint


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """One step over edges (node, other), which are given from both sides if ``larger``, else from the larger one."""
    least = edges.groupBy("node").agg(F.min("other").alias("first"))
    least = least.select(F.col("node").alias("centre"), F.least("node", "first").alias("least") if larger else F.col("first").alias("least"))
    joined = edges.join(least, F.col("node") == F.col("centre"))
    if larger:
        moved = joined.where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
    else:
        moved = joined.where("other <> least").select(F.col("other").alias("node"), F.col("least").alias("other")).union(
            least.select(F.col("centre").alias("node"), F.col("least").alias("other")))
    return moved.where("node <> other").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, label) for every node of the links (a, b); the label is the component's smallest node.

    Links to oneself, repeated links and null ends change nothing.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct()
    state = None
    while True:
        both = edges.union(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        edges = checkpoint(_star(_star(both, True), False))
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select("node", F.col("other").alias("label")).union(edges.select("other", "other").distinct())
