"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staychain.llm.tables import stored


def _linked_to_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Each node's neighbours (those above it, or those below it and itself) linked to the least of all."""
    down = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    around = down.unionByName(down.select(F.col("v").alias("u"), F.col("u").alias("v"))) if larger_only else down
    least = around.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    pairs = around.join(least, "u")
    if larger_only:
        out = pairs.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    else:
        out = pairs.select(F.col("v").alias("a"), F.col("m").alias("b")).unionByName(
            least.select(F.col("u").alias("a"), F.col("m").alias("b")))
    return out.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (long columns a and b); a component is its least node.

    Alternates two steps that tie nodes to ever smaller neighbours until every
    node hangs directly below the least of its component. The minimum per node
    is taken before the shuffle, so a node with very many neighbours is no
    bottleneck, and no edges leave the executors. Edges with a null end or equal
    ends are ignored; an empty table gives an empty result.
    """
    edges = stored(edges.select("a", "b").where("a <> b").distinct(), "edges")
    mark = None
    while True:
        edges = stored(_linked_to_least(_linked_to_least(edges, True), False), "edges")
        seen = edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == mark or not seen[0]:
            break
        mark = seen
    members = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.unionByName(members.select(F.col("component").alias("node"), "component").distinct())
