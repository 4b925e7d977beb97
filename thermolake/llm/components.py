"""Connected components of a graph whose links are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermolake.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node in ``links`` (columns a and b); two
    nodes share a root exactly if a path joins them.

    Each round merges every node into the neighbour, or itself, that comes
    first in an order drawn anew for the round, and keeps the links between
    the merged nodes. The random order makes the number of nodes fall by a
    constant factor even on long chains. The roots of all nodes are then read
    off the rounds from the last to the first."""
    merged: list[DataFrame] = []
    links = written(links.where("a <> b").distinct(), "links")
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        order = lambda node: F.xxhash64(node, F.lit(len(merged)))
        first = F.min(F.struct(order("b").alias("order"), F.col("b").alias("node")))
        into = both.groupBy("a").agg(F.least(first, F.struct(order("a").alias("order"), F.col("a").alias("node"))).alias("first"))
        into = written(into.select(F.col("a").alias("node"), F.col("first.node").alias("root")), "merged-nodes")
        merged.append(into)
        a = into.select(F.col("node").alias("a"), F.col("root").alias("root_a"))
        b = into.select(F.col("node").alias("b"), F.col("root").alias("root_b"))
        moved = links.join(a, "a").join(b, "b").where("root_a <> root_b")
        pair = (F.least("root_a", "root_b").alias("a"), F.greatest("root_a", "root_b").alias("b"))
        links = written(moved.select(*pair).distinct(), "links")
    if not merged:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = merged.pop()
    while merged:
        later = roots.select(F.col("node").alias("root"), F.col("root").alias("last"))
        roots = merged.pop().join(later, "root", "left").select("node", F.coalesce("last", "root").alias("root"))
    return roots
