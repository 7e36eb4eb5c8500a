"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.llm.storage import stored


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Tie a node's neighbours (all larger ones, or all not larger) to its least neighbour.

    ``edges`` are (u, v) with u > v. The hub's neighbours are never gathered: the
    least one is an aggregate, joined back to the edges. There may be as many hubs as
    edges, so they are merged and never sent to every task.
    """
    if larger:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        tied = both.where("v > u").join(least.hint("merge"), "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        tied = edges.join(least.hint("merge"), "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        tied = tied.unionByName(least.select("u", F.col("m").alias("v")))
    return tied.where("u > v").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for each node of ``edges`` (a, b); the component is its least node.

    Alternates two rewirings that keep components and shorten paths until every
    node hangs directly on the least one. Each pass is a few shuffles of the
    edges, and the number of passes grows with the logarithm of the longest path.
    """
    links = (
        edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .where("u > v")
        .distinct()
    )
    links = stored(links, "links")
    seen = None
    while True:
        state = links.agg(
            F.count("*").alias("n"), F.expr("bit_xor(xxhash64(u, v))").alias("edges")
        ).first()
        if state == seen or not state["n"]:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen = state
        links = stored(_star(_star(links, larger=True), larger=False), "links")
