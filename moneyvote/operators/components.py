"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moneyvote.sources.storage import saved


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least node) for every node of the edges (a, b).

    Both columns are long. Loops and repeated edges do no harm; an edge with a null
    end is left out. Each round hangs larger neighbours on a node's least neighbour;
    the number of rounds grows with the logarithm of the largest distance. No round
    makes more edges than the last one had.
    """
    links = saved(edges.where("a <> b").select(
        F.greatest("a", "b").alias("child"), F.least("a", "b").alias("parent")).distinct(), "links")
    state = None
    while True:
        links = saved(_small_star(_large_star(links)), "links")
        before, state = state, links.agg(F.count("*"), F.expr("bit_xor(xxhash64(child, parent))")).first()
        if state == before or state[0] == 0:
            break
    nodes = links.select(F.col("child").alias("node"), F.col("parent").alias("component"))
    return nodes.unionByName(links.select(F.col("parent").alias("node"), F.col("parent").alias("component")).distinct())


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select(F.col("child").alias("node"), F.col("parent").alias("other")).union(
        links.select("parent", "child"))
    least = saved(both.groupBy("node").agg(F.min("other").alias("least")), "least-neighbours")
    return both.join(least, "node").where("other > node").select(
        F.col("other").alias("child"), F.least("node", "least").alias("parent"))


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("child").agg(F.min("parent").alias("least"))
    moved = links.join(least, "child").where("parent <> least").select(
        F.col("parent").alias("child"), F.col("least").alias("parent"))
    return moved.union(least.select("child", "least")).distinct()
