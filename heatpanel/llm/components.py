"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored


def _toward_smallest(links: DataFrame, only_smaller: bool) -> DataFrame:
    """Point the neighbours of every node at the smallest node around it.

    ``links`` holds (a, b) with a > b.  With ``only_smaller`` each node moves its
    smaller neighbours and itself, otherwise its larger neighbours.  The smallest
    neighbour is aggregated first and joined back, so a node with very many links
    is never gathered in one place.
    """
    both = links if only_smaller else links.union(links.select("b", "a"))
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    around = both.join(lowest, "a")
    if only_smaller:
        moved = around.select(F.col("b").alias("a"), F.col("low").alias("b")).union(lowest.select("a", "low"))
    else:
        moved = around.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): root is the smallest node it can reach.

    Links may repeat, point either way or join a node to itself.  Each round is
    stored; the rounds, a logarithm of the longest chain, end when nothing moves.
    """
    state = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    seen = None
    while True:
        now = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
        state = stored(_toward_smallest(_toward_smallest(state, False), True), "links")
    roots = state.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(state.select("b", "b").distinct())
