"""Connected components of a link table, as a loop of joins and grouped minima.

Rounds alternate between two steps.  The first links every neighbour that is
larger than a node to the least node around it; the second does the same for
the smaller neighbours.  Long chains shrink to stars around their smallest
member in about log(n) rounds, and the number of links never grows.  Each round
is written to the checkpoint folder, so a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrotemp.llm.texts import stored


def _toward_least(links: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours on one side of each node ``u`` to the least node among them and ``u``."""
    if larger:
        links = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = links.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    near = links.where("v > u") if larger else links
    moved = near.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    if not larger:
        moved = moved.unionByName(least.select("u", F.col("m").alias("v")))
    return moved.where("u > v").distinct()


def components(links: DataFrame, left: str, right: str, max_rounds: int = 50) -> DataFrame:
    """For every node with a link: ``node`` and ``component``, the smallest node it can reach.

    ``links`` may hold repeats, both directions and self links; nulls are ignored.
    """
    a, b = F.col(left).cast("long"), F.col(right).cast("long")
    current = stored(
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .where(a.isNotNull() & b.isNotNull() & (F.col("u") > F.col("v"))).distinct(), "links")

    def state(df: DataFrame) -> tuple:
        # Count and checksum of the links: equal before and after a round only when nothing moved.
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    before = state(current)
    for _ in range(max_rounds):
        if not before[0]:
            break
        current = stored(_toward_least(_toward_least(current, larger=True), larger=False), "links")
        after = state(current)
        if after == before:
            break
        before = after
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
