"""All pairs of a forest's nodes of which one leads to the other, with their distance.

Jumps of 1, 2, 4, ... steps come from joining the last jumps with themselves.  If the
pairs up to 2^k steps apart are known, each jump of 2^k steps followed by one of them
gives a pair that is farther apart, and every such pair arises exactly once.  So the
number of rounds grows with the logarithm of the longest path, and no pair is made
twice.  Each round writes the jumps or pairs that it finds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrotemp.sources.sinks import stored


def _followed_by(first: DataFrame, second: DataFrame) -> DataFrame:
    """Every pair of ``first`` extended by the pairs of ``second`` that begin where it ends."""
    rest = second.select(F.col("up").alias("mid"), F.col("down").alias("end"), F.col("steps").alias("more"), F.col("distance").alias("rest"))
    return first.join(rest, F.col("down") == F.col("mid")).select(
        "up", F.col("end").alias("down"), (F.col("steps") + F.col("more")).alias("steps"),
        (F.col("distance") + F.col("rest")).alias("distance"))


def downstream_pairs(edges: DataFrame) -> DataFrame:
    """``up``, ``down``, ``steps`` and ``distance`` for all ways along ``edges`` (``node``, ``next``, ``weight``).

    ``edges`` has one row per node.  The distance is the weight of all nodes entered on
    the way, the last one included.  A ``next`` that is null or unknown ends the way.
    Nodes on a cycle are in no pair; those that lead to it keep the pairs among themselves.
    """
    entered = edges.select(F.col("node").alias("down"), F.col("weight").cast("double").alias("distance"))
    steps = edges.select(F.col("node").alias("up"), F.col("next").alias("down")).join(entered, "down").select(
        "up", "down", F.lit(1).alias("steps"), "distance")
    jumps, nodes = [stored(steps, "river_jumps")], edges.count()
    while (left := jumps[-1].count()) and 2 ** (len(jumps) - 1) < nodes:
        jumps.append(stored(_followed_by(jumps[-1], jumps[-1]), "river_jumps"))
    if left:
        # No way without a cycle is that long, so these jumps end on cycles, and on every node of them.
        cycle = stored(jumps[-1].select("down").distinct(), "river_cycles")
        jumps = [j.join(cycle, "down", "left_anti").select("up", "down", "steps", "distance") for j in jumps]
    pairs = [jumps[0]]
    for jump in jumps[:-1]:
        pairs.append(stored(_followed_by(jump, reduce(DataFrame.unionByName, pairs)), "river_pairs"))
    return reduce(DataFrame.unionByName, pairs)
