"""Walks over a directed forest given as an edge list (node -> next node).

``follow_to_root`` finds, for every node, the root reached by following the
edges and the number of steps, by pointer jumping: each round every
unresolved node replaces its pointer by its pointer's pointer, doubling the
distance covered, so a path of length ``d`` resolves in about ``log2(d)``
rounds of one shuffled join each.  Resolved nodes leave the working set.
Every round checkpoints the nodes it resolves and the nodes still walking to
the shared checkpoint folder, which keeps the lineage short and lets a lost
executor's work be re-read instead of recomputed from the start; resolved
nodes are written once, in the round that resolves them.  Nodes on (or leading into) a cycle never reach a
root; they come out with null root and steps.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrotemp.session import checkpoint_dir


def follow_to_root(edges: DataFrame, node: str = "node", nxt: str = "next", max_rounds: int = 64) -> DataFrame:
    """Per node: ``root`` and ``steps``; a node whose ``next`` is null or unknown is its own root.

    ``edges`` has one row per node.  The loop runs on the driver only to
    decide whether another round is needed (one count per round).
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    nodes = edges.select(F.col(node).alias("node"), F.col(nxt).alias("next"))
    known = nodes.select(F.col("node").alias("k"))
    pointed = nodes.join(known, nodes["next"] == known["k"], "left").select(
        "node", F.when(F.col("k").isNotNull(), F.col("next")).alias("next")
    )
    resolved = pointed.where(F.col("next").isNull()).select("node", F.col("node").alias("root"), F.lit(0).alias("steps"))
    active = pointed.where(F.col("next").isNotNull()).select("node", "next", F.lit(1).alias("steps"))
    # A root's answer is itself; resolved nodes carry (root, steps) to whoever points at them.
    # Each round checkpoints only the nodes it resolves; the pieces are unioned, never rewritten.
    pieces = [resolved.checkpoint(eager=True)]
    active = active.checkpoint(eager=True)
    remaining = active.count()
    root_type, next_type = pieces[0].schema["root"].dataType, active.schema["next"].dataType
    for _ in range(max_rounds):
        if remaining == 0:
            break
        resolved = reduce(DataFrame.unionByName, pieces)
        targets = (
            active.select(F.col("node").alias("t"), F.col("next").alias("t_next"), F.col("steps").alias("t_steps"),
                          F.lit(None).cast(root_type).alias("t_root"))
            .unionByName(resolved.select(F.col("node").alias("t"), F.lit(None).cast(next_type).alias("t_next"),
                                         F.col("steps").alias("t_steps"), F.col("root").alias("t_root")))
        )
        step = active.join(targets, active["next"] == targets["t"], "left")
        done_now = step.where(F.col("t_root").isNotNull()).select(
            "node", F.col("t_root").alias("root"), (F.col("steps") + F.col("t_steps")).alias("steps")
        )
        still = step.where(F.col("t_root").isNull() & F.col("t").isNotNull()).select(
            "node", F.col("t_next").alias("next"), (F.col("steps") + F.col("t_steps")).alias("steps")
        )
        pieces.append(done_now.checkpoint(eager=True))
        active = still.checkpoint(eager=True)
        now = active.count()
        if now == remaining:
            break  # only cycles are left
        remaining = now
    unresolved = active.select("node", F.lit(None).cast(root_type).alias("root"), F.lit(None).cast("int").alias("steps"))
    return reduce(DataFrame.unionByName, pieces).unionByName(unresolved)
