"""Totals over everything upstream of each node of a forest, for paths of any length.

``upstream_totals`` works from the headwaters down and shortens chains as it goes
(tree contraction), so the number of rounds grows with the logarithm of the node
count, not with the length of the longest path:

- a node all of whose inflows are known is known itself, and passes its totals on;
- a node that waits for one inflow only depends on that one through a small
  function (below).  If that inflow depends on another node in the same way, the two
  functions are joined and the node waits for the farther one directly, so chains
  halve in every round.

The Strahler order of such a node as a function of the awaited inflow's order ``x``
is always of the form ``low`` if ``x < step``, otherwise the larger of ``x`` and
``high``; joining two such functions gives another one.  Counts and lengths only add up.

Each round is one grouped sum, three joins and one written table of the nodes that are
still open.  Nodes on a cycle never become known; they come out with nulls.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrotemp.session import fresh_table_path

# What is known of a node: its order, the nodes upstream of it, and their weight with its own.
TOTALS = ["order", "n", "weight"]
# How a waiting node's totals follow from those of ``source``.
LINK = ["source", "step", "low", "high", "n", "weight"]


def after_inflow(x: Column, step: Column, low: Column, high: Column) -> Column:
    """Order of a node whose one open inflow has order ``x``."""
    return F.when(x < step, low).otherwise(F.greatest(x, high))


def _deliveries(known: DataFrame) -> DataFrame:
    """What newly known nodes add to the node that they flow into; confluences of many nodes are summed map-side."""
    by_order = known.where(F.col("next").isNotNull()).groupBy("next", "order").agg(
        F.count("*").alias("c"), F.expr("bit_xor(node)").alias("x"), F.sum(F.col("n") + 1).alias("n"), F.sum("weight").alias("weight"))
    return by_order.groupBy(F.col("next").alias("to")).agg(
        F.sum("c").alias("in_count"), F.expr("bit_xor(x)").alias("in_ids"), F.max(F.struct("order", "c")).alias("in_top"),
        F.sum("n").alias("in_n"), F.sum("weight").alias("in_weight"))


def _confluences(open_nodes: DataFrame, known: DataFrame) -> DataFrame:
    """Nodes that wait for two or more inflows, after the deliveries of this round."""
    d = _deliveries(known)
    top, count = F.col("in_top.order"), F.col("in_top.c")
    merged = open_nodes.where("waiting > 1").join(d, F.col("node") == F.col("to"), "left").select(
        "node", "next", (F.col("waiting") - F.coalesce("in_count", F.lit(0))).alias("waiting"),
        F.col("open_ids").bitwiseXOR(F.coalesce("in_ids", F.lit(0))).alias("open_ids"),
        F.greatest("top", F.coalesce(top, F.lit(0))).alias("top"),
        F.when(F.coalesce(top, F.lit(0)) > F.col("top"), count)
        .when(top == F.col("top"), count + F.col("top_count")).otherwise(F.col("top_count")).alias("top_count"),
        (F.col("n") + F.coalesce("in_n", F.lit(0))).alias("n"),
        (F.col("weight") + F.coalesce("in_weight", F.lit(0.0))).alias("weight"))
    return _settled(merged)


def _settled(nodes: DataFrame) -> DataFrame:
    """Order of nodes without open inflows, and the link of those with one."""
    tied = F.col("top_count") > 1
    one = F.col("waiting") == 1
    return nodes.select(
        "node", "next", "waiting", "open_ids", "top", "top_count",
        F.when(F.col("waiting") == 0, F.greatest(F.lit(1), F.col("top") + tied.cast("int"))).alias("order"),
        F.when(one, F.col("open_ids")).alias("source"),
        F.when(one, F.when(tied, 0).otherwise(F.col("top"))).cast("int").alias("step"),
        F.when(one, F.col("top") + tied.cast("int")).cast("int").alias("low"),
        F.when(one, F.when(F.col("top") == 0, 0).otherwise(F.col("top") + 1)).cast("int").alias("high"),
        # The open inflow itself counts as one more node upstream.
        (F.col("n") + one.cast("int")).alias("n"), "weight")


def _chains(open_nodes: DataFrame, known: DataFrame) -> DataFrame:
    """Nodes that wait for one other node: known if that one is, else linked to what it waits for itself."""
    step, low, high = (F.col(c) for c in ("step", "low", "high"))
    found = known.select(F.col("node").alias("k_node"), F.col("order").alias("k_order"), F.col("n").alias("k_n"), F.col("weight").alias("k_weight"))
    waiting = open_nodes.where("waiting = 1").drop("order").join(found, F.col("source") == F.col("k_node"), "left")
    is_known = F.col("k_node").isNotNull()
    checked = waiting.select(
        "node", "next", F.when(is_known, 0).otherwise(1).cast("long").alias("waiting"), "open_ids", "top", "top_count",
        F.when(is_known, after_inflow(F.col("k_order"), step, low, high)).alias("order"), "source", "step", "low", "high",
        (F.col("n") + F.coalesce("k_n", F.lit(0))).alias("n"), (F.col("weight") + F.coalesce("k_weight", F.lit(0.0))).alias("weight"))
    # Links to nodes that are known by now are left alone: those nodes are found by the next round.
    links = checked.where("waiting = 1").select(F.col("node").alias("s_node"), *[F.col(c).alias(f"s_{c}") for c in LINK])
    joined = checked.join(links, (F.col("source") == F.col("s_node")) & (F.col("waiting") == 1), "left")
    linked = F.col("s_node").isNotNull()
    kept = linked & (F.col("s_high") >= step)  # else the source's function is hidden below this node's step
    return joined.select(
        "node", "next", "waiting", "open_ids", "top", "top_count", "order",
        F.when(linked, F.col("s_source")).otherwise(F.col("source")).alias("source"),
        F.when(kept, F.col("s_step")).otherwise(step).alias("step"),
        F.when(kept, after_inflow(F.col("s_low"), step, low, high)).otherwise(low).alias("low"),
        F.when(kept, F.greatest("s_high", high)).otherwise(high).alias("high"),
        (F.col("n") + F.coalesce("s_n", F.lit(0))).alias("n"), (F.col("weight") + F.coalesce("s_weight", F.lit(0.0))).alias("weight"))


def upstream_totals(edges: DataFrame, node: str = "node", nxt: str = "next", weight: str = "weight") -> DataFrame:
    """Per node: ``order`` (Strahler), ``n`` nodes upstream of it, and ``weight`` summed over these and itself.

    ``edges`` has one row per node with a bigint id; a ``nxt`` that is null or
    unknown means that the node flows into none.  Nodes on a cycle get nulls.
    """
    spark = edges.sparkSession
    folder = fresh_table_path(spark, "upstream_totals")

    def written(state: DataFrame, turn: int) -> DataFrame:
        # A table forgets the expressions behind it; Spark would carry those of a checkpoint on from round to round.
        path = f"{folder}/round-{turn}"
        state.write.parquet(path)
        return spark.read.schema(state.schema).parquet(path)

    nodes = edges.select(F.col(node).alias("node"), F.col(nxt).alias("next"), F.col(weight).cast("double").alias("weight"))
    inflows = nodes.where("next IS NOT NULL").groupBy(F.col("next").alias("to")).agg(
        F.count("*").alias("waiting"), F.expr("bit_xor(node)").alias("open_ids"))
    start = nodes.join(inflows, F.col("node") == F.col("to"), "left").select(
        "node", "next", F.coalesce("waiting", F.lit(0)).cast("long").alias("waiting"), F.coalesce("open_ids", F.lit(0)).alias("open_ids"),
        F.lit(0).alias("top"), F.lit(0).cast("long").alias("top_count"), F.lit(0).cast("long").alias("n"), "weight")
    state = written(_settled(start), 0)
    pieces = []
    for turn in count(1):
        known, open_nodes = state.where("order IS NOT NULL"), state.where("order IS NULL")
        pieces.append(known.select("node", *TOTALS))
        # While any node can still become known, every round makes at least one known.
        n_known, n_open = state.agg(F.count("order"), F.count_if(F.col("order").isNull())).first()
        if not n_known or not n_open:
            break
        state = written(_confluences(open_nodes, known).unionByName(_chains(open_nodes, known)), turn)
    cyclic = open_nodes.select("node", *[F.lit(None).cast(known.schema[c].dataType).alias(c) for c in TOTALS])
    return reduce(DataFrame.unionByName, pieces).unionByName(cyclic)
