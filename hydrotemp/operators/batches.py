"""Size-balanced download batches over an item inventory.

Items at or above the target size get a batch of their own.  The others are
spread over ``k = ceil(max(total / target, count / max_items))`` batches by
snake dealing: ranked by size (largest first), item ``r`` goes to batch
``r mod 2k`` folded at ``k`` (0, 1, ..., k-1, k-1, ..., 0, 0, 1, ...).  Every
batch then holds ``floor(n/k)`` or ``ceil(n/k)`` items - never more than
``max_items`` - and the largest items are spread first, which keeps the record
sums close.  Ranks come from a distributed global index, so no step gathers
the inventory into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrotemp.operators.ordering import global_index


def balanced_batches(
    items: DataFrame,
    item_col: str,
    size_col: str,
    target: int,
    max_items: int | None = None,
    group_col: str | None = None,
) -> DataFrame:
    """Assign each item a 1-based ``batch`` number (per group when ``group_col`` is given).

    Big items take batches ``1..B``; the small ones take ``B+1..B+k``.
    """
    size = F.col(size_col)
    big = size >= F.lit(target)
    groups = [group_col] if group_col else []
    tagged = items.withColumn("_big", F.coalesce(big, F.lit(False)))

    stats = tagged.groupBy(*groups).agg(
        F.count(F.when(F.col("_big"), 1)).alias("_n_big"),
        F.count(F.when(~F.col("_big"), 1)).alias("_n_small"),
        F.coalesce(F.sum(F.when(~F.col("_big"), size)), F.lit(0)).alias("_sum_small"),
    )
    by_size = F.ceil(F.col("_sum_small") / F.lit(float(target)))
    by_count = F.ceil(F.col("_n_small") / F.lit(float(max_items))) if max_items else F.lit(0)
    k = F.when(F.col("_n_small") > 0, F.greatest(by_size, by_count, F.lit(1))).otherwise(F.lit(0))
    stats = stats.withColumn("_k", k.cast("long"))

    order: list[Column] = [F.col("_big").desc()] + [F.col(g) for g in groups] + [
        size.desc_nulls_last(), F.col(item_col)
    ]
    ranked = global_index(tagged, order, "_idx")
    # Offsets turn the global index into a rank within (group, big/small).
    starts = ranked.groupBy(*groups, "_big").agg(F.min("_idx").alias("_start"))
    ranked = ranked.join(F.broadcast(starts), [*groups, "_big"]).withColumn("_r", F.col("_idx") - F.col("_start"))
    if groups:
        # One row per group: the group count bounds the broadcast side.
        ranked = ranked.join(F.broadcast(stats), groups)
    else:
        # Without groups the statistics are three numbers; they enter as literals.
        row = stats.first()
        for c in ("_n_big", "_n_small", "_sum_small", "_k"):
            ranked = ranked.withColumn(c, F.lit(row[c]).cast("long"))

    two_k = F.col("_k") * 2
    pos = F.col("_r") % F.when(two_k > 0, two_k)
    snake = F.when(pos < F.col("_k"), pos).otherwise(two_k - 1 - pos)
    batch = F.when(F.col("_big"), F.col("_r") + 1).otherwise(F.col("_n_big") + snake + 1)
    return ranked.withColumn("batch", batch.cast("long")).drop(
        "_big", "_idx", "_start", "_r", "_n_big", "_n_small", "_sum_small", "_k"
    )
