"""Distributed global ordering: a dense 0-based row index without a single-task window.

``row_number()`` over an un-partitioned window moves every row into one task.
``global_index`` instead range-partitions the rows on the ordering, numbers
them inside each partition, and adds each partition's offset, computed from
per-partition counts (one small row per partition).  The only shuffle is the
range exchange, and no task holds more than its own range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrotemp.session import checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the record number in the low 33 bits


def global_index(df: DataFrame, order: list[Column], name: str = "idx", partitions: int | None = None) -> DataFrame:
    """Add a dense 0-based index following ``order`` (which must be a total order)."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or spark.sparkContext.defaultParallelism
    sorted_df = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    mid = F.monotonically_increasing_id()
    numbered = (
        sorted_df.withColumn("_mid", mid)
        .withColumn("_part", F.shiftright(F.col("_mid"), _LOCAL_BITS))
        .withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_part"), _LOCAL_BITS))
    )
    # Checkpointing the numbered rows fixes the ids so both uses below see the same ones.
    numbered = numbered.checkpoint(eager=True)
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.col("_local"))
        .drop("_mid", "_part", "_local", "_offset")
    )
