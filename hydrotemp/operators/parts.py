"""Parts of bounded size for steps that sort or group whole rows.

Adaptive execution sizes a task by its compressed bytes.  Daily temperatures compress
so well that a task of the usual size sorts millions of rows; these parts are sized by rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_PART = 250_000


def part_count(*tables: DataFrame) -> int:
    """Parts for all rows of the tables; those of stored tables are counted from the file footers."""
    return parts_for(sum(t.count() for t in tables))


def parts_for(rows: int) -> int:
    """Parts for a number of rows."""
    return -(-rows // ROWS_PER_PART)


def least_parts(spark: SparkSession) -> int:
    """Parts that a shuffle of Spark's own has, and at least one per core."""
    return max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))


def dealt(rows: DataFrame, parts: int, *keys: str) -> DataFrame:
    """Rows dealt out by ``keys`` into at least ``parts`` parts; what fits in one is left to adaptive execution.

    There are never fewer parts than a shuffle of Spark's own has: in a join with a table
    grouped by the same keys, the side with fewer parts is shuffled again.
    """
    if parts <= 1:
        return rows.repartition(*keys)
    return rows.repartition(max(parts, least_parts(rows.sparkSession)), *keys)
