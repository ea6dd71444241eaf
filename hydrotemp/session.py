"""Session settings and shared storage locations.

Jobs that cut lineage (iterative graph walks) or write tables use the shared
folder named by ``spark.checkpoint.dir``.  The setting is read from the session;
the library never invents a machine-local folder, because on a cluster such a
folder would not be visible to other executors or survive their loss.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
WAREHOUSE_CONF = "spark.hydrotemp.warehouse"


def build_session(
    app_name: str = "hydrotemp",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    target_partition_bytes: str = "128m",
) -> SparkSession:
    """Session with the settings the jobs rely on (UTC, adaptive execution, skew handling).

    Partition sizing: ``target_partition_bytes`` is both the size of a scan
    split (``spark.sql.files.maxPartitionBytes``) and the size adaptive
    execution aims for when it coalesces shuffle partitions or splits a
    skewed one.  ``shuffle_partitions`` is the number of partitions a
    shuffle starts with before coalescing; give it about the largest
    shuffle's bytes divided by the target size (for example 40,000 for a
    5 TB shuffle at 128 MB), so that no partition outgrows executor memory.
    Left unset, Spark's default applies.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.files.maxPartitionBytes", target_partition_bytes)
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", target_partition_bytes)
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; registers it with the context if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set: name a folder on shared storage for checkpoints and tables"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def warehouse_dir(spark: SparkSession) -> str:
    """Folder for tables the jobs write: ``spark.hydrotemp.warehouse`` or one below the checkpoint folder."""
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = spark.conf.get(CHECKPOINT_CONF, None) or checkpoint_dir(spark)
    return base.rstrip("/") + "/hydrotemp_tables"


def fresh_table_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run's output table."""
    return f"{warehouse_dir(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"
