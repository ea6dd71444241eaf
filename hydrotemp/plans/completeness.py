"""How much of what each inventory announced a pull delivered, site by site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrotemp.plans.inventory import clean_inventory, reduce_instant_inventory
from hydrotemp.sources.tables import read_table

GAUGE_STREAM_TYPES = ["ST", "ST-CA", "ST-DCH", "ST-TS", "SP"]


def _received(rows: DataFrame, site: str, record: str) -> DataFrame:
    """Distinct records per site: copies are removed by a grouped pass first, so that a busy site is counted in parts."""
    return rows.select(F.col(site).alias("site_id"), record).distinct().groupBy("site_id").agg(
        F.count(record).alias("received"))


def pull_completeness(portal_inventory: DataFrame, results: DataFrame, gauge_inventory: DataFrame,
                      gauge_daily: DataFrame, gauge_instant: DataFrame) -> DataFrame:
    """Per service and site: records expected by the inventory, received by the pull, and missing.

    A site that was announced without records is left out; one that delivered
    nothing stays with 0 received.
    """
    def announced(rows: DataFrame, service: str) -> DataFrame:
        return rows.where((F.col("service") == service) & F.col("site_tp_cd").isin(GAUGE_STREAM_TYPES)).groupBy(
            F.col("site_no").alias("site_id")).agg(F.max("count_nu").alias("expected"))

    portal = clean_inventory(portal_inventory).groupBy(F.col("MonitoringLocationIdentifier").alias("site_id")).agg(
        F.max("resultCount").alias("expected"))
    instant_only = gauge_inventory.join(
        reduce_instant_inventory(gauge_inventory).select("site_no").distinct(), "site_no", "left_semi")
    asked = [
        ("portal", portal, _received(results, "MonitoringLocationIdentifier", "ResultIdentifier")),
        ("dv", announced(gauge_inventory, "dv"), _received(gauge_daily, "site_no", "Date")),
        ("uv", announced(instant_only, "uv"), _received(gauge_instant, "site_no", "dateTime")),
    ]
    parts = [
        expected.where("expected > 0").join(received, "site_id", "left").select(
            F.lit(service).alias("service"), "site_id", F.col("expected").cast("long").alias("expected"),
            F.coalesce("received", F.lit(0)).cast("long").alias("received"))
        for service, expected, received in asked
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).withColumn(
        "missing", F.greatest(F.col("expected") - F.col("received"), F.lit(0)).cast("long"))


def pull_completeness_table(spark: SparkSession, data_dir: str) -> DataFrame:
    names = ["wq_inventory", "wq_results", "gauge_inventory", "gauge_daily_wide", "gauge_instant"]
    return pull_completeness(*[read_table(spark, data_dir, n) for n in names])
