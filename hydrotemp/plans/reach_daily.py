"""Daily water temperature per river reach, the table that reach models are trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrotemp.operators.parts import dealt
from hydrotemp.plans.combined import combined_daily, daily_parts
from hydrotemp.plans.network import match_sites
from hydrotemp.plans.qaqc import qaqc_rows
from hydrotemp.plans.sites import stream_sites_by_state
from hydrotemp.session import checkpoint_dir, fresh_table_path
from hydrotemp.sources.sinks import write_table
from hydrotemp.sources.tables import RawTables


def reach_daily(qaqc: DataFrame, matches: DataFrame, parts: int = 1) -> DataFrame:
    """Mean over the sites of each reach and date, every site counting once; outliers are left out.

    A site's value is the mean of its distinct daily means.  Minimum and maximum
    are the lowest and highest over all rows used.  The rows are dealt out once by site
    into ``parts``, where they are grouped and meet their reach.
    """
    outlier = F.coalesce((F.col("flag") == "o") | F.col("flag").endswith("; o"), F.lit(False))
    good = qaqc.where(F.col("mean_temp_degC").isNotNull() & ~outlier)
    by_site = dealt(good.select("site_id", "date", "mean_temp_degC", "min_temp_degC", "max_temp_degC"), parts, "site_id")
    per_mean = by_site.groupBy("site_id", "date", "mean_temp_degC").agg(
        F.min("min_temp_degC").alias("lo"), F.max("max_temp_degC").alias("hi"))
    per_site = per_mean.groupBy("site_id", "date").agg(
        F.avg("mean_temp_degC").alias("value"), F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    reaches = matches.where(F.col("seg_id_reassign").isNotNull()).select("site_id", F.col("seg_id_reassign").alias("seg_id"))
    return per_site.join(reaches, "site_id").groupBy("seg_id", "date").agg(
        F.avg("value").alias("mean_temp_degC"), F.min("lo").alias("min_temp_degC"), F.max("hi").alias("max_temp_degC"),
        F.count("*").alias("n_sites"))


def reach_daily_temperatures_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reach table and read it back."""
    raw = RawTables.from_dir(spark, data_dir)
    checkpoint_dir(spark)
    # The sites feed both the outlier check and the site match; they are stored once.
    sites = stream_sites_by_state(raw).checkpoint(eager=True)
    parts = daily_parts(raw)
    qaqc = qaqc_rows(combined_daily(raw, parts=parts), sites, sites_stored=True)
    out = fresh_table_path(spark, "reach_daily")
    write_table(reach_daily(qaqc, match_sites(sites, raw.reaches), parts), out)
    return spark.read.parquet(out)
