"""Comparing two versions of the combined daily table before the new one is accepted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrotemp.operators.parts import dealt, part_count
from hydrotemp.sources.sinks import write_summary, write_table

SITE_DAY = ["site_id", "date"]
TEMPERATURES = ["mean_temp_degC", "min_temp_degC", "max_temp_degC"]
# Temperatures closer than this are equal.
SAME_DEGC = 0.000001


def _same(a: Column, b: Column) -> Column:
    same = a["time"].eqNullSafe(b["time"]) & a["source"].eqNullSafe(b["source"])
    for c in TEMPERATURES:
        same = same & (a[c].eqNullSafe(b[c]) | F.coalesce(F.abs(a[c] - b[c]) < SAME_DEGC, F.lit(False)))
    return same


def _covered(rows: str, others: str) -> Column:
    return F.forall(rows, lambda a: F.exists(others, lambda b: _same(a, b)))


def product_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Site-days that were ``added``, ``removed`` or ``changed``, with their rows in both versions.

    The content of a site-day is its set of times, temperatures and sources.  Equal
    rows are counted before the site-days are put together, so a list holds the
    different rows of one site and day only.  Both happens where the rows of a site-day
    lie, in parts sized by rows.  Null sites, dates and values equal each other.
    """
    def version(df: DataFrame, is_old: bool) -> DataFrame:
        return df.select(*SITE_DAY, F.struct("time", "source", *TEMPERATURES).alias("row"), F.lit(is_old).alias("is_old"))

    both = dealt(version(old, True).unionByName(version(new, False)), part_count(old, new), *SITE_DAY)
    rows = both.groupBy(*SITE_DAY, "row").agg(
        F.count_if("is_old").alias("n_old"), F.count_if(~F.col("is_old")).alias("n_new"))
    days = rows.groupBy(*SITE_DAY).agg(
        F.sum("n_old").alias("n_old"), F.sum("n_new").alias("n_new"),
        F.collect_list(F.when(F.col("n_old") > 0, F.col("row"))).alias("old_rows"),
        F.collect_list(F.when(F.col("n_new") > 0, F.col("row"))).alias("new_rows"))
    change = (
        F.when(F.col("n_old") == 0, "added").when(F.col("n_new") == 0, "removed")
        .when(~(_covered("old_rows", "new_rows") & _covered("new_rows", "old_rows")), "changed"))
    return days.select(*SITE_DAY, change.alias("change"), "n_old", "n_new").where(F.col("change").isNotNull())


def version_summary(old: DataFrame, new: DataFrame) -> DataFrame:
    """Observations and sites of both versions."""
    def sizes(df: DataFrame, version: str) -> DataFrame:
        per_site = df.groupBy("site_id").count()
        return per_site.agg(F.lit(version).alias("version"), F.coalesce(F.sum("count"), F.lit(0)).alias("n_obs"),
                            F.count("site_id").alias("n_sites"))

    return sizes(old, "old").unionByName(sizes(new, "new"))


def product_changes_job(old: DataFrame, new: DataFrame, out_path: str) -> DataFrame:
    """Write the changes and the summary of both versions below ``out_path``; gives the changes."""
    write_summary(version_summary(old, new), f"{out_path}/summary")
    write_table(product_changes(old, new), f"{out_path}/changes")
    return old.sparkSession.read.parquet(f"{out_path}/changes")
