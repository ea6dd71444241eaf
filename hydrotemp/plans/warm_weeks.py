"""Highest seven-day average of the daily maximum temperature, the measure of stream temperature standards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydrotemp.functions.temperature import has_outlier_part
from hydrotemp.operators.parts import dealt, part_count
from hydrotemp.plans.combined import combined_daily
from hydrotemp.plans.qaqc import qaqc_rows
from hydrotemp.plans.sites import stream_sites_by_state
from hydrotemp.sources.sinks import stored
from hydrotemp.sources.tables import RawTables

WEEK_DAYS = 7
# Weeks this close below the highest one tie with it.
TIE_DEGC = 0.000001


def daily_maxima(daily: DataFrame, sites: DataFrame, qaqc: DataFrame, parts: int = 1) -> DataFrame:
    """``value``, the highest maximum per stream site and date; dates without one or with an outlier are left out.

    Maxima and outlier marks are dealt out together by site into ``parts``, so that one
    shuffle serves all steps per site.
    """
    values = daily.where(F.col("max_temp_degC").isNotNull()).select(
        "site_id", "date", F.col("max_temp_degC").alias("value"), F.lit(False).alias("outlier"))
    marks = qaqc.where(has_outlier_part("flag")).select(
        "site_id", "date", F.lit(None).cast("double").alias("value"), F.lit(True).alias("outlier"))
    per_date = dealt(values.unionByName(marks), parts, "site_id").groupBy("site_id", "date").agg(
        F.max("value").alias("value"), F.max("outlier").alias("outlier"))
    # Sites are chosen last: before the grouping, the choice would be shuffled by itself, in parts sized by bytes.
    return per_date.where(~F.col("outlier")).join(sites.select("site_id").distinct(), "site_id", "left_semi").select(
        "site_id", "date", "value")


def warmest_weeks(maxima: DataFrame) -> DataFrame:
    """Per site and year of a week's last day: number of weeks, the highest average, and when that week ended.

    A week is seven consecutive dates in ``maxima`` (one row per site and date); gaps
    are not filled.  Of tied weeks the earliest counts.  One site's dates are sorted in
    one task, which the calendar bounds.
    """
    week = Window.partitionBy("site_id").orderBy("day").rangeBetween(1 - WEEK_DAYS, 0)
    weeks = maxima.withColumn("day", F.unix_date("date")).select(
        "site_id", "date", F.year("date").alias("year"), F.count("*").over(week).alias("days"),
        F.avg("value").over(week).alias("average")).where(F.col("days") == WEEK_DAYS)
    highest = F.max("average").over(Window.partitionBy("site_id", "year"))
    return weeks.withColumn("highest", highest).groupBy("site_id", "year").agg(
        F.count("*").alias("n_weeks"), F.max("average").alias("max_week_degC"),
        F.min(F.when(F.col("average") > F.col("highest") - TIE_DEGC, F.col("date"))).alias("last_date"))


def warmest_weeks_table(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawTables.from_dir(spark, data_dir)
    # Both feed the outlier check and the maxima.
    sites = stored(stream_sites_by_state(raw), "stream_sites")
    daily = stored(combined_daily(raw), "combined_daily")
    parts = part_count(daily)
    qaqc = qaqc_rows(dealt(daily, parts, "site_id"), sites, sites_stored=True)
    return warmest_weeks(daily_maxima(daily, sites, qaqc, parts))


# Reference SQL (DuckDB) over the products combined_daily, stream_sites and qaqc as views.
WARMEST_WEEKS_SQL = """
WITH m AS (
  SELECT site_id, date, MAX(max_temp_degC) AS value FROM combined_daily
  WHERE site_id IN (SELECT site_id FROM stream_sites)
    AND (site_id, date) NOT IN (SELECT (site_id, date) FROM qaqc WHERE flag = 'o' OR flag LIKE '%; o')
  GROUP BY ALL HAVING value IS NOT NULL),
w AS (
  SELECT a.site_id, a.date, AVG(b.value) AS average FROM m a JOIN m b
  ON a.site_id = b.site_id AND b.date BETWEEN a.date - 6 AND a.date GROUP BY ALL HAVING COUNT(*) = 7),
t AS (SELECT site_id, YEAR(date) AS year, COUNT(*) AS n_weeks, MAX(average) AS top FROM w GROUP BY ALL)
SELECT t.site_id, CAST(year AS INTEGER) AS year, n_weeks, top AS max_week_degC,
       (SELECT MIN(date) FROM w WHERE w.site_id = t.site_id AND YEAR(w.date) = t.year AND average > top - 0.000001) AS last_date
FROM t
"""
