"""Gauge branch: daily values from daily files and from instantaneous readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrotemp.functions.dates import utc_date
from hydrotemp.functions.nulls import in_range_or_null
from hydrotemp.functions.temperature import HIGH_LIMIT_C, LOW_LIMIT_C
from hydrotemp.operators.parts import dealt
from hydrotemp.sources.gauge import TEMPERATURE_LIKE, melt_daily, melt_instant
from hydrotemp.sources.tables import read_table

DAILY_SOURCE, INSTANT_SOURCE = "nwis_dv", "nwis_uv"

GAUGE_DAILY_COLUMNS = [
    "source", "site_no", "Date", "location_info", "Mean_temperature", "Min_temperature", "Max_temperature",
    "n_obs", "cd",
]
INSTANT_DAILY_COLUMNS = [
    "site_no", "Date", "location_info", "Mean_temperature", "Min_temperature", "Max_temperature", "n_obs", "cd",
]

# Daily-range quantiles used to choose a range screen.
RANGE_QUANTILES = [0.95, 0.99, 0.995, 0.999]


def daily_from_instant(readings: DataFrame, time_col: str = "dateTime", parts: int = 1) -> DataFrame:
    """Per (site, UTC date, sensor): mean/min/max of non-null readings, reading count and codes.

    ``n_obs`` counts readings including null values; ``cd`` joins the distinct
    codes in the order they first appear in time.  Days with no non-null value
    are dropped.

    The readings are hash-partitioned once by (site, UTC day), before each becomes
    one row per sensor.  That one shuffle serves the removal of repeated readings
    and both grouped aggregations after it (per code, keeping the time a code first appears,
    then per day), since their keys all start with the site and the day.  A
    busy site still spreads over its days, and one day's readings are
    bounded by the sampling rate.
    """
    return daily_from_dealt(dealt_by_day(readings, time_col, parts), time_col)


def dealt_by_day(readings: DataFrame, time_col: str = "dateTime", parts: int = 1) -> DataFrame:
    """Temperature columns of the readings with their UTC ``Date``, dealt out by site and date."""
    measured = readings.select("site_no", time_col, *[c for c in readings.columns if TEMPERATURE_LIKE.search(c)])
    return dealt(measured.withColumn("Date", utc_date(time_col)), parts, "site_no", "Date")


def daily_from_dealt(readings: DataFrame, time_col: str = "dateTime") -> DataFrame:
    """``daily_from_instant`` of the rows of ``dealt_by_day``."""
    long = melt_instant(readings.distinct(), time_col, keep=("Date",))
    keys = ["site_no", "Date", "location_info"]
    per_code = long.groupBy(*keys, "cd").agg(
        F.min(time_col).alias("first_seen"),
        F.count(F.lit(1)).alias("n"),
        F.count("temperature").alias("n_values"),
        F.sum("temperature").alias("total"),
        F.min("temperature").alias("lo"),
        F.max("temperature").alias("hi"),
    )
    codes = F.array_sort(F.collect_list(F.when(F.col("cd").isNotNull(), F.struct("first_seen", "cd"))))
    per_day = per_code.groupBy(*keys).agg(
        F.sum("n").alias("n_obs"),
        F.sum("n_values").alias("n_values"),
        F.sum("total").alias("total"),
        F.min("lo").alias("Min_temperature"),
        F.max("hi").alias("Max_temperature"),
        F.nullif(F.array_join(F.transform(codes, lambda s: s["cd"]), "; "), F.lit("")).alias("cd"),
    )
    return per_day.where(F.col("n_values") > 0).select(
        *keys,
        (F.col("total") / F.col("n_values")).alias("Mean_temperature"),
        "Min_temperature", "Max_temperature", "n_obs", "cd",
    )


def unscreened_daily(daily_wide: DataFrame, instant: DataFrame, parts: int = 1) -> DataFrame:
    """Union of melted daily values and instantaneous readings reduced to days; provisional rows are kept."""
    dv = melt_daily(daily_wide, parts=parts).select(
        F.lit(DAILY_SOURCE).alias("source"), "site_no", "Date", "location_info", "Mean_temperature",
        "Min_temperature", "Max_temperature", F.lit(None).cast("long").alias("n_obs"), "cd",
    )
    uv = daily_from_instant(instant, parts=parts).select(F.lit(INSTANT_SOURCE).alias("source"), *INSTANT_DAILY_COLUMNS)
    return dv.unionByName(uv.select(*GAUGE_DAILY_COLUMNS))


def range_passes() -> F.Column:
    """Each statistic strictly inside the coarse limits or null."""
    return in_range_or_null(["Mean_temperature", "Min_temperature", "Max_temperature"], LOW_LIMIT_C, HIGH_LIMIT_C)


def gauge_daily_temperatures(daily_wide: DataFrame, instant: DataFrame, parts: int = 1) -> DataFrame:
    """Daily gauge temperatures of both services, range screened."""
    return unscreened_daily(daily_wide, instant, parts).where(range_passes())


def daily_range_quantiles(gauge_daily: DataFrame, after: str = "2000-01-01", accuracy: int = 100_000) -> DataFrame:
    """Quantiles of the daily range (max - min) at gauges after a date.

    ``percentile_approx`` keeps a bounded sketch per partition, so the cost
    does not depend on one task holding all ranges; with the default accuracy
    the rank error is at most 1e-5 of the row count.
    """
    ranges = gauge_daily.where(
        (F.col("Date") > F.lit(after).cast("date"))
        & F.col("Max_temperature").isNotNull()
        & F.col("Min_temperature").isNotNull()
    ).select((F.col("Max_temperature") - F.col("Min_temperature")).alias("range"))
    qs = ranges.agg(F.percentile_approx("range", RANGE_QUANTILES, accuracy).alias("q"))
    return qs.select(
        F.posexplode("q").alias("i", "range_quantile")
    ).select(F.element_at(F.array(*[F.lit(p) for p in RANGE_QUANTILES]), F.col("i") + 1).alias("p"), "range_quantile")


def sensor_coverage(gauge_daily: DataFrame) -> DataFrame:
    """Days with data per gauge site and sensor location, for each service.

    One row per (site_no, location_info, source): the days with a daily
    value, the first and last of them, and the days with a mean.  Comparing
    the daily and instantaneous services per location shows which sensor
    carries the longest record at a site.  Two plain grouped aggregations
    (per day, then per sensor) instead of two distinct counts, which Spark
    would plan by doubling the rows; a null location (the default sensor)
    is its own group.
    """
    keys = ["site_no", "location_info", "source"]
    days = gauge_daily.groupBy(*keys, "Date").agg(
        F.max(F.col("Mean_temperature").isNotNull()).alias("_has_mean")
    )
    return days.groupBy(*keys).agg(
        F.count("Date").alias("n_days"),
        F.min("Date").alias("first_date"),
        F.max("Date").alias("last_date"),
        F.count(F.when(F.col("_has_mean") & F.col("Date").isNotNull(), 1)).alias("n_mean_days"),
    )


# ---------------------------------------------------------------------------
# Table jobs.


def melt_gauge_daily_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return melt_daily(read_table(spark, data_dir, "gauge_daily_wide"))


def gauge_daily_temperatures_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return gauge_daily_temperatures(
        read_table(spark, data_dir, "gauge_daily_wide"), read_table(spark, data_dir, "gauge_instant")
    )


def gauge_sensor_coverage_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return sensor_coverage(gauge_daily_temperatures_table(spark, data_dir))


def daily_range_quantiles_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_range_quantiles(gauge_daily_temperatures_table(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw tables as views) used by the tests.  SQL
# cannot discover columns by name, so these texts spell out the sensor
# columns of the landed gauge tables.

MELT_GAUGE_DAILY_SQL = """
WITH w AS (SELECT DISTINCT * FROM gauge_daily_wide)
SELECT * FROM (
  SELECT site_no, Date, CAST(NULL AS VARCHAR) AS location_info, Wtemp AS Mean_temperature, Wtemp_Max AS Max_temperature,
         Wtemp_Min AS Min_temperature,
         CASE WHEN Wtemp IS NOT NULL THEN Wtemp_cd WHEN Wtemp_Max IS NOT NULL THEN Wtemp_Max_cd ELSE Wtemp_Min_cd END AS cd FROM w
  UNION ALL
  SELECT site_no, Date, 'UPPER', UPPER_Wtemp, UPPER_Wtemp_Max, CAST(NULL AS DOUBLE),
         CASE WHEN UPPER_Wtemp IS NOT NULL THEN UPPER_Wtemp_cd ELSE UPPER_Wtemp_Max_cd END FROM w
  UNION ALL
  SELECT site_no, Date, 'BOTTOM', CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), BOTTOM_Wtemp_Min, BOTTOM_Wtemp_Min_cd FROM w)
WHERE COALESCE(Mean_temperature, Max_temperature, Min_temperature) IS NOT NULL
"""

INSTANT_DAILY_SQL = """
WITH r AS (SELECT DISTINCT * FROM gauge_instant),
l AS (
  SELECT site_no, dateTime, CAST(NULL AS VARCHAR) AS location_info, Wtemp_Inst AS t,
         COALESCE(Wtemp_Inst_cd, CASE WHEN Wtemp_Inst IS NOT NULL THEN 'NA' END) AS cd FROM r
  UNION ALL SELECT site_no, dateTime, 'Pier', Pier_Wtemp_Inst,
         COALESCE(Pier_Wtemp_Inst_cd, CASE WHEN Pier_Wtemp_Inst IS NOT NULL THEN 'NA' END) FROM r),
d AS (SELECT *, CAST(timezone('UTC', dateTime) AS DATE) AS Date FROM l),
stats AS (
  SELECT site_no, Date, location_info, AVG(t) AS Mean_temperature, MIN(t) AS Min_temperature,
         MAX(t) AS Max_temperature, COUNT(*) AS n_obs
  FROM d GROUP BY site_no, Date, location_info HAVING COUNT(t) > 0),
codes AS (
  SELECT site_no, Date, location_info, string_agg(cd, '; ' ORDER BY first_seen) AS cd FROM (
    SELECT site_no, Date, location_info, cd, MIN(dateTime) AS first_seen FROM d WHERE cd IS NOT NULL
    GROUP BY site_no, Date, location_info, cd)
  GROUP BY site_no, Date, location_info)
SELECT s.*, c.cd FROM stats s LEFT JOIN codes c
  ON s.site_no = c.site_no AND s.Date = c.Date AND s.location_info IS NOT DISTINCT FROM c.location_info
"""

GAUGE_DAILY_TEMPERATURES_SQL = f"""
SELECT * FROM (
  SELECT 'nwis_dv' AS source, site_no, Date, location_info, Mean_temperature, Min_temperature, Max_temperature,
         CAST(NULL AS BIGINT) AS n_obs, cd FROM ({MELT_GAUGE_DAILY_SQL})
  UNION ALL
  SELECT 'nwis_uv', site_no, Date, location_info, Mean_temperature, Min_temperature, Max_temperature, n_obs, cd
  FROM ({INSTANT_DAILY_SQL}))
WHERE (Mean_temperature IS NULL OR (Mean_temperature > -0.5 AND Mean_temperature < 35))
  AND (Min_temperature IS NULL OR (Min_temperature > -0.5 AND Min_temperature < 35))
  AND (Max_temperature IS NULL OR (Max_temperature > -0.5 AND Max_temperature < 35))
"""

GAUGE_SENSOR_COVERAGE_SQL = f"""
SELECT site_no, location_info, source, COUNT(DISTINCT Date) AS n_days, MIN(Date) AS first_date,
       MAX(Date) AS last_date, COUNT(DISTINCT CASE WHEN Mean_temperature IS NOT NULL THEN Date END) AS n_mean_days
FROM ({GAUGE_DAILY_TEMPERATURES_SQL}) GROUP BY site_no, location_info, source
"""
