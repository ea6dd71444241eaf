"""Logger branch: Fahrenheit series, range and comment screens, site ids."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from hydrotemp.functions.nulls import in_range_strict, not_matching
from hydrotemp.functions.temperature import FAHRENHEIT_SERIES_MEAN, HIGH_LIMIT_C, LOW_LIMIT_C, f_to_c
from hydrotemp.operators.parts import dealt
from hydrotemp.sources.logger import attach_locations, logger_site_id
from hydrotemp.sources.tables import read_table

log = logging.getLogger(__name__)

# Comment phrases that mark a logger reading as not a water temperature
# (matched as substrings, in any case).
BAD_COMMENT_PHRASES = [
    "delete data", "inaccurate", "setup", "bad value", "preplacement", "dewatered", "out of water",
    "out ofwater", "outofwater", "outof water", "out fowater", "out of the water", "not in water",
    "removal", "set up", "too warm", "in air", "dry", "bad data", "Pre-Deploy", "Post-retrieval",
    "not stream temperature", "corrupted", "de watered", "logger out",
]
LOGGER_FLAG = "ef"
SOURCE = "ecosheds"

LOGGER_DAILY_COLUMNS = [
    "site_id", "date", "mean_temp_degC", "min_temp_degC", "max_temp_degC", "n_obs", "flag", "comment",
]


def bad_comment_pattern() -> str:
    import re
    return "(?i)(" + "|".join(re.escape(p) for p in BAD_COMMENT_PHRASES) + ")"


def fahrenheit_series(values: DataFrame) -> DataFrame:
    """Series whose daily mean ever reaches the Fahrenheit threshold, with their size."""
    return (
        values.groupBy("series_id")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.max("mean").alias("max_mean"))
        .where(F.col("max_mean") >= FAHRENHEIT_SERIES_MEAN)
    )


def convert_fahrenheit_series(values: DataFrame) -> DataFrame:
    """Convert every value of a Fahrenheit series to Celsius.

    A series has one value a day, so the calendar bounds it and its highest mean is
    found where its rows lie, without a second read of the values.
    """
    highest = F.max("mean").over(Window.partitionBy("series_id"))
    converted = values.withColumn("_is_f", F.coalesce(highest >= FAHRENHEIT_SERIES_MEAN, F.lit(False)))
    for c in ("mean", "min", "max"):
        converted = converted.withColumn(c, F.when(F.col("_is_f"), f_to_c(c)).otherwise(F.col(c)))
    return converted.drop("_is_f")


def range_passes() -> F.Column:
    return in_range_strict(["mean", "min", "max"], LOW_LIMIT_C, HIGH_LIMIT_C)


def comment_passes() -> F.Column:
    return not_matching("comment", bad_comment_pattern())


def logger_daily(values: DataFrame, series: DataFrame, locations: DataFrame,
                 observation: Observation | None = None, parts: int = 1) -> DataFrame:
    """Daily logger temperatures in Celsius with a site id and the logger flag.

    The values are dealt out by series into ``parts``, in which all steps find them.
    With ``observation`` the rows entering and dropped at the range and
    comment screens are recorded as the data flows through, without an extra
    pass.
    """
    converted = convert_fahrenheit_series(dealt(values, parts, "series_id").distinct())
    if observation is not None:
        converted = converted.observe(
            observation,
            F.count(F.lit(1)).alias("range_before"),
            F.count(F.when(~range_passes(), 1)).alias("range_dropped"),
            F.count(F.when(range_passes(), 1)).alias("comment_before"),
            F.count(F.when(range_passes() & ~comment_passes(), 1)).alias("comment_dropped"),
        )
    screened = converted.where(range_passes()).where(comment_passes())
    with_site = attach_locations(screened, series, locations)
    return with_site.select(
        logger_site_id(F.col("agency_name"), F.col("location_name")).alias("site_id"),
        "date",
        F.col("mean").alias("mean_temp_degC"),
        F.col("min").alias("min_temp_degC"),
        F.col("max").alias("max_temp_degC"),
        F.col("n").alias("n_obs"),
        F.when(F.col("flagged"), F.lit(LOGGER_FLAG)).alias("flag"),
        "comment",
    )


def rejected_by() -> F.Column:
    """The screen that drops a converted row: ``range``, then ``comment``; null if it stays."""
    return F.when(~range_passes(), F.lit("range")).when(~comment_passes(), F.lit("comment"))


def drop_counts(values: DataFrame) -> DataFrame:
    """Rows entering and dropped at the range screen and at the comment screen."""
    converted = convert_fahrenheit_series(values.distinct())
    agg = converted.agg(
        F.count(F.lit(1)).alias("range_before"),
        F.count(F.when(~range_passes(), 1)).alias("range_dropped"),
        F.count(F.when(range_passes(), 1)).alias("comment_before"),
        F.count(F.when(range_passes() & ~comment_passes(), 1)).alias("comment_dropped"),
    )
    return agg.select(
        F.explode(F.array(
            F.struct(F.lit("logger_range").alias("rule"), F.col("range_before").alias("rows_before"),
                     F.col("range_dropped").alias("rows_dropped")),
            F.struct(F.lit("logger_comment").alias("rule"), F.col("comment_before").alias("rows_before"),
                     F.col("comment_dropped").alias("rows_dropped")),
        )).alias("r")
    ).select("r.*")


def series_catalog(values: DataFrame, series: DataFrame, locations: DataFrame) -> DataFrame:
    """What each logger series measures, where, on how many days and from when to when.

    One row per row of ``series``, air temperature and unreviewed ones included.
    A series without values has no days and null dates; one without a known
    location gets the site id ``NA-NA``.
    """
    days = values.groupBy("series_id").agg(
        F.count_distinct("date").alias("n_days"), F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    places = locations.groupBy("location_id").agg(F.min(F.struct("agency_name", "location_name")).alias("place"))
    found = series.join(days, "series_id", "left").join(places, "location_id", "left")
    return found.select(
        "series_id", "location_id", "variable_id", "depth_category", "reviewed",
        logger_site_id(F.col("place.agency_name"), F.col("place.location_name")).alias("site_id"),
        F.coalesce("n_days", F.lit(0)).alias("n_days"), "first_date", "last_date",
    )


# ---------------------------------------------------------------------------
# Table jobs.


def logger_daily_temperatures_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return logger_daily(
        read_table(spark, data_dir, "logger_values"),
        read_table(spark, data_dir, "logger_series"),
        read_table(spark, data_dir, "logger_locations"),
    )


def logger_daily_temperatures_job(spark: SparkSession, data_dir: str, out_path: str) -> dict:
    """Write the logger daily table and report the rows each screen dropped."""
    obs = Observation("logger_screens")
    daily = logger_daily(
        read_table(spark, data_dir, "logger_values"),
        read_table(spark, data_dir, "logger_series"),
        read_table(spark, data_dir, "logger_locations"),
        observation=obs,
    )
    daily.write.mode("overwrite").parquet(out_path)
    report = obs.get
    log.info("logger screens: %s of %s rows dropped by range, %s of %s by comment",
             report["range_dropped"], report["range_before"], report["comment_dropped"], report["comment_before"])
    return report


def logger_fahrenheit_series_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return fahrenheit_series(read_table(spark, data_dir, "logger_values"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw tables as views) used by the tests.

LOGGER_FAHRENHEIT_SERIES_SQL = """
SELECT series_id, COUNT(*) AS n_rows, MAX(mean) AS max_mean FROM logger_values GROUP BY series_id HAVING MAX(mean) >= 45
"""

INGEST_LOGGER_DATABASE_SQL = """
SELECT v.series_id, v.date, v.min, v.mean, v.max, v.n, v.flagged, v.comment, s.location_id, l.agency_id,
       l.agency_name, l.location_name
FROM logger_values v LEFT JOIN logger_series s ON v.series_id = s.series_id
LEFT JOIN logger_locations l ON s.location_id = l.location_id
"""

LOGGER_DAILY_TEMPERATURES_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM logger_values),
f AS (SELECT series_id, MAX(mean) >= 45 AS is_f FROM v GROUP BY series_id),
c AS (
  SELECT v.series_id, v.date, v.n, v.flagged, v.comment,
         CASE WHEN f.is_f THEN (v.mean - 32) * (CAST(5 AS DOUBLE) / 9) ELSE v.mean END AS mean,
         CASE WHEN f.is_f THEN (v.min - 32) * (CAST(5 AS DOUBLE) / 9) ELSE v.min END AS min,
         CASE WHEN f.is_f THEN (v.max - 32) * (CAST(5 AS DOUBLE) / 9) ELSE v.max END AS max
  FROM v JOIN f ON v.series_id = f.series_id),
k AS (
  SELECT * FROM c
  WHERE mean > -0.5 AND mean < 35 AND min > -0.5 AND min < 35 AND max > -0.5 AND max < 35
    AND NOT COALESCE(regexp_matches(comment, '{bad_comment_pattern()}'), false))
SELECT concat(COALESCE(l.agency_name, 'NA'), '-', COALESCE(l.location_name, 'NA')) AS site_id, k.date,
       k.mean AS mean_temp_degC, k.min AS min_temp_degC, k.max AS max_temp_degC, k.n AS n_obs,
       CASE WHEN k.flagged THEN 'ef' END AS flag, k.comment
FROM k LEFT JOIN logger_series s ON k.series_id = s.series_id LEFT JOIN logger_locations l ON s.location_id = l.location_id
"""
