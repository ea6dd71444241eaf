"""Regional branch: site metadata, unit resolution or guessing, conversion, screening."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydrotemp.functions.nulls import all_null, in_range_or_null, matches, not_matching, strict_max, strict_min
from hydrotemp.functions.temperature import HIGH_LIMIT_C, LOW_LIMIT_C, f_to_c
from hydrotemp.operators.parts import dealt
from hydrotemp.sources.regional import typed_regional_daily
from hydrotemp.sources.tables import read_table

SOURCE = "norwest"
# Site-list sources whose archives repeat the federal gauge data.
GAUGE_SOURCE_PATTERN = "(?i)nwis"
# Unit code that means "unit not known".
UNKNOWN_UOM = "Y"
STATS = ["DailyMean", "DailyMin", "DailyMax"]
GUESS_KEYS = ["region", "NorWeST_ID", "year"]

REGIONAL_OUTPUT = ["region", "OBSPRED_ID", "NorWeST_ID", "SampleDate", "DailyMean", "DailyMin", "DailyMax", "Nobs", "Source"]


def guessed_unit(lo: F.Column, hi: F.Column) -> F.Column:
    """Unit guessed from the smallest and largest daily mean of a group (rules in order)."""
    return (
        F.when(lo.isNull() | hi.isNull(), F.lit("unknown"))
        .when((hi < 35) & (lo < 32), F.lit("deg C"))
        .when((lo >= 32) & (hi >= 35), F.lit("deg F"))
        .when((hi < 32) | (lo < 30), F.lit("deg C"))
        .otherwise(F.lit("unknown"))
    )


def with_metadata(daily: DataFrame, sites: DataFrame) -> DataFrame:
    """Rows with their site's (Source, UOM); rows without metadata, gauge-sourced rows and rows with no value drop."""
    meta = sites.select("region", "OBSPRED_ID", "Source", "UOM").distinct()
    return (
        daily.join(meta, ["region", "OBSPRED_ID"], "inner")
        .where(not_matching("Source", GAUGE_SOURCE_PATTERN))
        .where(~all_null(*STATS))
        .withColumn("year", F.year("SampleDate"))
    )


def needs_guess() -> F.Column:
    return F.col("UOM").isNull() | (F.col("UOM") == UNKNOWN_UOM)


def unit_guesses(rows: DataFrame) -> DataFrame:
    """Per (region, id, year) of rows without a usable unit: min/max daily mean, count and guess."""
    return (
        rows.where(needs_guess())
        .groupBy(*GUESS_KEYS)
        .agg(strict_min("DailyMean").alias("min_temp"), strict_max("DailyMean").alias("max_temp"),
             F.count(F.lit(1)).alias("nobs"))
        .withColumn("unit", guessed_unit(F.col("min_temp"), F.col("max_temp")))
    )


def range_passes() -> F.Column:
    return in_range_or_null(STATS, LOW_LIMIT_C, HIGH_LIMIT_C)


def regional_daily(daily: DataFrame, sites: DataFrame, parts: int = 1) -> DataFrame:
    """Distinct regional daily temperatures in Celsius, range screened."""
    # The year follows from the date; as a key it tells that equal rows lie together already.
    return in_celsius(daily, sites, parts).where(range_passes()).distinct().select(*REGIONAL_OUTPUT)


def unscreened_daily(daily: DataFrame, sites: DataFrame) -> DataFrame:
    """Regional daily temperatures in Celsius before the range screen; rows may repeat."""
    return in_celsius(daily, sites).select(*REGIONAL_OUTPUT)


def in_celsius(daily: DataFrame, sites: DataFrame, parts: int = 1) -> DataFrame:
    """Regional daily temperatures and their ``year``, unit resolved from metadata or guessed; rows may repeat.

    The rows are dealt out by site, then by the groups of ``unit_guesses``, a year of
    one id or of a region's rows without id; each group's unit is guessed where it lies.
    Values convert unless the unit text contains a ``c`` in any case; a group
    whose unit stays unknown is converted as Fahrenheit.
    """
    rows = dealt(with_metadata(dealt(daily, parts, "region", "OBSPRED_ID"), sites), parts, *GUESS_KEYS)
    group = Window.partitionBy(*GUESS_KEYS)
    mean = F.when(needs_guess(), F.col("DailyMean"))
    complete = F.count(mean).over(group) == F.count(F.when(needs_guess(), 1)).over(group)
    guess = guessed_unit(F.when(complete, F.min(mean).over(group)), F.when(complete, F.max(mean).over(group)))
    rows = rows.withColumn("unit", F.when(needs_guess(), guess).otherwise(F.col("UOM")))
    convert = ~matches("unit", "(?i)c")
    return rows.withColumns({c: F.when(convert, f_to_c(c)).otherwise(F.col(c)) for c in STATS}).select(*REGIONAL_OUTPUT, "year")


# ---------------------------------------------------------------------------
# Table jobs.


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return typed_regional_daily(read_table(spark, data_dir, "regional_daily")), read_table(spark, data_dir, "regional_sites")


def regional_daily_temperatures_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return regional_daily(*_inputs(spark, data_dir))


def regional_unit_guess_table(spark: SparkSession, data_dir: str) -> DataFrame:
    daily, sites = _inputs(spark, data_dir)
    return unit_guesses(with_metadata(daily, sites)).select(
        "region", "NorWeST_ID", F.col("year").cast("int").alias("year"), "min_temp", "max_temp", "nobs", "unit"
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw tables as views) used by the tests.

INGEST_REGIONAL_ARCHIVES_SQL = """
SELECT DISTINCT region, OBSPRED_ID, NorWeST_ID, CAST(try_strptime(trim(SampleDate), '%m/%d/%Y') AS DATE) AS SampleDate,
       DailyMean, DailyMin, DailyMax, DailySD, DailyRange, Nobs, SampleYear
FROM regional_daily
"""

_REGIONAL_ROWS_SQL = """
d AS (
  SELECT region, OBSPRED_ID, NorWeST_ID, CAST(try_strptime(trim(SampleDate), '%m/%d/%Y') AS DATE) AS SampleDate,
         DailyMean, DailyMin, DailyMax, Nobs FROM regional_daily),
m AS (SELECT DISTINCT region, OBSPRED_ID, Source, UOM FROM regional_sites),
r AS (
  SELECT d.*, m.Source, m.UOM, year(d.SampleDate) AS yr FROM d JOIN m ON d.region = m.region AND d.OBSPRED_ID = m.OBSPRED_ID
  WHERE NOT COALESCE(regexp_matches(m.Source, '(?i)nwis'), false) AND COALESCE(DailyMean, DailyMin, DailyMax) IS NOT NULL),
g AS (
  SELECT region, NorWeST_ID, yr,
         CASE WHEN COUNT(DailyMean) = COUNT(*) THEN MIN(DailyMean) END AS lo,
         CASE WHEN COUNT(DailyMean) = COUNT(*) THEN MAX(DailyMean) END AS hi, COUNT(*) AS nobs
  FROM r WHERE UOM IS NULL OR UOM = 'Y' GROUP BY region, NorWeST_ID, yr),
u AS (
  SELECT *, CASE WHEN lo IS NULL OR hi IS NULL THEN 'unknown' WHEN hi < 35 AND lo < 32 THEN 'deg C' WHEN lo >= 32 AND hi >= 35 THEN 'deg F'
                 WHEN hi < 32 OR lo < 30 THEN 'deg C' ELSE 'unknown' END AS unit FROM g)
"""

REGIONAL_UNIT_GUESS_SQL = f"""
WITH {_REGIONAL_ROWS_SQL}
SELECT region, NorWeST_ID, CAST(yr AS INTEGER) AS year, lo AS min_temp, hi AS max_temp, nobs, unit FROM u
"""

REGIONAL_DAILY_TEMPERATURES_SQL = f"""
WITH {_REGIONAL_ROWS_SQL},
j AS (
  SELECT r.*, CASE WHEN r.UOM IS NULL OR r.UOM = 'Y' THEN u.unit ELSE r.UOM END AS unit_text
  FROM r LEFT JOIN u ON r.region IS NOT DISTINCT FROM u.region AND r.NorWeST_ID IS NOT DISTINCT FROM u.NorWeST_ID
                     AND r.yr IS NOT DISTINCT FROM u.yr),
cv AS (
  SELECT region, OBSPRED_ID, NorWeST_ID, SampleDate, Nobs, Source,
         CASE WHEN conv THEN (DailyMean - 32) * (CAST(5 AS DOUBLE) / 9) ELSE DailyMean END AS DailyMean,
         CASE WHEN conv THEN (DailyMin - 32) * (CAST(5 AS DOUBLE) / 9) ELSE DailyMin END AS DailyMin,
         CASE WHEN conv THEN (DailyMax - 32) * (CAST(5 AS DOUBLE) / 9) ELSE DailyMax END AS DailyMax
  FROM (SELECT *, NOT COALESCE(regexp_matches(unit_text, '(?i)c'), false) AS conv FROM j))
SELECT DISTINCT region, OBSPRED_ID, NorWeST_ID, SampleDate, DailyMean, DailyMin, DailyMax, Nobs, Source FROM cv
WHERE (DailyMean IS NULL OR (DailyMean > -0.5 AND DailyMean < 35))
  AND (DailyMin IS NULL OR (DailyMin > -0.5 AND DailyMin < 35))
  AND (DailyMax IS NULL OR (DailyMax > -0.5 AND DailyMax < 35))
"""
