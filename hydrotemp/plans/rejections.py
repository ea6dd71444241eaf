"""Observations that the daily assembly rejects, with the rule that rejects each.

Every rule of the assembly is a test on rows.  Here the test tags the rows instead
of filtering them, so one run of each source gives the rejected rows beside those
that go on to the next rule.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrotemp.operators.parts import part_count
from hydrotemp.plans import combined, gauge, logger, portal, regional
from hydrotemp.session import fresh_table_path
from hydrotemp.sources.logger import attach_locations, logger_site_id
from hydrotemp.sources.portal import typed_results
from hydrotemp.sources.regional import typed_regional_daily
from hydrotemp.sources.sinks import write_table
from hydrotemp.sources.tables import RawTables

log = logging.getLogger(__name__)

REJECTED_COLUMNS = ["source", "rule", "site_id", "date", "value"]


def _tagged(rows: DataFrame, source: str, rule: Column, site_id: Column, date: str, value: str) -> DataFrame:
    return rows.select(F.lit(source).alias("source"), rule.alias("rule"), site_id.alias("site_id"),
                       F.col(date).alias("date"), F.col(value).cast("double").alias("value"))


def _range_rule(passes: Column) -> Column:
    return F.when(~passes, F.lit("range"))


def tagged_results(raw: RawTables) -> DataFrame:
    """Portal results at stream sites, tagged by the screen and the date rule and stored for their two readers."""
    results = typed_results(raw.wq_results, keep_depths=True)
    tagged = portal.tagged_results(results, raw.wq_inventory)
    path = write_table(tagged, fresh_table_path(tagged.sparkSession, "tagged_portal_results"))
    return tagged.sparkSession.read.schema(tagged.schema).parquet(path)


def tagged_daily(raw: RawTables, results: DataFrame) -> DataFrame:
    """Daily rows of all sources before their screens; ``rule`` names the screen that drops a row and is null for the others.

    ``results`` is ``tagged_results`` output.  As in the products, repeated regional rows count once.
    """
    gauges = _tagged(gauge.unscreened_daily(raw.gauge_daily_wide, raw.gauge_instant, part_count(raw.gauge_instant)), "gauge", _range_rule(gauge.range_passes()),
                     F.concat(F.lit(combined.GAUGE_PREFIX), F.col("site_no")), "Date", "Mean_temperature")
    surface = _tagged(portal.unscreened_daily(portal.dated_rows(results), part_count(results)), "portal", _range_rule(portal.range_passes()),
                      F.col("site_id"), "date", "mean_temp_degC")
    converted = logger.convert_fahrenheit_series(raw.logger_values.distinct())
    loggers = _tagged(attach_locations(converted, raw.logger_series, raw.logger_locations), "logger", logger.rejected_by(),
                      logger_site_id(F.col("agency_name"), F.col("location_name")), "date", "mean")
    archives = regional.unscreened_daily(typed_regional_daily(raw.regional_daily), raw.regional_sites).distinct()
    regions = _tagged(archives, "regional", _range_rule(regional.range_passes()), combined.regional_site_id(), "SampleDate", "DailyMean")
    return gauges.unionByName(surface).unionByName(loggers).unionByName(regions)


def rejected_observations(raw: RawTables, last_pull: str = combined.LAST_PULL_DATE) -> DataFrame:
    """One row per rejected observation: ``source``, ``rule``, ``site_id``, ``date`` and ``value``.

    Portal results go by ``statistic`` (value type or statistic code) or ``dates``
    (start and end date); daily rows by ``range``, logger rows by ``comment`` too,
    and what is left by ``pull_date`` if its date is missing or outside the records.
    """
    results = tagged_results(raw)
    result_rule = F.when(F.col("date_case") == portal.SCREENED_OUT, F.lit("statistic")).when(portal.fails_dates(), F.lit("dates"))
    screened = _tagged(results, "portal", result_rule, F.col("site_id"), "start_date", "value")
    outside = F.when(~F.coalesce(combined.date_window(last_pull), F.lit(False)), F.lit("pull_date"))
    daily = tagged_daily(raw, results).withColumn("rule", F.coalesce("rule", outside))
    return screened.unionByName(daily).where(F.col("rule").isNotNull()).select(*REJECTED_COLUMNS)


def rejected_observations_job(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    """Write the rejected observations and report their number per source and rule; gives the written table."""
    write_table(rejected_observations(RawTables.from_dir(spark, data_dir)), out_path)
    rejected = spark.read.parquet(out_path)
    for r in rejected.groupBy("source", "rule").count().orderBy("source", "rule").collect():
        log.info("%s rows rejected: %s by rule %s", r["source"], r["count"], r["rule"])
    return rejected


def rejected_observations_written(spark: SparkSession, data_dir: str) -> DataFrame:
    return rejected_observations_job(spark, data_dir, fresh_table_path(spark, "rejected_observations"))


# Reference SQL (DuckDB, over the raw tables as views) used by the tests.


def _rejected_sql() -> str:
    def unscreened(sql: str) -> str:
        return sql[: sql.rindex("WHERE (")]

    def inside(*columns: str) -> str:
        return " AND ".join(f"({c} IS NULL OR ({c} > -0.5 AND {c} < 35))" for c in columns)

    bad_date = "(date IS NULL OR date <= DATE '1890-01-01' OR date >= DATE '2022-04-02')"
    gauge_range = inside("Mean_temperature", "Min_temperature", "Max_temperature")
    portal_range = inside("mean_temp_degC", "min_temp_degC", "max_temp_degC")
    regional_range = inside("DailyMean", "DailyMin", "DailyMax")
    return f"""
WITH kept AS ({portal.PORTAL_RESOLVED_RESULTS_SQL}), screened AS ({portal._DATE_CASE_SQL}),
v AS (SELECT DISTINCT * FROM logger_values),
f AS (SELECT series_id, COALESCE(MAX(mean) >= 45, false) AS is_f FROM v GROUP BY series_id),
c AS (
  SELECT date, comment, COALESCE(agency_name, 'NA') || '-' || COALESCE(location_name, 'NA') AS site_id,
         CASE WHEN is_f THEN (mean - 32) * (CAST(5 AS DOUBLE) / 9) ELSE mean END AS mean,
         CASE WHEN is_f THEN (min - 32) * (CAST(5 AS DOUBLE) / 9) ELSE min END AS min,
         CASE WHEN is_f THEN (max - 32) * (CAST(5 AS DOUBLE) / 9) ELSE max END AS max
  FROM v JOIN f ON v.series_id IS NOT DISTINCT FROM f.series_id LEFT JOIN logger_series s ON v.series_id = s.series_id
  LEFT JOIN logger_locations l ON s.location_id = l.location_id),
daily AS (
  SELECT 'gauge' AS source, CASE WHEN NOT ({gauge_range}) THEN 'range' END AS rule, 'FEDG-' || site_no AS site_id, Date AS date,
         Mean_temperature AS value FROM ({unscreened(gauge.GAUGE_DAILY_TEMPERATURES_SQL)})
  UNION ALL
  SELECT 'portal', CASE WHEN NOT ({portal_range}) THEN 'range' END, site_id, date, mean_temp_degC
  FROM ({unscreened(portal.PORTAL_DAILY_TEMPERATURES_SQL)})
  UNION ALL
  SELECT 'logger', CASE WHEN NOT COALESCE(mean > -0.5 AND mean < 35 AND min > -0.5 AND min < 35 AND max > -0.5 AND max < 35, false)
                        THEN 'range' WHEN COALESCE(regexp_matches(comment, '{logger.bad_comment_pattern()}'), false) THEN 'comment' END,
         site_id, date, mean FROM c
  UNION ALL
  SELECT 'regional', CASE WHEN NOT ({regional_range}) THEN 'range' END,
         COALESCE(region, 'NA') || '_' || COALESCE(CAST(OBSPRED_ID AS VARCHAR), 'NA'), SampleDate, DailyMean
  FROM ({unscreened(regional.REGIONAL_DAILY_TEMPERATURES_SQL)}))
SELECT 'portal' AS source, 'statistic' AS rule, site_id, start_date AS date, value FROM ({portal._STREAM_ROWS_SQL})
WHERE result_id NOT IN (SELECT result_id FROM screened)
UNION ALL
SELECT 'portal', 'dates', site_id, start_date, value FROM screened WHERE result_id NOT IN (SELECT result_id FROM kept)
UNION ALL
SELECT source, COALESCE(rule, 'pull_date'), site_id, date, value FROM daily WHERE rule IS NOT NULL OR {bad_date}
"""


REJECTED_OBSERVATIONS_SQL = _rejected_sql()
