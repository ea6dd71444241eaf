"""Jobs that write their table and hand back what was written.

Each function runs one product end to end from a data folder, writes it to a
fresh folder under the session's warehouse (``spark.hydrotemp.warehouse``, or
a folder below ``spark.checkpoint.dir``), logs its report, and returns the
written table read back - so downstream work starts from the stored table,
not from a re-run of the whole plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrotemp.plans import combined, inventory, logger, network, portal, qaqc
from hydrotemp.session import fresh_table_path
from hydrotemp.sources import logger as logger_source
from hydrotemp.sources import portal as portal_source
from hydrotemp.sources import regional as regional_source
from hydrotemp.sources.portal import typed_results
from hydrotemp.sources.tables import read_table


def ingest_portal_results_table(spark: SparkSession, data_dir: str) -> DataFrame:
    out = fresh_table_path(spark, "portal_results")
    return portal_source.ingest_portal_results(spark, data_dir, out).select(*portal_source.RESULT_COLUMNS)


def ingest_logger_database_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return logger_source.ingest_logger_database(spark, data_dir, fresh_table_path(spark, "logger_values"))


def ingest_regional_archives_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return regional_source.ingest_regional_archives(spark, data_dir, fresh_table_path(spark, "regional"))


def combined_daily_temperatures_written(spark: SparkSession, data_dir: str) -> DataFrame:
    return combined.combined_daily_job(spark, data_dir, fresh_table_path(spark, "combined_daily")).select(
        *combined.DAILY_COLUMNS
    )


def daily_temperature_qaqc_written(spark: SparkSession, data_dir: str) -> DataFrame:
    return qaqc.daily_temperature_qaqc_job(spark, data_dir, fresh_table_path(spark, "daily_qaqc")).select(
        *qaqc.QAQC_COLUMNS
    )


def site_reach_crosswalk_written(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.site_reach_crosswalk_job(spark, data_dir, fresh_table_path(spark, "crosswalk")).select(
        *network.CROSSWALK_COLUMNS
    )


def logger_daily_temperatures_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the logger daily table; the run logs the rows that each screen dropped."""
    out = fresh_table_path(spark, "logger_daily")
    logger.logger_daily_temperatures_job(spark, data_dir, out)
    return spark.read.parquet(out)


def portal_resolved_results_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the resolved portal results; the run logs the rows and site-days that each rule dropped."""
    out = fresh_table_path(spark, "portal_resolved")
    portal.portal_resolved_results_job(spark, data_dir, out)
    return spark.read.parquet(out)


def portal_inventory_clean_written(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.portal_inventory_clean_job(spark, data_dir, fresh_table_path(spark, "portal_inventory"))


def cleaning_drop_report(results: DataFrame, inventory_rows: DataFrame, logger_values: DataFrame) -> DataFrame:
    """Rows entering and dropped at each cleaning rule, with the percentage dropped."""
    portal_rules = portal.drop_counts(results, inventory_rows)
    logger_rules = logger.drop_counts(logger_values)
    bad_org = inventory.bad_org_report(inventory_rows).select(
        F.lit("portal_bad_org").alias("rule"), "rows_before", "rows_dropped"
    )
    rules = portal_rules.unionByName(logger_rules).unionByName(bad_org)
    return rules.select(
        "rule", F.col("rows_before").cast("long").alias("rows_before"),
        F.col("rows_dropped").cast("long").alias("rows_dropped"),
        (F.lit(100.0) * F.col("rows_dropped") / F.nullif(F.col("rows_before"), F.lit(0))).alias("pct_dropped"),
    )


def cleaning_drop_report_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning_drop_report(
        typed_results(read_table(spark, data_dir, "wq_results"), columns=portal.RULE_COLUMNS),
        read_table(spark, data_dir, "wq_inventory"),
        read_table(spark, data_dir, "logger_values"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw tables as views) used by the tests.

def _drop_report_sql() -> str:
    from hydrotemp.plans.inventory import PORTAL_INVENTORY_CLEAN_SQL
    from hydrotemp.plans.logger import bad_comment_pattern
    from hydrotemp.plans.portal import _DATE_CASE_SQL, _STREAM_ROWS_SQL
    screen = ("(value_type IS NULL OR value_type NOT IN ('Estimated', 'Blank Corrected Calc')) AND (stat_code IS NULL "
              "OR stat_code IN ('Mean', 'Minimum', 'Maximum', 'mean', 'Geometric Mean', 'Daily Maximum', "
              "'Daily Minimum', 'Daily Geometric Mean'))")
    typed_inventory = PORTAL_INVENTORY_CLEAN_SQL.split("  AND NOT COALESCE(regexp_matches(OrganizationIdentifier")[0]
    return f"""
WITH st AS ({_STREAM_ROWS_SQL}),
dc AS ({_DATE_CASE_SQL}),
v AS (SELECT DISTINCT * FROM logger_values),
f AS (SELECT series_id, MAX(mean) >= 45 AS is_f FROM v GROUP BY series_id),
c AS (
  SELECT v.comment,
         CASE WHEN f.is_f THEN (v.mean - 32) * (CAST(5 AS DOUBLE) / 9) ELSE v.mean END AS mean,
         CASE WHEN f.is_f THEN (v.min - 32) * (CAST(5 AS DOUBLE) / 9) ELSE v.min END AS min,
         CASE WHEN f.is_f THEN (v.max - 32) * (CAST(5 AS DOUBLE) / 9) ELSE v.max END AS max
  FROM v JOIN f ON v.series_id = f.series_id),
cr AS (SELECT *, COALESCE(mean > -0.5 AND mean < 35 AND min > -0.5 AND min < 35 AND max > -0.5 AND max < 35, false)
               AS ok FROM c),
inv AS ({typed_inventory}),
rules AS (
  SELECT 'portal_value_type_statcode' AS rule, COUNT(*) AS rows_before,
         COUNT(*) FILTER (WHERE NOT COALESCE({screen}, false)) AS rows_dropped FROM st
  UNION ALL
  SELECT 'portal_mismatched_dates', COUNT(*),
         COUNT(*) FILTER (WHERE date_case = 'stat' OR (date_case = 'other' AND n > 1)) FROM (
           SELECT dc.*, CASE WHEN date_case = 'other' THEN COUNT(*) FILTER (WHERE date_case = 'other')
                                  OVER (PARTITION BY site_id, start_date) END AS n FROM dc)
  UNION ALL
  SELECT 'logger_range', COUNT(*), COUNT(*) FILTER (WHERE NOT ok) FROM cr
  UNION ALL
  SELECT 'logger_comment', COUNT(*) FILTER (WHERE ok),
         COUNT(*) FILTER (WHERE ok AND COALESCE(regexp_matches(comment, '{bad_comment_pattern()}'), false)) FROM cr
  UNION ALL
  SELECT 'portal_bad_org', COUNT(*),
         COUNT(*) FILTER (WHERE COALESCE(regexp_matches(OrganizationIdentifier, '[ ./'']'), false)) FROM inv)
SELECT rule, CAST(rows_before AS BIGINT) AS rows_before, CAST(rows_dropped AS BIGINT) AS rows_dropped,
       100.0 * rows_dropped / NULLIF(rows_before, 0) AS pct_dropped FROM rules
"""


CLEANING_DROP_REPORT_SQL = _drop_report_sql()
