"""Site inventories of the portal and the gauge service, and download planning."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrotemp.functions.nulls import matches, not_in
from hydrotemp.operators.batches import balanced_batches
from hydrotemp.sources.sinks import write_table
from hydrotemp.sources.tables import read_table

log = logging.getLogger(__name__)

# Portal site types that never carry stream temperature (exact text; one has a
# trailing blank in the inventory).
DROPPED_SITE_TYPES = [
    "Aggregate groundwater use", "Aggregate groundwater use ", "Well", "Estuary", "Ocean", "Subsurface",
    "Atmosphere", "Facility",
]
# Organisation ids containing a blank, '.', '/' or an apostrophe cannot be
# queried and are dropped.
INVALID_ORG_PATTERN = r"[ ./']"

# Download planning: records per batch and, for the portal, sites per batch.
BATCH_TARGET_RECORDS = 250_000
PORTAL_MAX_SITES = 1_000
PORTAL_PULL_DATE = "20220328"
# Instantaneous readings per day (one per 15 minutes).
READINGS_PER_DAY = 96

INVENTORY_COLUMNS = [
    "MonitoringLocationIdentifier", "OrganizationIdentifier", "ResolvedMonitoringLocationTypeName", "StateName",
    "CountyName", "HUCEightDigitCode", "latitude", "longitude",
]
# Portal pull windows by start year: one window for 1900-1979, three-year
# windows from 1980, two-year windows from 1998, one-year windows from 2004 on.
PULL_FIRST_YEAR = 1900
PULL_WINDOW_BREAKS = [(1980, 3), (1998, 2), (2004, 1)]
PULL_LAST_DATE = "2022-03-28"

GAUGE_REDUCED_COLUMNS = [
    "site_no", "agency_cd", "site_tp_cd", "dec_lat_va", "dec_long_va", "begin_date", "end_date", "count_nu",
]


# ---------------------------------------------------------------------------
# Portal inventory


def inventory_totals(inventory: DataFrame) -> DataFrame:
    """Per site attribute set, the site's total result count over all pull windows."""
    totals = inventory.groupBy("MonitoringLocationIdentifier").agg(F.sum("resultCount").alias("resultCount"))
    attrs = inventory.select(*INVENTORY_COLUMNS).distinct()
    return attrs.join(totals, "MonitoringLocationIdentifier")


def drop_site_types(inventory: DataFrame) -> DataFrame:
    return inventory.where(not_in("ResolvedMonitoringLocationTypeName", DROPPED_SITE_TYPES))


def valid_org() -> F.Column:
    return ~matches("OrganizationIdentifier", INVALID_ORG_PATTERN)


def clean_inventory(inventory: DataFrame) -> DataFrame:
    """Totals per site attribute set, without unwanted site types and invalid organisations."""
    return drop_site_types(inventory_totals(inventory)).where(valid_org())


def bad_org_report(inventory: DataFrame) -> DataFrame:
    """Sites, rows and results lost to invalid organisations (one row)."""
    typed = drop_site_types(inventory_totals(inventory))
    bad = ~valid_org()
    return typed.agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count(F.when(bad, 1)).alias("rows_dropped"),
        F.count_distinct(F.when(bad, F.col("MonitoringLocationIdentifier"))).alias("sites_dropped"),
        F.coalesce(F.sum(F.when(bad, F.col("resultCount"))), F.lit(0)).alias("results_dropped"),
    )


def inventory_summary(clean: DataFrame) -> DataFrame:
    return clean.agg(
        F.count_distinct("MonitoringLocationIdentifier").alias("n_sites"),
        F.sum("resultCount").alias("n_records"),
    )


def portal_batches(clean: DataFrame) -> DataFrame:
    """Download batches of whole sites, balanced by record count, at most 1000 sites each."""
    sites = clean.groupBy("MonitoringLocationIdentifier").agg(F.max("resultCount").alias("records"))
    batched = balanced_batches(sites, "MonitoringLocationIdentifier", "records", BATCH_TARGET_RECORDS, PORTAL_MAX_SITES)
    return batched.select(
        "MonitoringLocationIdentifier", "records",
        F.format_string(f"{PORTAL_PULL_DATE}_%03d", F.col("batch")).alias("task_id"),
    )


def state_site_counts(inventory: DataFrame, keyword: str = "stream") -> DataFrame:
    """Distinct portal sites per (lower-cased) state among sites whose type contains ``keyword``."""
    import re
    hits = inventory.where(matches("ResolvedMonitoringLocationTypeName", "(?i)" + re.escape(keyword)))
    return (
        hits.where(F.col("StateName").isNotNull())
        .select("MonitoringLocationIdentifier", F.lower("StateName").alias("state"))
        .groupBy("state")
        .agg(F.count_distinct("MonitoringLocationIdentifier").alias("n_sites"))
    )


def pull_window_start(year: F.Column) -> F.Column:
    """Start year of the pull window that holds ``year`` (null before the first window)."""
    (y1, w1), (y2, w2), (y3, _) = PULL_WINDOW_BREAKS
    return (
        F.when(year < PULL_FIRST_YEAR, F.lit(None))
        .when(year < y1, F.lit(PULL_FIRST_YEAR))
        .when(year < y2, F.lit(y1) + F.floor((year - y1) / w1) * w1)
        .when(year < y3, F.lit(y2) + F.floor((year - y2) / w2) * w2)
        .otherwise(year)
    ).cast("int")


def pull_window_end(start: F.Column) -> F.Column:
    """Last year of the window starting in ``start``; windows stop at the clipped break years."""
    (y1, w1), (y2, w2), (y3, _) = PULL_WINDOW_BREAKS
    return (
        F.when(start == PULL_FIRST_YEAR, F.lit(y1 - 1))
        .when(start < y2, F.least(start + (w1 - 1), F.lit(y2 - 1)))
        .when(start < y3, F.least(start + (w2 - 1), F.lit(y3 - 1)))
        .otherwise(start)
    ).cast("int")


def results_by_pull_window(results: DataFrame, last_date: str = PULL_LAST_DATE) -> DataFrame:
    """Distinct results and sites per portal pull window, from the results' start dates.

    The window of a result is a column expression of its start year.
    ``results`` holds one row per result (``typed_results``), so the results
    are counted per (window, site) and then summed per window: two plain
    aggregations instead of two distinct counts over every result.  Results
    before the first window or after the last pull year are left out.
    """
    last_year = int(last_date[:4])
    year = F.year("start_date")
    start = pull_window_start(year)
    dated = results.where((year <= last_year) & start.isNotNull()).withColumn("_w", start)
    per_site = dated.groupBy("_w", "site_id").agg(F.count("result_id").alias("_n"))
    return per_site.groupBy("_w").agg(
        F.sum("_n").cast("long").alias("n_results"), F.count("site_id").alias("n_sites")
    ).select(
        F.make_date(F.col("_w"), F.lit(1), F.lit(1)).alias("window_start"),
        F.make_date(pull_window_end(F.col("_w")), F.lit(12), F.lit(31)).alias("window_end"),
        "n_results", "n_sites",
    )


def inventory_by_pull_window(windows: DataFrame) -> DataFrame:
    """Inventory rows, sites and announced records of each pull window; repeated rows count once."""
    keys = ["startDateLo", "startDateHi"]
    per_site = windows.distinct().groupBy(*keys, "MonitoringLocationIdentifier").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("resultCount").alias("_records"))
    return per_site.groupBy(*keys).agg(
        F.sum("_rows").alias("n_rows"), F.count("MonitoringLocationIdentifier").alias("n_sites"),
        F.sum("_records").alias("n_records"))


# ---------------------------------------------------------------------------
# Gauge inventory


def gauge_inventory_summary(inventory: DataFrame) -> DataFrame:
    return inventory.groupBy("service").agg(
        F.count_distinct("site_no").alias("n_sites"),
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("count_nu").alias("n_records"),
        F.min("begin_date").alias("earliest"),
        F.max("end_date").alias("latest"),
    )


def _service_span(inventory: DataFrame, service: str, prefix: str) -> DataFrame:
    """Earliest begin and latest end per site of one service (repeated rows do not change either)."""
    return (
        inventory.where(F.col("service") == service)
        .groupBy("site_no")
        .agg(F.min("begin_date").alias(f"{prefix}_begin"), F.max("end_date").alias(f"{prefix}_end"))
    )


def compare_services(inventory: DataFrame) -> DataFrame:
    """Site-by-site comparison of the daily and instantaneous inventories (full outer join)."""
    dv = _service_span(inventory, "dv", "dv").withColumn("_in_dv", F.lit(True))
    uv = _service_span(inventory, "uv", "uv").withColumn("_in_uv", F.lit(True))
    both = dv.join(uv, "site_no", "full")
    return both.select(
        "site_no",
        (F.coalesce("_in_dv", F.lit(False)) & F.coalesce("_in_uv", F.lit(False))).alias("in_both"),
        "dv_begin", "uv_begin", "dv_end", "uv_end",
        F.datediff("dv_begin", "uv_begin").alias("begin_diff_days"),
        F.datediff("dv_end", "uv_end").alias("end_diff_days"),
    )


def reduce_instant_inventory(inventory: DataFrame) -> DataFrame:
    """Instantaneous-service rows of sites that the daily service does not cover."""
    dv_sites = inventory.where(F.col("service") == "dv").select("site_no")
    return (
        inventory.where(F.col("service") == "uv")
        .join(dv_sites, "site_no", "left_anti")
        .select(*GAUGE_REDUCED_COLUMNS)
    )


def largest_row_per_site(inventory: DataFrame) -> DataFrame:
    """Per (service, site) the row with most records; null counts never win, ties by begin date then code.

    A grouped ``min`` over a struct that spells the order out (count present,
    largest count, earliest begin, code present, lowest code, then the end
    date so full ties are decided too): one aggregation combined map-side.
    """
    order = F.struct(
        F.col("count_nu").isNull().alias("no_count"),
        (-F.col("count_nu")).alias("neg_count"),
        F.col("begin_date").alias("begin_date"),
        F.col("stat_cd").isNull().alias("no_code"),
        F.col("stat_cd").alias("stat_cd"),
        F.col("end_date").alias("end_date"),
        F.col("count_nu").alias("count_nu"),
    )
    best = inventory.groupBy("service", "site_no").agg(F.min(order).alias("b"))
    return best.select("service", "site_no", "b.stat_cd", "b.begin_date", "b.end_date", "b.count_nu")


def instant_record_estimate(inventory: DataFrame) -> DataFrame:
    """Instantaneous records estimated from inventory dates (96 readings a day)."""
    days = F.datediff("end_date", "begin_date") + 1
    return inventory.where(F.col("service") == "uv").select(
        "site_no", "begin_date", "end_date", days.alias("days"),
        (days.cast("long") * READINGS_PER_DAY).alias("est_records"),
    )


def gauge_batches(inventory: DataFrame) -> DataFrame:
    """Per service, download batches of whole sites balanced by estimated records (no site cap)."""
    largest = largest_row_per_site(inventory)
    days = (F.datediff("end_date", "begin_date") + 1).cast("long")
    records = F.when(F.col("service") == "uv", days * READINGS_PER_DAY).otherwise(F.col("count_nu"))
    sites = largest.select("service", "site_no", records.alias("records"))
    batched = balanced_batches(sites, "site_no", "records", BATCH_TARGET_RECORDS, None, group_col="service")
    return batched.select(
        "service", "site_no", "records",
        F.concat(F.col("service"), F.lit("_"), F.format_string("%04d", F.col("batch"))).alias("task_id"),
    )


def batch_sites(batches: DataFrame, task_id: str, records_col: str = "records") -> DataFrame:
    """The sites of one download batch that have records to fetch (a plain filter, pushed to the scan)."""
    return batches.where((F.col("task_id") == task_id) & (F.col(records_col) > 0))


# ---------------------------------------------------------------------------
# Table jobs.


def portal_inventory_clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_inventory(read_table(spark, data_dir, "wq_inventory")).select(*INVENTORY_COLUMNS, "resultCount")


def portal_inventory_clean_job(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    """Write the cleaned inventory and report what the organisation check removed."""
    inventory = read_table(spark, data_dir, "wq_inventory")
    report = bad_org_report(inventory).first()
    log.info("invalid organisations: %s sites, %s rows, %s results dropped",
             report["sites_dropped"], report["rows_dropped"], report["results_dropped"])
    write_table(clean_inventory(inventory).select(*INVENTORY_COLUMNS, "resultCount"), out_path)
    return spark.read.parquet(out_path)


def portal_inventory_summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory_summary(portal_inventory_clean_table(spark, data_dir))


def portal_pull_batches_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return portal_batches(portal_inventory_clean_table(spark, data_dir))


def state_site_counts_table(spark: SparkSession, data_dir: str, keyword: str = "stream") -> DataFrame:
    return state_site_counts(read_table(spark, data_dir, "wq_inventory"), keyword)


def portal_results_by_pull_window_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from hydrotemp.sources.portal import typed_results
    return results_by_pull_window(
        typed_results(read_table(spark, data_dir, "wq_results"), columns=["site_id", "start_date"]))


def portal_inventory_by_pull_window_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory_by_pull_window(read_table(spark, data_dir, "wq_inventory_windows"))


PORTAL_INVENTORY_BY_PULL_WINDOW_SQL = """
SELECT startDateLo, startDateHi, COUNT(*) AS n_rows, COUNT(DISTINCT MonitoringLocationIdentifier) AS n_sites,
       CAST(SUM(resultCount) AS BIGINT) AS n_records
FROM (SELECT DISTINCT * FROM wq_inventory_windows) GROUP BY ALL
"""


def gauge_inventory_summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return gauge_inventory_summary(read_table(spark, data_dir, "gauge_inventory"))


def compare_gauge_services_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare_services(read_table(spark, data_dir, "gauge_inventory"))


def gauge_uv_inventory_reduced_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return reduce_instant_inventory(read_table(spark, data_dir, "gauge_inventory"))


def largest_inventory_row_per_site_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return largest_row_per_site(read_table(spark, data_dir, "gauge_inventory"))


def uv_count_estimate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return instant_record_estimate(read_table(spark, data_dir, "gauge_inventory"))


def gauge_pull_batches_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return gauge_batches(read_table(spark, data_dir, "gauge_inventory"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw tables as views) used by the tests.

GAUGE_INVENTORY_SUMMARY_SQL = """
SELECT service, COUNT(DISTINCT site_no) AS n_sites, COUNT(*) AS n_rows, CAST(SUM(count_nu) AS BIGINT) AS n_records,
       MIN(begin_date) AS earliest, MAX(end_date) AS latest
FROM gauge_inventory GROUP BY service
"""

COMPARE_GAUGE_SERVICES_SQL = """
WITH dv AS (
  SELECT site_no, MIN(begin_date) AS dv_begin, MAX(end_date) AS dv_end
  FROM (SELECT DISTINCT site_no, begin_date, end_date FROM gauge_inventory WHERE service = 'dv') GROUP BY site_no),
uv AS (
  SELECT site_no, MIN(begin_date) AS uv_begin, MAX(end_date) AS uv_end
  FROM (SELECT DISTINCT site_no, begin_date, end_date FROM gauge_inventory WHERE service = 'uv') GROUP BY site_no)
SELECT COALESCE(dv.site_no, uv.site_no) AS site_no, (dv.site_no IS NOT NULL AND uv.site_no IS NOT NULL) AS in_both,
       dv_begin, uv_begin, dv_end, uv_end,
       CAST(date_diff('day', uv_begin, dv_begin) AS INTEGER) AS begin_diff_days,
       CAST(date_diff('day', uv_end, dv_end) AS INTEGER) AS end_diff_days
FROM dv FULL OUTER JOIN uv ON dv.site_no = uv.site_no
"""

GAUGE_UV_INVENTORY_REDUCED_SQL = """
SELECT site_no, agency_cd, site_tp_cd, dec_lat_va, dec_long_va, begin_date, end_date, count_nu
FROM gauge_inventory
WHERE service = 'uv' AND site_no NOT IN (SELECT site_no FROM gauge_inventory WHERE service = 'dv')
"""

LARGEST_INVENTORY_ROW_SQL = """
SELECT service, site_no, stat_cd, begin_date, end_date, count_nu FROM (
  SELECT *, row_number() OVER (PARTITION BY service, site_no
                               ORDER BY count_nu DESC NULLS LAST, begin_date, stat_cd NULLS LAST) AS rn
  FROM gauge_inventory) WHERE rn = 1
"""

UV_COUNT_ESTIMATE_SQL = """
SELECT site_no, begin_date, end_date, CAST(date_diff('day', begin_date, end_date) + 1 AS INTEGER) AS days,
       CAST((date_diff('day', begin_date, end_date) + 1) * 96 AS BIGINT) AS est_records
FROM gauge_inventory WHERE service = 'uv'
"""

PORTAL_INVENTORY_CLEAN_SQL = """
WITH totals AS (
  SELECT MonitoringLocationIdentifier, CAST(SUM(resultCount) AS BIGINT) AS total FROM wq_inventory GROUP BY 1),
attrs AS (
  SELECT DISTINCT MonitoringLocationIdentifier, OrganizationIdentifier, ResolvedMonitoringLocationTypeName, StateName,
         CountyName, HUCEightDigitCode, latitude, longitude FROM wq_inventory)
SELECT a.*, t.total AS resultCount
FROM attrs a JOIN totals t USING (MonitoringLocationIdentifier)
WHERE (ResolvedMonitoringLocationTypeName IS NULL OR ResolvedMonitoringLocationTypeName NOT IN (
         'Aggregate groundwater use', 'Aggregate groundwater use ', 'Well', 'Estuary', 'Ocean', 'Subsurface',
         'Atmosphere', 'Facility'))
  AND NOT COALESCE(regexp_matches(OrganizationIdentifier, '[ ./'']'), false)
"""

PORTAL_INVENTORY_SUMMARY_SQL = f"""
WITH clean AS ({PORTAL_INVENTORY_CLEAN_SQL})
SELECT COUNT(DISTINCT MonitoringLocationIdentifier) AS n_sites, CAST(SUM(resultCount) AS BIGINT) AS n_records FROM clean
"""

STATE_SITE_COUNTS_SQL = """
SELECT lower(StateName) AS state, COUNT(DISTINCT MonitoringLocationIdentifier) AS n_sites
FROM wq_inventory
WHERE regexp_matches(ResolvedMonitoringLocationTypeName, '(?i)stream') AND StateName IS NOT NULL
GROUP BY 1
"""

PORTAL_RESULTS_BY_PULL_WINDOW_SQL = """
WITH r AS (SELECT DISTINCT ResultIdentifier, MonitoringLocationIdentifier, year(ActivityStartDate) AS y FROM wq_results),
w AS (
  SELECT *, CASE WHEN y < 1900 THEN NULL WHEN y < 1980 THEN 1900
                 WHEN y < 1998 THEN 1980 + CAST(floor((y - 1980) / 3) AS INTEGER) * 3
                 WHEN y < 2004 THEN 1998 + CAST(floor((y - 1998) / 2) AS INTEGER) * 2 ELSE y END AS ws
  FROM r WHERE y <= 2022)
SELECT make_date(ws, 1, 1) AS window_start,
       make_date(CASE WHEN ws = 1900 THEN 1979 WHEN ws < 1998 THEN least(ws + 2, 1997)
                      WHEN ws < 2004 THEN least(ws + 1, 2003) ELSE ws END, 12, 31) AS window_end,
       COUNT(DISTINCT ResultIdentifier) AS n_results, COUNT(DISTINCT MonitoringLocationIdentifier) AS n_sites
FROM w WHERE ws IS NOT NULL GROUP BY ws
"""
