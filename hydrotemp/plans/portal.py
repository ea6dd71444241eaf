"""Portal branch: from typed results to daily temperatures.

Steps, in order:

1. ``stream_results`` - results at sites the inventory lists as a stream or
   spring, without non-temperature sample rows;
2. ``screen_results`` - drop estimated / blank-corrected values and statistic
   codes that are not a daily mean, minimum or maximum;
3. ``resolve_date_ranges`` - rows whose end date differs from the start date:
   drop statistic-coded ones, recover the collection date from
   ``Collected: ...`` comments, keep the rest only when alone on their site-day;
4. ``daily_temperatures`` (surface results) and ``daily_depths`` (results at a
   stated depth).

Each step is one lazy DataFrame transformation; the site filter is a semi-join,
the single-reading test is a count over the site-day, the statistics are grouped
aggregations with map-side partial aggregation.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from hydrotemp.functions.dates import collected_date, collected_time
from hydrotemp.functions.nulls import (
    in_range_or_null, in_range_strict, matches, not_in, strict_max, strict_mean, strict_min,
)
from hydrotemp.functions.temperature import HIGH_LIMIT_C, LOW_LIMIT_C, f_to_c
from hydrotemp.operators.parts import dealt, part_count
from hydrotemp.sources.portal import DEPTH_COLUMNS, SITE_PARTS, typed_results, typed_rows, with_site_part, without_copies
from hydrotemp.sources.sinks import write_table
from hydrotemp.sources.tables import read_table

log = logging.getLogger(__name__)

# Inventory site types whose results are kept.
PORTAL_SITE_TYPES = ["Stream", "Spring"]
# Characteristic of sample rows that are not a temperature reading.
NON_TEMPERATURE_CHARACTERISTIC = "Water, sample"
# Result value types that are dropped.
DROPPED_VALUE_TYPES = ["Estimated", "Blank Corrected Calc"]
# Statistic codes that are kept besides no code at all.
KEPT_STAT_CODES = [
    "Mean", "Minimum", "Maximum", "mean", "Geometric Mean", "Daily Maximum", "Daily Minimum", "Daily Geometric Mean",
]
# Unit codes taken as a water temperature; matched in any case.
TEMPERATURE_UNIT = r"(?i)deg C|deg F"
FAHRENHEIT_UNIT = r"(?i)deg F"
COLLECTED_MARK = "Collected"
SOURCE = "wqp"

SAME_DAY, STAT_RANGE, COLLECTED, OTHER_RANGE = "same_day", "stat_range", "collected", "other_range"
SCREENED_OUT = "screened_out"

RESOLVED_COLUMNS = ["result_id", "site_id", "date", "time", "media", "value", "unit", "stat_code", "value_type", "comment"]
# Columns that the screen and the date rule test.
RULE_COLUMNS = ["site_id", "start_date", "end_date", "characteristic", "value_type", "stat_code", "comment"]
DEPTH_VALUE_COLUMNS = [v for v, _ in DEPTH_COLUMNS]


def stream_site_ids(inventory: DataFrame) -> DataFrame:
    return (
        inventory.where(F.col("ResolvedMonitoringLocationTypeName").isin(PORTAL_SITE_TYPES))
        .select(F.col("MonitoringLocationIdentifier").alias("site_id"))
        .distinct()
    )


def at_stream_sites(rows: DataFrame, inventory: DataFrame) -> DataFrame:
    """Rows with a ``start_date`` whose site the inventory lists as a stream or spring.

    One site can hold a tenth of all results.  Where the list is too long to broadcast,
    a site's rows therefore meet it in several parts, by date.  Results without copies
    already lie in these parts, and only the list is shuffled.
    """
    parts = F.explode(F.sequence(F.lit(0), F.lit(SITE_PARTS - 1)))
    sites = stream_site_ids(inventory).withColumn("site_part", parts)
    rows = rows if "site_part" in rows.columns else with_site_part(rows)
    return rows.join(sites, ["site_id", "site_part"], "left_semi").drop("site_part")


def temperature_sample() -> Column:
    return not_in("characteristic", [NON_TEMPERATURE_CHARACTERISTIC])


def stream_results(results: DataFrame, inventory: DataFrame) -> DataFrame:
    """Typed results at stream or spring sites, without non-temperature sample rows."""
    return at_stream_sites(results.where(temperature_sample()), inventory)


def screen_passes() -> F.Column:
    stat_ok = F.col("stat_code").isNull() | F.col("stat_code").isin(KEPT_STAT_CODES)
    return not_in("value_type", DROPPED_VALUE_TYPES) & stat_ok


def screen_results(results: DataFrame) -> DataFrame:
    """Drop estimated or blank-corrected values and unwanted statistic codes."""
    return results.where(screen_passes())


def date_case() -> F.Column:
    """Which date rule applies to a screened result."""
    ranged = F.col("end_date").isNotNull() & (F.col("end_date") != F.col("start_date"))
    return (
        F.when(~ranged, F.lit(SAME_DAY))
        .when(F.col("stat_code").isNotNull(), F.lit(STAT_RANGE))
        .when(F.coalesce(F.col("comment").contains(COLLECTED_MARK), F.lit(False)), F.lit(COLLECTED))
        .otherwise(F.lit(OTHER_RANGE))
    )


def screen_or_date_case() -> Column:
    """As ``date_case``, for rows not yet screened: those that the screen drops are tagged as such."""
    return F.when(~screen_passes(), F.lit(SCREENED_OUT)).otherwise(date_case())


def with_date_case(rows: DataFrame, case: Column | None = None) -> DataFrame:
    """Tag rows with their date rule; ranged rows without a usable comment get their site-day size.

    Results without copies already lie together by site and day, so the count needs no
    further shuffle and no second read.
    """
    tagged = rows.withColumn("date_case", date_case() if case is None else case)
    return tagged.withColumn("site_day_rows", ranged_on_day(rows.columns))


def ranged_on_day(columns: list[str]) -> Column:
    """For a ranged row without a usable comment: how many such rows its site has on its start date."""
    other = F.col("date_case") == OTHER_RANGE
    # The part follows from the date; as a key it tells that a site-day's rows lie together already.
    keys = [c for c in ("site_id", "site_part", "start_date") if c in columns]
    return F.when(other, F.count(F.when(other, 1)).over(Window.partitionBy(*keys)))


def resolve_date_ranges(screened: DataFrame) -> DataFrame:
    """Apply the start/end date rule and set the observation date and time."""
    return dated_rows(with_date_case(screened))


def fails_dates() -> Column:
    """Rows of ``with_date_case`` that the date rule drops."""
    return (F.col("date_case") == STAT_RANGE) | ((F.col("date_case") == OTHER_RANGE) & (F.col("site_day_rows") > 1))


def dated_rows(tagged: DataFrame) -> DataFrame:
    """The rows of ``with_date_case`` that the screen and the date rule keep, with their date and time."""
    return with_date_time(tagged.where((F.col("date_case") != SCREENED_OUT) & ~fails_dates()))


def with_date_time(tagged: DataFrame) -> DataFrame:
    recovered = F.col("date_case") == COLLECTED
    return tagged.withColumn(
        "date", F.when(recovered, collected_date("comment")).otherwise(F.col("start_date"))
    ).withColumn("time", F.when(recovered, collected_time("comment")).otherwise(F.col("start_time")))


def tagged_results(results: DataFrame, inventory: DataFrame) -> DataFrame:
    """Stream-site results tagged by the screen and the date rule, whose counts per site-day are the same before the sites are chosen."""
    tagged = with_date_case(results.where(temperature_sample()), screen_or_date_case())
    return at_stream_sites(tagged, inventory)


def resolved_results(results: DataFrame, inventory: DataFrame) -> DataFrame:
    """Stream-site results after the value-type, statistic-code and date rules."""
    return at_stream_sites(resolve_date_ranges(screen_results(results.where(temperature_sample()))), inventory)


def conflict_days(results: DataFrame, inventory: DataFrame) -> DataFrame:
    """Site-days with several ranged readings and no usable comment: the rows the date rule drops."""
    tagged = screen_results(stream_results(results, inventory)).withColumn("date_case", date_case())
    return (
        tagged.where(F.col("date_case") == OTHER_RANGE)
        .groupBy("site_id", "start_date")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select("site_id", "start_date", "n", F.col("site_id").contains("WIDNR").alias("is_widnr"))
    )


def drop_measures() -> list[Column]:
    """Aggregates over rows tagged with ``screen_or_date_case``: what enters and leaves the screen and the date rule."""
    case, n = F.col("date_case"), F.col("site_day_rows")
    conflict = (case == OTHER_RANGE) & (n > 1)
    return [
        F.count(F.lit(1)).alias("screen_before"),
        F.count(F.when(case == SCREENED_OUT, 1)).alias("screen_dropped"),
        F.count(F.when(case != SCREENED_OUT, 1)).alias("dates_before"),
        F.count(F.when((case == STAT_RANGE) | conflict, 1)).alias("dates_dropped"),
        # Each of a site-day's n rows counts as 1/n of it.
        F.round(F.coalesce(F.sum(F.when(conflict, 1 / n)), F.lit(0.0))).cast("long").alias("conflict_site_days"),
    ]


def drop_counts(results: DataFrame, inventory: DataFrame) -> DataFrame:
    """Rows entering and leaving the screen and the date rule, in one aggregation."""
    counts = tagged_results(results, inventory).agg(*drop_measures())
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.col(f"{c}_before").alias("rows_before"), F.col(f"{c}_dropped").alias("rows_dropped"))
        for rule, c in (("portal_value_type_statcode", "screen"), ("portal_mismatched_dates", "dates"))
    ])).alias("r")).select("r.*")


def water_temperature() -> Column:
    return F.col("unit").isNotNull() & (F.col("media") == "Water") & matches("unit", TEMPERATURE_UNIT)


def value_degC() -> Column:
    return F.when(matches("unit", FAHRENHEIT_UNIT), f_to_c("value")).otherwise(F.col("value"))


def no_depth() -> Column:
    return F.coalesce(*[F.col(c) for c in DEPTH_VALUE_COLUMNS]).isNull()


def temperature_rows(resolved: DataFrame) -> DataFrame:
    """Water-media rows with a temperature unit; values converted to degrees Celsius."""
    return resolved.where(water_temperature()).withColumn("value", value_degC())


def _slot(pattern: str) -> F.Column:
    """Value of the lowest result id whose statistic code matches ``pattern`` and whose value is present."""
    hit = matches("stat_code", pattern) & F.col("value").isNotNull()
    return F.min_by(F.when(hit, F.col("value")), F.when(hit, F.col("result_id")))


def range_passes() -> Column:
    return in_range_or_null(["mean_temp_degC", "min_temp_degC", "max_temp_degC"], LOW_LIMIT_C, HIGH_LIMIT_C)


def daily_temperatures(resolved: DataFrame) -> DataFrame:
    """Daily values per site from surface results, range screened."""
    return unscreened_daily(resolved).where(range_passes())


def stream_site_days(raw_results: DataFrame, inventory: DataFrame, parts: int) -> DataFrame:
    """``daily_temperatures`` of all stream sites, from the landed results.

    Date, time and value are worked out before copies are removed, so that only these
    narrow columns are shuffled.
    """
    rows = typed_rows(raw_results, keep_depths=True).where(temperature_sample() & screen_passes())
    rows = with_date_time(rows.withColumn("date_case", date_case()))
    surface = F.coalesce(water_temperature() & no_depth(), F.lit(False))
    # Ranged rows count for their site-day whatever they measure.
    rows = rows.withColumn("surface", surface).where(F.col("surface") | (F.col("date_case") == OTHER_RANGE))
    rows = without_copies(rows.select(
        "result_id", "site_id", "start_date", "date_case", "surface", "date", "time", value_degC().alias("value"), "stat_code"), parts)
    kept = rows.withColumn("site_day_rows", ranged_on_day(rows.columns)).where(F.col("surface") & ~fails_dates())
    return site_days(at_stream_sites(kept, inventory), parts).where(range_passes())


def unscreened_daily(resolved: DataFrame, parts: int = 1) -> DataFrame:
    """Daily values per site from surface results (no depth given), before the range screen."""
    return site_days(temperature_rows(resolved).where(no_depth()), parts)


def site_days(surface: DataFrame, parts: int = 1) -> DataFrame:
    """Daily values per site from surface readings in degrees Celsius.

    Raw readings (no statistic code) give the day's count and mean, with min
    and max only from several readings and the time only from a single one.
    Statistic-coded results fill mean, min and max from the lowest result id
    of each kind.  Both kinds are kept, so a site-day can appear twice.
    """
    # Both kinds come out of one grouped aggregation keyed by the kind, so the
    # resolved results are computed and shuffled once.
    n = F.count(F.lit(1))
    # Few site-days have several results, so whole rows are dealt out before they are grouped.
    grouped = dealt(surface, parts, "site_id", "date").withColumn("stat_based", F.col("stat_code").isNotNull()).groupBy(
        "site_id", "date", "stat_based"
    ).agg(
        n.alias("_n"),
        strict_mean("value").alias("_mean"),
        strict_min("value").alias("_min"),
        strict_max("value").alias("_max"),
        F.max("time").alias("_time"),
        _slot("(?i)mean").alias("_s_mean"),
        _slot("(?i)min").alias("_s_min"),
        _slot("(?i)max").alias("_s_max"),
    )
    coded = F.col("stat_based")
    several = F.col("_n") > 1
    return grouped.select(
        "site_id", "date", "stat_based",
        F.when(~coded & (F.col("_n") == 1), F.col("_time")).alias("time"),
        F.when(coded, F.col("_s_mean")).otherwise(F.col("_mean")).alias("mean_temp_degC"),
        F.when(coded, F.col("_s_min")).when(several, F.col("_min")).alias("min_temp_degC"),
        F.when(coded, F.col("_s_max")).when(several, F.col("_max")).alias("max_temp_degC"),
        F.when(~coded, F.col("_n")).alias("n_obs"),
    )


def daily_depths(resolved: DataFrame) -> DataFrame:
    """Daily values per site, date and sample depth for results at a stated depth."""
    rows = temperature_rows(resolved).where(~no_depth())
    depth = F.coalesce(*[F.col(v) for v, _ in DEPTH_COLUMNS])
    unit = F.when(F.lit(False), F.lit(None).cast("string"))
    for v, u in DEPTH_COLUMNS:
        unit = unit.when(F.col(v).isNotNull(), F.col(u))
    stats = (
        rows.withColumn("depth", depth)
        .withColumn("depth_unit", unit)
        .where(F.col("depth") >= 0)
        .groupBy("site_id", "date", "depth")
        .agg(
            F.min(F.struct("result_id", "depth_unit"))["depth_unit"].alias("depth_unit"),
            strict_mean("value").alias("mean_temp_degC"),
            strict_min("value").alias("min_temp_degC"),
            strict_max("value").alias("max_temp_degC"),
            F.count(F.lit(1)).alias("n_obs"),
        )
    )
    return stats.where(in_range_strict(["mean_temp_degC", "min_temp_degC", "max_temp_degC"], LOW_LIMIT_C, HIGH_LIMIT_C))


# ---------------------------------------------------------------------------
# Table jobs: read the landed tables from a data folder and run one product.


def _inputs(spark: SparkSession, data_dir: str, keep_depths: bool = False) -> tuple[DataFrame, DataFrame]:
    results = typed_results(read_table(spark, data_dir, "wq_results"), keep_depths=keep_depths)
    return results, read_table(spark, data_dir, "wq_inventory")


def portal_site_type_filter_table(spark: SparkSession, data_dir: str) -> DataFrame:
    needed = ["site_id", "start_date", "characteristic", "value", "unit"]
    results = typed_results(read_table(spark, data_dir, "wq_results"), columns=needed)
    return stream_results(results, read_table(spark, data_dir, "wq_inventory")).select("result_id", *needed)


def portal_resolved_results_job(spark: SparkSession, data_dir: str, out_path: str) -> dict:
    """Write the resolved results and report the rows and site-days that each rule dropped."""
    obs = Observation("portal_rules")
    needed = [*RULE_COLUMNS, "start_time", "media", "value", "unit"]
    results = typed_results(read_table(spark, data_dir, "wq_results"), columns=needed)
    tagged = tagged_results(results, read_table(spark, data_dir, "wq_inventory"))
    write_table(dated_rows(tagged.observe(obs, *drop_measures())).select(*RESOLVED_COLUMNS), out_path)
    report = obs.get
    log.info("portal results: %s of %s rows dropped by value type or statistic code; %s of %s by mismatched dates, "
             "with %s site-days in conflict", report["screen_dropped"], report["screen_before"], report["dates_dropped"],
             report["dates_before"], report["conflict_site_days"])
    return report


def portal_daily_temperatures_table(spark: SparkSession, data_dir: str) -> DataFrame:
    results = read_table(spark, data_dir, "wq_results")
    return stream_site_days(results, read_table(spark, data_dir, "wq_inventory"), part_count(results))


def portal_daily_depths_table(spark: SparkSession, data_dir: str) -> DataFrame:
    results, inventory = _inputs(spark, data_dir, keep_depths=True)
    return daily_depths(resolved_results(results, inventory)).select(
        "site_id", "date", "depth", "depth_unit", "mean_temp_degC", "min_temp_degC", "max_temp_degC", "n_obs"
    )


def conflict_days_table(spark: SparkSession, data_dir: str) -> DataFrame:
    results, inventory = _inputs(spark, data_dir)
    return conflict_days(results, inventory)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw tables as views) used by the tests.

TYPED_RESULTS_SQL = r"""
SELECT ResultIdentifier AS result_id, MonitoringLocationIdentifier AS site_id, OrganizationIdentifier AS org_id,
       ActivityStartDate AS start_date, ActivityEndDate AS end_date, ActivityStartTime_Time AS start_time,
       ActivityMediaName AS media, CharacteristicName AS characteristic,
       CASE WHEN regexp_matches(vt, '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(vt AS DOUBLE) END AS value,
       ResultMeasure_MeasureUnitCode AS unit, ResultValueTypeName AS value_type, StatisticalBaseCode AS stat_code,
       ResultCommentText AS comment,
       ActivityDepthHeightMeasure_MeasureValue AS d1, ActivityDepthHeightMeasure_MeasureUnitCode AS u1,
       ResultDepthHeightMeasure_MeasureValue AS d2, ResultDepthHeightMeasure_MeasureUnitCode AS u2,
       ActivityTopDepthHeightMeasure_MeasureValue AS d3, ActivityTopDepthHeightMeasure_MeasureUnitCode AS u3,
       ActivityBottomDepthHeightMeasure_MeasureValue AS d4, ActivityBottomDepthHeightMeasure_MeasureUnitCode AS u4
FROM (SELECT DISTINCT ON (ResultIdentifier) *, regexp_replace(ResultMeasureValue, '^\s+|\s+$', '', 'g') AS vt
      FROM wq_results)
"""

INGEST_PORTAL_RESULTS_SQL = f"""
SELECT result_id, site_id, org_id, start_date, end_date, start_time, media, characteristic, value, unit, value_type,
       stat_code, comment FROM ({TYPED_RESULTS_SQL})
"""

_STREAM_ROWS_SQL = f"""
SELECT * FROM ({TYPED_RESULTS_SQL})
WHERE site_id IN (SELECT MonitoringLocationIdentifier FROM wq_inventory
                  WHERE ResolvedMonitoringLocationTypeName IN ('Stream', 'Spring'))
  AND (characteristic IS NULL OR characteristic <> 'Water, sample')
"""

PORTAL_SITE_TYPE_FILTER_SQL = f"""
SELECT result_id, site_id, start_date, characteristic, value, unit FROM ({_STREAM_ROWS_SQL})
"""

_DATE_CASE_SQL = f"""
SELECT *, CASE WHEN NOT (end_date IS NOT NULL AND end_date <> start_date) THEN 'same'
               WHEN stat_code IS NOT NULL THEN 'stat'
               WHEN COALESCE(contains(comment, 'Collected'), false) THEN 'collected'
               ELSE 'other' END AS date_case
FROM ({_STREAM_ROWS_SQL})
WHERE (value_type IS NULL OR value_type NOT IN ('Estimated', 'Blank Corrected Calc'))
  AND (stat_code IS NULL OR stat_code IN ('Mean', 'Minimum', 'Maximum', 'mean', 'Geometric Mean', 'Daily Maximum',
                                          'Daily Minimum', 'Daily Geometric Mean'))
"""

_COLLECTED = r"Collected:\s+([A-Za-z]{3})\s+(\d{1,2})\s+(\d{4})"
_COLLECTED_TIME = _COLLECTED + r"\s+(\d{1,2}):(\d{2})\s*([AaPp][Mm])"

_RESOLVED_FULL_SQL = f"""
WITH k AS ({_DATE_CASE_SQL}),
o AS (SELECT *, COUNT(*) OVER (PARTITION BY site_id, start_date) AS n FROM k WHERE date_case = 'other'),
c AS (
  SELECT *,
    regexp_matches(comment, '{_COLLECTED}') AS has_date,
    list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'],
                  upper(substr(regexp_extract(comment, '{_COLLECTED}', 1), 1, 1))
                  || lower(substr(regexp_extract(comment, '{_COLLECTED}', 1), 2))) AS mon,
    regexp_extract(comment, '{_COLLECTED}', 2) AS dd, regexp_extract(comment, '{_COLLECTED}', 3) AS yy,
    regexp_matches(comment, '{_COLLECTED_TIME}') AS has_time,
    TRY_CAST(regexp_extract(comment, '{_COLLECTED_TIME}', 4) AS INTEGER) AS hh,
    TRY_CAST(regexp_extract(comment, '{_COLLECTED_TIME}', 5) AS INTEGER) AS mi,
    upper(regexp_extract(comment, '{_COLLECTED_TIME}', 6)) AS ap
  FROM k WHERE date_case = 'collected')
SELECT * EXCLUDE (date_case), start_date AS date, start_time AS time FROM k WHERE date_case = 'same'
UNION ALL BY NAME
SELECT * EXCLUDE (date_case, n), start_date AS date, start_time AS time FROM o WHERE n = 1
UNION ALL BY NAME
SELECT * EXCLUDE (date_case, has_date, mon, dd, yy, has_time, hh, mi, ap),
  CASE WHEN has_date AND mon > 0 THEN CAST(try_strptime(yy || '-' || lpad(CAST(mon AS VARCHAR), 2, '0') || '-'
       || lpad(dd, 2, '0'), '%Y-%m-%d') AS DATE) END AS date,
  CASE WHEN has_time AND hh BETWEEN 1 AND 12 AND mi <= 59
       THEN printf('%02d:%02d:00', hh % 12 + CASE WHEN ap = 'PM' THEN 12 ELSE 0 END, mi) END AS time
FROM c
"""

PORTAL_RESOLVED_RESULTS_SQL = f"""
SELECT result_id, site_id, date, time, media, value, unit, stat_code, value_type, comment FROM ({_RESOLVED_FULL_SQL})
"""

CONFLICT_DAYS_SQL = f"""
SELECT site_id, start_date, COUNT(*) AS n, contains(site_id, 'WIDNR') AS is_widnr
FROM ({_DATE_CASE_SQL}) WHERE date_case = 'other' GROUP BY site_id, start_date HAVING COUNT(*) > 1
"""

_TEMPERATURE_ROWS_SQL = f"""
SELECT *, CASE WHEN regexp_matches(unit, '(?i)deg F') THEN (value - 32) * (CAST(5 AS DOUBLE) / 9) ELSE value END AS v
FROM ({_RESOLVED_FULL_SQL})
WHERE unit IS NOT NULL AND media = 'Water' AND regexp_matches(unit, '(?i)deg C|deg F')
"""

PORTAL_DAILY_TEMPERATURES_SQL = f"""
WITH s AS (SELECT * FROM ({_TEMPERATURE_ROWS_SQL}) WHERE COALESCE(d1, d2, d3, d4) IS NULL),
a AS (
  SELECT site_id, date, false AS stat_based, CASE WHEN COUNT(*) = 1 THEN MAX(time) END AS time,
         CASE WHEN COUNT(v) = COUNT(*) THEN AVG(v) END AS mean_temp_degC,
         CASE WHEN COUNT(*) > 1 AND COUNT(v) = COUNT(*) THEN MIN(v) END AS min_temp_degC,
         CASE WHEN COUNT(*) > 1 AND COUNT(v) = COUNT(*) THEN MAX(v) END AS max_temp_degC,
         COUNT(*) AS n_obs
  FROM s WHERE stat_code IS NULL GROUP BY site_id, date),
b AS (
  SELECT site_id, date, true AS stat_based, CAST(NULL AS VARCHAR) AS time,
         arg_min(v, result_id) FILTER (WHERE regexp_matches(stat_code, '(?i)mean') AND v IS NOT NULL) AS mean_temp_degC,
         arg_min(v, result_id) FILTER (WHERE regexp_matches(stat_code, '(?i)min') AND v IS NOT NULL) AS min_temp_degC,
         arg_min(v, result_id) FILTER (WHERE regexp_matches(stat_code, '(?i)max') AND v IS NOT NULL) AS max_temp_degC,
         CAST(NULL AS BIGINT) AS n_obs
  FROM s WHERE stat_code IS NOT NULL GROUP BY site_id, date)
SELECT * FROM (SELECT * FROM a UNION ALL SELECT * FROM b)
WHERE (mean_temp_degC IS NULL OR (mean_temp_degC > -0.5 AND mean_temp_degC < 35))
  AND (min_temp_degC IS NULL OR (min_temp_degC > -0.5 AND min_temp_degC < 35))
  AND (max_temp_degC IS NULL OR (max_temp_degC > -0.5 AND max_temp_degC < 35))
"""

PORTAL_DAILY_DEPTHS_SQL = f"""
WITH s AS (
  SELECT *, COALESCE(d1, d2, d3, d4) AS depth,
         CASE WHEN d1 IS NOT NULL THEN u1 WHEN d2 IS NOT NULL THEN u2 WHEN d3 IS NOT NULL THEN u3
              WHEN d4 IS NOT NULL THEN u4 END AS du
  FROM ({_TEMPERATURE_ROWS_SQL}) WHERE COALESCE(d1, d2, d3, d4) IS NOT NULL),
g AS (
  SELECT site_id, date, depth, arg_min(du, result_id) AS depth_unit,
         CASE WHEN COUNT(v) = COUNT(*) THEN AVG(v) END AS mean_temp_degC,
         CASE WHEN COUNT(v) = COUNT(*) THEN MIN(v) END AS min_temp_degC,
         CASE WHEN COUNT(v) = COUNT(*) THEN MAX(v) END AS max_temp_degC, COUNT(*) AS n_obs
  FROM s WHERE depth >= 0 GROUP BY site_id, date, depth)
SELECT * FROM g
WHERE mean_temp_degC > -0.5 AND mean_temp_degC < 35 AND min_temp_degC > -0.5 AND min_temp_degC < 35
  AND max_temp_degC > -0.5 AND max_temp_degC < 35
"""
