"""The combined daily table: four sources in one schema, de-duplicated by source priority.

Source priority is gauge, then portal, then logger, then regional.  Portal
and logger rows are dropped when the gauge reports the same site-day; then
one row is kept per distinct
(site_id, date, time, mean, min, max), the one from the highest-priority
source.  All rows of a site lie in one part, which the calendar bounds, and are
sorted once for both rules.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydrotemp.functions.nulls import distinct_with_null, paste
from hydrotemp.functions.temperature import gauge_quality_flag
from hydrotemp.operators.parts import dealt, part_count
from hydrotemp.plans import gauge as gauge_plan
from hydrotemp.plans import logger as logger_plan
from hydrotemp.plans import portal as portal_plan
from hydrotemp.plans import regional as regional_plan
from hydrotemp.session import checkpoint_dir
from hydrotemp.sources.regional import typed_regional_daily
from hydrotemp.sources.sinks import write_summary, write_table
from hydrotemp.sources.tables import RawTables

# Observations must fall strictly between these dates: after the earliest
# plausible record, and before the last pull date plus five days.
EARLIEST_DATE = "1890-01-01"
LAST_PULL_DATE = "2022-03-28"
PULL_GRACE_DAYS = 5

# Source names in priority order (first wins among equal rows).
SOURCE_PRIORITY = ["nwis_dv", "nwis_uv", "wqp", "ecosheds", "norwest"]
GAUGE_PREFIX = "FEDG-"

DAILY_COLUMNS = [
    "site_id", "sub_location", "date", "time", "mean_temp_degC", "min_temp_degC", "max_temp_degC", "n_obs",
    "flag", "source",
]
DEDUPE_KEYS = ["site_id", "date", "time", "mean_temp_degC", "min_temp_degC", "max_temp_degC"]


@dataclass(frozen=True)
class SourceDaily:
    """The four per-source daily products, each already in the common schema."""

    gauge: DataFrame
    portal: DataFrame
    logger: DataFrame
    regional: DataFrame

    def all(self) -> DataFrame:
        return self.gauge.unionByName(self.portal).unionByName(self.logger).unionByName(self.regional)


def _common(df: DataFrame, **exprs: F.Column) -> DataFrame:
    cols = []
    for name in DAILY_COLUMNS:
        if name in exprs:
            cols.append(exprs[name].alias(name))
        elif name in df.columns:
            cols.append(F.col(name))
        else:
            cols.append(F.lit(None).alias(name))
    types = {
        "site_id": "string", "sub_location": "string", "date": "date", "time": "string",
        "mean_temp_degC": "double", "min_temp_degC": "double", "max_temp_degC": "double", "n_obs": "double",
        "flag": "string", "source": "string",
    }
    return df.select(*[c.cast(types[n]).alias(n) for c, n in zip(cols, DAILY_COLUMNS)])


def gauge_to_common(gauge_daily: DataFrame) -> DataFrame:
    return _common(
        gauge_daily,
        site_id=F.concat(F.lit(GAUGE_PREFIX), F.col("site_no")),
        sub_location=F.col("location_info"),
        date=F.col("Date"),
        mean_temp_degC=F.col("Mean_temperature"),
        min_temp_degC=F.col("Min_temperature"),
        max_temp_degC=F.col("Max_temperature"),
        flag=gauge_quality_flag("cd"),
    )


def portal_to_common(portal_daily: DataFrame) -> DataFrame:
    return _common(portal_daily, source=F.lit(portal_plan.SOURCE))



def logger_to_common(logger_daily: DataFrame) -> DataFrame:
    return _common(logger_daily, source=F.lit(logger_plan.SOURCE))


def regional_site_id() -> F.Column:
    return paste(F.col("region"), F.col("OBSPRED_ID"), sep="_")


def regional_to_common(regional_daily: DataFrame) -> DataFrame:
    return _common(
        regional_daily,
        site_id=regional_site_id(),
        date=F.col("SampleDate"),
        mean_temp_degC=F.col("DailyMean"),
        min_temp_degC=F.col("DailyMin"),
        max_temp_degC=F.col("DailyMax"),
        n_obs=F.col("Nobs"),
        source=F.lit(regional_plan.SOURCE),
    )


def daily_parts(raw: RawTables) -> int:
    """Parts that the observations of all sources are dealt into."""
    return part_count(raw.wq_results, raw.gauge_daily_wide, raw.gauge_instant, raw.logger_values, raw.regional_daily)


def source_products(raw: RawTables, parts: int | None = None) -> SourceDaily:
    """Build the four per-source daily products from the raw tables; ``parts`` is ``daily_parts`` if not given."""
    parts = daily_parts(raw) if parts is None else parts
    gauge = gauge_plan.gauge_daily_temperatures(raw.gauge_daily_wide, raw.gauge_instant, parts)
    portal = portal_plan.stream_site_days(raw.wq_results, raw.wq_inventory, parts)
    logger = logger_plan.logger_daily(raw.logger_values, raw.logger_series, raw.logger_locations, parts=parts)
    regional = regional_plan.regional_daily(typed_regional_daily(raw.regional_daily), raw.regional_sites, parts)
    return SourceDaily(
        gauge=gauge_to_common(gauge), portal=portal_to_common(portal),
        logger=logger_to_common(logger), regional=regional_to_common(regional),
    )


def source_rank() -> F.Column:
    rank = F.lit(len(SOURCE_PRIORITY))
    for i, name in reversed(list(enumerate(SOURCE_PRIORITY))):
        rank = F.when(F.col("source") == name, F.lit(i)).otherwise(rank)
    return rank


def date_window(last_pull: str = LAST_PULL_DATE) -> F.Column:
    upper = F.date_add(F.lit(last_pull).cast("date"), PULL_GRACE_DAYS)
    return (F.col("date") > F.lit(EARLIEST_DATE).cast("date")) & (F.col("date") < upper)


GAUGE_SOURCES = ["nwis_dv", "nwis_uv"]
YIELDING_SOURCES = ["wqp", "ecosheds"]


def combine_union(all_rows: DataFrame, parts: int, last_pull: str = LAST_PULL_DATE) -> DataFrame:
    """Drop portal and logger rows on gauge site-days, keep the first of equal rows, bound the dates.

    ``all_rows`` has the rows of the four products.  They are dealt out by site, so later
    steps per site need no further shuffle, and sorted once: equal rows stand next to
    each other within their site-day.
    """
    union = dealt(all_rows.where(date_window(last_pull)), parts, "site_id")
    yields = F.col("source").isin(YIELDING_SOURCES)
    # Rank first; the remaining columns only make the choice among same-source copies deterministic.
    equal = Window.partitionBy(*DEDUPE_KEYS).orderBy(source_rank(), "source", "sub_location", "n_obs", "flag").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    placed = union.withColumns({"_place": F.row_number().over(equal), "_staying": F.count(F.when(~yields, 1)).over(equal)})
    # A gauge row is the first of its equals, if there is one.
    gauge_first = (F.col("_place") == 1) & F.col("source").isin(GAUGE_SOURCES)
    marked = placed.withColumn("_gauge_day", F.max(gauge_first).over(Window.partitionBy("site_id", "date")))
    first = F.when(F.col("_gauge_day"), ~yields & (F.col("_staying") == 1)).otherwise(F.col("_place") == 1)
    return marked.where(first).select(*DAILY_COLUMNS)


def combined_daily(raw: RawTables, last_pull: str = LAST_PULL_DATE, parts: int | None = None) -> DataFrame:
    """The combined table; ``last_pull`` is the latest date on which any source was pulled, ``parts`` as in ``source_products``."""
    parts = daily_parts(raw) if parts is None else parts
    return combine_union(source_products(raw, parts).all(), parts, last_pull)


def obs_site_summary(daily: DataFrame) -> DataFrame:
    """One row: observations and distinct sites (a null site id counts as one more site)."""
    return daily.agg(F.count(F.lit(1)).alias("n_obs"), distinct_with_null("site_id").alias("n_sites"))


PRODUCT_OF_SOURCE = {
    "nwis_dv": "gauge_daily", "nwis_uv": "gauge_daily", "wqp": "portal_daily", "ecosheds": "logger_daily",
    "norwest": "regional_daily",
}


def product_summary(raw: RawTables) -> DataFrame:
    """Observation and site counts of each source product and of the combined table.

    The four products are computed once and written to the shared
    checkpoint folder; both the per-product counts and the combined table
    read that copy, so the raw sources are not assembled twice.
    """
    checkpoint_dir(raw.wq_results.sparkSession)
    union = source_products(raw).all().checkpoint(eager=True)
    product = F.lit(None).cast("string")
    for source, name in PRODUCT_OF_SOURCE.items():
        product = F.when(F.col("source") == source, F.lit(name)).otherwise(product)
    per_product = union.select(product.alias("product"), "site_id")
    combined = combine_union(union, part_count(union)).select(F.lit("combined").alias("product"), "site_id")
    counted = per_product.unionByName(combined).groupBy("product").agg(
        F.count(F.lit(1)).alias("n_obs"), distinct_with_null("site_id").alias("n_sites")
    )
    # A product without rows has its line too.
    names = F.array(*[F.lit(p) for p in sorted({*PRODUCT_OF_SOURCE.values(), "combined"})])
    products = union.sparkSession.range(1).select(F.explode(names).alias("product"))
    return products.join(counted, "product", "left").fillna(0, ["n_obs", "n_sites"])


def obs_by_year_source(daily: DataFrame) -> DataFrame:
    return daily.groupBy(F.year("date").alias("year"), "source").agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.count_distinct("site_id").alias("n_sites"),
        F.count("flag").alias("n_flagged"),
    )


def site_record_spans(daily: DataFrame) -> DataFrame:
    return daily.groupBy("site_id").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_distinct("date").alias("n_days"),
        F.count(F.lit(1)).alias("n_rows"),
        F.array_join(F.array_sort(F.collect_set("source")), ",").alias("sources"),
    )


def source_overlap(products: SourceDaily) -> DataFrame:
    """Site-days reported by each ordered pair of sources, before any de-duplication.

    Each site-day's sources (at most five) are gathered into a small sorted
    set (one grouped aggregation that drops repeats map-side) and its pairs
    generated in place, so no join ever pairs rows.
    """
    site_days = products.all().select("site_id", "date", "source")
    per_day = site_days.groupBy("site_id", "date").agg(F.array_sort(F.collect_set("source")).alias("s"))
    n = F.size("s")
    pairs = F.flatten(F.transform(
        F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
        lambda i: F.transform(
            F.sequence(i + 1, F.greatest(n, i + 1)),
            lambda j: F.struct(F.element_at("s", i).alias("source_a"), F.element_at("s", j).alias("source_b")),
        ),
    ))
    return (
        per_day.where(n > 1)
        .select(F.explode(pairs).alias("p"))
        .where(F.col("p.source_a") < F.col("p.source_b"))
        .groupBy("p.source_a", "p.source_b")
        .agg(F.count(F.lit(1)).alias("n_site_days"))
    )


# ---------------------------------------------------------------------------
# Table jobs.


def combined_daily_temperatures_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return combined_daily(RawTables.from_dir(spark, data_dir))


def combined_daily_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the combined daily table and its one-row summary under ``out_dir``; returns the written table."""
    daily = combined_daily(RawTables.from_dir(spark, data_dir))
    write_table(daily, f"{out_dir}/daily")
    written = spark.read.parquet(f"{out_dir}/daily")
    write_summary(obs_site_summary(written), f"{out_dir}/summary")
    return written


def daily_product_summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_summary(RawTables.from_dir(spark, data_dir))


def daily_obs_by_year_source_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return obs_by_year_source(combined_daily_temperatures_table(spark, data_dir))


def site_record_spans_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return site_record_spans(combined_daily_temperatures_table(spark, data_dir))


def source_overlap_site_days_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return source_overlap(source_products(RawTables.from_dir(spark, data_dir)))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw tables as views) used by the tests,
# composed from the per-source reference texts.

def _source_products_sql() -> str:
    from hydrotemp.plans.gauge import GAUGE_DAILY_TEMPERATURES_SQL
    from hydrotemp.plans.logger import LOGGER_DAILY_TEMPERATURES_SQL
    from hydrotemp.plans.portal import PORTAL_DAILY_TEMPERATURES_SQL
    from hydrotemp.plans.regional import REGIONAL_DAILY_TEMPERATURES_SQL
    return f"""
gauge AS (
  SELECT concat('FEDG-', site_no) AS site_id, location_info AS sub_location, Date AS date, CAST(NULL AS VARCHAR) AS time,
         Mean_temperature AS mean_temp_degC, Min_temperature AS min_temp_degC, Max_temperature AS max_temp_degC,
         CAST(n_obs AS DOUBLE) AS n_obs,
         NULLIF(concat_ws('; ', CASE WHEN contains(cd, 'P') THEN 'P' END,
                NULLIF(regexp_extract(cd, '({"|".join(["Dry", "Eqp", "Ice", "Mnt", "Pmp", "Bkw", "Fld", "Tst", "Zfl"])})', 1), '')),
                '') AS flag,
         source
  FROM ({GAUGE_DAILY_TEMPERATURES_SQL})),
portal AS (
  SELECT site_id, CAST(NULL AS VARCHAR) AS sub_location, date, time, mean_temp_degC, min_temp_degC, max_temp_degC,
         CAST(n_obs AS DOUBLE) AS n_obs, CAST(NULL AS VARCHAR) AS flag, 'wqp' AS source
  FROM ({PORTAL_DAILY_TEMPERATURES_SQL})),
logger AS (
  SELECT site_id, CAST(NULL AS VARCHAR) AS sub_location, date, CAST(NULL AS VARCHAR) AS time, mean_temp_degC,
         min_temp_degC, max_temp_degC, n_obs, flag, 'ecosheds' AS source
  FROM ({LOGGER_DAILY_TEMPERATURES_SQL})),
regional AS (
  SELECT concat(COALESCE(region, 'NA'), '_', COALESCE(CAST(OBSPRED_ID AS VARCHAR), 'NA')) AS site_id,
         CAST(NULL AS VARCHAR) AS sub_location, SampleDate AS date, CAST(NULL AS VARCHAR) AS time,
         DailyMean AS mean_temp_degC, DailyMin AS min_temp_degC, DailyMax AS max_temp_degC, CAST(Nobs AS DOUBLE) AS n_obs,
         CAST(NULL AS VARCHAR) AS flag, 'norwest' AS source
  FROM ({REGIONAL_DAILY_TEMPERATURES_SQL}))"""


def _combined_sql() -> str:
    return f"""
WITH {_source_products_sql()},
gauge_days AS (SELECT DISTINCT site_id, date FROM gauge),
u AS (
  SELECT * FROM gauge
  UNION ALL SELECT * FROM portal p WHERE NOT EXISTS (
    SELECT 1 FROM gauge_days g WHERE g.site_id = p.site_id AND g.date IS NOT DISTINCT FROM p.date)
  UNION ALL SELECT * FROM logger l WHERE NOT EXISTS (
    SELECT 1 FROM gauge_days g WHERE g.site_id = l.site_id AND g.date IS NOT DISTINCT FROM l.date)
  UNION ALL SELECT * FROM regional),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY site_id, date, time, mean_temp_degC, min_temp_degC, max_temp_degC
    ORDER BY list_position(['nwis_dv', 'nwis_uv', 'wqp', 'ecosheds', 'norwest'], source), source,
             sub_location NULLS FIRST, n_obs NULLS FIRST, flag NULLS FIRST) AS rn
  FROM u WHERE date > DATE '1890-01-01' AND date < DATE '2022-04-02')
SELECT site_id, sub_location, date, time, mean_temp_degC, min_temp_degC, max_temp_degC, n_obs, flag, source
FROM ranked WHERE rn = 1
"""


COMBINED_DAILY_TEMPERATURES_SQL = _combined_sql()

DAILY_OBS_BY_YEAR_SOURCE_SQL = f"""
SELECT CAST(year(date) AS INTEGER) AS year, source, COUNT(*) AS n_obs, COUNT(DISTINCT site_id) AS n_sites,
       COUNT(flag) AS n_flagged
FROM ({COMBINED_DAILY_TEMPERATURES_SQL}) GROUP BY 1, 2
"""

SITE_RECORD_SPANS_SQL = f"""
SELECT site_id, MIN(date) AS first_date, MAX(date) AS last_date, COUNT(DISTINCT date) AS n_days, COUNT(*) AS n_rows,
       array_to_string(list_sort(list_distinct(list(source))), ',') AS sources
FROM ({COMBINED_DAILY_TEMPERATURES_SQL}) GROUP BY site_id
"""

SOURCE_OVERLAP_SITE_DAYS_SQL = f"""
WITH {_source_products_sql()},
sd AS (SELECT DISTINCT site_id, date, source FROM (
  SELECT * FROM gauge UNION ALL SELECT * FROM portal UNION ALL SELECT * FROM logger UNION ALL SELECT * FROM regional))
SELECT a.source AS source_a, b.source AS source_b, COUNT(*) AS n_site_days
FROM sd a JOIN sd b ON a.site_id = b.site_id AND a.date IS NOT DISTINCT FROM b.date AND a.source < b.source
GROUP BY 1, 2
"""


def _product_summary_sql() -> str:
    from hydrotemp.plans.gauge import GAUGE_DAILY_TEMPERATURES_SQL
    from hydrotemp.plans.logger import LOGGER_DAILY_TEMPERATURES_SQL
    from hydrotemp.plans.portal import PORTAL_DAILY_TEMPERATURES_SQL
    from hydrotemp.plans.regional import REGIONAL_DAILY_TEMPERATURES_SQL
    parts = {
        "gauge_daily": f"SELECT concat('FEDG-', site_no) AS site_id FROM ({GAUGE_DAILY_TEMPERATURES_SQL})",
        "portal_daily": f"SELECT site_id FROM ({PORTAL_DAILY_TEMPERATURES_SQL})",
        "logger_daily": f"SELECT site_id FROM ({LOGGER_DAILY_TEMPERATURES_SQL})",
        "regional_daily": "SELECT concat(COALESCE(region, 'NA'), '_', COALESCE(CAST(OBSPRED_ID AS VARCHAR), 'NA')) "
                          f"AS site_id FROM ({REGIONAL_DAILY_TEMPERATURES_SQL})",
        "combined": f"SELECT site_id FROM ({COMBINED_DAILY_TEMPERATURES_SQL})",
    }
    body = " UNION ALL ".join(f"SELECT '{k}' AS product, site_id FROM ({v})" for k, v in parts.items())
    return f"""
SELECT product, COUNT(*) AS n_obs,
       COUNT(DISTINCT site_id) + MAX(CASE WHEN site_id IS NULL THEN 1 ELSE 0 END) AS n_sites
FROM ({body}) GROUP BY product
"""


DAILY_PRODUCT_SUMMARY_SQL = _product_summary_sql()
