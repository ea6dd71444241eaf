"""Landing of raw water-quality portal results as one typed results table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hydrotemp.operators.parts import dealt, part_count
from hydrotemp.sources.files import read_portal_results
from hydrotemp.sources.sinks import write_table
from hydrotemp.sources.tables import read_table

log = logging.getLogger(__name__)

# Parts that the results of one site are dealt into, by their start date.
SITE_PARTS = 16

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.
DECIMAL_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"

DEPTH_COLUMNS = [
    ("ActivityDepthHeightMeasure_MeasureValue", "ActivityDepthHeightMeasure_MeasureUnitCode"),
    ("ResultDepthHeightMeasure_MeasureValue", "ResultDepthHeightMeasure_MeasureUnitCode"),
    ("ActivityTopDepthHeightMeasure_MeasureValue", "ActivityTopDepthHeightMeasure_MeasureUnitCode"),
    ("ActivityBottomDepthHeightMeasure_MeasureValue", "ActivityBottomDepthHeightMeasure_MeasureUnitCode"),
]

RESULT_COLUMNS = [
    "result_id", "site_id", "org_id", "start_date", "end_date", "start_time", "media", "characteristic",
    "value", "unit", "value_type", "stat_code", "comment",
]


def parse_decimal(text) -> F.Column:
    """Trimmed decimal text as a double; null for null, blank or non-numeric text."""
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(trimmed.rlike(DECIMAL_TEXT), trimmed.try_cast("double"))


def typed_results(raw: DataFrame, keep_depths: bool = False, keep_text: bool = False,
                  columns: list[str] | None = None) -> DataFrame:
    """One typed row per distinct result id, with its ``site_part``.

    ``keep_depths`` carries the four depth value/unit pairs along for the
    depth-aware daily products.  ``columns`` names the ones a job needs besides
    the id, with the site and the start date among them; copies are equal in all
    columns, so fewer of them give the same rows and the scan and the shuffle
    leave the others out.
    """
    typed = typed_rows(raw, keep_depths, keep_text)
    return without_copies(typed.select("result_id", *columns) if columns else typed, part_count(raw))


def without_copies(rows: DataFrame, parts: int) -> DataFrame:
    """Each result once: rows that share a result id are exact copies from overlapping pulls.

    Few results have copies, so the rows are dealt out by site and ``site_part`` first: no task
    holds all results of its file or of a busy site.  The part stays as a column, by which
    later steps per site-day or with a list of sites need no further shuffle.  Every column is
    a grouping key, so later filters still reach the scan.
    """
    return dealt(with_site_part(rows), parts, "site_id", "site_part").distinct()


def with_site_part(rows: DataFrame) -> DataFrame:
    """Add ``site_part``, the part of its site that a result belongs to; a start date's results share it."""
    return rows.withColumn("site_part", F.pmod(F.hash("start_date"), F.lit(SITE_PARTS)))


def typed_rows(raw: DataFrame, keep_depths: bool = False, keep_text: bool = False) -> DataFrame:
    """The landed rows under their typed columns, copies included."""
    cols = [
        F.col("ResultIdentifier").alias("result_id"),
        F.col("MonitoringLocationIdentifier").alias("site_id"),
        F.col("OrganizationIdentifier").alias("org_id"),
        F.col("ActivityStartDate").alias("start_date"),
        F.col("ActivityEndDate").alias("end_date"),
        F.col("ActivityStartTime_Time").alias("start_time"),
        F.col("ActivityMediaName").alias("media"),
        F.col("CharacteristicName").alias("characteristic"),
        parse_decimal(F.col("ResultMeasureValue")).alias("value"),
        F.col("ResultMeasure_MeasureUnitCode").alias("unit"),
        F.col("ResultValueTypeName").alias("value_type"),
        F.col("StatisticalBaseCode").alias("stat_code"),
        F.col("ResultCommentText").alias("comment"),
    ]
    if keep_depths:
        cols += [F.col(c) for pair in DEPTH_COLUMNS for c in pair]
    if keep_text:
        cols.append(F.col("ResultMeasureValue").alias("value_text"))
    return raw.select(*cols)


def numeric_results(results: DataFrame) -> DataFrame:
    """Landed results whose value is a number, as a double; all other rows go, repeated ones stay."""
    return results.withColumn("ResultMeasureValue", parse_decimal(F.col("ResultMeasureValue"))).where(
        F.col("ResultMeasureValue").isNotNull())


def combine_portal_downloads(spark: SparkSession, paths: str | list[str], out_path: str) -> DataFrame:
    """Write the portal's text files, whatever their headers, as one typed table of numeric results."""
    write_table(numeric_results(read_portal_results(spark, paths)), out_path)
    return spark.read.parquet(out_path)


def unparsed_value_count(raw: DataFrame) -> F.Column:
    """Aggregate: results whose value text is present but not a number."""
    text = F.col("ResultMeasureValue")
    return F.count(F.when(text.isNotNull() & parse_decimal(text).isNull(), 1))


def ingest_portal_results(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    """Land the portal results table and report values that did not parse.

    Reads with the declared schema, writes the typed table to ``out_path`` and
    logs how many rows carried a value text that is not a number (blank text
    counts too).  The report comes from an observation on the write itself, so
    the data is scanned once.
    """
    typed = typed_results(read_table(spark, data_dir, "wq_results"), keep_text=True)
    obs = Observation("portal_ingest")
    unparsed = F.col("value_text").isNotNull() & F.col("value").isNull()
    observed = typed.observe(
        obs, F.count(F.lit(1)).alias("rows"), F.count(F.when(unparsed, 1)).alias("unparsed_values")
    ).drop("value_text", "site_part")
    write_table(observed, out_path)
    metrics = obs.get
    log.info("portal results landed: %s rows, %s value texts did not parse", metrics["rows"], metrics["unparsed_values"])
    return spark.read.parquet(out_path)


def unparsed_values_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: results whose value text is present but did not parse, by distinct result."""
    raw = read_table(spark, data_dir, "wq_results").distinct()
    return raw.agg(F.count(F.lit(1)).alias("rows"), unparsed_value_count(raw).alias("unparsed_values"))
