"""Landing of the logger database: values with series, location and agency attached."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrotemp.sources.sinks import write_table
from hydrotemp.sources.tables import read_table

VALUE_COLUMNS = ["series_id", "date", "min", "mean", "max", "n", "flagged", "comment"]
LANDED_COLUMNS = VALUE_COLUMNS + ["location_id", "agency_id", "agency_name", "location_name"]


def attach_locations(values: DataFrame, series: DataFrame, locations: DataFrame) -> DataFrame:
    """Left-join each value row to its series and the series' location (with agency).

    Series and locations are dimension tables (one row per id).  They are joined with
    each other first, so the values meet one table only and, where they already lie
    together by series, are not shuffled for it.
    """
    s = series.select("series_id", "location_id")
    loc = locations.select("location_id", "agency_id", "agency_name", "agency_description", "location_name")
    return values.join(s.join(loc, "location_id", "left"), "series_id", "left")


def landed_logger_values(values: DataFrame, series: DataFrame, locations: DataFrame) -> DataFrame:
    return attach_locations(values, series, locations).select(*LANDED_COLUMNS)


def ingest_logger_database(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    """Read the three logger tables with declared schemas and write the landed table."""
    landed = landed_logger_values(
        read_table(spark, data_dir, "logger_values"),
        read_table(spark, data_dir, "logger_series"),
        read_table(spark, data_dir, "logger_locations"),
    )
    write_table(landed, out_path)
    return spark.read.parquet(out_path).select(*LANDED_COLUMNS)


def logger_site_id(agency_name: F.Column, location_name: F.Column) -> F.Column:
    """Site id ``<agency>-<location>``, with ``NA`` for a missing part."""
    return F.concat_ws("-", F.coalesce(agency_name, F.lit("NA")), F.coalesce(location_name, F.lit("NA")))
