"""Declared schemas of the landed raw tables and a loader for a data folder.

Each source lands as one Parquet table named after it (``<dir>/<name>.parquet``).
Reading with a declared schema keeps codes with leading zeros as text, fixes
numeric types up front and lets the scan prune columns and push filters.
"""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, D, DT, L, I, B, TS = (
    T.StringType(), T.DoubleType(), T.DateType(), T.LongType(), T.IntegerType(), T.BooleanType(), T.TimestampType(),
)
POINT = T.StructType([T.StructField("x", D), T.StructField("y", D)])
LINE = T.ArrayType(POINT)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


_DEPTHS = ["ActivityDepthHeight", "ActivityTopDepthHeight", "ActivityBottomDepthHeight", "ResultDepthHeight"]

SCHEMAS: dict[str, T.StructType] = {
    "wq_results": _schema(
        ("ResultIdentifier", L), ("OrganizationIdentifier", S), ("MonitoringLocationIdentifier", S),
        ("ActivityMediaName", S), ("ActivityStartDate", DT), ("ActivityEndDate", DT),
        ("ActivityStartTime_Time", S), ("ActivityStartTime_TimeZoneCode", S),
        *[p for d in _DEPTHS for p in ((f"{d}Measure_MeasureValue", D), (f"{d}Measure_MeasureUnitCode", S))],
        ("ActivityCommentText", S), ("SampleCollectionMethod_MethodIdentifier", S),
        ("SampleCollectionMethod_MethodIdentifierContext", S), ("SampleCollectionMethod_MethodName", S),
        ("CharacteristicName", S), ("ResultMeasureValue", S), ("ResultMeasure_MeasureUnitCode", S),
        ("ResultValueTypeName", S), ("PrecisionValue", D), ("StatisticalBaseCode", S),
        ("ResultCommentText", S), ("ProviderName", S),
    ),
    "wq_inventory": _schema(
        ("MonitoringLocationIdentifier", S), ("OrganizationIdentifier", S),
        ("ResolvedMonitoringLocationTypeName", S), ("StateName", S), ("CountyName", S),
        ("HUCEightDigitCode", S), ("latitude", D), ("longitude", D), ("resultCount", L),
    ),
    "wq_inventory_windows": _schema(
        ("startDateLo", DT), ("startDateHi", DT), ("MonitoringLocationIdentifier", S),
        ("OrganizationIdentifier", S),
        ("ResolvedMonitoringLocationTypeName", S), ("StateName", S), ("CountyName", S),
        ("HUCEightDigitCode", S), ("latitude", D), ("longitude", D), ("resultCount", L),
    ),
    "gauge_inventory": _schema(
        ("site_no", S), ("service", S), ("agency_cd", S), ("station_nm", S), ("site_tp_cd", S),
        ("dec_lat_va", D), ("dec_long_va", D), ("huc_cd", S), ("loc_web_ds", S), ("parm_cd", S),
        ("stat_cd", S), ("begin_date", DT), ("end_date", DT), ("count_nu", L),
    ),
    "gauge_instant": _schema(
        ("site_no", S), ("agency_cd", S), ("dateTime", TS), ("tz_cd", S), ("Wtemp_Inst", D),
        ("Wtemp_Inst_cd", S), ("Pier_Wtemp_Inst", D), ("Pier_Wtemp_Inst_cd", S),
    ),
    "logger_locations": _schema(
        ("location_id", L), ("agency_id", L), ("agency_name", S), ("agency_description", S),
        ("location_name", S), ("latitude", D), ("longitude", D),
    ),
    "logger_series": _schema(
        ("series_id", L), ("location_id", L), ("variable_id", S), ("depth_category", S), ("reviewed", B),
    ),
    "logger_values": _schema(
        ("series_id", L), ("date", DT), ("min", D), ("mean", D), ("max", D), ("n", D),
        ("flagged", B), ("comment", S),
    ),
    "regional_sites": _schema(
        ("region", S), ("OBSPRED_ID", L), ("Source", S), ("UOM", S), ("latitude", D), ("longitude", D),
    ),
    "regional_daily": _schema(
        ("region", S), ("OBSPRED_ID", L), ("NorWeST_ID", L), ("SampleDate", S), ("DailyMean", D),
        ("DailyMin", D), ("DailyMax", D), ("DailySD", D), ("DailyRange", D), ("Nobs", I), ("SampleYear", I),
    ),
    "reaches": _schema(
        ("seg_id", L), ("to_seg", L), ("seg_id_nhm", L), ("Version", S), ("shape_length", D), ("Shape", LINE),
    ),
    "state_shapes": _schema(
        ("state_id", S), ("state_name", S), ("kind", S), ("boundary", LINE),
    ),
}

# The gauge tables are wide and their sensor columns vary by file, so they are
# read with the merged schema of all files and their columns are found by name.
OPEN_SCHEMA_TABLES = {"gauge_daily_wide", "gauge_instant"}


def merged_schema(spark: SparkSession, path: str, name: str) -> T.StructType:
    """Columns of all files below ``path``; those declared for table ``name`` keep their declared type."""
    declared = {f.name: f.dataType for f in SCHEMAS[name].fields} if name in SCHEMAS else {}
    found = spark.read.option("mergeSchema", True).parquet(path).schema
    return T.StructType([T.StructField(f.name, declared.get(f.name, f.dataType)) for f in found.fields])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table; declared schema unless its columns are open-ended."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    if name in OPEN_SCHEMA_TABLES:
        return spark.read.schema(merged_schema(spark, path, name)).parquet(path)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


@dataclass(frozen=True)
class RawTables:
    """The raw inputs of the daily assembly and the network work, as DataFrames."""

    wq_results: DataFrame
    wq_inventory: DataFrame
    gauge_inventory: DataFrame
    gauge_daily_wide: DataFrame
    gauge_instant: DataFrame
    logger_locations: DataFrame
    logger_series: DataFrame
    logger_values: DataFrame
    regional_sites: DataFrame
    regional_daily: DataFrame
    reaches: DataFrame
    state_shapes: DataFrame

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str) -> "RawTables":
        return cls(**{f.name: read_table(spark, data_dir, f.name) for f in fields(cls)})

    def with_tables(self, **frames: DataFrame) -> "RawTables":
        return replace(self, **frames)
