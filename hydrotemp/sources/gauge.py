"""Reshaping of wide gauge files into long per-sensor rows.

Gauge files carry one column per sensor location and statistic, for example
``Wtemp``, ``Wtemp_Max``, ``UPPER_Wtemp_Min`` with ``_cd`` code partners, and
``Wtemp_Inst`` / ``Pier_Wtemp_Inst`` for instantaneous readings.  Columns are
discovered by name when the plan is built, so a new sensor prefix in a file is
picked up without code changes; the reshaping itself is one ``explode`` of an
array of structs, which stays inside whole-stage code generation.
"""

from __future__ import annotations

import re
import warnings
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrotemp.operators.parts import dealt

DAILY_PATTERN = re.compile(r"^(?:(?P<loc>.+)_)?Wtemp(?:_(?P<stat>Max|Min))?(?P<cd>_cd)?$")
INSTANT_PATTERN = re.compile(r"^(?:(?P<loc>.+)_)?Wtemp_Inst(?P<cd>_cd)?$")
TEMPERATURE_LIKE = re.compile(r"(?i)temp")


@dataclass
class _Sensor:
    values: dict[str, str] = field(default_factory=dict)
    codes: dict[str, str] = field(default_factory=dict)


def _discover(columns: list[str], pattern: re.Pattern, skip: set[str]) -> dict[str | None, _Sensor]:
    sensors: dict[str | None, _Sensor] = {}
    unmatched = []
    for name in columns:
        if name in skip:
            continue
        m = pattern.match(name)
        if not m:
            if TEMPERATURE_LIKE.search(name):
                unmatched.append(name)
            continue
        groups = m.groupdict()
        stat = groups.get("stat") or "Mean"
        sensor = sensors.setdefault(groups["loc"], _Sensor())
        (sensor.codes if groups["cd"] else sensor.values)[stat] = name
    if unmatched:
        warnings.warn(f"temperature-like columns match no known pattern and are ignored: {unmatched}", stacklevel=3)
    return sensors


def melt_daily(wide: DataFrame, date_col: str = "Date", parts: int = 1) -> DataFrame:
    """One row per (site_no, date, sensor location) with Mean/Max/Min and a code.

    The code is that of the first of mean, maximum and minimum with a value on
    the row.  Rows whose three values are all null are dropped; exact repeated
    input rows count once, for which the rows are dealt out by site and date into ``parts``.
    """
    sensors = _discover(wide.columns, DAILY_PATTERN, {"site_no", "agency_cd", date_col})
    structs = []
    for loc, s in sorted(sensors.items(), key=lambda kv: (kv[0] is not None, kv[0] or "")):
        if not s.values:
            continue
        def val(stat: str) -> F.Column:
            return F.col(s.values[stat]).cast("double") if stat in s.values else F.lit(None).cast("double")

        def code(stat: str) -> F.Column:
            return F.col(s.codes[stat]) if stat in s.codes else F.lit(None).cast("string")

        structs.append(F.struct(
            F.lit(loc).cast("string").alias("location_info"),
            val("Mean").alias("Mean_temperature"),
            val("Max").alias("Max_temperature"),
            val("Min").alias("Min_temperature"),
            F.when(val("Mean").isNotNull(), code("Mean")).when(val("Max").isNotNull(), code("Max"))
            .when(val("Min").isNotNull(), code("Min")).alias("cd"),
        ))
    if not structs:
        raise ValueError("no gauge temperature columns found")
    return (
        dealt(wide, parts, "site_no", date_col).distinct()
        .select("site_no", F.col(date_col).cast("date").alias("Date"), F.explode(F.array(*structs)).alias("m"))
        .select("site_no", "Date", "m.*")
        .where(F.coalesce("Mean_temperature", "Max_temperature", "Min_temperature").isNotNull())
    )


def melt_instant(readings: DataFrame, time_col: str = "dateTime", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per (site_no, instant, sensor location) with the reading and its code, ``NA`` for a reading without one.

    The columns in ``keep`` stay.
    """
    sensors = _discover(readings.columns, INSTANT_PATTERN, {"site_no", "agency_cd", time_col, "tz_cd", *keep})
    structs = []
    for loc, s in sorted(sensors.items(), key=lambda kv: (kv[0] is not None, kv[0] or "")):
        if "Mean" not in s.values:
            continue
        code = F.col(s.codes["Mean"]) if "Mean" in s.codes else F.lit(None).cast("string")
        structs.append(F.struct(
            F.lit(loc).cast("string").alias("location_info"),
            F.col(s.values["Mean"]).cast("double").alias("temperature"),
            F.when(F.col(s.values["Mean"]).isNotNull(), F.coalesce(code, F.lit("NA"))).otherwise(code).alias("cd"),
        ))
    if not structs:
        raise ValueError("no instantaneous temperature columns found")
    return readings.select("site_no", time_col, *keep, F.explode(F.array(*structs)).alias("m")).select(
        "site_no", time_col, *keep, "m.*"
    )
