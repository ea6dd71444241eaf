"""Date and time parsing helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hydrotemp.functions.nulls import col_of

_MICROS_PER_DAY = 86_400_000_000

# English month abbreviations, January first, used to read dates such as
# 'Jan 05 2001' out of free-text comments.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def utc_date(ts: Column | str) -> Column:
    """Calendar date in UTC of an instant, whatever the session time zone."""
    micros = F.unix_micros(col_of(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).try_cast("int"))


def parse_us_date(text: Column | str) -> Column:
    """Parse ``M/D/YYYY`` text; unparseable text gives null."""
    return F.try_to_date(F.trim(col_of(text)), "M/d/yyyy")


def _month_number(abbrev: Column) -> Column:
    idx = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), F.initcap(abbrev))
    return F.when(idx > 0, idx)


def _build_date(year: Column, month: Column, day: Column) -> Column:
    text = F.concat_ws(
        "-", F.lpad(year.cast("string"), 4, "0"), F.lpad(month.cast("string"), 2, "0"),
        F.lpad(day.cast("string"), 2, "0"),
    )
    return F.try_to_date(text, "yyyy-MM-dd")


# 'Collected: Mon D YYYY H:MM AM', blanks in any number between the parts.
_COLLECTED_DATE = r"Collected:\s+([A-Za-z]{3})\s+(\d{1,2})\s+(\d{4})"
_COLLECTED_TIME = _COLLECTED_DATE + r"\s+(\d{1,2}):(\d{2})\s*([AaPp][Mm])"


def collected_date(comment: Column | str) -> Column:
    """Collection date written in a comment as ``Collected: Mon D YYYY``."""
    c = col_of(comment)
    mon = F.regexp_extract(c, _COLLECTED_DATE, 1)
    day = F.regexp_extract(c, _COLLECTED_DATE, 2)
    year = F.regexp_extract(c, _COLLECTED_DATE, 3)
    ok = c.rlike(_COLLECTED_DATE)
    return F.when(ok, _build_date(year.try_cast("int"), _month_number(mon), day.try_cast("int")))


def collected_time(comment: Column | str) -> Column:
    """24-hour ``HH:MM:SS`` of the ``H:MM AM|PM`` that follows a collected date."""
    c = col_of(comment)
    hour = F.regexp_extract(c, _COLLECTED_TIME, 4).try_cast("int")
    minute = F.regexp_extract(c, _COLLECTED_TIME, 5).try_cast("int")
    half = F.upper(F.regexp_extract(c, _COLLECTED_TIME, 6))
    ok = c.rlike(_COLLECTED_TIME) & (hour >= 1) & (hour <= 12) & (minute <= 59)
    hour24 = F.when(half == "AM", hour % 12).otherwise(hour % 12 + 12)
    return F.when(ok, F.format_string("%02d:%02d:00", hour24, minute))
