"""Temperature units, screening limits and quality-code flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hydrotemp.functions.nulls import col_of

# Coarse screen applied to every daily statistic, in degrees Celsius: values must
# lie strictly between these limits.
LOW_LIMIT_C = -0.5
HIGH_LIMIT_C = 35.0

# A logger series whose daily mean ever reaches this value was recorded in
# degrees Fahrenheit.
FAHRENHEIT_SERIES_MEAN = 45.0

# Gauge quality-code words carried into the daily flag, in the order they are
# looked for: dry, equipment, ice, maintenance, pump, backwater, flood, test,
# zero flow.
GAUGE_CODE_WORDS = ["Dry", "Eqp", "Ice", "Mnt", "Pmp", "Bkw", "Fld", "Tst", "Zfl"]

# Suffix appended to a flag when the outlier check fires.
OUTLIER_FLAG = "o"


def f_to_c(c: Column | str) -> Column:
    """Fahrenheit to Celsius."""
    return (col_of(c) - F.lit(32.0)) * F.lit(5.0 / 9.0)


def gauge_quality_flag(cd: Column | str) -> Column:
    """Daily flag from a gauge code text.

    ``P`` (provisional) when the code contains a capital P anywhere, then the
    first code word found in the text, joined with ``'; '``; null when empty.
    """
    cd = col_of(cd)
    provisional = F.when(cd.contains("P"), F.lit("P"))
    word = F.nullif(F.regexp_extract(cd, "(" + "|".join(GAUGE_CODE_WORDS) + ")", 1), F.lit(""))
    return F.nullif(F.concat_ws("; ", provisional, word), F.lit(""))


def append_flag(flag: Column | str, fire: Column, suffix: str = OUTLIER_FLAG) -> Column:
    """Add ``suffix`` to an existing flag (``'; '`` separated) when ``fire`` is true."""
    flag = col_of(flag)
    return (
        F.when(F.coalesce(fire, F.lit(False)) & flag.isNull(), F.lit(suffix))
        .when(F.coalesce(fire, F.lit(False)), F.concat(flag, F.lit("; " + suffix)))
        .otherwise(flag)
    )


def has_outlier_part(flag: Column | str) -> Column:
    """True when the flag carries the outlier mark as its own part."""
    flag = col_of(flag)
    return F.coalesce((flag == OUTLIER_FLAG) | flag.endswith("; " + OUTLIER_FLAG), F.lit(False))
