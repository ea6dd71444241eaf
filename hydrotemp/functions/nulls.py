"""Null-aware predicates and text helpers.

Field observations are full of missing values, and the cleaning rules treat
a missing value in a set test or a pattern test as "no match", never as
"unknown" (which SQL would give, and a filter would then drop).  These
helpers spell those semantics out as Spark column expressions:

* ``not_in`` / ``not_matching`` keep rows whose value is null (a missing site
  type is not an unwanted site type);
* ``in_range_or_null`` keeps nulls, ``in_range_strict`` drops them;
* ``text_or_na`` writes the literal ``NA`` for a missing id part, so two
  missing parts still form a stable id.
"""

from __future__ import annotations

from functools import reduce
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def not_in(c: Column | str, values: Iterable[str]) -> Column:
    """True unless the value is one of ``values``; null counts as not in the list."""
    return ~F.coalesce(col_of(c).isin(list(values)), F.lit(False))


def is_in(c: Column | str, values: Iterable[str]) -> Column:
    """True when the value is one of ``values``; null is never in the list."""
    return F.coalesce(col_of(c).isin(list(values)), F.lit(False))


def matches(c: Column | str, pattern: str) -> Column:
    """Regular-expression test that is False (not null) for a null value."""
    return F.coalesce(col_of(c).rlike(pattern), F.lit(False))


def not_matching(c: Column | str, pattern: str) -> Column:
    """Negated regular-expression test that keeps null values."""
    return ~matches(c, pattern)


def contains_any_case(c: Column | str, text: str) -> Column:
    """Case-insensitive substring test, False for null."""
    return F.coalesce(F.lower(col_of(c)).contains(text.lower()), F.lit(False))


def text_or_na(c: Column | str) -> Column:
    return F.coalesce(col_of(c).cast("string"), F.lit("NA"))


def paste(*parts: Column | str, sep: str = "") -> Column:
    """Concatenate parts as text, writing ``NA`` for a null part."""
    return F.concat_ws(sep, *[text_or_na(p) for p in parts])


def in_range_or_null(cols: Iterable[Column | str], lo: float, hi: float) -> Column:
    """Every column strictly inside (lo, hi) or null."""
    tests = [((col_of(c) > lo) & (col_of(c) < hi)) | col_of(c).isNull() for c in cols]
    return reduce(lambda a, b: a & b, tests)


def in_range_strict(cols: Iterable[Column | str], lo: float, hi: float) -> Column:
    """Every column strictly inside (lo, hi); a null value fails the test."""
    tests = [F.coalesce((col_of(c) > lo) & (col_of(c) < hi), F.lit(False)) for c in cols]
    return reduce(lambda a, b: a & b, tests)


def all_null(*cols: Column | str) -> Column:
    return F.coalesce(*[col_of(c) for c in cols]).isNull()


def strict_mean(c: Column | str) -> Column:
    """Group mean that is null as soon as one value of the group is null."""
    c = col_of(c)
    return F.when(F.count(c) == F.count(F.lit(1)), F.avg(c))


def strict_min(c: Column | str) -> Column:
    c = col_of(c)
    return F.when(F.count(c) == F.count(F.lit(1)), F.min(c))


def strict_max(c: Column | str) -> Column:
    c = col_of(c)
    return F.when(F.count(c) == F.count(F.lit(1)), F.max(c))


def distinct_with_null(c: Column | str) -> Column:
    """Distinct count in which a null value counts as one more value."""
    c = col_of(c)
    return F.count_distinct(c) + F.max(F.when(c.isNull(), 1).otherwise(0))
