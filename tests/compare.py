"""Row-multiset comparison of Spark and DuckDB results, tolerant to float rounding."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows_of(records, columns, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(r[c], digits) for c in columns) for r in records)


def assert_same_rows(spark_df, duck_rel, digits: int = 6) -> None:
    columns = spark_df.columns
    duck_cols = duck_rel.columns
    assert [c.lower() for c in duck_cols] == [c.lower() for c in columns], (duck_cols, columns)
    left = rows_of([r.asDict() for r in spark_df.collect()], columns, digits)
    right_rows = [dict(zip(columns, row)) for row in duck_rel.fetchall()]
    right = rows_of(right_rows, columns, digits)
    only_spark = left - right
    only_duck = right - left
    assert not only_spark and not only_duck, (
        f"{sum(only_spark.values())} rows only in Spark, e.g. {list(only_spark)[:3]}; "
        f"{sum(only_duck.values())} rows only in DuckDB, e.g. {list(only_duck)[:3]}"
    )
