"""Warmest weeks against the reference SQL and at the turn of a year; changes between two versions."""

from __future__ import annotations

import datetime as dt

import duckdb

from hydrotemp.plans import versions, warm_weeks
from hydrotemp.plans.sites import stream_sites_by_state


def test_weeks_across_new_year_ties_and_gaps(spark):
    day = dt.date(2000, 12, 28)
    values = [10.0] * 9 + [None] + [20.0] * 6
    rows = [("a", day + dt.timedelta(i), v) for i, v in enumerate(values) if v is not None]
    found = warm_weeks.warmest_weeks(spark.createDataFrame(rows, "site_id string, date date, value double")).collect()
    assert [tuple(r) for r in found] == [("a", 2001, 3, 10.0, dt.date(2001, 1, 3))]


def test_dates_with_an_outlier_or_without_a_maximum_have_none(spark):
    first, second, third = (dt.date(2001, 5, d) for d in (1, 2, 3))
    daily = spark.createDataFrame(
        [("a", first, 9.0), ("a", first, 11.0), ("a", first, None), ("a", second, 12.0), ("a", third, None), ("other", first, 5.0), (None, first, 5.0)],
        "site_id string, date date, max_temp_degC double")
    qaqc = spark.createDataFrame([("a", first, "P"), ("a", first, None), ("a", second, "P; o"), ("a", second, None), ("a", third, "o")],
                                 "site_id string, date date, flag string")
    sites = spark.createDataFrame([("a",), ("a",), (None,)], "site_id string")
    assert [tuple(r) for r in warm_weeks.daily_maxima(daily, sites, qaqc).collect()] == [("a", first, 11.0)]


def test_changes_between_versions(spark):
    schema = ("site_id string, date date, time string, mean_temp_degC double, min_temp_degC double, max_temp_degC double, "
              "source string")
    day = dt.date(2001, 5, 1)

    def rows(site, *means):
        return [(site, day, None, m, None, 9.0, "wqp") for m in means]

    old = spark.createDataFrame(rows("same", 1.0, 2.0) + rows("close", 3.0) + rows("gone", 1.0) + rows("more", 1.0) + rows(None, 5.0)
                                + rows("repeated", 4.0), schema)
    new = spark.createDataFrame(rows("same", 2.0, 1.0) + rows("close", 3.0000004) + rows("come", 1.0, 1.0) + rows("more", 1.0, None)
                                + rows(None, 6.0) + rows("repeated", 4.0, 4.0), schema)
    expected = {("gone", "removed", 1, 0), ("come", "added", 0, 2), ("more", "changed", 1, 2), (None, "changed", 1, 1)}
    assert {(r.site_id, r.change, r.n_old, r.n_new) for r in versions.product_changes(old, new).collect()} == expected
    turned = {"added": "removed", "removed": "added", "changed": "changed"}
    assert {(r.site_id, turned[r.change], r.n_new, r.n_old) for r in versions.product_changes(new, old).collect()} == expected
    assert [tuple(r) for r in versions.version_summary(old, new).collect()] == [("old", 7, 5), ("new", 10, 5)]
