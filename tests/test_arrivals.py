"""Deliveries that differ from earlier ones: new sensors, later pulls, other headers, stopped merges."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hydrotemp.functions.geometry import point_line_distance
from hydrotemp.plans import combined, completeness, inventory, reach_daily
from hydrotemp.session import fresh_table_path
from hydrotemp.sources.gauge import melt_daily, melt_instant
from hydrotemp.sources.regional import ID_SPELLINGS, coalesce_aliases
from hydrotemp.sources.tables import read_table
from hydrotemp.streaming import instant


def test_new_sensor_columns_are_kept(spark, tmp_path):
    day = "'0101' AS site_no, 'A' AS agency_cd, DATE'2020-05-01' AS Date"
    spark.sql(f"SELECT {day}, 9.5D AS Wtemp").coalesce(1).write.parquet(f"{tmp_path}/gauge_daily_wide.parquet")
    spark.sql(f"SELECT {day}, 4.5D AS MIDDLE_Wtemp").coalesce(1).write.mode("append").parquet(
        f"{tmp_path}/gauge_daily_wide.parquet")
    rows = melt_daily(read_table(spark, str(tmp_path), "gauge_daily_wide")).collect()
    assert {(r.location_info, r.Mean_temperature) for r in rows} == {(None, 9.5), ("MIDDLE", 4.5)}

    at = "'0101' AS site_no, 'A' AS agency_cd, TIMESTAMP_NTZ'2020-05-01 01:00:00' AS dateTime, 'UTC' AS tz_cd"
    spark.sql(f"SELECT {at}, 3.5D AS Upper_Wtemp_Inst").write.parquet(f"{tmp_path}/gauge_instant.parquet")
    rows = melt_instant(read_table(spark, str(tmp_path), "gauge_instant")).collect()
    assert [(r.location_info, r.temperature) for r in rows] == [("Upper", 3.5)]


def test_unknown_temperature_column_warns(spark):
    wide = spark.sql("SELECT '1' AS site_no, DATE'2020-05-01' AS Date, 1D AS Wtemp, 2D AS AirTemperature")
    with pytest.warns(UserWarning, match="AirTemperature"):
        melt_daily(wide)


def test_last_pull_bounds_the_dates(spark):
    df = spark.createDataFrame([(dt.date(2023, 6, 1),)], "date date")
    assert df.where(combined.date_window()).count() == 0
    assert df.where(combined.date_window("2023-06-01")).count() == 1


def test_more_than_9999_large_sites_get_their_own_batch(spark):
    sites = spark.range(10_050).select(
        F.lit("dv").alias("service"), F.col("id").cast("string").alias("site_no"), F.lit("00003").alias("stat_cd"),
        F.lit(dt.date(2000, 1, 1)).alias("begin_date"), F.lit(dt.date(2001, 1, 1)).alias("end_date"),
        F.lit(10_000_000).cast("long").alias("count_nu"))
    assert inventory.gauge_batches(sites).select("task_id").distinct().count() == 10_050


def test_two_spellings_of_one_column_merge(spark):
    df = spark.createDataFrame([(1, None, 5), (2, 8, None)], "k int, NorWeST_ID long, NorWest_ID long")
    assert sorted((r.k, r[1]) for r in coalesce_aliases(df, "NorWeST_ID", ID_SPELLINGS).collect()) == [(1, 5), (2, 8)]


def test_line_of_one_vertex_is_a_point(spark):
    df = spark.sql("SELECT array(named_struct('x', 3D, 'y', 4D)) AS line")
    assert df.select(point_line_distance(F.lit(0.0), F.lit(0.0), "line")).first()[0] == 5.0


def test_very_late_readings_change_their_day(spark):
    source, table, check = (fresh_table_path(spark, n) for n in ("readings", "daily", "check"))

    def land(rows):
        spark.createDataFrame(rows, "site_no string, agency_cd string, dateTime timestamp_ntz, tz_cd string, Wtemp_Inst double") \
            .coalesce(1).write.mode("append").parquet(source)
        instant.run_instant_daily(spark, source, table, check)

    land([("1", "A", dt.datetime(2020, 1, 1, 1), "UTC", 2.0), ("1", "A", dt.datetime(2021, 1, 1, 1), "UTC", 9.0)])
    land([("1", "A", dt.datetime(2020, 1, 1, 2), "UTC", 4.0), ("1", "A", dt.datetime(2020, 1, 1, 1), "UTC", 2.0)])
    days = {r.Date.year: (r.Mean_temperature, r.n_obs) for r in instant.daily_table(spark, table).collect()}
    assert days == {2020: (3.0, 2), 2021: (9.0, 1)}


def test_reach_mean_counts_every_site_once(spark):
    day = dt.date(2020, 1, 1)
    qc = spark.createDataFrame(
        [("a", day, 1.0, None, None, None), ("a", day, 3.0, 0.5, 4.0, "P"), ("b", day, 8.0, None, None, None),
         ("b", day, 30.0, 1.0, 40.0, "P; o"), ("c", day, 5.0, None, None, None)],
        "site_id string, date date, mean_temp_degC double, min_temp_degC double, max_temp_degC double, flag string")
    matches = spark.createDataFrame([("a", 1), ("b", 1), ("c", None)], "site_id string, seg_id_reassign long")
    (r,) = reach_daily.reach_daily(qc, matches).collect()
    assert (r.seg_id, r.mean_temp_degC, r.min_temp_degC, r.max_temp_degC, r.n_sites) == (1, 5.0, 0.5, 4.0, 2)


def test_completeness_counts_distinct_records(spark, sf0001):
    rows = completeness.pull_completeness_table(spark, sf0001).collect()
    assert rows and all(r.missing == max(r.expected - r.received, 0) and r.expected > 0 for r in rows)
    results = read_table(spark, sf0001, "wq_results")
    site = next(r for r in rows if r.service == "portal" and r.received)
    own = results.where(F.col("MonitoringLocationIdentifier") == site.site_id)
    assert own.select("ResultIdentifier").distinct().count() == site.received
