"""Busy sites are shared among tasks, and readings land in few files."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from hydrotemp.plans import gauge, portal
from hydrotemp.streaming.instant import land_readings


@pytest.fixture
def long_lists(spark):
    """Lists count as too long to broadcast, and small partitions stay apart."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_results_of_one_site_are_shared_among_tasks(spark, long_lists):
    results = spark.range(400).select(
        F.col("id").alias("result_id"), F.when(F.col("id") < 390, "busy").otherwise("lake").alias("site_id"),
        F.date_add(F.lit("2001-01-01").cast("date"), F.col("id").cast("int")).alias("start_date"),
        F.lit("Temperature, water").alias("characteristic"))
    inventory = spark.createDataFrame(
        [("busy", "Stream"), ("busy", "Spring"), ("lake", "Lake")],
        "MonitoringLocationIdentifier string, ResolvedMonitoringLocationTypeName string")
    per_task = portal.stream_results(results, inventory).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in per_task) == 390
    assert max(r["count"] for r in per_task) < 200


def test_a_month_lands_in_one_file(spark, long_lists, tmp_path):
    start = dt.datetime(2020, 1, 1, 12)
    readings = spark.createDataFrame([(f"{i % 9}", start + dt.timedelta(days=i), float(i)) for i in range(60)],
                                     "site_no string, dateTime timestamp, Wtemp_Inst double")
    landed, months = land_readings(readings, 0, str(tmp_path / "readings"))
    assert landed.count() == 60 and sorted(months) == ["m2020-01", "m2020-02"]
    files = [p.parent.name for p in Path(tmp_path).rglob("*.parquet") if p.is_file()]
    assert sorted(files) == ["obs_month=m2020-01", "obs_month=m2020-02"]


def test_readings_are_shuffled_before_they_become_a_row_per_sensor(spark):
    readings = spark.createDataFrame(
        [("1", dt.datetime(2020, 1, 1, 12), 5.0, 6.0)] * 2,
        "site_no string, dateTime timestamp, Wtemp_Inst double, Pier_Wtemp_Inst double")
    daily = gauge.daily_from_instant(readings)
    assert sorted((r.location_info or "", r.Mean_temperature, r.n_obs) for r in daily.collect()) == [("", 5.0, 1), ("Pier", 6.0, 1)]
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        gauge.daily_from_instant(readings).explain()
    # A plan lists its last step first.
    assert plan.getvalue().index("Generate") < plan.getvalue().index("Exchange")
