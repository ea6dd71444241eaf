"""Parts that grow in number with the rows, so that no task sorts more of them on larger tables."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hydrotemp.operators import parts, spatial
from hydrotemp.plans import combined, logger, portal, reach_daily, regional, sites, versions, warm_weeks
from hydrotemp.sources.portal import typed_results
from hydrotemp.sources.tables import SCHEMAS
from hydrotemp.streaming import instant


def daily_rows(spark, n: int):
    row = {"site_id": F.concat(F.lit("s"), F.col("id") % 1000), "date": F.lit("2020-01-01").cast("date"), "source": F.lit("wqp"),
           "mean_temp_degC": F.col("id").cast("double")}
    types = {"min_temp_degC": "double", "max_temp_degC": "double", "n_obs": "double"}
    return spark.range(n).select(*[
        row.get(c, F.lit(None).cast(types.get(c, "string"))).alias(c) for c in combined.DAILY_COLUMNS])


def test_no_part_of_the_daily_rows_holds_much_more_than_its_share(spark, monkeypatch):
    monkeypatch.setattr(parts, "ROWS_PER_PART", 500)
    rows = daily_rows(spark, 20_000)
    found = combined.combine_union(rows, parts.part_count(rows)).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in found) == 20_000
    assert max(r["count"] for r in found) <= 3 * 500


def test_a_regional_row_stays_when_its_equal_portal_row_yields_to_the_gauge(spark):
    def row(source: str, mean: float):
        return ("a", None, None, mean, None, None, None, None, source)

    schema = "site_id string, sub_location string, time string, mean_temp_degC double, min_temp_degC double, " \
             "max_temp_degC double, n_obs double, flag string, source string"
    rows = spark.createDataFrame([row("nwis_uv", 1.0), row("wqp", 2.0), row("norwest", 2.0), row("norwest", 2.0), row("ecosheds", 3.0),
                                  row("wqp", 1.0)], schema).withColumn("date", F.lit("2020-01-01").cast("date"))
    found = combined.combine_union(rows.select(*combined.DAILY_COLUMNS), 1).select("mean_temp_degC", "source").collect()
    assert sorted(map(tuple, found)) == [(1.0, "nwis_uv"), (2.0, "norwest")]


@pytest.fixture
def long_site_list(spark, monkeypatch):
    """Small parts, and a list of sites that counts as too long to broadcast."""
    monkeypatch.setattr(parts, "ROWS_PER_PART", 500)
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield spark.range(1000).select(F.concat(F.lit("s"), "id").alias("MonitoringLocationIdentifier"),
                                   F.lit("Stream").alias("ResolvedMonitoringLocationTypeName"))
    spark.conf.set(name, before)


def table_rows(spark, name: str, n: int, **row):
    return spark.range(n).select(*[row.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in SCHEMAS[name]])


def shuffles(rows) -> list[str]:
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        rows.explain()
    return [line for line in plan.getvalue().splitlines() if "Exchange hashpartitioning" in line]


def portal_rows(spark, n: int):
    row = {"ResultIdentifier": F.col("id"), "MonitoringLocationIdentifier": F.concat(F.lit("s"), F.col("id") % 1000),
           "ActivityStartDate": F.date_add(F.lit("2001-01-01").cast("date"), (F.col("id") / 1000).cast("int")),
           "ActivityMediaName": F.lit("Water"), "ResultMeasureValue": F.lit("9.5"), "ResultMeasure_MeasureUnitCode": F.lit("deg C")}
    return spark.range(n).select(*[row.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in SCHEMAS["wq_results"]])


def assert_shared(rows, n: int):
    found = rows.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in found) == n
    assert max(r["count"] for r in found) <= 3 * 500


def test_tagged_results_stay_in_their_parts_where_they_meet_the_sites(spark, long_site_list):
    assert_shared(portal.tagged_results(typed_results(portal_rows(spark, 20_000)), long_site_list), 20_000)


def test_stream_results_stay_in_their_parts_where_they_meet_the_sites(spark, long_site_list):
    results = typed_results(portal_rows(spark, 20_000), columns=["site_id", "start_date", "characteristic"])
    assert_shared(portal.stream_results(results, long_site_list), 20_000)


def test_site_days_are_grouped_in_parts_of_their_share(spark, long_site_list):
    raw = portal_rows(spark, 20_000)
    days = portal.stream_site_days(raw, long_site_list, parts.part_count(raw))
    assert_shared(days, 20_000)
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        days.explain()
    # Readings are dealt out by site and date alone; a shuffle of the grouping would have its own sizes.
    assert not [line for line in plan.getvalue().splitlines() if "Exchange" in line and "stat_based" in line]


def test_unscreened_site_days_are_grouped_in_parts_of_their_share(spark, long_site_list):
    raw = portal_rows(spark, 20_000)
    resolved = portal.resolved_results(typed_results(raw, keep_depths=True), long_site_list)
    assert_shared(portal.unscreened_daily(resolved, parts.part_count(raw)), 20_000)


def test_logger_values_are_grouped_in_parts_of_their_share(spark, long_site_list):
    day = F.date_add(F.lit("2001-01-01").cast("date"), (F.col("id") / 1000).cast("int"))
    values = table_rows(spark, "logger_values", 20_000, series_id=F.col("id") % 1000, date=day, mean=F.lit(9.5), min=F.lit(9.0), max=F.lit(10.0))
    series = table_rows(spark, "logger_series", 1000, series_id=F.col("id"), location_id=F.col("id"))
    places = table_rows(spark, "logger_locations", 1000, location_id=F.col("id"))
    assert_shared(logger.logger_daily(values, series, places, parts=parts.part_count(values)), 20_000)


def test_regional_rows_are_grouped_in_parts_of_their_share(spark, long_site_list):
    typed = {"region": F.concat(F.lit("r"), F.col("id") % 2), "OBSPRED_ID": F.col("id") % 1000, "NorWeST_ID": F.col("id") % 1000,
             "DailyMean": (F.col("id") % 19).cast("double")}
    day = F.date_add(F.lit("2001-01-01").cast("date"), (F.col("id") / 100).cast("int"))
    daily = table_rows(spark, "regional_daily", 20_000, **typed, SampleDate=day).withColumn("SampleDate", F.to_date("SampleDate"))
    places = table_rows(spark, "regional_sites", 1000, region=F.concat(F.lit("r"), F.col("id") % 2), OBSPRED_ID=F.col("id"), UOM=F.when(F.col("id") % 3 > 0, "C"),
                        Source=F.lit("s"))
    assert_shared(regional.regional_daily(daily, places, parts.part_count(daily)), 20_000)


def test_days_of_a_reach_are_averaged_where_the_rows_of_a_site_lie(spark, long_site_list):
    matches = spark.range(1000).select(F.concat(F.lit("s"), "id").alias("site_id"), F.col("id").alias("seg_id_reassign"))
    found = shuffles(reach_daily.reach_daily(daily_rows(spark, 100), matches, 2))
    assert len(found) == 3 and not [line for line in found if "site_id" in line and "date" in line]


def test_line_pieces_meet_the_points_in_parts_of_their_share(spark, long_site_list):
    x = F.col("id") * 100.0
    lines = spark.range(1000).select("id", F.array(*[F.struct((x + d).alias("x"), F.lit(0.0).alias("y")) for d in (0, 100)]).alias("line"))
    points = spark.range(1000).select(F.col("id").alias("point"), (x + 50).alias("px"), F.lit(30.0).alias("py"))
    found = spatial.nearest_line(points, "point", lines, "id", "line", 500.0)
    assert [line for line in shuffles(found) if "cx" in line and "REPARTITION_BY_NUM" in line]
    assert {(r.point, r.id, r.distance) for r in found.collect()} == {(i, i, 30.0) for i in range(1000)}


def test_highest_maxima_are_found_in_parts_of_their_share(spark, long_site_list):
    day = F.date_add(F.lit("2001-01-01").cast("date"), (F.row_number().over(Window.partitionBy("site_id").orderBy("mean_temp_degC"))))
    daily = daily_rows(spark, 20_000).withColumns({"date": day, "max_temp_degC": F.lit(9.5)})
    places = long_site_list.select(F.col("MonitoringLocationIdentifier").alias("site_id"))
    assert_shared(warm_weeks.daily_maxima(daily, places, daily, parts.part_count(daily)), 20_000)


def test_versions_are_compared_where_the_rows_of_a_site_day_lie(spark):
    rows = daily_rows(spark, 100)
    found = shuffles(versions.product_changes(rows, rows))
    assert len(found) == 1 and "row#" not in found[0]


def test_sites_are_compared_with_the_states_in_several_tasks(spark):
    places = spark.range(1000).select(F.concat(F.lit("s"), "id").alias("site_id"), F.lit("ST").alias("site_type"), F.lit(40.0).alias("latitude"),
                                      F.lit(-105.0).alias("longitude"), F.lit("wqp").alias("source"), F.lit("o").alias("original_source"))
    square = [(-110.0, 35.0), (-100.0, 35.0), (-100.0, 45.0), (-110.0, 45.0), (-110.0, 35.0)]
    shapes = spark.createDataFrame([("CO", "c", "mainland", square)], SCHEMAS["state_shapes"])
    found = sites.state_assignment(places, shapes).groupBy(F.spark_partition_id()).count().collect()
    assert len(found) > 1 and sum(r["count"] for r in found) == 1000


def test_a_month_of_many_readings_lands_in_several_files(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(parts, "ROWS_PER_PART", 500)
    time = F.timestamp_seconds(F.lit(1_600_000_000) + F.col("id"))
    batch = table_rows(spark, "gauge_instant", 5000, site_no=F.col("id") % 10, dateTime=time, Wtemp_Inst=F.lit(9.5))
    landed, months = instant.land_readings(batch, 0, str(tmp_path / "readings"))
    found = landed.groupBy(F.input_file_name()).count().collect()
    assert len(months) == 1 and sum(r["count"] for r in found) == 5000
    assert max(r["count"] for r in found) <= 3 * 500
