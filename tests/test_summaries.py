"""Values of the review tables and outlier summaries, on small rows with known answers."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from hydrotemp.plans import gauge, inventory, landing, logger, network, portal

MATCHES = ("site_id string, seg_id_orig_match long, seg_id_reassign long, offset double, up_dist double, "
           "down_dist double, down_up_ratio double")


@pytest.fixture(scope="module")
def matches(spark):
    return spark.createDataFrame([
        ("a", 1, 1, 0.0, 50.0, 950.0, 19.0), ("b", 1, 1, 9.9, 99.0, 100.0, 1.01), ("c", 2, 3, 10.0, 250.0, 0.0, 0.0),
        ("d", 4, 4, 25.0, None, None, None),
    ], MATCHES)


@pytest.fixture(scope="module")
def reaches(spark):
    """1 and 2 flow into 3, which ends; 4 stands alone."""
    def line(*points):
        return [{"x": float(x), "y": float(y)} for x, y in points]

    return spark.createDataFrame([
        (1, 3, 999.0, line((0, 0), (1000, 0))), (2, 3, 1500.0, line((5000, 5000), (1000, 0))),
        (3, 0, 2000.0, line((1000, 0), (60000, 0))), (4, 0, 1000.0, line((0, 30000), (0, 40000))),
        (5, 0, 90000.0, line((-60000, 3000), (60000, 3000))),
    ], "seg_id long, to_seg long, shape_length double, Shape array<struct<x: double, y: double>>")


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_offset_histogram(matches):
    assert rows(network.offset_histogram(matches)) == [(0.0, 2), (10.0, 1), (20.0, 1)]


def test_site_count_quartiles(spark):
    counts = spark.createDataFrame([(1, 10), (2, 1), (3, 3), (4, 2)], "seg_id long, n_sites long")
    assert rows(network.site_count_quartiles(counts)) == [(1.0, 1.75, 2.5, 4.75, 10.0)]


def test_distance_bins(matches, reaches):
    """Distances that are null are left out; the length is that of the reach first matched."""
    assert rows(network.distance_bins(matches, reaches)) == [
        ("down", 0, 1, 1), ("down", 0, 9, 1), ("down", 1, 0, 1), ("up", 0, 0, 2), ("up", 1, 2, 1)]


def test_headwater_sites(matches, reaches):
    assert rows(network.headwater_sites(matches, reaches)) == [("a", 1), ("b", 1), ("d", 4)]


def test_sampled_reaches_come_with_all_their_sites(matches):
    sites_of = {1: {"a", "b"}, 3: {"c"}, 4: {"d"}}
    drawn = rows(network.sample_reaches(matches, n=2))
    chosen = {seg for _, seg in drawn}
    assert len(chosen) == 2 and {site for site, _ in drawn} == set().union(*(sites_of[s] for s in chosen))
    assert drawn == rows(network.sample_reaches(matches, n=2))
    assert len({tuple(rows(network.sample_reaches(matches, n=1, seed=s))) for s in range(12)}) > 1
    assert len(rows(network.sample_reaches(matches, n=9))) == 4


def test_reaches_near_a_reach(reaches):
    """Reach 5 crosses the box without a vertex in it; 4 lies 30 km north, beyond the tenth of a degree."""
    near = network.reaches_near_reach(reaches, seg_id=1)
    assert rows(near) == [(1, 3, 999.0), (2, 3, 1500.0), (3, 0, 2000.0), (5, 0, 90000.0)]
    assert rows(network.reaches_near_reach(reaches, seg_id=77)) == []


def test_reach_direction_of_outlets(reaches):
    """Upstream is the end away from the next reach, or for an outlet the end where others flow in."""
    got = {r.seg_id: r.which_end_up for r in network.reach_direction(reaches).collect()}
    assert got == {1: "start", 2: "start", 3: "start", 4: None, 5: None}


def test_crosswalk_keeps_unmatched_sites(spark, matches):
    sites = spark.createDataFrame(
        [("a", "Stream", "x", "CO"), ("a", "Stream", "x", "UT"), ("c", "Spring", "y", "CO"), ("z", "ST-CA", "y", "CO")],
        "site_id string, site_type string, source string, state_id string",
    ).selectExpr("*", "40.0D latitude", "-105.0D longitude", "'o' original_source")
    got = rows(network.crosswalk(sites, matches).select("site_id", "site_type", "state_id", "seg_id_reassign"))
    assert got == [("a", "ST", "CO", 1), ("a", "ST", "UT", 1), ("c", "SP", "CO", 3), ("z", "ST-CA", "CO", None)]


@pytest.fixture(scope="module")
def flagged(spark):
    """Five rows in two peer groups; an ``o`` counts only as a part of its own."""
    return spark.createDataFrame([
        ("s1", "u", "ST", 1, 1, 1, "o"), ("s1", "u", "ST", 1, 1, 1, None), ("s2", "u", "ST", 1, 1, 1, "e; o"),
        ("s2", "u", "ST", 1, 1, 1, "ef"), ("s3", "v", "SP", None, 2, 1, "oo"),
    ], "site_id string, source string, site_type string, lat_bin int, lon_bin int, doy_bin int, flag string")


def test_daily_range_quantiles(spark):
    days = spark.range(1, 102).selectExpr(
        "date'2001-01-01' Date", "CAST(id AS DOUBLE) Max_temperature", "1D Min_temperature")
    early = days.selectExpr("date'2000-01-01' Date", "999D Max_temperature", "Min_temperature")
    got = dict(gauge.daily_range_quantiles(days.unionByName(early)).collect())
    assert set(got) == set(gauge.RANGE_QUANTILES)
    assert all(abs(value - 100 * p) <= 1 for p, value in got.items())


def test_gauge_batches_cover_every_site_once(spark, sf0001):
    """Every site once per service, in a batch of that service; a site of target size or more is alone."""
    source = spark.read.parquet(f"{sf0001}/gauge_inventory.parquet")
    busy = source.where("service = 'dv'").limit(1).withColumns(  # a made-up gauge of target size
        {"site_no": F.lit("99999999"), "count_nu": F.lit(inventory.BATCH_TARGET_RECORDS).cast("long")})
    source = source.unionByName(busy)
    got = inventory.gauge_batches(source).collect()
    wanted = {tuple(r) for r in source.select("service", "site_no").distinct().collect()}
    assert len(got) == len(wanted) and {(r.service, r.site_no) for r in got} == wanted
    sizes = Counter(r.task_id for r in got)
    assert all(r.task_id.startswith(f"{r.service}_") for r in got)
    large = [r for r in got if (r.records or 0) >= inventory.BATCH_TARGET_RECORDS]
    assert large and all(sizes[r.task_id] == 1 for r in large)


def test_portal_drops_are_counted_per_rule(spark):
    """Two ranged readings of a site-day are in conflict; a screened one beside a third does not count."""
    long, short = "2020-01-09", "2020-01-01"
    tagged = portal.with_date_case(spark.createDataFrame([
        ("a", short, None, None, None), ("a", long, "Mean", None, None), ("a", long, None, None, "Collected: Jan 02 2020"),
        ("b", long, None, None, None), ("b", long, None, None, "late"), ("c", long, None, None, None),
        ("c", long, None, "Estimated", None), ("c", short, "Median", None, None),
    ], "site_id string, end string, stat_code string, value_type string, comment string").selectExpr(
        "*", "date'2020-01-01' start_date", "CAST(end AS DATE) end_date"), portal.screen_or_date_case())
    assert rows(tagged.agg(*portal.drop_measures())) == [(8, 2, 6, 3, 1)]


def test_portal_job_reports_what_it_drops(spark, sf0001, tmp_path):
    report = portal.portal_resolved_results_job(spark, sf0001, str(tmp_path / "resolved"))
    table = {r.rule: (r.rows_before, r.rows_dropped) for r in landing.cleaning_drop_report_table(spark, sf0001).collect()}
    assert table["portal_value_type_statcode"] == (report["screen_before"], report["screen_dropped"])
    assert table["portal_mismatched_dates"] == (report["dates_before"], report["dates_dropped"])
    kept = spark.read.parquet(str(tmp_path / "resolved")).count()
    assert kept == report["dates_before"] - report["dates_dropped"] > 0


def test_series_catalog(spark):
    """Air series count, repeated days count once, and a series without values or location stays."""
    series = spark.createDataFrame([(1, 5, "TEMP", "low", True), (2, 9, "TEMP_AIR", None, False), (3, None, "TEMP", "", None)],
                                   "series_id long, location_id long, variable_id string, depth_category string, reviewed boolean")
    places = spark.createDataFrame([(5, "Town", None), (5, "Town", None)],
                                   "location_id long, agency_name string, location_name string")
    values = spark.createDataFrame([(1, "2020-01-02"), (1, "2020-01-02"), (1, "2020-01-05"), (8, "2020-01-01")],
                                   "series_id long, date string").selectExpr("series_id", "CAST(date AS DATE) date")
    got = logger.series_catalog(values, series, places).selectExpr("series_id", "depth_category", "site_id", "n_days",
                                                                   "CAST(first_date AS STRING)", "CAST(last_date AS STRING)")
    assert rows(got) == [(1, "low", "Town-NA", 2, "2020-01-02", "2020-01-05"), (2, None, "NA-NA", 0, None, None),
                         (3, "", "NA-NA", 0, None, None)]
