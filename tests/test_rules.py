"""Edge-case rules of the daily assembly, on small hand-made rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from hydrotemp.functions.dates import collected_date, collected_time, parse_us_date
from hydrotemp.functions.nulls import in_range_or_null, in_range_strict, not_in, not_matching, paste
from hydrotemp.functions.temperature import append_flag, gauge_quality_flag, has_outlier_part
from hydrotemp.operators.batches import balanced_batches
from hydrotemp.plans import combined as combined_plan
from hydrotemp.plans import gauge as gauge_plan
from hydrotemp.plans import logger as logger_plan
from hydrotemp.plans import portal as portal_plan
from hydrotemp.plans import regional as regional_plan
from hydrotemp.plans import rejections
from hydrotemp.sources.portal import parse_decimal, typed_results
from hydrotemp.sources.tables import RawTables


def one_col(spark, values, dtype):
    return spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("v", dtype, True)]))


def test_not_in_and_not_matching_keep_nulls(spark):
    df = one_col(spark, ["Well", "Stream", None], T.StringType())
    kept = [r.v for r in df.where(not_in("v", ["Well"])).collect()]
    assert sorted(kept, key=str) == sorted(["Stream", None], key=str)
    kept = [r.v for r in df.where(not_matching("v", "(?i)well")).collect()]
    assert sorted(kept, key=str) == sorted(["Stream", None], key=str)


def test_range_screens(spark):
    df = one_col(spark, [-0.5, -0.4, 34.9, 35.0, None], T.DoubleType())
    assert sorted(r.v for r in df.where(in_range_strict(["v"], -0.5, 35)).collect()) == [-0.4, 34.9]
    loose = [r.v for r in df.where(in_range_or_null(["v"], -0.5, 35)).collect()]
    assert sorted(loose, key=lambda v: (v is None, v)) == [-0.4, 34.9, None]


def test_paste_writes_na(spark):
    df = spark.createDataFrame([("a", None), (None, None)], "x string, y string")
    assert [r.s for r in df.select(paste("x", "y", sep="-").alias("s")).collect()] == ["a-NA", "NA-NA"]


def test_decimal_text(spark):
    df = one_col(spark, [" 12.5 ", "ND", "", "  ", "*Not Reported", "n/a", "1e3", "-.5", None, "3."], T.StringType())
    got = [r.x for r in df.select(parse_decimal(F.col("v")).alias("x")).collect()]
    assert got == [12.5, None, None, None, None, None, 1000.0, -0.5, None, 3.0]


def test_gauge_quality_flag(spark):
    codes = ["A", "P", "A Ice", "P Dry", "A Pmp", None, "A e", "P Eqp"]
    df = one_col(spark, codes, T.StringType())
    got = [r.f for r in df.select(gauge_quality_flag("v").alias("f")).collect()]
    assert got == [None, "P", "Ice", "P; Dry", "P; Pmp", None, None, "P; Eqp"]


def test_append_flag_and_outlier_part(spark):
    df = spark.createDataFrame([("P", True), (None, True), ("P", False), (None, False)], "flag string, fire boolean")
    got = [r.f for r in df.select(append_flag("flag", F.col("fire")).alias("f")).collect()]
    assert got == ["P; o", "o", "P", None]
    flags = one_col(spark, ["o", "P; o", "P", None, "ok"], T.StringType())
    assert [r.h for r in flags.select(has_outlier_part("v").alias("h")).collect()] == [True, True, False, False, False]


def test_collected_comment_dates(spark):
    df = one_col(spark, [
        "Collected: Jan 05 2001 1:30 PM", "Collected: unknown", "Collected: May  14 1999 7:05 PM",
        "Collected: Dec 25 2013 12:52 AM", "Collected: Feb 30 2001 1:00 PM", "Collected: Jul 04 2001 12:43 PM",
    ], T.StringType())
    rows = df.select(collected_date("v").alias("d"), collected_time("v").alias("t")).collect()
    assert [(r.d, r.t) for r in rows] == [
        (dt.date(2001, 1, 5), "13:30:00"), (None, None), (dt.date(1999, 5, 14), "19:05:00"),
        (dt.date(2013, 12, 25), "00:52:00"), (None, "13:00:00"), (dt.date(2001, 7, 4), "12:43:00"),
    ]


def test_us_dates(spark):
    df = one_col(spark, ["1/5/2001", "12/31/1855", "2/30/2001", "garbage", None], T.StringType())
    got = [r.d for r in df.select(parse_us_date("v").alias("d")).collect()]
    assert got == [dt.date(2001, 1, 5), dt.date(1855, 12, 31), None, None, None]


def test_fahrenheit_series_convert_whole_series(spark):
    rows = [
        (1, dt.date(2020, 1, d), m - 1, m, m + 1, 24.0, False, None) for d, m in [(1, 44.0), (2, 45.0), (3, 50.0)]
    ] + [(2, dt.date(2020, 1, 1), 43.9, 44.9, 45.9, 24.0, False, None)]
    values = spark.createDataFrame(rows, "series_id long, date date, min double, mean double, max double, n double, "
                                         "flagged boolean, comment string")
    series = spark.createDataFrame([(1, 10), (2, 10)], "series_id long, location_id long")
    locations = spark.createDataFrame([(10, 1, "AG", "Loc")], "location_id long, agency_id long, agency_name string, "
                                                               "location_name string")
    locations = locations.withColumn("agency_description", F.lit(None).cast("string"))
    out = logger_plan.logger_daily(values, series, locations).orderBy("date").collect()
    assert [round(r.mean_temp_degC, 6) for r in out] == [round((m - 32) * 5 / 9, 6) for m in (44.0, 45.0, 50.0)]
    assert {r.site_id for r in out} == {"AG-Loc"}
    assert [r.series_id for r in logger_plan.fahrenheit_series(values).collect()] == [1]


def test_logger_comment_screen(spark):
    comments = ["Logger OUT OF WATER today", "ok", "site was dry", None, "PRE-DEPLOY check", "fine reading"]
    rows = [(1, dt.date(2020, 1, i + 1), 5.0, 6.0, 7.0, 24.0, i % 2 == 0, c) for i, c in enumerate(comments)]
    values = spark.createDataFrame(rows, "series_id long, date date, min double, mean double, max double, n double, "
                                         "flagged boolean, comment string")
    series = spark.createDataFrame([(1, 10)], "series_id long, location_id long")
    locations = spark.createDataFrame([(10, 1, None, None, None)], "location_id long, agency_id long, "
                                      "agency_name string, agency_description string, location_name string")
    out = logger_plan.logger_daily(values, series, locations).collect()
    assert sorted((r.comment or "") for r in out) == ["", "fine reading", "ok"]
    assert {r.site_id for r in out} == {"NA-NA"}
    assert {(r.comment, r.flag) for r in out if r.comment == "ok"} == {("ok", None)}


def test_unit_guess_rules(spark):
    lo_hi = [(5.0, 30.0), (33.0, 60.0), (31.0, 36.0), (29.0, 50.0), (None, 20.0)]
    df = spark.createDataFrame(lo_hi, "lo double, hi double")
    got = [r.u for r in df.select(regional_plan.guessed_unit(F.col("lo"), F.col("hi")).alias("u")).collect()]
    assert got == ["deg C", "deg F", "unknown", "deg C", "unknown"]


def test_unit_guess_group_with_null_mean_is_unknown_and_converted(spark):
    daily = spark.createDataFrame(
        [("R", 1, None, dt.date(2001, 7, 1), 20.0, 19.0, 21.0, 24), ("R", 1, None, dt.date(2001, 7, 2), None, 19.0, 21.0, 24)],
        "region string, OBSPRED_ID long, NorWeST_ID long, SampleDate date, DailyMean double, DailyMin double, "
        "DailyMax double, Nobs int",
    )
    sites = spark.createDataFrame([("R", 1, "USFS", None)], "region string, OBSPRED_ID long, Source string, UOM string")
    guesses = regional_plan.unit_guesses(regional_plan.with_metadata(daily, sites)).collect()
    assert [(g.unit, g.nobs, g.min_temp) for g in guesses] == [("unknown", 2, None)]
    out = regional_plan.regional_daily(daily, sites).collect()
    # 'unknown' has no 'c', so the values convert as Fahrenheit and fall below the screen.
    assert out == []


def test_portal_daily_statcode_slots_and_single_reading(spark):
    resolved = spark.createDataFrame(
        [
            (1, "S", dt.date(2020, 1, 1), None, "Water", 10.0, "deg C", "Geometric Mean"),
            (2, "S", dt.date(2020, 1, 1), None, "Water", 20.0, "deg C", "Daily Maximum"),
            (3, "S", dt.date(2020, 1, 1), None, "Water", None, "deg C", "Maximum"),
            (4, "S", dt.date(2020, 1, 2), "08:00:00", "Water", 50.0, "deg F", None),
        ],
        "result_id long, site_id string, date date, time string, media string, value double, unit string, "
        "stat_code string",
    )
    for c in portal_plan.DEPTH_VALUE_COLUMNS:
        resolved = resolved.withColumn(c, F.lit(None).cast("double"))
    out = {(r.date, r.stat_based): r for r in portal_plan.daily_temperatures(resolved).collect()}
    coded = out[(dt.date(2020, 1, 1), True)]
    assert (coded.mean_temp_degC, coded.min_temp_degC, coded.max_temp_degC, coded.n_obs) == (10.0, None, 20.0, None)
    single = out[(dt.date(2020, 1, 2), False)]
    assert (single.min_temp_degC, single.max_temp_degC, single.time, single.n_obs) == (None, None, "08:00:00", 1)
    assert round(single.mean_temp_degC, 6) == round((50 - 32) * 5 / 9, 6)


def test_date_rule(spark):
    rows = [
        (1, "S", dt.date(2020, 1, 1), None, None, None),                                   # no end date: kept
        (2, "S", dt.date(2020, 1, 2), dt.date(2020, 1, 5), "Mean", None),                  # ranged, coded: dropped
        (3, "S", dt.date(2020, 1, 3), dt.date(2020, 1, 9), None, "Collected: Jan 05 2001 1:30 PM"),
        (4, "S", dt.date(2020, 1, 4), dt.date(2020, 1, 9), None, None),                    # alone: kept
        (5, "S", dt.date(2020, 1, 6), dt.date(2020, 1, 9), None, "note"),                  # two on a day: dropped
        (6, "S", dt.date(2020, 1, 6), dt.date(2020, 1, 8), None, None),
        (7, "S", dt.date(2020, 1, 7), dt.date(2020, 1, 9), None, "Collected: unknown"),     # kept, no date
    ]
    df = spark.createDataFrame(rows, "result_id long, site_id string, start_date date, end_date date, "
                                     "stat_code string, comment string").withColumn("start_time", F.lit("10:00:00"))
    out = {r.result_id: r for r in portal_plan.resolve_date_ranges(df).collect()}
    assert sorted(out) == [1, 3, 4, 7]
    assert (out[3].date, out[3].time) == (dt.date(2001, 1, 5), "13:30:00")
    assert (out[4].date, out[4].time) == (dt.date(2020, 1, 4), "10:00:00")
    assert (out[7].date, out[7].time) == (None, None)


def test_instant_day_with_only_nulls_is_dropped(spark):
    ts = dt.datetime(2020, 1, 1, 0, 0)
    rows = [("s1", "A", ts + dt.timedelta(minutes=15 * i), "UTC", None, "P Eqp", None, None) for i in range(4)]
    rows += [("s1", "A", dt.datetime(2020, 1, 2, 0, 0), "UTC", 5.0, "A", None, None),
             ("s1", "A", dt.datetime(2020, 1, 2, 0, 15), "UTC", None, "P", None, None),
             ("s1", "A", dt.datetime(2020, 1, 2, 0, 15), "UTC", None, "P", None, None)]
    readings = spark.createDataFrame(rows, "site_no string, agency_cd string, dateTime timestamp, tz_cd string, "
                                           "Wtemp_Inst double, Wtemp_Inst_cd string, Pier_Wtemp_Inst double, "
                                           "Pier_Wtemp_Inst_cd string")
    out = gauge_plan.daily_from_instant(readings).collect()
    assert [(r.Date, r.location_info, r.Mean_temperature, r.n_obs, r.cd) for r in out] == [
        (dt.date(2020, 1, 2), None, 5.0, 2, "A; P")
    ]


def test_combined_date_window(spark):
    dates = [dt.date(1890, 1, 1), dt.date(1890, 1, 2), dt.date(2022, 4, 1), dt.date(2022, 4, 2)]
    df = spark.createDataFrame([(d,) for d in dates], "date date")
    assert [r.date for r in df.where(combined_plan.date_window()).collect()] == dates[1:3]


def test_balanced_batches(spark):
    sizes = [300_000] + [30_000] * 10 + [1] * 2_500
    items = spark.createDataFrame([(f"s{i:05d}", s) for i, s in enumerate(sizes)], "item string, size long")
    out = balanced_batches(items, "item", "size", 250_000, 1_000)
    per = {r.batch: (r.n, r.total) for r in out.groupBy("batch").agg(
        F.count(F.lit(1)).alias("n"), F.sum("size").alias("total")).collect()}
    assert len(per) == 4
    assert max(n for n, _ in per.values()) <= 1_000
    big = out.where(F.col("item") == "s00000").first().batch
    assert per[big] == (1, 300_000)
    smalls = [t for b, (n, t) in per.items() if b != big]
    assert max(smalls) - min(smalls) <= 30_000
    assert out.count() == len(sizes)


def test_pull_windows(spark):
    from hydrotemp.plans.inventory import pull_window_end, pull_window_start
    years = [1899, 1900, 1979, 1980, 1982, 1983, 1995, 1997, 1998, 1999, 2002, 2003, 2004, 2022]
    df = spark.createDataFrame([(y,) for y in years], "y int")
    got = [(r.s, r.e) for r in df.select(pull_window_start(F.col("y")).alias("s")).select(
        "s", pull_window_end(F.col("s")).alias("e")).collect()]
    assert got == [(None, None), (1900, 1979), (1900, 1979), (1980, 1982), (1980, 1982), (1983, 1985),
                   (1995, 1997), (1995, 1997), (1998, 1999), (1998, 1999), (2002, 2003), (2002, 2003),
                   (2004, 2004), (2022, 2022)]
    starts = {s for s, _ in got if s is not None}
    assert len(starts | {1986, 1989, 1992, 2000} | set(range(2005, 2022))) == 29


def test_batch_sites_keeps_one_batch_with_records(spark):
    from hydrotemp.plans.inventory import batch_sites

    rows = [("a", 10, "20220328_001"), ("b", 0, "20220328_001"), ("c", None, "20220328_001"), ("d", 5, "20220328_002")]
    batches = spark.createDataFrame(rows, "MonitoringLocationIdentifier string, records long, task_id string")
    got = [r.MonitoringLocationIdentifier for r in batch_sites(batches, "20220328_001").collect()]
    assert got == ["a"]


def test_rejected_and_kept_rows_make_up_the_input(spark, odd_dir):
    """Each source's rejected rows, added to its product, are the rows that entered its screens."""
    raw = RawTables.from_dir(spark, odd_dir)
    rejected = {(r.source, r.rule): r["count"] for r in rejections.rejected_observations(raw).groupBy("source", "rule").count().collect()}
    results = rejections.tagged_results(raw)
    resolved = portal_plan.resolved_results(typed_results(raw.wq_results, keep_depths=True), raw.wq_inventory)
    assert results.count() == resolved.count() + rejected["portal", "statistic"] + rejected["portal", "dates"]
    entered = {r.source: r["count"] for r in rejections.tagged_daily(raw, results).groupBy("source").count().collect()}
    kept = combined_plan.source_products(raw)
    for source in ("gauge", "portal", "logger", "regional"):
        screened = sum(rejected.get((source, rule), 0) for rule in ("range", "comment"))
        assert entered[source] == getattr(kept, source).count() + screened, source
