"""Structured Streaming jobs over arriving instantaneous gauge readings.

``run_instant_dedupe`` lands readings without repeats: each micro-batch is
de-duplicated on (site_no, dateTime), anti-joined against the readings already
landed in the same months, and written to its own ``batch_id=N`` folder.

``run_instant_daily`` lands readings the same way and then recomputes the days
that the micro-batch touched from all readings landed so far.  A reading may
therefore arrive at any time, however late, and no state grows with the open
days.  ``daily_table`` reads the latest version of every day.

A batch that is replayed after a failure replaces its own folders, so a restart
from the checkpoint never counts a reading twice.  Sensor columns are found in
the arriving files each time a job starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from hydrotemp.functions.dates import utc_date
from hydrotemp.operators import parts
from hydrotemp.plans.gauge import daily_from_dealt, dealt_by_day
from hydrotemp.sources.tables import merged_schema

DAY_KEYS = ["site_no", "Date", "location_info"]
DAILY_COLUMNS = ["site_no", "Date", "location_info", "Mean_temperature", "Min_temperature", "Max_temperature",
                 "n_obs", "cd"]
LANDING_COLUMNS = ["agency_cd", "tz_cd", "batch_id", "obs_month"]


def read_reading_stream(spark: SparkSession, source_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Arriving reading files (Parquet) as a stream, with every sensor column that they have."""
    return (
        spark.readStream.schema(merged_schema(spark, source_dir, "gauge_instant"))
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(source_dir)
    )


def _landed(spark: SparkSession, table_dir: str, before: int, months: list[str]) -> DataFrame | None:
    """Readings of batches before ``before`` in the given months; only those months' folders are read."""
    try:
        table = spark.read.option("mergeSchema", True).parquet(table_dir)
    except AnalysisException:
        return None
    return table.where((F.col("batch_id") < before) & F.col("obs_month").cast("string").isin(months))


def land_readings(batch: DataFrame, batch_id: int, table_dir: str) -> tuple[DataFrame, list[str]]:
    """Write the batch's new readings, each (site_no, dateTime) once; returns them and their months."""
    spark = batch.sparkSession
    path = f"{table_dir}/batch_id={batch_id}"
    month = F.date_format(utc_date("dateTime"), "'m'yyyy-MM")
    # A list of months is bounded by the calendar, not by the readings.
    arrived = dict(batch.groupBy(month).count().collect())
    months, n_parts = list(arrived), parts.parts_for(sum(arrived.values()))
    once = parts.dealt(batch, n_parts, "site_no", "dateTime").dropDuplicates(["site_no", "dateTime"])
    fresh = once.withColumn("obs_month", month)
    earlier = _landed(spark, table_dir, batch_id, months) if batch_id > 0 else None
    if earlier is not None:
        fresh = fresh.join(earlier.select("site_no", "dateTime"), ["site_no", "dateTime"], "left_anti")
    # Each month lands in few files, as many as its readings fill; otherwise every task would write one per month.
    files = F.lit(1)
    for name, n in arrived.items():
        if parts.parts_for(n) > 1:
            files = F.when(F.col("obs_month") == name, parts.parts_for(n)).otherwise(files)
    shared = parts.dealt(fresh.withColumn("_file", F.pmod(F.hash("site_no", "dateTime"), files)), n_parts, "obs_month", "_file")
    shared.drop("_file").write.mode("overwrite").partitionBy("obs_month").parquet(path)
    if not months:
        return batch.limit(0), months
    return spark.read.schema(fresh.schema).parquet(path), months


def _run(stream: DataFrame, write_batch, checkpoint_location: str) -> None:
    query = (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_location)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_instant_daily(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_location: str,
                      files_per_trigger: int = 1) -> None:
    """Process every reading file that has arrived, then stop (restartable from the checkpoint)."""
    readings_dir, days_dir = f"{table_dir}/readings", f"{table_dir}/days"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        fresh, months = land_readings(batch, batch_id, readings_dir)
        days = fresh.select("site_no", utc_date("dateTime").alias("Date")).distinct()
        known = _landed(batch.sparkSession, readings_dir, batch_id + 1, months)
        if known is None:
            return
        # The readings meet the touched days, and become days, in the same parts.  A semi-join would
        # be moved before the dealing and leave parts sized by bytes; each day is listed once.
        touched = dealt_by_day(known, parts=parts.part_count(known)).join(days, ["site_no", "Date"])
        daily_from_dealt(touched).write.mode("overwrite").parquet(f"{days_dir}/batch_id={batch_id}")

    _run(read_reading_stream(spark, source_dir, files_per_trigger), write_batch, checkpoint_location)


def daily_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The latest version of every (site, day, sensor) written by ``run_instant_daily``."""
    versions = spark.read.parquet(f"{table_dir}/days")
    latest = versions.groupBy(*DAY_KEYS).agg(
        F.max(F.struct("batch_id", *[c for c in DAILY_COLUMNS if c not in DAY_KEYS])).alias("v")
    )
    return latest.select(*DAY_KEYS, *[F.col("v")[c].alias(c) for c in DAILY_COLUMNS if c not in DAY_KEYS])


def run_instant_dedupe(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_location: str,
                       files_per_trigger: int = 1) -> None:
    """Append arriving readings to a table, each (site_no, dateTime) once; stops when caught up."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        land_readings(batch, batch_id, table_dir)

    _run(read_reading_stream(spark, source_dir, files_per_trigger), write_batch, checkpoint_location)


def dedupe_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The landed readings: site, time, and every sensor's value and code."""
    return spark.read.option("mergeSchema", True).parquet(table_dir).drop(*LANDING_COLUMNS)
