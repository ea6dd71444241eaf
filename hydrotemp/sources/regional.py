"""Landing of regional daily archives and their site lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrotemp.functions.dates import parse_us_date
from hydrotemp.sources.sinks import write_table
from hydrotemp.sources.tables import read_table

# Spellings that different archive files use for the same column.  They differ
# only by letter case, which Spark's resolver does not tell apart, so each file
# is renamed to the canonical spelling on its own before files are combined.
ID_SPELLINGS = ["NorWeST_ID", "NoRWeST_ID", "NorWest_ID"]
SD_SPELLINGS = ["DailySD", "DAILYSD"]

REGIONAL_COLUMNS = [
    "region", "OBSPRED_ID", "NorWeST_ID", "SampleDate", "DailyMean", "DailyMin", "DailyMax", "DailySD",
    "DailyRange", "Nobs", "SampleYear",
]


def coalesce_aliases(df: DataFrame, target: str, aliases: list[str]) -> DataFrame:
    """Merge columns that are spellings of ``target`` into it (first non-null wins).

    Spark does not tell names apart by letter case, so the columns are taken
    by their position; a frame may carry several spellings.
    """
    present = [i for i, c in enumerate(df.columns) if c in aliases]
    if not present:
        return df.withColumn(target, F.lit(None).cast("long" if target.endswith("_ID") else "double"))
    placed = df.toDF(*[f"c{i}" for i in range(len(df.columns))])
    merged = F.coalesce(*[F.col(f"c{i}") for i in present])
    others = [F.col(f"c{i}").alias(c) for i, c in enumerate(df.columns) if i not in present]
    return placed.select(*others, merged.alias(target))


def typed_regional_daily(daily: DataFrame) -> DataFrame:
    """Daily archive rows with a parsed date, merged id spellings and exact repeats removed."""
    merged = coalesce_aliases(coalesce_aliases(daily, "NorWeST_ID", ID_SPELLINGS), "DailySD", SD_SPELLINGS)
    return merged.select(
        F.col("region").cast("string").alias("region"),
        F.col("OBSPRED_ID").cast("long").alias("OBSPRED_ID"),
        F.col("NorWeST_ID").cast("long").alias("NorWeST_ID"),
        parse_us_date(F.col("SampleDate")).alias("SampleDate"),
        *[F.col(c).cast("double").alias(c) for c in ("DailyMean", "DailyMin", "DailyMax", "DailySD", "DailyRange")],
        F.col("Nobs").cast("int").alias("Nobs"),
        F.col("SampleYear").cast("int").alias("SampleYear"),
    )


def ingest_regional_archives(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the typed daily table (distinct rows) and the site list (unchanged) under ``out_dir``."""
    daily = typed_regional_daily(read_table(spark, data_dir, "regional_daily")).distinct()
    write_table(daily, f"{out_dir}/regional_daily")
    write_table(read_table(spark, data_dir, "regional_sites"), f"{out_dir}/regional_sites")
    return spark.read.parquet(f"{out_dir}/regional_daily").select(*REGIONAL_COLUMNS)
