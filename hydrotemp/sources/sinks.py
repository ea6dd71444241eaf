"""Table sinks: Parquet tables and one-row summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hydrotemp.session import fresh_table_path


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> str:
    """Write a DataFrame as a Parquet table; returns the path."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_summary(df: DataFrame, path: str) -> str:
    """Write a small summary (one or a few rows) as a single headered CSV file."""
    df.coalesce(1).write.mode("overwrite").option("header", True).csv(path)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a frame that several steps read to a new table and read it back, which also cuts its lineage."""
    path = write_table(df, fresh_table_path(df.sparkSession, name))
    return df.sparkSession.read.schema(df.schema).parquet(path)
