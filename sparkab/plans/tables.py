"""Loading the platform's tables from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkab.session import ensure_utc

TABLES = ("raw_events", "ingest_requests", "experiments", "users", "assignments", "user_activity")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table stored as ``<data_dir>/<name>.parquet``."""
    ensure_utc(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "raw_events")
