"""Ingest jobs over request envelopes: routing, landing and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkab.operators import ingest
from sparkab.plans.tables import raw_events, table
from sparkab.session import run_dir
from sparkab.sources import raw_zone


def _routed(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.route_requests(table(spark, data_dir, "ingest_requests"))


def ingest_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ingest_decode(table(spark, data_dir, "ingest_requests"))


def ingest_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ingest_validate(table(spark, data_dir, "ingest_requests"))


def ingest_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ingest_stamp(_routed(spark, data_dir))


def ingest_route(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ingest_route(_routed(spark, data_dir))


def ingest_quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ingest_quarantine_summary(_routed(spark, data_dir))


def run_ingest(spark: SparkSession, requests: DataFrame, work: str) -> DataFrame:
    """Route requests once, land the accepted ones, quarantine the rest.

    The routing result is written once under ``work`` and both sinks read it
    back, so requests are decoded a single time and a lost executor recomputes
    from that table rather than from the source.  A body that was sent as plain
    text is stored once, not again as decoded text.  Returns the routing table.
    """
    routed_path = f"{work}/routed"
    routed = ingest.route_requests(requests)
    plain = F.col("decoded").eqNullSafe(F.col("body"))
    (routed.withColumns({"_plain": plain, "decoded": F.when(~plain, F.col("decoded"))})
     .write.mode("errorifexists").option("compression", "zstd").parquet(routed_path))
    decoded = F.when(F.col("_plain"), F.col("body")).otherwise(F.col("decoded"))
    routed = spark.read.parquet(routed_path).withColumn("decoded", decoded).select(*routed.columns)
    raw_zone.land(ingest.raw_rows(routed), f"{work}/raw")
    ingest.quarantine_rows(routed).write.mode("append").parquet(f"{work}/quarantine")
    return routed


def ingest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch ingest job; returns one routing row per request."""
    routed = run_ingest(spark, table(spark, data_dir, "ingest_requests"), run_dir(spark, "ingest_batch"))
    return routed.select(*ingest.ROUTE_COLUMNS)


def ingest_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send every exported event row through the ingest rules and tally the outcome."""
    payloads = ingest.event_payloads(raw_events(spark, data_dir), F.current_timestamp())
    routed = run_ingest(spark, payloads, run_dir(spark, "ingest_backfill"))
    return ingest.tally(routed)
