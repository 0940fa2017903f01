"""Streaming jobs run over the tables: history is delivered to each job's inbox in
waves of arrival time, and the job is stopped and restarted from its checkpoint
between waves, as a continuously deployed job would be."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkab.plans.tables import raw_events, table
from sparkab.session import run_dir
from sparkab.streaming import jobs
from sparkab.streaming.sinks import replay

# Arrival-time boundaries between deliveries.
WAVE_CUTS = ("2026-03-22", "2026-04-12")


def _waves(df: DataFrame, arrival: F.Column):
    """Split rows into consecutive deliveries by arrival date; the last takes the rest."""
    day = F.to_date(arrival).cast("string")
    lower = None
    for cut in WAVE_CUTS:
        cond = day < F.lit(cut) if lower is None else (day >= F.lit(lower)) & (day < F.lit(cut))
        yield df.where(cond)
        lower = cut
    yield df.where((day >= F.lit(lower)) | day.isNull())


def _run_waves(spark: SparkSession, name: str, df: DataFrame, arrival: F.Column, start) -> str:
    work = run_dir(spark, name)
    inbox = f"{work}/inbox"
    for wave in _waves(df, arrival):
        replay(wave, inbox)
        start(spark, inbox, work)
    return work


def ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = table(spark, data_dir, "ingest_requests")
    work = _run_waves(spark, "ingest_stream", requests, F.col("received_at"), jobs.ingest_stream)
    return jobs.ingest_stream_routing(spark, work)


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay history through retry suppression; ids are remembered for a year, so none comes out twice."""
    def start(spark_, inbox, work):
        jobs.stream_dedup(spark_, inbox, work, retention_days=366)

    work = _run_waves(spark, "stream_dedup", raw_events(spark, data_dir), F.col("ingest_date"), start)
    return jobs.stream_dedup_result(spark, work)


def stream_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_events(spark, data_dir)
    work = _run_waves(spark, "stream_event_counts", raw, F.col("ingest_date"), jobs.stream_event_counts)
    return jobs.stream_event_counts_result(spark, work)


def stream_user_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_events(spark, data_dir)
    work = _run_waves(spark, "stream_user_facts", raw, F.col("ingest_date"), jobs.stream_user_facts)
    return jobs.stream_user_facts_result(spark, work)


def stream_variant_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_events(spark, data_dir)

    def start(spark_, inbox, work):
        jobs.stream_user_facts(spark_, inbox, work, with_summary=True)

    work = _run_waves(spark, "stream_variant_summary", raw, F.col("ingest_date"), start)
    return jobs.stream_variant_summary_result(spark, work)
