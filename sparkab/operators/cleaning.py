"""Cleaning of deduplicated events for the processed zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkab.operators.quality import normalized_event_name
from sparkab.spec import DEFAULT_SPEC, ExperimentSpec

REQUIRED = ("event_id", "user_id", "session_id", "experiment_id", "variant", "event_name", "event_ts")
LOWER_CASE = ("experiment_id", "variant", "device_type", "traffic_source", "plan_type")
PROCESSED_COLUMNS = (
    "event_id", "user_id", "session_id", "experiment_id", "variant", "event_name", "event_ts", "event_date",
    "device_type", "country", "traffic_source", "plan_type", "revenue", "is_duplicate", "is_late_arriving",
    "ingested_at", "reason",
)


def bare(text: Column) -> Column:
    """Text without white space around it; NULL if nothing is left."""
    return F.nullif(F.trim(text, F.lit(" \t\r\n")), F.lit(""))


def processed_events(events: DataFrame, experiments: DataFrame, spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """Deduplicated events with names, ids and segment text repaired.

    ``reason`` tells why an event cannot be used (``missing_field``,
    ``unknown_event`` or ``unknown_experiment``) and is NULL for usable ones.
    It is decided after cleaning, so case and padding never cost an event.
    """
    cleaned = events.withColumns({
        **{c: F.lower(bare(F.col(c))) for c in LOWER_CASE},
        "country": F.upper(bare(F.col("country"))),
        "event_name": normalized_event_name(F.col("event_name")),
        "event_date": F.to_date("event_ts"),
    })
    registered = experiments.select(F.lower(bare(F.col("experiment_id"))).alias("_registered")).distinct()
    missing = F.greatest(*(F.col(c).isNull() for c in REQUIRED))
    reason = (F.when(missing, "missing_field")
              .when(~F.col("event_name").isin(*spec.known_events), "unknown_event")
              .when(F.col("_registered").isNull(), "unknown_experiment"))
    return (cleaned.join(registered, F.col("experiment_id") == F.col("_registered"), "left")
            .withColumn("reason", reason).select(*PROCESSED_COLUMNS))
