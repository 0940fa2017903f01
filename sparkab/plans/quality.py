"""Data-quality and assignment jobs over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkab.operators import assignment, quality
from sparkab.operators.events import dedup_events
from sparkab.operators.facts import user_facts
from sparkab.plans.tables import raw_events, table
from sparkab.session import run_dir


def dq_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_required_columns(raw_events(spark, data_dir))


def dq_stickiness(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_stickiness(raw_events(spark, data_dir))


def dq_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_event_counts(raw_events(spark, data_dir))


def dq_exposure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_exposure_counts(raw_events(spark, data_dir))


def dq_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_flag_counts(raw_events(spark, data_dir))


def dq_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_report(raw_events(spark, data_dir))


def dataset_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validator job: writes its count reports, returns the verdict row."""
    return quality.validate_dataset(raw_events(spark, data_dir), run_dir(spark, "dataset_validation"))


def raw_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.raw_event_counts(raw_events(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_arrival_profile(raw_events(spark, data_dir))


def event_name_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.event_name_anomalies(raw_events(spark, data_dir))


def unknown_experiment_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unknown_experiment_variants(raw_events(spark, data_dir), table(spark, data_dir, "experiments"))


def heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.heavy_users(raw_events(spark, data_dir))


def assign_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return assignment.assign_variants(table(spark, data_dir, "users"), table(spark, data_dir, "experiments"))


def assignment_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    facts = user_facts(dedup_events(raw_events(spark, data_dir)))
    return assignment.assignment_consistency(table(spark, data_dir, "assignments"), facts)


def unexposed_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    facts = user_facts(dedup_events(raw_events(spark, data_dir)))
    return assignment.unexposed_assignments(table(spark, data_dir, "assignments"), facts)


def user_profile_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    facts = user_facts(dedup_events(raw_events(spark, data_dir)))
    return assignment.user_profile_facts(facts, table(spark, data_dir, "users"))
