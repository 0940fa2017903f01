"""Data-quality checks over raw event rows as they landed.

None of these deduplicate: they describe the data as received, so that
operators can see retries, sender flags, stray names and unknown experiments.
Every check is an aggregation that is partially combined on the map side,
so heavy keys (a QA account, a dominant experiment) are pre-reduced before
they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkab.functions.parsing import is_true_text
from sparkab.operators.events import typed_events
from sparkab.schemas import EVENT_COLUMNS
from sparkab.spec import DEFAULT_SPEC, ExperimentSpec


def missing_columns(df: DataFrame, required=EVENT_COLUMNS) -> list[str]:
    """Required column names absent from the table, sorted; names match exactly."""
    present = set(df.columns)
    return sorted(c for c in required if c not in present)


def dq_required_columns(raw: DataFrame, required=EVENT_COLUMNS) -> DataFrame:
    """One row: row count, missing event columns and whether the contract holds."""
    missing = missing_columns(raw, required)
    missing_col = F.array(*[F.lit(c) for c in missing]) if missing else F.array().cast("array<string>")
    return raw.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count",
        missing_col.alias("missing_columns"),
        ((F.col("row_count") > 0) & F.lit(not missing)).alias("passed"),
    )


def _variant_groups(raw: DataFrame) -> DataFrame:
    return raw.groupBy("experiment_id", "user_id").agg(
        F.array_sort(F.collect_set("variant")).alias("variants"),
        F.count(F.lit(1)).alias("row_count"),
    )


def dq_stickiness(raw: DataFrame) -> DataFrame:
    """(experiment, user) groups seen with two or more distinct variants.

    ``collect_set`` holds only the distinct variants of one pair, a handful at
    most, so its memory does not grow with the number of rows of the pair.
    """
    groups = _variant_groups(raw).withColumn("variant_count", F.size("variants"))
    return groups.where(F.col("variant_count") >= 2).select(
        "experiment_id", "user_id", "variants", "variant_count", "row_count")


def dq_event_counts(raw: DataFrame) -> DataFrame:
    """Rows per exact event name, most common first."""
    return (raw.groupBy("event_name").agg(F.count(F.lit(1)).alias("events"))
            .orderBy(F.desc("events"), F.asc_nulls_last("event_name")))


def dq_exposure_counts(raw: DataFrame, spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """Exposure rows per experiment and variant, duplicates included."""
    return (raw.where(F.col("event_name") == spec.exposure_event)
            .groupBy("experiment_id", "variant").agg(F.count(F.lit(1)).alias("exposure_rows"))
            .orderBy(F.asc_nulls_last("experiment_id"), F.asc_nulls_last("variant")))


def dq_flag_counts(raw: DataFrame) -> DataFrame:
    """Rows the sender flagged as duplicate or late, per experiment."""
    return raw.groupBy("experiment_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(is_true_text("is_duplicate"), 1)).alias("duplicate_rows"),
        F.count(F.when(is_true_text("is_late_arriving"), 1)).alias("late_rows"),
    )


def _pair_checks(raw: DataFrame) -> DataFrame:
    """One pass: per (experiment, user) row and flag counts and distinct variants,
    then totals over all pairs.  Returns one row with n, sticky, dup, late.

    A column that is missing counts as NULL in every row, so the checks that
    need it find nothing and the column contract reports it.
    """
    column = lambda name: F.col(name) if name in raw.columns else F.lit(None).cast("string")
    needed = ("experiment_id", "user_id", "variant", "is_duplicate", "is_late_arriving")
    pairs = raw.select(*(column(c).alias(c) for c in needed)).groupBy("experiment_id", "user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("variant").alias("k"),
        F.count(F.when(is_true_text("is_duplicate"), 1)).alias("dup"),
        F.count(F.when(is_true_text("is_late_arriving"), 1)).alias("late"),
    )
    return pairs.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n"),
        F.count(F.when(F.col("k") >= 2, 1)).cast("long").alias("sticky"),
        F.coalesce(F.sum("dup"), F.lit(0)).cast("long").alias("dup"),
        F.coalesce(F.sum("late"), F.lit(0)).cast("long").alias("late"),
    )


def dq_report(raw: DataFrame, required=EVENT_COLUMNS) -> DataFrame:
    """Findings rows for the column contract and stickiness, plus the overall verdict."""
    missing = len(missing_columns(raw, required))
    checks = _pair_checks(raw)
    req = (F.lit(missing) + F.when(F.col("n") == 0, 1).otherwise(0)).cast("long")
    stk = F.col("sticky")
    return checks.select(F.explode(F.array(
        F.struct(F.lit("required_columns").alias("check_name"), req.alias("violations")),
        F.struct(F.lit("variant_stickiness").alias("check_name"), stk.alias("violations")),
        F.struct(F.lit("dataset").alias("check_name"), (req + stk).alias("violations")),
    )).alias("f")).select("f.check_name", "f.violations", (F.col("f.violations") == 0).alias("passed"))


def dataset_validation(raw: DataFrame, required=EVENT_COLUMNS) -> DataFrame:
    """The validator's verdict row: counts, missing columns, stickiness, flags."""
    missing = missing_columns(raw, required)
    missing_col = F.array(*[F.lit(c) for c in missing]) if missing else F.array().cast("array<string>")
    return _pair_checks(raw).select(
        F.col("n").alias("row_count"), missing_col.alias("missing_columns"),
        F.col("sticky").alias("sticky_violations"), F.col("dup").alias("duplicate_rows"),
        F.col("late").alias("late_rows"),
        ((F.col("n") > 0) & F.lit(not missing) & (F.col("sticky") == 0)).alias("passed"),
    )


class DatasetValidationError(RuntimeError):
    """Raised by ``fail_unless_passed`` when a check fails."""


def validate_dataset(raw: DataFrame, report_dir: str | None = None) -> DataFrame:
    """Write the validator's reports and return its verdict row.

    Event counts by name and exposure counts by variant are written as Parquet
    under ``report_dir`` (when given) next to the verdict row; a report whose
    columns are missing is left out.  ``fail_unless_passed`` turns the verdict
    into a failure, as ``python -m sparkab.plans.validate`` does.
    """
    verdict = dataset_validation(raw)
    if report_dir:
        if "event_name" in raw.columns:
            dq_event_counts(raw).write.mode("overwrite").parquet(f"{report_dir}/event_counts")
        if {"event_name", "experiment_id", "variant"} <= set(raw.columns):
            dq_exposure_counts(raw).write.mode("overwrite").parquet(f"{report_dir}/exposure_counts")
        verdict.write.mode("overwrite").parquet(f"{report_dir}/verdict")
        verdict = raw.sparkSession.read.parquet(f"{report_dir}/verdict")
    return verdict


def fail_unless_passed(verdict: DataFrame) -> None:
    """Raise ``DatasetValidationError`` unless the verdict row passed."""
    row = verdict.select("passed", "missing_columns", "sticky_violations").first()
    if row is None or not row["passed"]:
        raise DatasetValidationError(
            f"dataset failed validation: missing columns {row['missing_columns'] if row else None}, "
            f"sticky violations {row['sticky_violations'] if row else None}")


def raw_event_counts(raw: DataFrame) -> DataFrame:
    """Smoke counts by experiment, event date and event name; no dedup."""
    keys = ["experiment_id", "event_date", "event_name"]
    return (raw.groupBy(*keys).agg(F.count(F.lit(1)).alias("event_count"))
            .orderBy(F.desc("event_count"), *[F.asc_nulls_last(k) for k in keys]))


def late_arrival_profile(raw: DataFrame) -> DataFrame:
    """Rows per experiment by whole UTC days between event time and ingestion."""
    typed = typed_events(raw).where(F.col("event_ts").isNotNull() & F.col("ingested_at").isNotNull())
    lag = F.datediff(F.to_date("ingested_at"), F.to_date("event_ts")).cast("int")
    return typed.groupBy("experiment_id", lag.alias("lag_days")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(F.col("is_late_arriving"), 1)).alias("flagged_late"),
    )


def normalized_event_name(c):
    """Trim white space, lower-case, and turn hyphens and inner spaces into underscores."""
    trimmed = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.regexp_replace(F.lower(trimmed), r"[- ]", "_")


def event_name_anomalies(raw: DataFrame, spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """Event names outside the vocabulary, and whether they are near a known name."""
    known = list(spec.known_events)
    counts = (raw.where(F.col("event_name").isNotNull() & ~F.col("event_name").isin(known))
              .groupBy("event_name").agg(F.count(F.lit(1)).alias("row_count")))
    norm = normalized_event_name(F.col("event_name"))
    return counts.select("event_name", "row_count", norm.alias("normalized"),
                         norm.isin(known).alias("near_known"))


def unknown_experiment_variants(raw: DataFrame, experiments: DataFrame) -> DataFrame:
    """Raw rows naming an unregistered experiment, or a variant it does not define.

    Raw rows are first reduced to counts per (experiment, variant); only those
    counts meet the registry, so the join never sees the event volume.
    """
    counts = raw.groupBy("experiment_id", "variant").agg(F.count(F.lit(1)).alias("row_count"))
    registry = experiments.select(F.col("experiment_id").alias("_exp"), F.col("variants").alias("_variants"))
    joined = counts.join(registry, counts["experiment_id"] == registry["_exp"], "left")
    problem = (
        F.when(F.col("_exp").isNull(), F.lit("unknown_experiment"))
        .when(F.col("variant").isNull() | ~F.array_contains(F.col("_variants"), F.col("variant")),
              F.lit("unknown_variant"))
    )
    return (joined.withColumn("problem", problem).where(F.col("problem").isNotNull())
            .groupBy("experiment_id", "variant", "problem").agg(F.sum("row_count").alias("row_count")))


def heavy_users(raw: DataFrame, top: int = 10) -> DataFrame:
    """The users with the most raw rows: a top-k report of QA, test or bot accounts.

    The per-user counts are reduced to the top ``top`` by a map-side top-k
    (``TakeOrderedAndProject``); the share's denominator is the table's row
    count, which Parquet answers from file metadata.
    """
    total = raw.count()
    per_user = raw.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("experiment_id").alias("experiments"),
    )
    ranked = per_user.orderBy(F.desc("row_count"), F.asc("user_id")).limit(top)
    w = Window.orderBy(F.desc("row_count"), F.asc("user_id"))
    return ranked.select(
        F.row_number().over(w).cast("int").alias("user_rank"), "user_id", "row_count",
        F.col("experiments").cast("long").alias("experiments"),
        (F.col("row_count") / F.lit(float(total)) if total else F.lit(None).cast(T.DoubleType())).alias("share"),
    )
