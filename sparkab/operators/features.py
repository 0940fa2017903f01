"""Training rows for models of activation: what was known of a user just before first exposure."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkab.functions.stats import money
from sparkab.operators.activity import days_of_use
from sparkab.operators.facts import user_facts
from sparkab.spec import DEFAULT_SPEC, ExperimentSpec

DAY_MICROS = 86_400_000_000


def exposure_features(events: DataFrame, users: DataFrame, activity: DataFrame, usage_days: int = 28, label_days: int = 14,
                      spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per exposed user and experiment: features from before exposure, and whether the user activated after it.

    Nothing dated at or after first exposure enters a feature.  The label is
    NULL where the events do not reach ``label_days`` days past exposure.  Each
    user's events meet the user's exposures once, at most one per experiment.
    """
    exposed = user_facts(events, spec).where("user_id IS NOT NULL AND first_exposed_at IS NOT NULL").select(
        "user_id", "experiment_id", "variant", "first_exposed_at",
        (F.rank().over(Window.partitionBy("user_id").orderBy("first_exposed_at")) - 1).cast("long").alias("prior_experiments"))
    own = events.select("user_id", F.col("experiment_id").alias("_experiment"), "event_name", "event_ts", "revenue")
    since, at = F.col("first_exposed_at"), F.col("event_ts")
    label_end = since + F.make_dt_interval(F.lit(label_days))
    before = at < since
    activated = (F.col("event_name") == spec.activation_event) & F.col("experiment_id").eqNullSafe(F.col("_experiment")) & (at >= since) & (at < label_end)
    history = exposed.join(own, "user_id").groupBy(*exposed.columns).agg(
        F.count_if(before).alias("prior_events"),
        F.coalesce(F.sum(F.when(before & (F.col("event_name") == spec.subscription_event), money(F.col("revenue")))), F.lit(0)).cast("double").alias("prior_revenue"),
        F.max(F.when(activated, 1).otherwise(0)).alias("activated"))

    exposed_on = F.to_date("first_exposed_at")
    used = F.filter(F.coalesce("days", F.array().cast("array<struct<day:date,events:bigint>>")),
                    lambda d: d["day"].between(F.date_sub(exposed_on, usage_days), F.date_sub(exposed_on, 1)))
    age = F.floor((F.unix_micros(since) - F.unix_micros("created_at")) / DAY_MICROS).cast("int")
    latest = events.agg(F.max("event_ts")).scalar()
    return (history.join(users.select("user_id", F.col("created_at").cast("timestamp").alias("created_at")), "user_id", "left")
            .join(days_of_use(activity), "user_id", "left")
            .select("user_id", "experiment_id", "variant", "first_exposed_at",
                    F.when(F.col("created_at") <= since, age).alias("account_age_days"),
                    F.size(used).cast("long").alias("active_days"),
                    F.aggregate(used, F.lit(0).cast("long"), lambda total, d: total + d["events"]).alias("activity_events"),
                    "prior_events", "prior_revenue", "prior_experiments",
                    F.when(label_end <= latest, F.col("activated")).alias(f"activated_{label_days}d")))
