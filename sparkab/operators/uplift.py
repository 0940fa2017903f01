"""Segment uplift model: how each treatment's activation lift varies with users.

A learner per arm (a "T-learner") with additive segment effects: every arm's
activation rate is modelled as its overall rate plus one effect per feature
value, each effect shrunk toward zero by ``prior`` pseudo-users so that small
segments do not produce wild estimates.  A user's expected uplift for a
treatment is the treatment's predicted rate minus control's for that user's
features.  Fitting is a handful of aggregations; scoring joins every user's
feature values to the small table of effects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkab.session import materialize
from sparkab.spec import DEFAULT_SPEC, ExperimentSpec

FEATURES = ("device_type", "traffic_source", "plan_type", "country", "is_returning_user")


def feature_rows(facts: DataFrame, users: DataFrame) -> DataFrame:
    """Facts with the model's features as text; missing values read 'unknown'."""
    profile = users.select(F.col("user_id").alias("_uid"), F.col("is_returning_user").cast("string").alias("is_returning_user"))
    joined = facts.join(profile, facts["user_id"] == profile["_uid"], "left")
    return joined.select(
        "user_id", "experiment_id", "variant", "did_activate",
        *[F.coalesce(F.col(f).cast("string"), F.lit("unknown")).alias(f) for f in FEATURES],
    )


def fit(rows: DataFrame, prior: float = 50.0) -> tuple[DataFrame, DataFrame]:
    """Per arm: overall rate, and the shrunk effect of each feature value."""
    arms = rows.where(F.col("variant").isNotNull())
    base = arms.groupBy("experiment_id", "variant").agg(
        F.count(F.lit(1)).alias("n"), F.avg("did_activate").alias("base_rate"))
    long = arms.unpivot(["experiment_id", "variant", "did_activate"], list(FEATURES), "feature", "value")
    cells = long.groupBy("experiment_id", "variant", "feature", "value").agg(
        F.count(F.lit(1)).alias("n_cell"), F.sum("did_activate").alias("x_cell"))
    effects = cells.join(base, ["experiment_id", "variant"]).select(
        "experiment_id", "variant", "feature", "value", "n_cell",
        ((F.col("x_cell") + F.lit(prior) * F.col("base_rate")) / (F.col("n_cell") + F.lit(prior))
         - F.col("base_rate")).alias("effect"),
    )
    return base, effects


def score(rows: DataFrame, base: DataFrame, effects: DataFrame,
          spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """Every exposed user's predicted rate under each arm, and uplift per treatment."""
    long = rows.unpivot(["user_id", "experiment_id", "variant"], list(FEATURES), "feature", "value")
    arm_effects = effects.withColumnRenamed("variant", "arm")
    summed = long.join(arm_effects, ["experiment_id", "feature", "value"], "left").groupBy(
        "user_id", "experiment_id", "variant", "arm").agg(F.sum("effect").alias("effect"))
    pred = summed.join(base.withColumnRenamed("variant", "arm"), ["experiment_id", "arm"]).select(
        "user_id", "experiment_id", "variant", "arm",
        F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.col("base_rate") + F.coalesce("effect", F.lit(0.0)))).alias("p"),
    )
    per_user = Window.partitionBy("user_id", "experiment_id", "variant")
    with_control = pred.withColumn(
        "p_control", F.max(F.when(F.col("arm") == spec.control_label, F.col("p"))).over(per_user))
    return with_control.where(F.col("arm") != spec.control_label).select(
        "user_id", "experiment_id", "variant",
        F.col("arm").alias("treatment"),
        F.col("p").alias("predicted_treatment_rate"),
        F.col("p_control").alias("predicted_control_rate"),
        (F.col("p") - F.col("p_control")).alias("expected_uplift"),
    )


def uplift_model(facts: DataFrame, users: DataFrame, prior: float = 50.0,
                 spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """Expected uplift of every exposed user; facts without an experiment id form an experiment of their own."""
    # Fitting and scoring both read the feature rows; store them once.  As a
    # struct, a NULL experiment equals another one in joins.
    rows = materialize(feature_rows(facts, users).withColumn("experiment_id", F.struct("experiment_id")), "uplift_features")
    base, effects = fit(rows, prior)
    return score(rows, base, effects, spec).withColumn("experiment_id", F.col("experiment_id.experiment_id"))
