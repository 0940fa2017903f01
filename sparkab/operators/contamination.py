"""Users whose data cannot be trusted in an experiment, and what its results are without them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkab.operators.compare import proportion_comparison, with_control
from sparkab.operators.facts import build_facts
from sparkab.spec import DEFAULT_SPEC, ExperimentSpec


def judged_users(events: DataFrame, assignments: DataFrame, spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """The facts with ``left_out``: the first reason that applies to a user in an experiment, or NULL.

    ``mixed_variants``: the events name several variants.  ``early_activation``:
    the user activated before first exposure.  ``not_assigned``: no assignment
    puts the user into this variant; users without an id never have one.
    """
    facts = build_facts(events, spec, more={
        "mixed": F.min("variant") != F.max("variant"),
        "activated_at": F.min(F.when(F.col("event_name") == spec.activation_event, F.col("event_ts")))})
    keys = ["user_id", "experiment_id", "variant"]
    known = assignments.select(*keys).distinct().withColumn("assigned", F.lit(True))
    reason = (F.when(F.col("mixed"), "mixed_variants").when(F.col("activated_at") < F.col("first_exposed_at"), "early_activation")
              .when(F.col("assigned").isNull(), "not_assigned"))
    return facts.join(known, keys, "left").withColumn("left_out", reason).drop("mixed", "activated_at", "assigned")


def contamination_review(judged: DataFrame, spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """Each treatment's comparison with control over all users, and over those that ``judged_users`` keeps."""
    kept = F.col("left_out").isNull()
    arms = judged.groupBy("experiment_id", "variant").agg(
        F.count("*").alias("users"), F.sum("did_activate").alias("activations"), F.avg("revenue").alias("mean"),
        F.count_if(kept).alias("kept_users"), F.coalesce(F.sum(F.when(kept, F.col("did_activate"))), F.lit(0)).alias("kept_activations"),
        F.avg(F.when(kept, F.col("revenue"))).alias("kept_mean"))
    # Both comparisons of an arm travel together, as two rows that differ in ``part``.
    parts = arms.select("experiment_id", "variant", F.explode(F.array(
        F.struct(F.lit("all").alias("part"), F.col("users"), F.col("activations"), F.col("mean")),
        F.struct(F.lit("kept").alias("part"), F.col("kept_users").alias("users"), F.col("kept_activations").alias("activations"),
                 F.col("kept_mean").alias("mean")))).alias("p")).select("experiment_id", "variant", "p.*")
    by = ("experiment_id", "part")
    means = with_control(parts, ["mean"], spec, by).select(
        F.col("experiment_id").alias("_experiment"), F.col("part").alias("_part"), F.col("variant").alias("_variant"), (F.col("mean") - F.col("mean_c")).alias("revenue_diff"))
    tests = proportion_comparison(parts, spec=spec, by=by)
    both = tests.join(means, tests["experiment_id"].eqNullSafe(means["_experiment"]) & (tests["part"] == means["_part"]) & (tests["variant"] == means["_variant"]))

    def value(column: str, part: str):
        return F.max(F.when(F.col("part") == part, F.col(column)))

    names = {"n_t": "users", "absolute_lift": "lift", "p_value": "p_value", "decision": "decision", "revenue_diff": "revenue_diff"}
    wide = both.groupBy("experiment_id", "variant").agg(
        *(value(column, part).alias(f"{part}_{name}") for column, name in names.items() for part in ("all", "kept")))
    return wide.select(
        "experiment_id", "variant", F.col("all_users").alias("users"), "kept_users",
        F.col("all_lift").alias("absolute_lift"), F.col("all_p_value").alias("p_value"), F.col("all_decision").alias("decision"),
        F.col("all_revenue_diff").alias("revenue_diff"), "kept_lift", "kept_p_value", "kept_decision", "kept_revenue_diff",
        (F.col("all_decision") != F.col("kept_decision")).alias("decision_changed"))
