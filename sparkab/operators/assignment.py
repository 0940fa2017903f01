"""Variant assignment and its reconciliation with what users were exposed to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkab.schemas import USER_FACT_COLUMNS


def hash_bucket(experiment_id, user_id, buckets: int = 100):
    """Salted, sticky bucket: first 8 hex digits of md5('<experiment>:<user>') mod 100."""
    digest = F.md5(F.concat(experiment_id, F.lit(":"), user_id))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % F.lit(buckets)).cast("int")


def arm_upper_bounds(weights):
    """Exclusive upper bucket of each arm: round(100 * cumulative weight), halves up."""
    return F.transform(
        weights,
        lambda _w, i: F.round(F.lit(100.0) * F.aggregate(
            F.slice(weights, 1, i + 1), F.lit(0.0), lambda acc, x: acc + x)).cast("int"),
    )


def assign_variants(users: DataFrame, experiments: DataFrame) -> DataFrame:
    """Assign every user to an arm of every non-draft experiment.

    The arm depends only on the two ids, so re-running the assignment, or
    running it in another engine, gives the same arm.  Each user meets every
    live experiment, which is what the result consists of; Spark broadcasts
    the registry if its bytes allow it.
    """
    live = (experiments.where(F.coalesce(F.col("status") != "draft", F.lit(True)))
            .select("experiment_id", "variants", arm_upper_bounds(F.col("weights")).alias("_upper")))
    pairs = users.select("user_id").crossJoin(live)
    bucket = hash_bucket(F.col("experiment_id"), F.col("user_id"))
    arms = F.arrays_zip(F.col("variants").alias("v"), F.col("_upper").alias("u"))
    chosen = F.filter(arms, lambda a: F.col("bucket") < a["u"])
    return (pairs.withColumn("bucket", bucket)
            .select("user_id", "experiment_id", "bucket", F.get(chosen, 0)["v"].alias("variant")))


def _pairs(assignments: DataFrame) -> DataFrame:
    return assignments.groupBy("user_id", "experiment_id").agg(
        F.array_sort(F.collect_set("variant")).alias("logged_variants"),
        F.min("assigned_at").alias("first_assigned_at"),
    )


def assignment_consistency(assignments: DataFrame, facts: DataFrame) -> DataFrame:
    """Per experiment: assigned pairs, exposed pairs and how they disagree."""
    pairs = _pairs(assignments)
    assigned = pairs.groupBy("experiment_id").agg(
        F.count(F.lit(1)).alias("assigned_pairs"),
        F.count(F.when(F.size("logged_variants") >= 2, 1)).alias("reassigned_pairs"),
    )
    f = facts.select("user_id", "experiment_id", "variant")
    joined = f.join(pairs, ["user_id", "experiment_id"], "left")
    mismatch = F.col("logged_variants").isNotNull() & (
        F.col("variant").isNull() | ~F.array_contains(F.col("logged_variants"), F.col("variant")))
    exposed = joined.groupBy("experiment_id").agg(
        F.count(F.lit(1)).alias("exposed_pairs"),
        F.count(F.when(F.col("logged_variants").isNull(), 1)).alias("exposed_unassigned"),
        F.count(F.when(mismatch, 1)).alias("variant_mismatch"),
    )
    a = assigned.withColumnRenamed("experiment_id", "_a")
    out = a.join(exposed, a["_a"].eqNullSafe(exposed["experiment_id"]), "full")
    return out.select(
        F.coalesce("_a", "experiment_id").alias("experiment_id"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in
          ("assigned_pairs", "exposed_pairs", "exposed_unassigned", "variant_mismatch", "reassigned_pairs")],
    )


def unexposed_assignments(assignments: DataFrame, facts: DataFrame) -> DataFrame:
    """Assigned (user, experiment) pairs without an exposure: intent-to-treat dilution."""
    pairs = _pairs(assignments)
    exposed = facts.select("user_id", "experiment_id")
    return pairs.join(exposed, ["user_id", "experiment_id"], "left_anti").select(
        "user_id", "experiment_id", "first_assigned_at", F.col("logged_variants").alias("variants"))


def user_profile_facts(facts: DataFrame, users: DataFrame) -> DataFrame:
    """User facts with the user's sign-up time and returning flag attached."""
    profile = users.select(F.col("user_id").alias("_uid"), "created_at", "is_returning_user")
    joined = facts.join(profile, facts["user_id"] == profile["_uid"], "left")
    days = F.floor((F.unix_micros("first_exposed_at") - F.unix_micros("created_at")) / F.lit(86400e6))
    return joined.select(*USER_FACT_COLUMNS, "created_at", "is_returning_user",
                         days.cast("int").alias("days_since_signup"))
