"""Sample-ratio mismatch checks.

Two forms are offered.  ``sample_ratio_check`` is the contingency form the
analysis job has always used: observed users per arm against an even split
treated as a second sample, which reduces to sum (o-e)^2/(o+e) (with Yates'
correction for two arms) and is about half the goodness-of-fit statistic.
``srm_goodness_of_fit`` is the textbook test against each experiment's planned
weights and is the one to trust at scale, where the even-split assumption of
the contingency form fails even a perfect 34/33/33 design.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkab.functions.stats import chi2_upper_tail
from sparkab.spec import DEFAULT_SPEC, ExperimentSpec

SRM_COLUMNS = ("experiment_id", "arms", "users", "chi_square", "p_value", "status")


def _status(p, spec: ExperimentSpec):
    return F.when(F.coalesce(p >= F.lit(spec.srm_alpha), F.lit(False)), F.lit("pass")).otherwise(
        F.lit("investigate_sample_ratio_mismatch"))


def sample_ratio_check(summary: DataFrame, spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """Contingency-form SRM check per experiment over the arms that have users."""
    arms = summary.where(F.col("variant").isNotNull()).select("experiment_id", "users")
    w = Window.partitionBy("experiment_id")
    k = F.count(F.lit(1)).over(w)
    total = F.sum("users").over(w)
    per_arm = arms.withColumns({"k": k, "total": total}).withColumn("e", F.col("total") / F.col("k"))
    dev = F.abs(F.col("users") - F.col("e"))
    dev = F.when(F.col("k") == 2, F.greatest(dev - F.lit(1.0), F.lit(0.0))).otherwise(dev)
    term = F.try_divide(dev * dev, F.col("users") + F.col("e"))
    out = per_arm.withColumn("term", F.when(F.col("k") == 1, F.lit(0.0)).otherwise(term)).groupBy("experiment_id").agg(
        F.max("k").cast("int").alias("arms"),
        F.max("total").cast("long").alias("users"),
        F.sum("term").alias("chi_square"),
    )
    p = chi2_upper_tail(F.col("chi_square"), F.col("arms") - 1)
    return out.withColumn("p_value", p).withColumn("status", _status(F.col("p_value"), spec)).select(*SRM_COLUMNS)


def srm_goodness_of_fit(facts: DataFrame, experiments: DataFrame,
                        spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """Goodness-of-fit SRM check against the registry's planned weights.

    Users per arm come from one aggregation of the facts; the registry's arms
    are exploded with their weights and left-joined to those counts, so arms
    with no users count as 0 and users of unplanned variants are ignored.
    """
    counts = facts.groupBy("experiment_id", "variant").agg(F.count(F.lit(1)).alias("o"))
    planned = experiments.select(
        "experiment_id",
        F.posexplode(F.arrays_zip("variants", "weights")).alias("_pos", "_arm"),
    ).select("experiment_id", F.col("_arm.variants").alias("variant"), F.col("_arm.weights").alias("w"))
    joined = planned.join(counts, ["experiment_id", "variant"], "left").fillna(0, ["o"])
    w = Window.partitionBy("experiment_id")
    with_n = joined.withColumn("n", F.sum("o").over(w))
    term = F.try_divide(F.pow(F.col("o") - F.col("n") * F.col("w"), 2), F.col("n") * F.col("w"))
    out = with_n.groupBy("experiment_id").agg(
        F.count(F.lit(1)).cast("int").alias("arms"),
        F.max("n").cast("long").alias("users"),
        F.sum(term).alias("chi_square"),
    ).where(F.col("users") > 0)
    p = chi2_upper_tail(F.col("chi_square"), F.col("arms") - 1)
    return out.withColumn("p_value", p).withColumn("status", _status(F.col("p_value"), spec)).select(*SRM_COLUMNS)


def srm_by_segment(facts: DataFrame, experiments: DataFrame, columns=("device_type", "traffic_source", "plan_type", "country"),
                   spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """Goodness-of-fit sample-ratio check within each segment value.

    A split that holds overall can still break inside one device or country
    (a client that drops exposures for one arm); this locates it.  Users per
    arm are counted in one pass over the unpivoted facts, then tested against
    the registry's planned weights exactly as ``srm_goodness_of_fit``.
    """
    long = facts.unpivot(["experiment_id", "variant"], list(columns), "segment_column", "segment")
    counts = long.groupBy("experiment_id", "segment_column", "segment", "variant").agg(F.count(F.lit(1)).alias("o"))
    planned = experiments.select(
        "experiment_id", F.posexplode(F.arrays_zip("variants", "weights")).alias("_pos", "_arm"),
    ).select("experiment_id", F.col("_arm.variants").alias("variant"), F.col("_arm.weights").alias("w"))
    cells = counts.select("experiment_id", "segment_column", "segment").distinct()
    grid = cells.join(planned, "experiment_id")
    seen = counts.select(F.col("experiment_id").alias("_e"), F.col("segment_column").alias("_c"),
                         F.col("segment").alias("_s"), F.col("variant").alias("_v"), "o")
    on = ((grid["experiment_id"] == seen["_e"]) & (grid["segment_column"] == seen["_c"])
          & grid["segment"].eqNullSafe(seen["_s"]) & (grid["variant"] == seen["_v"]))
    joined = grid.join(seen, on, "left").select(
        "experiment_id", "segment_column", "segment", "variant", "w", F.coalesce(F.col("o"), F.lit(0)).alias("o"))
    w = Window.partitionBy("experiment_id", "segment_column", "segment")
    with_n = joined.withColumn("n", F.sum("o").over(w))
    term = F.try_divide(F.pow(F.col("o") - F.col("n") * F.col("w"), 2), F.col("n") * F.col("w"))
    out = with_n.groupBy("experiment_id", "segment_column", "segment").agg(
        F.count(F.lit(1)).cast("int").alias("arms"),
        F.max("n").cast("long").alias("users"),
        F.sum(term).alias("chi_square"),
    ).where(F.col("users") > 0)
    p = chi2_upper_tail(F.col("chi_square"), F.col("arms") - 1)
    return out.withColumn("p_value", p).withColumn("status", _status(F.col("p_value"), spec))
