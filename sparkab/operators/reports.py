"""Decisions and report tables built from comparisons and SRM checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkab.functions.formatting import dollars, fixed, percent


def join_by_experiment(left: DataFrame, right: DataFrame, how: str = "left") -> DataFrame:
    """Join two per-experiment tables on experiment_id, NULL ids matching each other."""
    r = right.withColumnRenamed("experiment_id", "_exp")
    return left.join(r, left["experiment_id"].eqNullSafe(r["_exp"]), how).drop("_exp")


def best_variant(comparison: DataFrame) -> DataFrame:
    """Each experiment's best treatment.

    Among shippable rows the largest absolute lift wins; when nothing ships,
    the largest absolute lift of all treatments (NULL lowest), which may be a
    losing arm.  Ties go to the smaller variant.
    """
    w = Window.partitionBy("experiment_id").orderBy(
        F.desc((F.col("decision") == "ship").cast("int")),
        F.desc_nulls_last("absolute_lift"),
        F.asc_nulls_last("variant"),
    )
    return (
        comparison.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
        .select("experiment_id", "variant", "absolute_lift", "relative_lift", "p_value", "decision")
    )


def headline(summary: DataFrame, best: DataFrame, srm: DataFrame) -> DataFrame:
    """Total exposed users, best variant, its lift and decision, and SRM status."""
    totals = summary.groupBy("experiment_id").agg(F.sum("users").cast("long").alias("total_users"))
    picked = best.select(
        "experiment_id",
        F.col("variant").alias("best_variant"),
        F.col("relative_lift").alias("best_relative_lift"),
        F.col("decision").alias("best_decision"),
    )
    status = srm.select("experiment_id", F.col("status").alias("srm_status"))
    return (
        join_by_experiment(join_by_experiment(totals, picked), status)
        .select("experiment_id", "total_users", "best_variant", "best_relative_lift", "best_decision", "srm_status")
    )


def decision_report(comparison: DataFrame, srm: DataFrame) -> DataFrame:
    """Verdict lines: one for the sample-ratio check and one per treatment."""
    srm_lines = srm.select(
        "experiment_id",
        F.lit("sample_ratio").alias("subject"),
        F.col("status").alias("verdict"),
        "p_value",
        F.lit(None).cast("double").alias("relative_lift"),
    )
    arm_lines = comparison.select(
        "experiment_id",
        F.col("variant").alias("subject"),
        F.col("decision").alias("verdict"),
        "p_value",
        F.when(F.col("decision") == "ship", F.col("relative_lift")).alias("relative_lift"),
    )
    p_text = F.coalesce(fixed(F.col("p_value"), 6), F.lit("n/a"))
    srm_msg = F.concat(
        F.lit("Sample ratio check: "),
        F.when(F.col("verdict") == "pass", F.lit("pass")).otherwise(F.lit("investigate a sample ratio mismatch")),
        F.lit(" (p = "), p_text, F.lit(")"),
    )
    arm_msg = F.concat(
        F.col("subject"), F.lit(": "),
        F.when(F.col("verdict") == "ship", F.lit("ship")).otherwise(F.lit("do not ship")),
        F.lit(" (p = "), p_text, F.lit(")"),
        F.when(F.col("relative_lift").isNotNull(),
               F.concat(F.lit(", relative lift "), percent(F.col("relative_lift"), 1))).otherwise(F.lit("")),
    )
    lines = srm_lines.unionByName(arm_lines)
    return lines.withColumn(
        "message", F.when(F.col("subject") == "sample_ratio", srm_msg).otherwise(arm_msg)
    ).select("experiment_id", "subject", "verdict", "p_value", "relative_lift", "message")


def formatted_report(summary: DataFrame) -> DataFrame:
    """The variant summary with rates as percentages and money as dollars."""
    return summary.select(
        "experiment_id", "variant", "users", "activations", "subscriptions",
        dollars(F.col("revenue")).alias("revenue"),
        percent(F.col("activation_rate")).alias("activation_rate"),
        percent(F.col("subscription_rate")).alias("subscription_rate"),
        dollars(F.col("avg_revenue_per_user"), grouping=False).alias("avg_revenue_per_user"),
    )


def dashboard_comparison(comparison: DataFrame, srm: DataFrame) -> DataFrame:
    """The comparison table with the dashboard's column names and labels."""
    status = srm.select("experiment_id", F.col("status").alias("_srm"))
    return join_by_experiment(comparison, status).select(
        "experiment_id", "variant",
        F.col("variant_rate").alias("activation_rate"),
        "absolute_lift", "relative_lift", "p_value", "ci_lower", "ci_upper",
        F.when(F.col("decision") == "ship", F.lit("Ship")).otherwise(F.lit("Do not ship")).alias("decision"),
        F.when(F.col("_srm") == "pass", F.lit("Pass")).otherwise(F.lit("Investigate")).alias("srm_status"),
    )
