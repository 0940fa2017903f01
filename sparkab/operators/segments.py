"""Segment analysis: summaries, lifts and the segment-by-variant matrix.

The one-way summary unpivots the four segment columns into
(segment_column, segment) pairs so that all four are aggregated in a single
pass over the facts, instead of four scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkab.functions.stats import money, money_round, normal_two_sided_p, rounded_ratio, safe_div
from sparkab.operators.compare import benjamini_hochberg, pooled_se
from sparkab.spec import DEFAULT_SPEC, ExperimentSpec

SEGMENT_KEYS = ("experiment_id", "segment_column", "segment", "variant")


def check_segment_columns(columns, spec: ExperimentSpec = DEFAULT_SPEC) -> tuple[str, ...]:
    """Only the known segment columns may be sliced on."""
    columns = tuple(columns)
    bad = [c for c in columns if c not in spec.segment_columns]
    if bad:
        raise ValueError(f"not a segment column: {', '.join(bad)}; use one of {', '.join(spec.segment_columns)}")
    return columns


def segment_summary(facts: DataFrame, columns=None, spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """Users, activations and revenue by segment value and variant."""
    columns = check_segment_columns(columns or spec.segment_columns, spec)
    long = facts.unpivot(
        ["experiment_id", "variant", "did_activate", "revenue"],
        list(columns), "segment_column", "segment",
    )
    out = long.groupBy(*SEGMENT_KEYS).agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("did_activate").cast("long").alias("activations"),
        money_round(F.sum(money(F.col("revenue")))).alias("revenue"),
    )
    return out.withColumns({
        "activation_rate": safe_div(F.col("activations"), F.col("users")),
        "avg_revenue_per_user": safe_div(F.col("revenue"), F.col("users")),
    })


def segment_cross_summary(facts: DataFrame) -> DataFrame:
    """Four-way segment summary with no subtotals, rates and money rounded."""
    keys = ["experiment_id", "device_type", "traffic_source", "plan_type", "country", "variant"]
    out = facts.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("did_activate").cast("long").alias("activations"),
        F.sum(money(F.col("revenue"))).alias("_rev"),
        F.count("revenue").alias("_rev_n"),
    )
    return out.select(
        *keys, "users", "activations",
        rounded_ratio(F.col("activations"), F.col("users"), 4).alias("activation_rate"),
        money_round(F.col("_rev")).alias("total_revenue"),
        money_round(F.try_divide(F.col("_rev"), F.col("_rev_n"))).alias("avg_revenue_per_user"),
    ).orderBy(*[F.asc_nulls_last(k) for k in keys])


def _segment_control(segments: DataFrame, spec: ExperimentSpec) -> DataFrame:
    """Treatment rows with the control row's rate and counts in the same segment.

    The window partitions on (experiment, column, segment); NULL segments fall
    in one partition, so they match each other.
    """
    w = Window.partitionBy("experiment_id", "segment_column", "segment")
    is_control = F.col("variant") == F.lit(spec.control_label)
    return segments.withColumns({
        "control_activation_rate": F.max(F.when(is_control, F.col("activation_rate"))).over(w),
        "_x_c": F.max(F.when(is_control, F.col("activations"))).over(w),
        "_n_c": F.max(F.when(is_control, F.col("users"))).over(w),
    }).where(F.col("variant").isNotNull() & ~is_control)


def segment_lift(segments: DataFrame, spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """Treatment lift over control within each segment value, ranked by relative lift."""
    paired = _segment_control(segments, spec)
    abs_lift = F.col("activation_rate") - F.col("control_activation_rate")
    out = paired.select(
        *SEGMENT_KEYS, "users", "activations", "revenue", "activation_rate", "avg_revenue_per_user",
        "control_activation_rate", abs_lift.alias("absolute_lift"),
        F.try_divide(abs_lift, F.col("control_activation_rate")).alias("relative_lift"),
    )
    return out.orderBy(F.asc_nulls_last("experiment_id"), "segment_column", F.desc_nulls_last("relative_lift"),
                       F.desc("users"), F.asc_nulls_last("segment"), "variant")


def segment_lift_adjusted(segments: DataFrame, spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """Segment lifts with a z-test each and Benjamini-Hochberg adjusted p-values.

    The tests of one experiment and segment column form a family.
    """
    paired = _segment_control(segments, spec)
    x_t, n_t, x_c, n_c = F.col("activations"), F.col("users"), F.col("_x_c"), F.col("_n_c")
    abs_lift = F.col("activation_rate") - F.col("control_activation_rate")
    se = pooled_se(x_t, n_t, x_c, n_c)
    tested = paired.select(
        "experiment_id", "segment_column", "segment", "variant",
        abs_lift.alias("absolute_lift"),
        normal_two_sided_p(F.when(se > 0, abs_lift / se)).alias("p_value"),
    )
    adjusted = benjamini_hochberg(tested, ("experiment_id", "segment_column"), [F.asc_nulls_last("segment"), F.asc("variant")])
    return adjusted.select(
        "experiment_id", "segment_column", "segment", "variant", "absolute_lift", "p_value", "adjusted_p",
        F.coalesce(F.col("adjusted_p") < F.lit(spec.alpha), F.lit(False)).alias("significant"),
    )


def segment_pivot(segments: DataFrame, experiment_id: str, arms: list[str]) -> DataFrame:
    """Segment-by-variant matrix of activation rate for one experiment."""
    rows = segments.where((F.col("experiment_id") == experiment_id) & F.col("variant").isin(arms))
    return (
        rows.groupBy("segment_column", "segment")
        .pivot("variant", arms)
        .agg(F.first("activation_rate"))
        .orderBy("segment_column", F.asc_nulls_last("segment"))
    )
