"""Treatment-versus-control statistics for every experiment at once.

The control row is attached to each treatment row with a window over the
experiment rather than a join: the per-variant totals are already tiny, and a
window keeps it to one small shuffle with no broadcast whose size would grow
with the number of experiments.

Conventions: ``x`` is successes, ``n`` users, suffix ``_t`` the treatment and
``_c`` the control.  Undefined values (no control, zero denominators) are NULL,
never NaN or infinite, and a NULL p-value never ships.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkab.functions.stats import normal_two_sided_p, safe_div, student_t_two_sided_p
from sparkab.session import materialize
from sparkab.spec import DEFAULT_SPEC, ExperimentSpec


def with_control(summary: DataFrame, columns: list[str], spec: ExperimentSpec = DEFAULT_SPEC,
                 by: tuple[str, ...] = ("experiment_id",)) -> DataFrame:
    """Treatment rows of a per-variant table with the control's ``columns``.

    Control is the row whose variant is exactly the control label; treatments
    are the other non-NULL variants.  Each control value arrives as
    ``<column>_c``; it is NULL when the experiment has no control row.
    """
    w = Window.partitionBy(*by)
    is_control = F.col("variant") == F.lit(spec.control_label)
    out = summary.withColumns({
        f"{c}_c": F.max(F.when(is_control, F.col(c))).over(w) for c in columns
    })
    return out.where(F.col("variant").isNotNull() & (F.col("variant") != F.lit(spec.control_label)))


def pooled_se(x_t: Column, n_t: Column, x_c: Column, n_c: Column) -> Column:
    """sqrt(q(1-q)(1/nt + 1/nc)) with q the pooled success rate."""
    q = safe_div(x_t + x_c, n_t + n_c)
    return F.sqrt(q * (F.lit(1.0) - q) * (safe_div(F.lit(1), n_t) + safe_div(F.lit(1), n_c)))


def proportion_p(x_t: Column, n_t: Column, x_c: Column, n_c: Column) -> Column:
    """Two-sided p-value of the pooled z-test of two proportions."""
    se = pooled_se(x_t, n_t, x_c, n_c)
    return normal_two_sided_p(F.when(se > 0, (safe_div(x_t, n_t) - safe_div(x_c, n_c)) / se))


def unpooled_se(x_t: Column, n_t: Column, x_c: Column, n_c: Column) -> Column:
    """Wald standard error sqrt(rt(1-rt)/nt + rc(1-rc)/nc)."""
    r_t = safe_div(x_t, n_t)
    r_c = safe_div(x_c, n_c)
    return F.sqrt(safe_div(r_t * (F.lit(1.0) - r_t), n_t) + safe_div(r_c * (F.lit(1.0) - r_c), n_c))


def ship_rule(p_value: Column, lift: Column, spec: ExperimentSpec = DEFAULT_SPEC) -> Column:
    """'ship' when significant and positive on unrounded values, else 'do_not_ship'."""
    ships = F.coalesce((p_value < F.lit(spec.alpha)) & (lift > F.lit(0.0)), F.lit(False))
    return F.when(ships, F.lit("ship")).otherwise(F.lit("do_not_ship"))


def proportion_comparison(summary: DataFrame, success: str = "activations",
                          spec: ExperimentSpec = DEFAULT_SPEC,
                          by: tuple[str, ...] = ("experiment_id",)) -> DataFrame:
    """Every statistic of a two-proportion comparison, for each treatment row.

    Returns the key columns and x_t, n_t, x_c, n_c, control_rate, variant_rate,
    absolute_lift, relative_lift, se, z, p_value, ci_lower, ci_upper,
    unpooled_lower, unpooled_upper and decision.
    """
    paired = with_control(summary.select(*by, "variant", F.col(success).alias("x"), F.col("users").alias("n")),
                          ["x", "n"], spec, by)
    x_t, n_t, x_c, n_c = F.col("x"), F.col("n"), F.col("x_c"), F.col("n_c")
    r_t = safe_div(x_t, n_t)
    r_c = safe_div(x_c, n_c)
    lift = r_t - r_c
    se = pooled_se(x_t, n_t, x_c, n_c)
    z = F.when(se > 0, lift / se)
    wald = unpooled_se(x_t, n_t, x_c, n_c)
    zc = F.lit(spec.interval_z)
    out = paired.select(
        *by, "variant",
        x_t.alias("x_t"), n_t.alias("n_t"), x_c.alias("x_c"), n_c.alias("n_c"),
        r_c.alias("control_rate"), r_t.alias("variant_rate"),
        lift.alias("absolute_lift"), F.try_divide(lift, r_c).alias("relative_lift"),
        se.alias("se"), z.alias("z"), wald.alias("_wald"),
    ).withColumns({
        "p_value": normal_two_sided_p(F.col("z")),
        "ci_lower": F.col("absolute_lift") - zc * F.col("se"),
        "ci_upper": F.col("absolute_lift") + zc * F.col("se"),
        "unpooled_lower": F.col("absolute_lift") - zc * F.col("_wald"),
        "unpooled_upper": F.col("absolute_lift") + zc * F.col("_wald"),
    }).drop("_wald")
    return out.withColumn("decision", ship_rule(F.col("p_value"), F.col("absolute_lift"), spec))


COMPARISON_COLUMNS = ("experiment_id", "variant", "control_rate", "variant_rate", "absolute_lift",
                      "relative_lift", "p_value", "ci_lower", "ci_upper", "decision")


def compare_to_control(summary: DataFrame, success: str = "activations",
                       spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """Lift, pooled z-test, pooled 95% interval and ship decision per treatment."""
    return proportion_comparison(summary, success, spec).select(*COMPARISON_COLUMNS)


def lift(summary: DataFrame, spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    return proportion_comparison(summary, spec=spec).select(
        "experiment_id", "variant", "control_rate", "variant_rate", "absolute_lift", "relative_lift")


def ztest(summary: DataFrame, spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    return proportion_comparison(summary, spec=spec).select("experiment_id", "variant", "z", "p_value")


def lift_interval(summary: DataFrame, pooled: bool = True,
                  spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """95% interval of the absolute lift: pooled standard error or the Wald form."""
    cmp = proportion_comparison(summary, spec=spec)
    lo, hi = ("ci_lower", "ci_upper") if pooled else ("unpooled_lower", "unpooled_upper")
    return cmp.select("experiment_id", "variant", "absolute_lift",
                      F.col(lo).alias("ci_lower"), F.col(hi).alias("ci_upper"))


def ship_decision(comparison: DataFrame) -> DataFrame:
    return comparison.select("experiment_id", "variant", "p_value", "absolute_lift", "decision")


def minimum_detectable_effect(summary: DataFrame, spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """Smallest lift each treatment can detect at 5% two-sided and 80% power."""
    cmp = proportion_comparison(summary, spec=spec)
    rc = F.col("control_rate")
    z = F.lit(spec.power_z_alpha + spec.power_z_beta)
    mde = z * F.sqrt(rc * (F.lit(1.0) - rc) * (safe_div(F.lit(1), F.col("n_t")) + safe_div(F.lit(1), F.col("n_c"))))
    return cmp.select(
        "experiment_id", "variant", "control_rate",
        mde.alias("mde_absolute"),
        F.try_divide(mde, rc).alias("mde_relative"),
        F.col("absolute_lift").alias("observed_lift"),
        F.coalesce(F.abs(F.col("absolute_lift")) >= mde, F.lit(False)).alias("powered"),
    )


def required_sample_size(summary: DataFrame, spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """Users per arm needed to detect the target relative lift, per experiment."""
    is_control = F.col("variant") == F.lit(spec.control_label)
    per_exp = summary.groupBy("experiment_id").agg(
        F.max(F.when(is_control, F.col("activation_rate"))).alias("control_rate"),
        F.max(is_control.cast("int")).alias("_has_control"),
        F.min(F.when(F.col("variant").isNotNull(), F.col("users"))).alias("smallest_arm"),
    ).where(F.col("_has_control") == 1)
    p1 = F.col("control_rate")
    p2 = p1 * F.lit(1.0 + spec.target_relative_lift)
    z2 = F.lit((spec.power_z_alpha + spec.power_z_beta) ** 2)
    need = F.ceil(F.try_divide(z2 * (p1 * (F.lit(1.0) - p1) + p2 * (F.lit(1.0) - p2)), (p2 - p1) * (p2 - p1)))
    return per_exp.select(
        "experiment_id", "control_rate",
        F.when(p1 != 0, need).cast("long").alias("needed_per_arm"),
        F.col("smallest_arm").cast("long").alias("smallest_arm"),
    ).withColumn("enough", F.coalesce(F.col("smallest_arm") >= F.col("needed_per_arm"), F.lit(False)))


def revenue_welch_test(facts: DataFrame, spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """Welch t-test of revenue per exposed user, each treatment against control.

    Moments come from one aggregation over the facts (count, mean, sample
    variance per arm); the test itself runs on those few rows.
    """
    moments = facts.groupBy("experiment_id", "variant").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("revenue").alias("mean"),
        F.var_samp("revenue").alias("var"),
    )
    paired = with_control(moments, ["n", "mean", "var"], spec)
    a = safe_div(F.col("var"), F.col("n"))
    b = safe_div(F.col("var_c"), F.col("n_c"))
    s = F.sqrt(a + b)
    valid = (F.col("n") >= 2) & (F.col("n_c") >= 2) & (s > 0)
    t = F.when(valid, (F.col("mean") - F.col("mean_c")) / s)
    df = F.when(valid, F.pow(s, 4) / (a * a / (F.col("n") - 1) + b * b / (F.col("n_c") - 1)))
    return paired.select(
        "experiment_id", "variant",
        F.col("mean").alias("mean_t"), F.col("mean_c"),
        (F.col("mean") - F.col("mean_c")).alias("diff"),
        t.alias("t"), df.alias("df"),
    ).withColumn("p_value", student_t_two_sided_p(F.col("t"), F.col("df")))


def cumulative_arm_counts(facts: DataFrame, activated_at: str | None = None) -> DataFrame:
    """Users and activations per arm exposed up to each of the experiment's exposure days.

    An activation counts from its user's exposure day on.  With
    ``activated_at``, the column of its time, it counts from the day on which
    both had happened, so a day's counts hold only what was known that day.

    Daily new users and activations per arm are aggregated once; running sums
    over the experiment's exposure days (a window, no self-join) give the
    cumulative counts.  Days on which an arm had no new users carry its last
    total forward through a per-experiment calendar of exposure days, whose
    size is arms x days, independent of the number of users.
    """
    exposed = facts.where(F.col("first_exposed_at").isNotNull()).withColumn("d", F.to_date("first_exposed_at"))
    arm_day = ["experiment_id", "variant", "d"]
    if activated_at is None:
        daily = exposed.groupBy(*arm_day).agg(
            F.count(F.lit(1)).alias("nu"), F.sum("did_activate").cast("long").alias("xa"))
    else:
        known = exposed.where(F.col(activated_at).isNotNull()).withColumn("d", F.greatest("d", F.to_date(activated_at)))
        daily = (exposed.groupBy(*arm_day).agg(F.count(F.lit(1)).alias("nu"), F.lit(0).cast("long").alias("xa"))
                 .unionByName(known.groupBy(*arm_day).agg(F.lit(0).cast("long").alias("nu"), F.count(F.lit(1)).alias("xa")))
                 .groupBy(*arm_day).agg(F.sum("nu").alias("nu"), F.sum("xa").alias("xa")))
    # Arms x days is small; store it so the three branches below share one
    # computation of the facts instead of three.
    daily = materialize(daily, "daily_arm_counts")
    days = daily.groupBy(F.col("experiment_id").alias("_e"), "d").agg((F.sum("nu") > 0).alias("exposure_day"))
    arms = daily.select("experiment_id", "variant").where(F.col("variant").isNotNull()).distinct()
    grid = arms.join(days, arms["experiment_id"].eqNullSafe(days["_e"])).drop("_e")
    counts = daily.select(F.col("experiment_id").alias("_e"), F.col("variant").alias("_v"), F.col("d").alias("_d"),
                          "nu", "xa")
    on = (grid["experiment_id"].eqNullSafe(counts["_e"]) & (grid["variant"] == counts["_v"])
          & (grid["d"] == counts["_d"]))
    full = grid.join(counts, on, "left").drop("_e", "_v", "_d").fillna(0, ["nu", "xa"])
    w = Window.partitionBy("experiment_id", "variant").orderBy("d").rowsBetween(Window.unboundedPreceding, 0)
    return full.select("experiment_id", "variant", "d", "exposure_day",
                       F.sum("nu").over(w).alias("users"), F.sum("xa").over(w).alias("activations")
                       ).where("exposure_day").drop("exposure_day")


def cumulative_daily_lift(facts: DataFrame, spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """Lift and p-value of each treatment on users exposed up to each day."""
    cmp = proportion_comparison(cumulative_arm_counts(facts), spec=spec, by=("experiment_id", "d"))
    defined = (F.col("n_t") > 0) & (F.col("n_c") > 0)
    return cmp.select(
        "experiment_id", "variant", F.col("d").alias("as_of_date"),
        F.col("n_t").cast("long").alias("users_t"),
        F.coalesce(F.col("n_c"), F.lit(0)).cast("long").alias("users_c"),
        F.when(defined, F.col("absolute_lift")).alias("absolute_lift"),
        F.when(defined, F.col("p_value")).alias("p_value"),
    )


GUARDRAIL_METRICS = (
    ("error_rate", "error_users", "users"),
    ("support_rate", "support_users", "users"),
    ("cancel_rate", "cancelled_users", "subscribers"),
)


def guardrail_lift(guardrails: DataFrame, spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """Each treatment's guardrail rates against control, with a pooled z-test.

    Takes the output of ``summaries.guardrail_rates``.  A guardrail is
    ``harmful`` when the treatment's rate is significantly higher than
    control's (the same test and level as the ship rule, with the sign flipped).
    """
    long = None
    for metric, hits, base in GUARDRAIL_METRICS:
        part = guardrails.select("experiment_id", F.lit(metric).alias("metric"), "variant",
                                 F.col(base).alias("users"), F.col(hits).alias("hits"))
        long = part if long is None else long.unionByName(part)
    cmp = proportion_comparison(long, success="hits", spec=spec, by=("experiment_id", "metric"))
    harmful = F.coalesce((F.col("p_value") < F.lit(spec.alpha)) & (F.col("absolute_lift") > 0), F.lit(False))
    return cmp.select("experiment_id", "variant", "metric", "control_rate", "variant_rate", "absolute_lift",
                      "p_value", harmful.alias("harmful"))


def benjamini_hochberg(tested: DataFrame, family: tuple[str, ...], ties: list[Column]) -> DataFrame:
    """Add ``adjusted_p``, which controls the false discovery rate within each ``family`` of tests.

    The non-NULL ``p_value`` entries are ranked; the adjusted value is the
    running minimum of p*m/rank taken from the largest rank down, capped at 1.
    Tied p-values share the adjusted value because the running minimum reaches
    past the whole tie.
    """
    group = Window.partitionBy(*family)
    ranked = tested.withColumns({
        "_m": F.count("p_value").over(group),
        "_rank": F.row_number().over(group.orderBy(F.asc_nulls_last("p_value"), *ties)),
    })
    suffix = group.orderBy(F.desc("_rank")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lowest = F.min(F.col("p_value") * F.col("_m") / F.col("_rank")).over(suffix)
    return ranked.withColumn("adjusted_p", lowest).withColumn(
        "adjusted_p", F.when(F.col("p_value").isNotNull(), F.least(F.lit(1.0), "adjusted_p"))).drop("_m", "_rank")


def holm_adjusted(comparison: DataFrame, spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """Holm step-down adjustment of the treatments' p-values within each experiment.

    With the m non-NULL p-values of an experiment sorted ascending, the i-th
    gets max over j <= i of min(1, (m - j + 1) p_(j)); ties take their rank in
    (p, variant) order.  ``significant`` keeps the family-wise error rate at
    alpha across the experiment's arms.
    """
    family = Window.partitionBy("experiment_id")
    ranked = comparison.withColumns({
        "_m": F.count("p_value").over(family),
        "_rank": F.row_number().over(family.orderBy(F.asc_nulls_last("p_value"), F.asc_nulls_last("variant"))),
    })
    step = F.least(F.lit(1.0), (F.col("_m") - F.col("_rank") + 1) * F.col("p_value"))
    running = family.orderBy("_rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = ranked.withColumn("adjusted_p", F.when(F.col("p_value").isNotNull(), F.max(step).over(running)))
    return out.select(
        "experiment_id", "variant", "absolute_lift", "p_value", "adjusted_p",
        F.coalesce(F.col("adjusted_p") < F.lit(spec.alpha), F.lit(False)).alias("significant"),
    )
