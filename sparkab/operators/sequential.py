"""Sequential testing with always-valid p-values (mixture SPRT).

At every look (each UTC day with new exposures) the treatment's cumulative
activation counts are compared with control.  With the pooled variance
V = q(1-q)(1/nt + 1/nc) of the observed difference d and a normal mixing
distribution N(0, tau^2) over the true difference, the mixture likelihood
ratio is

    L = sqrt(V / (V + tau^2)) * exp(tau^2 d^2 / (2 V (V + tau^2)))

and the always-valid p-value is the running minimum of 1/L over the looks so
far (Johari, Pekelis and Walsh, 2017).  Stopping the first time it falls below
alpha keeps the false-positive rate at alpha however often the experiment is
looked at, unlike the fixed-horizon z-test repeated daily.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkab.operators.compare import cumulative_arm_counts, pooled_se, proportion_comparison
from sparkab.spec import DEFAULT_SPEC, ExperimentSpec



def sequential_test(facts: DataFrame, tau: float = 0.05, spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per experiment, treatment and look day with the always-valid p-value.

    ``facts`` are funnel facts: a look counts the activations up to its own day.

    ``stop`` marks looks at which the experiment may stop with a significant
    result; ``decision`` is ship when it stops with a positive lift.
    """
    cum = cumulative_arm_counts(facts, activated_at="onboarding_completed_at")
    cmp = proportion_comparison(cum, spec=spec, by=("experiment_id", "d"))
    v = F.pow(pooled_se(F.col("x_t"), F.col("n_t"), F.col("x_c"), F.col("n_c")), 2)
    t2 = F.lit(tau * tau)
    log_lr = 0.5 * F.log(v / (v + t2)) + t2 * F.pow(F.col("absolute_lift"), 2) / (2 * v * (v + t2))
    defined = (F.col("n_t") > 0) & (F.coalesce(F.col("n_c"), F.lit(0)) > 0) & (v > 0)
    looks = cmp.select(
        "experiment_id", "variant", F.col("d").alias("as_of_date"),
        F.col("n_t").cast("long").alias("users_t"), F.coalesce(F.col("n_c"), F.lit(0)).cast("long").alias("users_c"),
        F.when(defined, F.col("absolute_lift")).alias("absolute_lift"),
        F.when(defined, F.col("z")).alias("z"),
        F.when(defined, F.least(F.lit(1.0), F.exp(-log_lr))).alias("_p_look"),
    )
    w = (Window.partitionBy("experiment_id", "variant").orderBy("as_of_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = looks.withColumn("always_valid_p", F.min("_p_look").over(w)).drop("_p_look")
    stop = F.coalesce(F.col("always_valid_p") < F.lit(spec.alpha), F.lit(False))
    return out.withColumn("stop", stop).withColumn(
        "decision",
        F.when(stop & (F.col("absolute_lift") > 0), F.lit("ship"))
        .when(stop, F.lit("do_not_ship")).otherwise(F.lit("continue")),
    )
