"""The launch review: one recommendation for each treatment of each registered experiment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkab.functions.stats import safe_div
from sparkab.operators.compare import GUARDRAIL_METRICS, proportion_p
from sparkab.operators.facts import build_facts
from sparkab.operators.srm import srm_goodness_of_fit
from sparkab.operators.summaries import guardrail_rates
from sparkab.session import materialize
from sparkab.spec import DEFAULT_SPEC, ExperimentSpec


def launch_review(events: DataFrame, experiments: DataFrame, spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """Judge each treatment on its experiment's own primary event, traffic split and guardrails.

    A split that is off makes the other numbers untrustworthy, so it comes
    first (``investigate``).  A guardrail that is significantly worse than
    control's stops a launch (``hold``), however good the lift.  Experiments
    without a control are left out, as are treatments without users.
    """
    primary = experiments.select(F.col("experiment_id").alias("_experiment"), "primary_event")
    converted = F.max(F.coalesce(F.col("event_name") == F.col("primary_event"), F.lit(False)).cast("int"))
    facts = materialize(
        build_facts(events.join(primary, F.col("experiment_id") == F.col("_experiment"), "left"), spec,
                    guardrails=True, more={"converted": converted}), "review_facts")
    conversions = facts.groupBy("experiment_id", "variant").agg(F.sum("converted").alias("converted"))
    registry = experiments.where(F.col("control_variant").isNotNull()).select(
        "experiment_id", "primary_event", "control_variant", "variants")
    arms = guardrail_rates(facts).join(conversions, ["experiment_id", "variant"]).join(registry, "experiment_id")

    counts = ["users", "converted", *dict.fromkeys(c for _, *pair in GUARDRAIL_METRICS for c in pair if c != "users")]
    whole = Window.partitionBy("experiment_id")
    is_control = F.col("variant") == F.col("control_variant")
    paired = arms.withColumns({f"{c}_c": F.max(F.when(is_control, F.col(c))).over(whole) for c in counts}).where(
        ~is_control & F.array_contains("variants", F.col("variant")))

    def worse(hits: str, base: str):
        test = [F.col(c) for c in (hits, base, f"{hits}_c", f"{base}_c")]
        return (safe_div(*test[:2]) > safe_div(*test[2:])) & (proportion_p(*test) < spec.alpha)

    harmed = F.array_compact(F.array(*(F.when(worse(hits, base), F.lit(name)) for name, hits, base in sorted(GUARDRAIL_METRICS))))
    status = srm_goodness_of_fit(facts, experiments, spec).select("experiment_id", F.col("status").alias("srm_status"))
    recommendation = (
        F.when(~F.col("srm_status").eqNullSafe("pass"), "investigate")
        .when(F.size("harmed_guardrails") > 0, "hold")
        .when((F.col("p_value") < spec.alpha) & (F.col("absolute_lift") > 0), "ship")
        .otherwise("do_not_ship"))
    rates = [safe_div(F.col("converted_c"), F.col("users_c")), safe_div(F.col("converted"), F.col("users"))]
    return paired.join(status, "experiment_id", "left").select(
        "experiment_id", "variant", "primary_event", "users",
        F.coalesce("users_c", F.lit(0)).cast("long").alias("control_users"),
        rates[0].alias("control_rate"), rates[1].alias("variant_rate"), (rates[1] - rates[0]).alias("absolute_lift"),
        proportion_p(*(F.col(c) for c in ("converted", "users", "converted_c", "users_c"))).alias("p_value"),
        "srm_status", harmed.alias("harmed_guardrails")).withColumn("recommendation", recommendation)
