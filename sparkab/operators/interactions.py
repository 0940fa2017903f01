"""Experiments that disturb each other, seen in the users who take part in both."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkab.functions.stats import normal_two_sided_p, safe_div
from sparkab.operators.compare import benjamini_hochberg
from sparkab.session import materialize
from sparkab.spec import DEFAULT_SPEC, ExperimentSpec

CELLS = ("ab", "ac", "cb", "cc")


def experiment_interactions(facts: DataFrame, spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """Whether a treatment's activation lift differs under another experiment's treatment.

    For each treatment a of one experiment and b of another, the users of both
    experiments form four cells: a or control in the first, b or control in the
    second.  ``interaction`` is the lift of a among users of b, less its lift
    among control users of the other experiment.  Without users in one of the
    cells it is NULL.  All tests form one family for the adjustment.

    A user's facts are gathered in a list, which the number of experiments
    bounds, and paired there.  Only counts per pair of arms leave the tasks.
    """
    known = facts.where(F.col("user_id").isNotNull() & F.col("experiment_id").isNotNull() & F.col("variant").isNotNull())
    own = F.struct("experiment_id", "variant", "did_activate")
    pairs = (known.groupBy("user_id").agg(F.collect_list(own).alias("mine")).where(F.size("mine") > 1)
             .select("mine", F.explode("mine").alias("e")).select("e", F.explode("mine").alias("f"))
             .where("e.experiment_id <> f.experiment_id")
             .groupBy("e.experiment_id", "e.variant", F.col("f.experiment_id").alias("other_experiment_id"),
                      F.col("f.variant").alias("other_variant"))
             .agg(F.count("*").alias("n"), F.sum("e.did_activate").alias("x")))
    pairs = materialize(pairs, "arm_pairs")
    control = F.lit(spec.control_label)
    # Each count of control users serves every treatment of its experiment.
    both = ["experiment_id", "other_experiment_id"]
    arms = pairs.where((F.col("variant") != control) & (F.col("other_variant") != control)).select(
        *both, "variant", "other_variant", F.col("n").alias("n_ab"), F.col("x").alias("x_ab"))
    counts = lambda cell: (F.col("n").alias(f"n_{cell}"), F.col("x").alias(f"x_{cell}"))
    of_a = pairs.where((F.col("variant") != control) & (F.col("other_variant") == control)).select(*both, "variant", *counts("ac"))
    of_b = pairs.where((F.col("variant") == control) & (F.col("other_variant") != control)).select(*both, "other_variant", *counts("cb"))
    neither = pairs.where((F.col("variant") == control) & (F.col("other_variant") == control)).select(*both, *counts("cc"))
    cells = (arms.join(of_a, [*both, "variant"], "left").join(of_b, [*both, "other_variant"], "left")
             .join(neither, both, "left"))
    n, x = ({c: F.col(f"{kind}_{c}") for c in CELLS} for kind in "nx")
    rate = {c: safe_div(x[c], n[c]) for c in CELLS}
    overall = safe_div(sum(x.values()), sum(n.values()))
    error = F.sqrt(overall * (1 - overall) * sum(safe_div(F.lit(1), n[c]) for c in CELLS))
    tested = cells.select(
        "experiment_id", "variant", "other_experiment_id", "other_variant", n["ab"].alias("users"),
        F.least(*(F.coalesce(n[c], F.lit(0)) for c in CELLS)).cast("long").alias("smallest_cell"),
        ((rate["ab"] - rate["cb"]) - (rate["ac"] - rate["cc"])).alias("interaction"), error.alias("error"),
    ).withColumn("p_value", normal_two_sided_p(safe_div(F.col("interaction"), F.col("error")))).drop("error")
    order = [F.asc(c) for c in ("experiment_id", "variant", "other_experiment_id", "other_variant")]
    return benjamini_hochberg(tested, (), order).withColumn(
        "interacting", F.coalesce(F.col("adjusted_p") < spec.alpha, F.lit(False)))
