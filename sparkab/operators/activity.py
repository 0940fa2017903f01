"""Product usage of exposed users, before and after their first exposure.

Usage is first reduced to one row per user with a list of days, which has at
most one entry for each day of the log.  It meets the facts in one join on the
user, and each window of days is then cut out of the list in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkab.functions.stats import normal_two_sided_p, safe_div
from sparkab.operators.compare import ship_rule, with_control
from sparkab.spec import DEFAULT_SPEC, ExperimentSpec

#: Sums of squares below this are rounding errors of the moments they come from.
NO_VARIANCE = 1e-12
#: Standard errors below this count as 0.
NO_ERROR = 1e-9


def days_of_use(activity: DataFrame) -> DataFrame:
    """One row per ``user_id`` with ``days``, an array of (day, events)."""
    daily = (activity.where(F.col("user_id").isNotNull() & F.col("activity_date").isNotNull())
             .groupBy("user_id", F.col("activity_date").alias("day")).agg(F.coalesce(F.sum("events"), F.lit(0)).alias("events")))
    return daily.groupBy("user_id").agg(F.collect_list(F.struct("day", "events")).alias("days"))


def _exposed_with_days(facts: DataFrame, activity: DataFrame) -> DataFrame:
    exposed = facts.where(F.col("first_exposed_at").isNotNull()).withColumn("exposed_on", F.to_date("first_exposed_at"))
    return exposed.join(days_of_use(activity), "user_id", "left")


def _variance(squares: Column) -> Column:
    return F.when(squares > NO_VARIANCE, squares).otherwise(F.when(squares.isNotNull(), 0.0))


def cuped_adjusted_lift(facts: DataFrame, activity: DataFrame, before_days: int = 28,
                        spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """Activation lift of each treatment, adjusted for usage before exposure.

    The covariate x is a user's product events in the ``before_days`` days
    before the day of first exposure.  What x explains of activation, with one
    slope ``theta`` for both arms together, is taken out of each user's
    outcome; that leaves the expected lift as it is and narrows its interval.
    Only the arms' moments are needed, so users are aggregated once.  Numbers
    that are undefined, such as all of them without control users, are NULL.
    """
    before = F.filter("days", lambda d: d["day"].between(F.date_sub("exposed_on", before_days), F.date_sub("exposed_on", 1)))
    used = F.aggregate(before, F.lit(0).cast("long"), lambda total, d: total + d["events"])
    users = _exposed_with_days(facts, activity).select(
        "experiment_id", "variant", F.col("did_activate").cast("double").alias("y"),
        F.coalesce(used, F.lit(0)).cast("double").alias("x"))
    moments = ["n", "x", "y", "xx", "xy", "yy"]
    arms = users.groupBy("experiment_id", "variant").agg(
        F.count("*").alias("n"), F.avg("x").alias("x"), F.avg("y").alias("y"),
        F.var_pop("x").alias("xx"), F.covar_pop("x", "y").alias("xy"), F.var_pop("y").alias("yy"))
    paired = with_control(arms, moments, spec)
    c = {name: F.col(name) for name in [*moments, *(f"{m}_c" for m in moments)]}

    def together(product: str) -> Column:
        """The sum of products of deviations from the mean of both arms."""
        a, b = product
        between = (c[a] - c[f"{a}_c"]) * (c[b] - c[f"{b}_c"]) * c["n"] * c["n_c"] / (c["n"] + c["n_c"])
        return c[product] * c["n"] + c[f"{product}_c"] * c["n_c"] + between

    theta = F.when(together("xx") > 0, together("xy") / together("xx")).when(c["n_c"] > 0, 0.0)

    def error(slope: Column) -> Column:
        """Standard error of the difference in means of y - slope * x."""
        def part(end: str) -> Column:
            spread = c[f"yy{end}"] - 2 * slope * c[f"xy{end}"] + slope * slope * c[f"xx{end}"]
            return F.try_divide(_variance(spread), c[f"n{end}"] - 1)

        s = F.sqrt(part("") + part("_c"))
        return F.when(s < NO_ERROR, 0.0).otherwise(s)

    lift = c["y"] - c["y_c"]
    out = paired.withColumn("theta", theta).withColumns({
        "absolute_lift": lift, "adjusted_lift": lift - F.col("theta") * (c["x"] - c["x_c"]),
        "s": error(F.col("theta")), "s0": error(F.lit(0.0))})
    half = F.lit(spec.interval_z) * F.col("s")
    return out.withColumn("p_value", normal_two_sided_p(safe_div(F.col("adjusted_lift"), F.col("s")))).select(
        "experiment_id", "variant", F.col("n").alias("users_t"), F.coalesce("n_c", F.lit(0)).cast("long").alias("users_c"),
        "theta", "absolute_lift", "adjusted_lift",
        (F.col("adjusted_lift") - half).alias("ci_lower"), (F.col("adjusted_lift") + half).alias("ci_upper"), "p_value",
        (1 - safe_div(F.col("s") * F.col("s"), F.col("s0") * F.col("s0"))).alias("variance_reduction"),
        ship_rule(F.col("p_value"), F.col("adjusted_lift"), spec).alias("decision"))


def weekly_retention(facts: DataFrame, activity: DataFrame, weeks: int = 8) -> DataFrame:
    """Share of exposed users who used the product in each week after first exposure.

    Week 1 starts on the day after exposure.  A user counts for a week only if
    the activity log reaches its last day, so that unfinished weeks do not look
    like drop-off.  Weeks are independent of each other.
    """
    last_day = activity.agg(F.max("activity_date")).scalar()
    week = F.explode(F.sequence(F.lit(1), F.lit(weeks))).alias("week")
    users = _exposed_with_days(facts, activity).select("experiment_id", "variant", "exposed_on", "days", week)
    first, last = F.date_add("exposed_on", F.col("week") * 7 - 6), F.date_add("exposed_on", F.col("week") * 7)
    used = F.coalesce(F.exists("days", lambda d: d["day"].between(first, last)), F.lit(False))
    out = users.where(last <= last_day).groupBy("experiment_id", "variant", "week").agg(
        F.count("*").alias("eligible_users"), F.count_if(used).alias("retained_users"))
    return out.withColumn("retention_rate", safe_div(F.col("retained_users"), F.col("eligible_users")))
