"""Per experiment and variant totals computed from user facts.

All of these are plain two-phase aggregations over the (small) facts table;
the statistics in ``compare`` only ever see their outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkab.functions.stats import money, money_round, rounded_ratio, safe_div
from sparkab.spec import DEFAULT_SPEC, ExperimentSpec

KEYS = ("experiment_id", "variant")


def variant_summary(facts: DataFrame, by: tuple[str, ...] = ("experiment_id",),
                    ordered: bool = False) -> DataFrame:
    """Totals per variant: the input of every significance test.

    ``revenue`` is the exact sum rounded to cents (half away from zero);
    ``avg_revenue_per_user`` divides that rounded figure by users.  Rates are
    not rounded.  ``by=()`` pools all experiments into one analysis.  Sorting
    is left to the caller (``ordered``), since a sort inside a larger plan
    costs a range shuffle that later steps throw away.
    """
    keys = [*by, "variant"]
    out = facts.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("did_activate").cast("long").alias("activations"),
        F.sum("did_subscribe").cast("long").alias("subscriptions"),
        money_round(F.sum(money(F.col("revenue")))).alias("revenue"),
    )
    out = with_rates(out)
    return out.orderBy(*[F.asc_nulls_last(k) for k in keys]) if ordered else out


def with_rates(totals: DataFrame) -> DataFrame:
    """The totals of variants with what they come to per user."""
    return totals.withColumns({
        "activation_rate": safe_div(F.col("activations"), F.col("users")),
        "subscription_rate": safe_div(F.col("subscriptions"), F.col("users")),
        "avg_revenue_per_user": safe_div(F.col("revenue"), F.col("users")),
    })


def experiment_summary(funnel_facts: DataFrame) -> DataFrame:
    """Summary over every user with events, exposed or not, with rounded figures."""
    return (
        funnel_facts.groupBy(*KEYS).agg(
            F.count(F.lit(1)).alias("users"),
            F.sum("was_exposed").cast("long").alias("exposed_users"),
            F.sum("did_signup").cast("long").alias("signups"),
            F.sum("did_activate").cast("long").alias("activations"),
            F.sum("did_subscribe").cast("long").alias("subscriptions"),
            F.sum(money(F.col("revenue"))).alias("_rev"),
            F.count("revenue").alias("_rev_n"),
        )
        .select(
            *KEYS, "users", "exposed_users", "signups", "activations", "subscriptions",
            rounded_ratio(F.col("activations"), F.col("users"), 4).alias("activation_rate"),
            rounded_ratio(F.col("subscriptions"), F.col("users"), 4).alias("subscription_rate"),
            money_round(F.col("_rev")).alias("total_revenue"),
            money_round(F.try_divide(F.col("_rev"), F.col("_rev_n"))).alias("avg_revenue_per_user"),
        )
        .orderBy(*[F.asc_nulls_last(k) for k in KEYS])
    )


def signup_rate(facts: DataFrame) -> DataFrame:
    """Users who completed signup over exposed users, per variant."""
    return (
        facts.groupBy(*KEYS)
        .agg(F.count(F.lit(1)).alias("users"), F.sum("did_signup").cast("long").alias("signups"))
        .withColumn("signup_rate", safe_div(F.col("signups"), F.col("users")))
    )


def funnel_conversion(funnel_facts: DataFrame) -> DataFrame:
    """Independent funnel step counts among exposed users."""
    def reached(c: str):
        return F.count(c).cast("long")

    return (
        funnel_facts.where(F.col("was_exposed") == 1)
        .groupBy(*KEYS)
        .agg(
            F.count(F.lit(1)).alias("exposed"),
            reached("signup_started_at").alias("signup_started"),
            reached("signup_completed_at").alias("signup_completed"),
            reached("onboarding_started_at").alias("onboarding_started"),
            reached("onboarding_completed_at").alias("activated"),
            F.sum("did_subscribe").cast("long").alias("subscribed"),
        )
        .withColumn("activation_rate", safe_div(F.col("activated"), F.col("exposed")))
    )


def guardrail_rates(facts: DataFrame) -> DataFrame:
    """Error, support-contact and cancellation rates among exposed users.

    Takes facts built with ``guardrails=True``: the per-pair guardrail counts
    come from the same aggregation as the funnel flags, so the events are
    grouped once.
    """
    out = facts.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("users"),
        F.count(F.when(F.col("error_events") > 0, 1)).alias("error_users"),
        F.sum("error_events").cast("long").alias("error_events"),
        F.count(F.when(F.col("did_contact_support") == 1, 1)).alias("support_users"),
        F.count(F.when(F.col("did_subscribe") == 1, 1)).alias("subscribers"),
        F.count(F.when((F.col("did_subscribe") == 1) & (F.col("did_cancel") == 1), 1)).alias("cancelled_users"),
    )
    return out.withColumns({
        "error_rate": safe_div(F.col("error_users"), F.col("users")),
        "support_rate": safe_div(F.col("support_users"), F.col("users")),
        "cancel_rate": safe_div(F.col("cancelled_users"), F.col("subscribers")),
    })


def daily_exposures(facts: DataFrame) -> DataFrame:
    """Newly exposed users per UTC day with a running total per arm."""
    daily = (
        facts.where(F.col("first_exposed_at").isNotNull())
        .groupBy(*KEYS, F.to_date("first_exposed_at").alias("exposure_date"))
        .agg(F.count(F.lit(1)).alias("new_users"))
    )
    w = (Window.partitionBy(*KEYS).orderBy("exposure_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn("cumulative_users", F.sum("new_users").over(w).cast("long"))


def pre_exposure_conversions(funnel_facts: DataFrame) -> DataFrame:
    """Activated users whose activation predates their first exposure."""
    act = funnel_facts.where((F.col("was_exposed") == 1) & (F.col("did_activate") == 1))
    return (
        act.groupBy(*KEYS)
        .agg(
            F.count(F.lit(1)).alias("activated"),
            F.count(F.when(F.col("onboarding_completed_at") < F.col("first_exposed_at"), 1)).alias("before_exposure"),
        )
        .withColumn("share", safe_div(F.col("before_exposure"), F.col("activated")))
    )


def time_to_activate_percentiles(funnel_facts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile hours from exposure to activation.

    ``percentile_approx`` keeps a bounded sketch per group, so the memory per
    group does not grow with its size; the default accuracy keeps the rank
    error within 1/10000 of the group.
    """
    hours = (F.unix_micros("onboarding_completed_at") - F.unix_micros("first_exposed_at")) / F.lit(3600e6)
    rows = funnel_facts.where(
        F.col("first_exposed_at").isNotNull() & F.col("onboarding_completed_at").isNotNull()
        & (F.col("onboarding_completed_at") >= F.col("first_exposed_at"))
    ).select(*KEYS, hours.alias("hours"))
    return rows.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("users"),
        F.percentile_approx("hours", 0.5, accuracy).alias("p50_hours"),
        F.percentile_approx("hours", 0.9, accuracy).alias("p90_hours"),
    )


def approx_users_by_variant(raw: DataFrame, spec: ExperimentSpec = DEFAULT_SPEC,
                            rsd: float = 0.01) -> DataFrame:
    """Exposure rows and a HyperLogLog++ estimate of distinct exposed users.

    Reads raw exposure rows with no dedup; the sketch has a fixed size per
    group, so a live count costs one pass and no shuffle of user ids.
    """
    rows = raw.where((F.col("event_name") == spec.exposure_event) & F.col("user_id").isNotNull())
    return rows.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("exposure_rows"),
        F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_users"),
    )


def session_summary(events: DataFrame) -> DataFrame:
    """One row per session id over deduplicated events."""
    out = (
        events.where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(
            F.min("user_id").alias("user_id"),
            F.count_distinct("user_id").alias("users"),
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("experiment_id").alias("experiments"),
            F.min("event_ts").alias("first_event_at"),
            F.max("event_ts").alias("last_event_at"),
        )
    )
    duration = (F.unix_micros("last_event_at") - F.unix_micros("first_event_at")) / F.lit(1e6)
    return out.withColumn("duration_seconds", duration.cast("double"))
