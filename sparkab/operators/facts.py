"""One row per user per experiment: the unit of analysis.

``build_facts`` is a single conditional aggregation over deduplicated events
grouped by (user_id, experiment_id), with no self-joins.  Spark aggregates it
in two phases (partial per map task, final after the shuffle), so a heavy user
such as a QA account is pre-combined on every map task before its rows move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkab.functions.stats import money
from sparkab.schemas import USER_FACT_COLUMNS
from sparkab.spec import DEFAULT_SPEC, ExperimentSpec

ATTRIBUTE_COLUMNS = ("variant", "device_type", "country", "traffic_source", "plan_type")

FUNNEL_FACT_COLUMNS: tuple[str, ...] = (
    "user_id", "experiment_id", "variant", "device_type", "country", "traffic_source",
    "plan_type", "first_exposed_at", "signup_started_at", "signup_completed_at",
    "onboarding_started_at", "onboarding_completed_at", "first_feature_used_at",
    "was_exposed", "did_signup", "did_activate", "did_subscribe", "revenue",
)


def _earliest_non_null(c: str) -> Column:
    """The value of ``c`` on the group's earliest row where it is not NULL.

    Rows are ordered by event time (NULL last), then event id (NULL last);
    the NULL flags in front make NULLs sort after every value.
    """
    key = F.struct(
        F.col("event_ts").isNull(), F.col("event_ts"),
        F.col("event_id").isNull(), F.col("event_id"),
        F.col(c).alias("v"),
    )
    return F.min(F.when(F.col(c).isNotNull(), key)).getField("v").alias(c)


def _first_time(event: str) -> Column:
    return F.min(F.when(F.col("event_name") == event, F.col("event_ts")))


def _ever(event: str) -> Column:
    return F.max(F.when(F.col("event_name") == event, F.lit(1)).otherwise(F.lit(0))).cast("int")


GUARDRAIL_COLUMNS = ("error_events", "did_contact_support", "did_cancel")


def build_facts(events: DataFrame, spec: ExperimentSpec = DEFAULT_SPEC,
                exposed_only: bool = True, milestones: bool = False,
                guardrails: bool = False, more: dict[str, Column] | None = None) -> DataFrame:
    """Collapse deduplicated typed events to user-experiment facts.

    Event names match exactly.  Conversions count whatever their order in time
    relative to exposure.  ``revenue`` sums revenue over subscription rows and
    adds 0 for every other row, so it is NULL only for a group made entirely of
    subscription rows without revenue.  With ``exposed_only`` groups without an
    exposure row are dropped; ``milestones`` adds the first time of every
    funnel step; ``guardrails`` adds per-pair guardrail counts in the same pass,
    and ``more`` further aggregates by name.
    """
    more = more or {}
    revenue = F.sum(
        F.when(F.col("event_name") == spec.subscription_event, money(F.col("revenue")))
        .otherwise(F.lit(0).cast("decimal(28,9)"))
    ).cast("double").alias("revenue")
    aggs = [_earliest_non_null(c) for c in ATTRIBUTE_COLUMNS]
    aggs += [
        _first_time(spec.exposure_event).alias("first_exposed_at"),
        _first_time(spec.signup_started_event).alias("signup_started_at"),
        _first_time(spec.signup_event).alias("signup_completed_at"),
        _first_time(spec.onboarding_started_event).alias("onboarding_started_at"),
        _first_time(spec.activation_event).alias("onboarding_completed_at"),
        _first_time(spec.feature_used_event).alias("first_feature_used_at"),
        _ever(spec.exposure_event).alias("was_exposed"),
        _ever(spec.signup_event).alias("did_signup"),
        _ever(spec.activation_event).alias("did_activate"),
        _ever(spec.subscription_event).alias("did_subscribe"),
        revenue,
        F.count(F.when(F.col("event_name") == spec.error_event, 1)).alias("error_events"),
        _ever(spec.support_event).alias("did_contact_support"),
        _ever(spec.cancel_event).alias("did_cancel"),
        *(aggregate.alias(name) for name, aggregate in more.items()),
    ]
    facts = events.groupBy("user_id", "experiment_id").agg(*aggs)
    if exposed_only:
        facts = facts.where(F.col("was_exposed") == 1)
    columns = list(FUNNEL_FACT_COLUMNS if milestones else USER_FACT_COLUMNS)
    if guardrails:
        columns += list(GUARDRAIL_COLUMNS)
    return facts.select(*columns, *more)


def user_facts(events: DataFrame, spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """Curated facts: exposed (user, experiment) pairs with flags and revenue."""
    return build_facts(events, spec, exposed_only=True, milestones=False)


def user_funnel_facts(events: DataFrame, spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """Inspection facts: every (user, experiment) pair with all milestone times."""
    return build_facts(events, spec, exposed_only=False, milestones=True)
