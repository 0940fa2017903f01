"""What users do after first exposure: the paths they take, and how long their subscriptions last.

Events meet the facts of their user and experiment in one join, and each pair is
reduced to one row before anything is counted, so a pair with very many events
is combined on the map side.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkab.functions.stats import safe_div
from sparkab.operators.facts import build_facts, user_facts
from sparkab.spec import DEFAULT_SPEC, ExperimentSpec

PAIR = ("user_id", "experiment_id")
DAY_MICROS = 86_400_000_000


def journey_steps(spec: ExperimentSpec = DEFAULT_SPEC) -> tuple[str, ...]:
    """The events that make up a journey, in the order that decides between equal times."""
    return (spec.signup_started_event, spec.signup_event, spec.onboarding_started_event, spec.activation_event,
            "feature_viewed", spec.feature_used_event, spec.subscription_event, spec.cancel_event)


def with_events(facts: DataFrame, events: DataFrame, since: str) -> DataFrame:
    """Each fact with the ``event_name`` and ``event_ts`` of its pair's events from the time ``since`` on; NULL without any."""
    own = events.select(*(F.col(c).alias(f"_{c}") for c in PAIR), "event_name", "event_ts")
    same = reduce(and_, (facts[c].eqNullSafe(own[f"_{c}"]) for c in PAIR))
    return facts.join(own, same & (own["event_ts"] >= facts[since]), "left").drop(*(f"_{c}" for c in PAIR))


def journey_dropoff(events: DataFrame, spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """How many users of each variant reach each path of steps, and how many stop there.

    A journey lists each step that follows first exposure once, by its first
    time.  Whole journeys are counted first; only their counts are spread over
    the beginnings of the path.  The empty path is reached by all users.
    """
    steps = journey_steps(spec)
    exposed = user_facts(events, spec).where("first_exposed_at IS NOT NULL").select(*PAIR, "variant", "first_exposed_at")
    first_times = with_events(exposed, events.where(F.col("event_name").isin(*steps)), "first_exposed_at").groupBy(*PAIR, "variant").agg(
        *(F.min(F.when(F.col("event_name") == step, F.col("event_ts"))).alias(step) for step in steps))
    taken = F.array(*(F.struct(F.col(step).alias("at"), F.lit(place).alias("place"), F.lit(step).alias("step")) for place, step in enumerate(steps)))
    journey = F.transform(F.array_sort(F.filter(taken, lambda s: s["at"].isNotNull())), lambda s: s["step"])
    whole = first_times.groupBy("experiment_id", "variant", journey.alias("journey")).agg(F.count("*").alias("users"))
    begun = whole.select("*", F.explode(F.sequence(F.lit(0), F.size("journey"))).alias("length"))
    return (begun.groupBy("experiment_id", "variant", F.array_join(F.slice("journey", F.lit(1), F.col("length")), " > ").alias("path"))
            .agg(F.sum("users").alias("reached"),
                 F.sum(F.when(F.col("length") == F.size("journey"), F.col("users")).otherwise(0)).alias("stopped"))
            .withColumn("dropoff_rate", safe_div(F.col("stopped"), F.col("reached"))))


def subscription_survival(events: DataFrame, spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """Kaplan-Meier share of subscribers not yet cancelled, by whole days since subscribing, beside control's.

    A subscription without a later cancellation still runs at the experiment's
    last event; it counts as at risk until then.  There is a row for each day on
    which one of the variant's subscriptions was cancelled.
    """
    started = F.min(F.when(F.col("event_name") == spec.subscription_event, F.col("event_ts")))
    subscribers = (build_facts(events, spec, more={"started_at": started}).where("started_at IS NOT NULL")
                   .select(*PAIR, "variant", "started_at"))
    ended = (with_events(subscribers, events.where(F.col("event_name") == spec.cancel_event), "started_at")
             .groupBy(*PAIR, "variant", "started_at").agg(F.min("event_ts").alias("ended_at")))
    last = events.groupBy(F.col("experiment_id").alias("_experiment")).agg(F.max("event_ts").alias("last_at"))
    until = F.coalesce("ended_at", "last_at")
    days = F.floor((F.unix_micros(until) - F.unix_micros("started_at")) / DAY_MICROS).cast("int")
    counts = (ended.join(last, ended["experiment_id"].eqNullSafe(last["_experiment"]))
              .groupBy("experiment_id", "variant", days.alias("day")).agg(F.count("*").alias("users"), F.count("ended_at").alias("cancelled")))

    arm, is_control = Window.partitionBy("experiment_id", "variant"), F.col("variant") == spec.control_label
    at_risk = counts.withColumn("at_risk", F.sum("users").over(arm.orderBy(F.desc("day"))))
    survival = at_risk.withColumn("survival", F.product(1 - F.col("cancelled") / F.col("at_risk")).over(arm.orderBy("day")))
    so_far = Window.partitionBy("experiment_id").orderBy("day")  # rows of the same day included
    control = F.coalesce(F.min(F.when(is_control, F.col("survival"))).over(so_far),
                         F.max(F.when(is_control, 1.0)).over(Window.partitionBy("experiment_id")))
    return survival.withColumn("control_survival", control).where("cancelled > 0").select(
        "experiment_id", "variant", "day", "at_risk", "cancelled", "survival", "control_survival")
