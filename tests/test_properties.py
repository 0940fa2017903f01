"""Invariants that must hold for any input, checked on generated variations."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sparkab.operators import compare, events, facts, ingest, segments, summaries
from sparkab.plans.tables import table
from tests.test_golden import GOLDEN, golden_raw, summary

SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))


def _facts_rows(raw):
    return sorted(map(tuple, facts.user_facts(events.dedup_events(raw)).collect()), key=str)


@SETTINGS
@given(st.lists(st.integers(min_value=0, max_value=len(GOLDEN) - 1), min_size=1, max_size=6),
       st.integers(min_value=1, max_value=9))
def test_identical_redelivery_and_partitioning_change_nothing(spark, repeats, parts):
    raw = golden_raw(spark)
    base = _facts_rows(raw)
    keys = [(GOLDEN[i][0], GOLDEN[i][5]) for i in repeats]
    cond = F.lit(False)
    for event_id, ts in keys:
        cond = cond | ((F.col("event_id") == event_id) & (F.col("event_timestamp") == ts))
    again = raw.unionByName(raw.where(cond)).repartition(parts)
    assert _facts_rows(again) == base


@SETTINGS
@given(st.integers(min_value=1, max_value=500), st.integers(min_value=1, max_value=500),
       st.integers(min_value=0, max_value=500), st.integers(min_value=0, max_value=500))
def test_swapping_arms_negates_lift_and_keeps_p(spark, nt, nc, xt, xc):
    xt, xc = min(xt, nt), min(xc, nc)
    a = compare.proportion_comparison(summary(spark, [("e", "control", nc, xc, 0), ("e", "t", nt, xt, 0)])).first()
    b = compare.proportion_comparison(summary(spark, [("e", "control", nt, xt, 0), ("e", "t", nc, xc, 0)])).first()
    assert abs(a.absolute_lift + b.absolute_lift) < 1e-12
    assert (a.p_value is None and b.p_value is None) or abs(a.p_value - b.p_value) < 1e-12
    assert a.ci_lower <= a.absolute_lift <= a.ci_upper


def test_segment_users_sum_to_variant_users(spark, small_dir):
    f = facts.user_facts(events.dedup_events(table(spark, small_dir, "raw_events")))
    per_variant = {(r.experiment_id, r.variant): r.users for r in summaries.variant_summary(f).collect()}
    seg = segments.segment_summary(f).groupBy("experiment_id", "variant", "segment_column").agg(
        F.sum("users").alias("u")).collect()
    assert seg and all(per_variant[(r.experiment_id, r.variant)] == r.u for r in seg)


def test_accepted_plus_rejected_is_every_request(spark, small_dir):
    requests = table(spark, small_dir, "ingest_requests")
    t = ingest.tally(ingest.route_requests(requests)).first()
    assert t.rows_read == requests.count() == t.accepted + t.rejected
