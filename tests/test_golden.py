"""Hand-written rows with known answers: statistics vectors, golden events, payloads."""

import math

import pytest
from pyspark.sql import functions as F

from sparkab.functions.formatting import dollars, percent
from sparkab.operators import assignment, compare, events, facts, srm
from sparkab.operators.ingest import route_requests
from sparkab.schemas import RAW_COLUMNS
from sparkab.sources.raw_zone import strict_json_line

SUMMARY_SCHEMA = "experiment_id string, variant string, users bigint, activations bigint, subscriptions bigint"


def summary(spark, rows):
    return spark.createDataFrame(rows, SUMMARY_SCHEMA).withColumn(
        "activation_rate", F.col("activations") / F.col("users"))


@pytest.mark.parametrize("xt,nt,xc,nc,lift,rel,p,lo,hi,decision", [
    (130, 1000, 100, 1000, 0.03, 0.3, 0.035488, 0.002036, 0.057964, "ship"),
    (110, 1000, 100, 1000, 0.01, 0.1, 0.465744, -0.016871, 0.036871, "do_not_ship"),
    (70, 1000, 100, 1000, -0.03, -0.3, 0.016155, -0.054445, -0.005555, "do_not_ship"),
    (100, 1000, 100, 1000, 0.0, 0.0, 1.0, -0.026296, 0.026296, "do_not_ship"),
    (10, 100, 0, 100, 0.1, None, 0.001177, 0.039589, 0.160411, "ship"),
    (0, 100, 0, 100, 0.0, None, None, 0.0, 0.0, "do_not_ship"),
    (342, 1641, 258, 1723, None, None, 0.000009, None, None, "ship"),
])
def test_comparison_vectors(spark, xt, nt, xc, nc, lift, rel, p, lo, hi, decision):
    df = summary(spark, [("e", "control", nc, xc, 0), ("e", "t", nt, xt, 0)])
    row = compare.compare_to_control(df).collect()[0]

    def close(a, b):
        return (a is None and b is None) or (a is not None and b is not None and abs(a - b) < 5e-7)

    if lift is not None:
        assert close(row.absolute_lift, lift)
        assert close(row.relative_lift, rel)
        assert close(row.ci_lower, lo) and close(row.ci_upper, hi)
    assert close(row.p_value, p)
    assert row.decision == decision


def test_ztest_statistic_and_swap(spark):
    df = summary(spark, [("e", "control", 1000, 100, 0), ("e", "t", 1000, 130, 0)])
    z = compare.ztest(df).collect()[0]
    assert abs(z.z - 2.102741) < 5e-7
    swapped = summary(spark, [("e", "control", 1000, 130, 0), ("e", "t", 1000, 100, 0)])
    z2 = compare.ztest(swapped).collect()[0]
    assert abs(z2.z + z.z) < 1e-12 and abs(z2.p_value - z.p_value) < 1e-12


def test_unpooled_interval_vector(spark):
    df = summary(spark, [("e", "control", 1000, 100, 0), ("e", "t", 1000, 130, 0)])
    row = compare.lift_interval(df, pooled=False).collect()[0]
    assert abs(row.ci_lower - 0.002067) < 5e-7 and abs(row.ci_upper - 0.057933) < 5e-7


def test_no_control_gives_nulls(spark):
    df = summary(spark, [("e", "layout_a", 100, 10, 0), ("e", "layout_b", 100, 12, 0)])
    rows = compare.compare_to_control(df).collect()
    assert len(rows) == 2
    assert all(r.p_value is None and r.control_rate is None and r.decision == "do_not_ship" for r in rows)


@pytest.mark.parametrize("users,chi,p,status,gof_p", [
    ([1000, 1000, 1000], 0.0, 1.0, "pass", 1.0),
    ([1700, 1650, 1650], 0.497537, 0.779760, "pass", 0.606531),
    ([1100, 950, 950], 7.326007, 0.025655, "pass", 0.000553),
    ([34000, 33000, 33000], 9.950744, 0.006906, "investigate_sample_ratio_mismatch", 0.000045),
    ([550, 450], 4.814035, 0.028229, "pass", 0.001565),
    ([501, 499], 0.0, 1.0, "pass", 0.949571),
    ([260, 240, 270, 230], 2.002724, 0.571841, "pass", 0.261464),
])
def test_sample_ratio_vectors(spark, users, chi, p, status, gof_p):
    arms = [f"a{i}" for i in range(len(users))]
    df = summary(spark, [("e", a, u, 0, 0) for a, u in zip(arms, users)])
    row = srm.sample_ratio_check(df).collect()[0]
    assert row.arms == len(users) and row.users == sum(users)
    assert abs(row.chi_square - chi) < 5e-6 and abs(row.p_value - p) < 5e-7 and row.status == status
    registry = spark.createDataFrame(
        [("e", arms, [1.0 / len(arms)] * len(arms))], "experiment_id string, variants array<string>, weights array<double>")
    fact_rows = spark.createDataFrame([("e", a) for a, u in zip(arms, users) for _ in range(u)],
                                      "experiment_id string, variant string")
    gof = srm.srm_goodness_of_fit(fact_rows, registry).collect()[0]
    assert abs(gof.p_value - gof_p) < 5e-7


def test_published_result_is_reproduced(spark):
    df = summary(spark, [("onboarding_v2", "control", 1723, 258, 0), ("onboarding_v2", "simplified", 1637, 300, 0),
                         ("onboarding_v2", "guided_checklist", 1641, 342, 0)])
    rates = {r.variant: r.variant_rate for r in compare.compare_to_control(df).collect()}
    assert round(rates["guided_checklist"], 4) == 0.2084 and round(rates["simplified"], 4) == 0.1833
    p = {r.variant: r.p_value for r in compare.compare_to_control(df).collect()}
    assert round(p["guided_checklist"], 6) == 0.000009 and round(p["simplified"], 6) == 0.009056
    assert srm.sample_ratio_check(df).collect()[0].status == "pass"


# Golden events: made-up rows covering redelivery, flagged copies, late copies,
# conversions before exposure, an unexposed user, two variants and an experiment
# without control.
GOLDEN = [
    ("e01", "u1", "exp_a", "control", "experiment_exposed", "2026-01-05T10:00:00+00:00", "desktop", "0.0", "False", "False"),
    ("e02", "u1", "exp_a", "control", "signup_completed", "2026-01-05T10:03:00+00:00", "desktop", "5.0", "False", "False"),
    ("e03", "u1", "exp_a", "control", "onboarding_completed", "2026-01-05T10:20:00+00:00", "desktop", "0.0", "False", "False"),
    ("e04", "u1", "exp_a", "control", "subscription_started", "2026-01-05T11:00:00+00:00", "desktop", "29.0", "False", "False"),
    ("e04", "u1", "exp_a", "control", "subscription_started", "2026-01-06T11:00:00+00:00", "desktop", "31.0", "False", "False"),
    ("e05", "u2", "exp_a", "control", "experiment_exposed", "2026-01-05T23:30:00-05:00", "mobile", "0.0", "False", "False"),
    ("e06", "u3", "exp_a", "simplified", "experiment_exposed", "2026-01-05T12:00:00+00:00", "desktop", "0.0", "False", "False"),
    ("e07", "u3", "exp_a", "simplified", "experiment_exposed", "2026-01-03T12:00:00+00:00", "desktop", "0.0", "False", "True"),
    ("e08", "u3", "exp_a", "simplified", "subscription_started", "2026-01-05T13:00:00+00:00", "desktop", "99.0", "False", "False"),
    ("e09", "u3", "exp_a", "simplified", "subscription_started", "2026-01-05T13:00:00+00:00", "desktop", "99.0", "True", "False"),
    ("e10", "u4", "exp_a", "simplified", "onboarding_completed", "2026-01-05T08:00:00+00:00", "mobile", "0.0", "False", "False"),
    ("e11", "u4", "exp_a", "simplified", "experiment_exposed", "2026-01-05T09:00:00+00:00", "mobile", "0.0", "False", "False"),
    ("e12", "u5", "exp_a", "simplified", "subscription_started", "2026-01-05T09:00:00+00:00", "mobile", None, "False", "False"),
    ("e13", "u6", "exp_a", "simplified", "experiment_exposed", "2026-01-05T14:00:00+00:00", "tablet", "0.0", "False", "False"),
    ("e14", "u6", "exp_a", "control", "signup_completed", "2026-01-05T14:05:00+00:00", "tablet", "0.0", "False", "False"),
    ("e15", "u1", "exp_b", "simplified", "experiment_exposed", "2026-01-07T10:00:00+00:00", "desktop", "0.0", "False", "False"),
]


def golden_raw(spark):
    rows = []
    for i, (eid, uid, exp, var, name, ts, dev, rev, dup, late) in enumerate(GOLDEN):
        ingested = f"2026-01-0{5 + (i == 4)}T23:59:0{i % 10}.000000+00:00"
        rows.append({
            "event_id": eid, "user_id": uid, "session_id": f"s_{uid}", "variant": var, "event_name": name,
            "event_timestamp": ts, "device_type": dev, "country": "US", "traffic_source": "organic",
            "plan_type": "free", "revenue": rev, "is_duplicate": dup, "is_late_arriving": late,
            "_ingested_at": ingested, "experiment_id": exp, "event_date": ts[:10], "ingest_date": ingested[:10],
        })
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW_COLUMNS)).select(*RAW_COLUMNS)


def test_golden_user_facts(spark):
    got = {(r.experiment_id, r.user_id): r for r in facts.user_facts(events.dedup_events(golden_raw(spark))).collect()}
    expected = {
        ("exp_a", "u1"): ("control", "2026-01-05 10:00:00", 1, 1, 1, 29.0),
        ("exp_a", "u2"): ("control", "2026-01-06 04:30:00", 0, 0, 0, 0.0),
        ("exp_a", "u3"): ("simplified", "2026-01-03 12:00:00", 0, 0, 1, 198.0),
        ("exp_a", "u4"): ("simplified", "2026-01-05 09:00:00", 0, 1, 0, 0.0),
        ("exp_a", "u6"): ("simplified", "2026-01-05 14:00:00", 1, 0, 0, 0.0),
        ("exp_b", "u1"): ("simplified", "2026-01-07 10:00:00", 0, 0, 0, 0.0),
    }
    assert set(got) == set(expected)
    for key, (var, first, signup, act, sub, rev) in expected.items():
        r = got[key]
        assert (r.variant, str(r.first_exposed_at), r.did_signup, r.did_activate, r.did_subscribe, r.revenue) == \
            (var, first, signup, act, sub, rev), key


def test_golden_funnel_keeps_unexposed_user_with_null_revenue(spark):
    rows = facts.user_funnel_facts(events.dedup_events(golden_raw(spark))).collect()
    u5 = [r for r in rows if r.user_id == "u5"]
    assert len(rows) == 7 and len(u5) == 1 and u5[0].revenue is None and u5[0].was_exposed == 0


def test_facts_do_not_depend_on_partitioning(spark):
    raw = golden_raw(spark)
    a = sorted(map(tuple, facts.user_facts(events.dedup_events(raw)).collect()), key=str)
    b = sorted(map(tuple, facts.user_facts(events.dedup_events(raw.repartition(7).union(raw.limit(0)))).collect()), key=str)
    assert a == b


def test_typed_event_parsing(spark):
    df = spark.createDataFrame([
        ("2026-03-01T23:22:30.490085-08:00", "29.57", "True"), ("2026-03-05T02:17:28Z", "N/A", "false"),
        ("2026-03-05T02:17:28", "", "yes"), ("2026-03-05 02:17:28", "-1.5", None), ("2026-W11-3T10:00:00", "1e3", "TRUE"),
        ("1773050100", "12", "False"), ("2026-02-30T00:00:00Z", "0", ""),
    ], "t string, r string, f string")
    from sparkab.functions.parsing import decimal_number, iso_instant, text_flag
    rows = df.select(iso_instant("t").cast("string").alias("ts"), decimal_number("r").alias("rev"),
                     text_flag("f").alias("flag")).collect()
    assert [r.ts for r in rows] == ["2026-03-02 07:22:30.490085", "2026-03-05 02:17:28", "2026-03-05 02:17:28",
                                    None, None, None, None]
    assert [r.rev for r in rows] == [29.57, None, None, -1.5, None, 12.0, 0.0]
    assert [r.flag for r in rows] == [True, False, None, None, True, False, None]


def test_assignment_buckets(spark):
    users = spark.createDataFrame([(f"user_00000{i}",) for i in range(1, 6)], "user_id string")
    exps = spark.createDataFrame([("exp_a", ["control", "simplified", "guided_checklist"], [0.34, 0.33, 0.33], "running")],
                                 "experiment_id string, variants array<string>, weights array<double>, status string")
    rows = sorted(assignment.assign_variants(users, exps).collect(), key=lambda r: r.user_id)
    assert [r.bucket for r in rows] == [12, 41, 66, 24, 66]
    assert [r.variant for r in rows] == ["control", "simplified", "simplified", "control", "simplified"]


def test_display_formats(spark):
    df = spark.createDataFrame([(0.149739, 12345.6, 2.675), (0.00125, 0.125, -1.5), (None, None, None)],
                               "rate double, money double, small double")
    rows = df.select(percent(F.col("rate")).alias("p"), dollars(F.col("money")).alias("m"),
                     dollars(F.col("small"), grouping=False).alias("s")).collect()
    assert [tuple(r) for r in rows] == [("14.97%", "$12,345.60", "$2.67"), ("0.12%", "$0.12", "$-1.50"),
                                        (None, None, None)]


# Request bodies below are made up for the test.
PAYLOAD = ('{"event_id": "e1", "user_id": "u1", "session_id": "s1", "experiment_id": "x", '
           '"variant": "control", "event_name": "experiment_exposed", "event_timestamp": "2026-03-05T10:00:00Z"')


@pytest.mark.parametrize("body,is_b64,reason,missing", [
    (PAYLOAD + "}", False, None, None),
    (PAYLOAD + ', "revenue": "12.5", "extra": 1}', None, None, None),
    (PAYLOAD.replace('"u1"', "null") + "}", False, None, None),
    (PAYLOAD.replace("2026-03-05T10:00:00Z", "junk") + "}", False, None, None),
    (None, False, "missing_body", None),
    ("", False, "bad_json", None),
    ("{bad", False, "bad_json", None),
    ("{'a': 1}", False, "bad_json", None),
    ("/w==", True, "bad_encoding", None),
    ("not base64!", True, "bad_encoding", None),
    ("{}", False, "missing_fields", ["event_id", "event_name", "event_timestamp", "experiment_id", "session_id",
                                      "user_id", "variant"]),
    ("5", False, "bad_json", None),
    ("[1, 2]", False, "bad_json", None),
    (PAYLOAD.replace('"2026-03-05T10:00:00Z"', "null") + "}", False, "bad_timestamp", None),
    (PAYLOAD.replace('"2026-03-05T10:00:00Z"', "1773050100") + "}", False, "bad_timestamp", None),
    (PAYLOAD + ', "revenue": NaN}', False, "bad_json", None),
    (PAYLOAD + "} trailing text", False, None, None),
])
def test_ingest_routing(spark, body, is_b64, reason, missing):
    import base64
    if is_b64 and reason is None:
        body = base64.b64encode(body.encode()).decode()
    df = spark.createDataFrame([(1, body, is_b64)], "request_id long, body string, is_base64 boolean").withColumn(
        "received_at", F.to_timestamp(F.lit("2026-03-06 01:02:03")))
    row = route_requests(df).collect()[0]
    assert row.reason == reason
    assert row.missing_fields == missing
    assert row.status == ("accepted" if reason is None else "rejected")
    if reason is None:
        assert row.ingest_date == "2026-03-06" and row.event_date is not None


def test_base64_payload_is_decoded(spark):
    import base64
    body = base64.b64encode((PAYLOAD + ', "note": "café"}').encode()).decode()
    df = spark.createDataFrame([(1, body, True)], "request_id long, body string, is_base64 boolean").withColumn(
        "received_at", F.current_timestamp())
    row = route_requests(df).collect()[0]
    assert row.status == "accepted" and row.event_id == "e1" and "café" in row.decoded


@pytest.mark.parametrize("line,bad", [
    ('{"a": 1}', False), ('  {"a": "x"}  ', False), ('{"a": 1} tail', True), ("{'a': 1}", True),
    ('{"a": NaN}', True), ("[1]", True), ("5", True), ('{"a": 1,}', True), ('{"a": 1}{"b": 2}', True),
    ('{"a": 1', True), ("null", True),
])
def test_strict_json_lines(spark, line, bad):
    df = spark.createDataFrame([(line,)], "line string")
    assert df.select((~strict_json_line(F.col("line"))).alias("bad")).first().bad == bad


def test_always_valid_p_brute_force(spark):
    from sparkab.operators.sequential import sequential_test
    rows = []
    for day in range(1, 6):
        for arm, rate in (("control", 0.1), ("t", 0.3)):
            for i in range(40):
                rows.append((f"{arm}{day}_{i}", "e", arm, f"2026-03-0{day} 10:00:00", int(i < rate * 40)))
    df = spark.createDataFrame(rows, "user_id string, experiment_id string, variant string, ts string, did_activate int") \
        .withColumn("first_exposed_at", F.to_timestamp("ts")) \
        .withColumn("onboarding_completed_at", F.when(F.col("did_activate") == 1, F.col("first_exposed_at")))
    got = sorted(sequential_test(df, tau=0.05).collect(), key=lambda r: r.as_of_date)
    best = 1.0
    for k, r in enumerate(got, start=1):
        nt = nc = 40 * k
        xt, xc = 12 * k, 4 * k
        d = xt / nt - xc / nc
        q = (xt + xc) / (nt + nc)
        v = q * (1 - q) * (1 / nt + 1 / nc)
        lr = math.sqrt(v / (v + 0.0025)) * math.exp(0.0025 * d * d / (2 * v * (v + 0.0025)))
        best = min(best, 1 / lr)
        assert abs(r.always_valid_p - min(1.0, best)) < 1e-9
    assert got[-1].decision == "ship"


def test_bootstrap_interval_close_to_normal(spark):
    import random
    rnd = random.Random(7)
    rows = [(f"u{i}", "e", "control", float(rnd.choice([0, 0, 0, 29, 99]))) for i in range(400)]
    rows += [(f"v{i}", "e", "t", float(rnd.choice([0, 0, 29, 99]))) for i in range(400)]
    df = spark.createDataFrame(rows, "user_id string, experiment_id string, variant string, revenue double")
    from sparkab.operators.bootstrap import bootstrap_revenue_lift
    r = bootstrap_revenue_lift(df).collect()[0]
    t = [x[3] for x in rows if x[2] == "t"]
    c = [x[3] for x in rows if x[2] == "control"]

    def var(xs):
        m = sum(xs) / len(xs)
        return sum((x - m) ** 2 for x in xs) / (len(xs) - 1)
    s = math.sqrt(var(t) / len(t) + var(c) / len(c))
    diff = sum(t) / len(t) - sum(c) / len(c)
    assert abs(r.diff - diff) < 1e-9 and r.resamples == 1000
    assert abs(r.ci_lower - (diff - 1.96 * s)) < 0.1 * 3.92 * s
    assert abs(r.ci_upper - (diff + 1.96 * s)) < 0.1 * 3.92 * s


def test_uplift_model_finds_planted_segment_effect(spark):
    rows = []
    for i in range(2000):
        dev = "mobile" if i % 2 else "desktop"
        arm = "control" if (i // 2) % 2 else "t"
        p = 0.1 + (0.3 if (arm == "t" and dev == "mobile") else 0.0)
        rows.append((f"u{i}", "e", arm, dev, int((i * 7919 % 1000) / 1000 < p)))
    df = spark.createDataFrame(rows, "user_id string, experiment_id string, variant string, device_type string, did_activate int")
    for c in ("traffic_source", "plan_type", "country"):
        df = df.withColumn(c, F.lit("x"))
    users = spark.createDataFrame([(f"u{i}", False) for i in range(2000)], "user_id string, is_returning_user boolean")
    from sparkab.operators.uplift import uplift_model
    assert uplift_model(df, users).count() == 2000
    joined = uplift_model(df, users).join(df.select("user_id", "device_type"), "user_id")
    means = {r.device_type: r.u for r in joined.groupBy("device_type").agg(F.avg("expected_uplift").alias("u")).collect()}
    assert means["mobile"] > 0.15 and abs(means["desktop"]) < means["mobile"] / 2


@pytest.mark.parametrize("t,df,p", [(2.228139, 10, 0.05), (2.570582, 5, 0.05), (2.042272, 30, 0.05),
                                    (-3.169273, 10, 0.01), (0.0, 7, 1.0)])
def test_student_t_tail_vectors(spark, t, df, p):
    from sparkab.functions.stats import student_t_two_sided_p
    got = spark.range(1).select(student_t_two_sided_p(F.lit(t), F.lit(float(df))).alias("p")).first().p
    assert abs(got - p) < 2e-6


def test_welch_statistics_brute_force(spark):
    from sparkab.operators.compare import revenue_welch_test
    t_vals = [0.0, 29.0, 0.0, 99.0, 12.5, 0.0, 29.0]
    c_vals = [0.0, 0.0, 29.0, 0.0, 0.0]
    rows = [(f"t{i}", "e", "t", v) for i, v in enumerate(t_vals)] + [(f"c{i}", "e", "control", v) for i, v in enumerate(c_vals)]
    df = spark.createDataFrame(rows, "user_id string, experiment_id string, variant string, revenue double")
    r = revenue_welch_test(df).first()

    def mv(xs):
        m = sum(xs) / len(xs)
        return m, sum((x - m) ** 2 for x in xs) / (len(xs) - 1)
    mt, vt = mv(t_vals)
    mc, vc = mv(c_vals)
    a, b = vt / len(t_vals), vc / len(c_vals)
    t = (mt - mc) / math.sqrt(a + b)
    dof = (a + b) ** 2 / (a * a / (len(t_vals) - 1) + b * b / (len(c_vals) - 1))
    assert abs(r.t - t) < 1e-9 and abs(r.df - dof) < 1e-9 and abs(r.diff - (mt - mc)) < 1e-9
    assert 0 < r.p_value < 1


def test_holm_vector(spark):
    df = spark.createDataFrame([("e", "a", 0.1, 0.01), ("e", "b", 0.1, 0.04), ("e", "c", 0.1, 0.03), ("e", "d", 0.0, None)],
                               "experiment_id string, variant string, absolute_lift double, p_value double")
    got = {r.variant: (r.adjusted_p, r.significant) for r in compare.holm_adjusted(df).collect()}
    assert got["a"][0] == pytest.approx(0.03) and got["a"][1]
    assert got["c"][0] == pytest.approx(0.06) and got["b"][0] == pytest.approx(0.06) and not got["b"][1]
    assert got["d"] == (None, False)
