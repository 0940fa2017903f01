"""Usage, interactions, launch reviews, clean events, payload profiles and erasure."""

import base64
import json

import pytest
from pyspark.sql import functions as F

from sparkab.operators import payloads
from sparkab.operators.activity import cuped_adjusted_lift
from sparkab.operators.events import dedup_events
from sparkab.operators.facts import user_facts
from sparkab.plans import ingest, product, product_sql
from sparkab.plans.tables import raw_events
from sparkab.session import run_dir
from sparkab.sources import curated, erasure
from tests.frames import assert_same_rows, duckdb_rows

CASES = {
    "cuped_adjusted_lift": product_sql.CUPED_ADJUSTED_LIFT,
    "weekly_retention": product_sql.WEEKLY_RETENTION,
    "experiment_interactions": product_sql.EXPERIMENT_INTERACTIONS,
    "launch_review": product_sql.LAUNCH_REVIEW,
    "processed_events_refresh": product_sql.PROCESSED_EVENTS,
    "erase_users": product_sql.ERASE_USERS,
    "journey_dropoff": product_sql.JOURNEY_DROPOFF,
    "subscription_survival": product_sql.SUBSCRIPTION_SURVIVAL,
    "contamination_review": product_sql.CONTAMINATION_REVIEW,
    "exposure_features": product_sql.EXPOSURE_FEATURES,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    df = getattr(product, name)(spark, data_dir)
    columns, rows = duckdb_rows(data_dir, CASES[name])
    assert_same_rows(df, rows, digits=7, columns=columns)


def test_usage_that_explains_everything_leaves_no_error(spark):
    facts = spark.createDataFrame(
        [("a", "t", 1), ("b", "t", 0), ("c", "control", 1), ("d", "control", 0), ("e", "alone", 1)], "user_id string, variant string, did_activate int"
    ).select("*", F.when(F.col("variant") == "alone", "y").otherwise("x").alias("experiment_id"), F.to_timestamp(F.lit("2026-03-10")).alias("first_exposed_at"))
    activity = spark.createDataFrame([("a", "2026-03-09", 3), ("c", "2026-02-10", 3), ("b", "2026-03-10", 9), ("d", "2026-02-09", 9)],
                                     "user_id string, day string, events long").withColumn("activity_date", F.to_date("day"))
    found = {r.variant: r for r in cuped_adjusted_lift(facts, activity).collect()}
    row = found["t"]
    assert (round(row.theta, 12), round(row.adjusted_lift, 12), row.ci_lower == row.ci_upper, row.p_value, row.variance_reduction) == (
        round(1 / 3, 12), 0, True, None, 1.0)
    assert tuple(found["alone"])[2:] == (1, 0, None, None, None, None, None, None, None, "do_not_ship")


def kind(value):
    names = {str: "string", bool: "boolean", int: "number", float: "number", type(None): "null", dict: "object", list: "array"}
    return names[type(value)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_payload_profile_matches_python(spark, data_root, folder):
    """The same profile with Python's JSON reader, over the requests that ingest accepts."""
    data_dir = f"{data_root}/{folder}"
    accepted = ingest.ingest_batch(spark, data_dir).where("status = 'accepted'").select("request_id").distinct()
    requests = spark.read.parquet(f"{data_dir}/ingest_requests.parquet").join(accepted, "request_id", "left_semi")
    expected = {}
    for request in requests.collect():
        text = base64.b64decode(request.body).decode() if request.is_base64 else request.body
        payload, _ = json.JSONDecoder().raw_decode(text.strip())
        for key, value in payload.items():
            expected.setdefault((key, kind(value)), []).append(request.received_at)
    got = {(r.key, r.value_type): (r.payloads, r.first_received_at, r.last_received_at)
           for r in product.payload_schema_drift(spark, data_dir).collect()}
    assert got == {k: (len(times), min(times), max(times)) for k, times in expected.items()}


def test_repeated_and_odd_keys(spark):
    """Payloads made up for the test: the last value of a repeated key counts."""
    texts = ['{"a": 1, "A": "12.5", "a": null, "b": {"x": 1, "x": 2}}', '{"\\u0061": 12.50, "": [], " a": true, "big": 1e400}']
    landed = spark.createDataFrame([(t, "2026-03-05T10:00:00+00:00") for t in texts], "_payload string, _ingested_at string")
    got = {(r.key, r.value_type, r.payloads) for r in payloads.payload_schema_drift(landed).collect()}
    assert got == {("a", "null", 1), ("A", "string", 1), ("b", "object", 1), ("a", "number", 1), ("", "array", 1), (" a", "boolean", 1),
                   ("big", "number", 1)}


def versions(spark, prefix):
    return [row.tableName for row in spark.sql(f"SHOW TABLES LIKE '{prefix}*'").collect()]


def test_a_second_run_replaces_the_stored_tables(spark, small_dir):
    for job, tables in ((product.launch_review, ["launch_review"]), (product.processed_events_refresh, ["processed_events", "rejected_events"])):
        first = job(spark, small_dir)
        assert_same_rows(job(spark, small_dir), [tuple(r) for r in first.collect()])  # readers of the first version go on
        assert [len(versions(spark, name)) for name in tables] == [2] * len(tables)  # the view and its version


def test_erased_users_leave_every_table_and_their_events_to_others(spark, small_dir):
    root = run_dir(spark, "test_erase")
    raw = raw_events(spark, small_dir)
    stored = {"raw_events": "erase_test_raw"}
    curated.store_version(raw, stored["raw_events"], f"{root}/raw")
    curated.full_refresh(spark, raw, "erase_test_facts", f"{root}/facts")
    erasure.erase_users(spark, stored, "erase_test_facts", product.ERASE, root)
    left = raw.where(~F.coalesce(F.col("user_id").isin(*product.ERASE), F.lit(False)))
    assert spark.table(stored["raw_events"]).exceptAll(left).isEmpty() and spark.table(stored["raw_events"]).count() == left.count()
    assert_same_rows(curated.table_facts(spark, "erase_test_facts"), [tuple(r) for r in user_facts(dedup_events(left)).collect()])
    for version in versions(spark, "erase_test"):
        assert spark.table(version).where(F.col("user_id").isin(*product.ERASE)).isEmpty()
    again = erasure.erase_users(spark, stored, "erase_test_facts", product.ERASE, root)
    assert all(r.erased_rows == 0 and r.rows_before == r.rows_after for r in again.collect())
