"""Jobs over request bodies and stored rows: the load account, the payload archive and people's own data."""

import base64
import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sparkab.operators import ingest
from sparkab.plans import product, product_sql
from sparkab.plans.tables import raw_events, table
from sparkab.schemas import RAW_COLUMNS
from sparkab.session import run_dir
from sparkab.sources import archive, curated, loading, raw_zone
from tests.frames import assert_same_rows, duckdb_rows


def body(request):
    """The request's text by Python's own decoders, or None."""
    try:
        return base64.b64decode(request.body, validate=True).decode() if request.is_base64 else request.body
    except ValueError:
        return None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_load_account_matches_sql(spark, data_root, tmp_path, folder):
    data_dir = f"{data_root}/{folder}"
    new = ingest.raw_rows(ingest.route_requests(table(spark, data_dir, "ingest_requests")))
    rows = raw_events(spark, data_dir).select(*RAW_COLUMNS, F.lit(False).alias("is_new")).unionByName(new.select(*RAW_COLUMNS, F.lit(True).alias("is_new")))
    pq.write_table(rows.toArrow(), tmp_path / "all_rows.parquet")
    columns, expected = duckdb_rows(str(tmp_path), product_sql.LOAD_ACCOUNT, tables=("all_rows",))
    assert_same_rows(product.end_to_end_load(spark, data_dir), expected, columns=columns)


def test_facts_stay_when_rows_are_missing(spark, small_dir, monkeypatch):
    raw, name, root = raw_events(spark, small_dir), raw_zone.temp_table_name("facts"), run_dir(spark, "test_load")
    curated.full_refresh(spark, raw, name, root)
    before = spark.table(name).inputFiles()
    whole = curated.read_facts
    monkeypatch.setattr(curated, "read_facts", lambda *where: whole(*where).unionByName(whole(*where)))  # facts that were written twice
    with pytest.raises(loading.RowsMissing):
        loading.load(spark, raw, raw.limit(0), name, root)
    assert spark.table(name).inputFiles() == before


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_archive_keeps_payloads_as_sent(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    routed = ingest.route_requests(table(spark, data_dir, "ingest_requests"))
    requests = {r.request_id: r for r in table(spark, data_dir, "ingest_requests").collect()}
    latest = {}
    for r in routed.where("status = 'accepted'").collect():
        place = (r.experiment_id, r.event_date, r.ingest_date, r.event_id)
        latest[place] = max(latest.get(place, (r.received_at, r.request_id)), (r.received_at, r.request_id))
    expected = []
    for received_at, request_id in latest.values():
        text = body(requests[request_id])
        start = text.index("{")
        expected.append((request_id, received_at, text[start:json.JSONDecoder().raw_decode(text, start)[1]]))
    assert_same_rows(product.payload_archive(spark, data_dir), expected, columns=("request_id", "received_at", "payload"))


def test_text_around_a_payload_is_left_out(spark):
    """Payloads made up for the test."""
    sent = ['{"a": 12.50, "a": "}\\\\\\"{", "é" : [{}]}', "{}", '{"n": ' + "7" * 5000 + "}"]
    rows = spark.createDataFrame([(f" \n{text} {{ more", text) for text in sent], "given string, kept string")
    assert all(r.got == r.kept for r in rows.select("kept", archive.object_text("given").alias("got")).collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_people_get_all_their_rows_and_no_others(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    expected = []
    for name, key in {"users": "user_id", "assignments": "assignment_id", "raw_events": "event_id", "user_activity": "activity_id"}.items():
        for r in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist():
            if r["user_id"] in product.ASKED:
                expected.append((r["user_id"], name, None if r[key] is None else str(r[key]), tuple(sorted(r))))
    for r in table(spark, data_dir, "ingest_requests").collect():
        try:
            payload, _ = json.JSONDecoder(parse_constant=int).raw_decode((body(r) or "").strip())
        except ValueError:
            continue
        if isinstance(payload, dict) and payload.get("user_id") in product.ASKED:
            expected.append((payload["user_id"], "ingest_requests", str(r.request_id), tuple(sorted(r.asDict()))))
    got = [(r.user_id, r.table_name, r.record_id, tuple(sorted(json.loads(r.record)))) for r in product.subject_access_export(spark, data_dir).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str) and {table for _, table, _, _ in got} >= {"users", "raw_events"}
