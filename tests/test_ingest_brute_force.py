"""Ingest routing on the real request tables against a plain-Python restatement of the rules."""

import base64
import binascii
import datetime as dt
import json

import duckdb
import pytest

from sparkab.operators.ingest import route_requests
from sparkab.plans.tables import table
from sparkab.schemas import REQUIRED_PAYLOAD_KEYS


def _refuse(_):
    raise ValueError("non-finite number")


def expected_route(body, is_base64):
    if body is None:
        return "missing_body", None
    text = body
    if is_base64:
        try:
            text = base64.b64decode(body, validate=True).decode("utf-8")
        except (binascii.Error, ValueError):
            return "bad_encoding", None
    try:
        payload, _ = json.JSONDecoder(parse_constant=_refuse).raw_decode(text.lstrip())
    except ValueError:
        return "bad_json", None
    if not isinstance(payload, dict):
        return "bad_json", None
    missing = sorted(set(REQUIRED_PAYLOAD_KEYS) - set(payload))
    if missing:
        return "missing_fields", missing
    if not isinstance(payload["event_timestamp"], str):
        return "bad_timestamp", None
    return None, payload["event_timestamp"][:10]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_routing_matches_python_rules(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    routed = {r.request_id: r for r in route_requests(table(spark, data_dir, "ingest_requests")).collect()}
    rows = duckdb.sql(f"SELECT request_id, body, is_base64, received_at FROM "
                      f"read_parquet('{data_dir}/ingest_requests.parquet')").fetchall()
    assert len(routed) == len(rows)
    for request_id, body, is_b64, received_at in rows:
        reason, detail = expected_route(body, is_b64)
        got = routed[request_id]
        assert got.reason == reason, (request_id, body)
        if reason == "missing_fields":
            assert got.missing_fields == detail
        if reason is None:
            assert got.status == "accepted" and got.event_date == detail
            assert got.ingest_date == received_at.astimezone(dt.timezone.utc).strftime("%Y-%m-%d")
