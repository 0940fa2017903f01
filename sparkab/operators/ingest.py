"""Ingest rules for request envelopes: decode, validate, stamp and route.

A request is ``(request_id, received_at, body, is_base64)``.  Everything is a
narrow projection over the requests (no shuffle), so the same functions serve
a batch of envelopes and a stream of them.

Checks run in a fixed order and the first failure names the reason:

1. ``missing_body``   the body is NULL;
2. ``bad_encoding``   flagged base64 that is not base64 of UTF-8 text;
3. ``bad_json``       not one strict JSON object (double quotes only, no NaN
                      or Infinity; text after a complete object is ignored);
4. ``missing_fields`` a required key is absent (a null value is present);
5. ``bad_timestamp``  ``event_timestamp`` is null or not a JSON string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkab.schemas import EVENT_COLUMNS, PAYLOAD_COLUMN, RAW_COLUMNS, REQUIRED_PAYLOAD_KEYS

REASONS = ("missing_body", "bad_encoding", "bad_json", "missing_fields", "bad_timestamp")

# Canonical base64: groups of four alphabet characters, optional final padding.
BASE64_PATTERN = r"^([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"

# Strict JSON: no single quotes, no NaN/Infinity; malformed text lands in _corrupt.
STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
}

# Every event field as text (numbers and booleans keep their JSON spelling).
PAYLOAD_SCHEMA = "struct<" + ", ".join(f"`{c}`: string" for c in EVENT_COLUMNS) + ", `_corrupt`: string>"

# The timestamp once more as a variant, so that its JSON type can be checked.
TIMESTAMP_VALUE_SCHEMA = "struct<`event_timestamp`: variant>"


def decoded_body(body: Column, is_base64: Column) -> Column:
    """The request body as text; base64 bodies decoded as UTF-8, NULL when invalid."""
    raw = F.try_to_binary(body, F.lit("base64"))
    text = raw.cast("string")
    from_b64 = F.when(body.rlike(BASE64_PATTERN) & raw.isNotNull() & F.is_valid_utf8(text), text)
    return F.when(F.coalesce(is_base64, F.lit(False)), from_b64).otherwise(body)


def parse_requests(requests: DataFrame) -> DataFrame:
    """Add ``decoded``, ``is_object``, ``_keys`` and the parsed ``_p`` payload struct."""
    decoded = decoded_body(F.col("body"), F.col("is_base64"))
    with_text = requests.withColumn("decoded", decoded)
    parsed = F.from_json(F.col("decoded"), PAYLOAD_SCHEMA, STRICT_JSON)
    ts_value = F.from_json(F.col("decoded"), TIMESTAMP_VALUE_SCHEMA, STRICT_JSON)["event_timestamp"]
    keys = F.json_object_keys(F.col("decoded"))
    return with_text.withColumns({"_p": parsed, "_ts": ts_value, "_keys": keys}).withColumn(
        "is_object", F.coalesce(F.col("_keys").isNotNull() & F.col("_p._corrupt").isNull(), F.lit(False))
    )


def _missing(keys: Column) -> Column:
    required = F.array(*[F.lit(k) for k in sorted(REQUIRED_PAYLOAD_KEYS)])
    return F.array_sort(F.array_except(required, F.coalesce(keys, F.array().cast("array<string>"))))


def route_requests(requests: DataFrame) -> DataFrame:
    """Every request with status, reason, missing fields and its payload columns.

    Returns request_id, received_at, body, status, reason, missing_fields, the
    14 event columns as text, _ingested_at, event_date, ingest_date and ingested_at.
    """
    p = parse_requests(requests)
    missing = _missing(F.col("_keys"))
    ts_type = F.schema_of_variant(F.col("_ts"))
    ts_is_string = F.coalesce(ts_type == "STRING", F.lit(False))
    reason = (
        F.when(F.col("body").isNull(), F.lit("missing_body"))
        .when(F.col("decoded").isNull(), F.lit("bad_encoding"))
        .when(~F.col("is_object"), F.lit("bad_json"))
        .when(F.size(missing) > 0, F.lit("missing_fields"))
        .when(~ts_is_string, F.lit("bad_timestamp"))
    )
    ingested = F.col("received_at")
    out = p.withColumn("reason", reason).select(
        "request_id", "received_at", "body", "decoded",
        F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
        "reason",
        F.when(F.col("reason") == "missing_fields", missing).alias("missing_fields"),
        *[F.when(F.col("reason").isNull(), F.col(f"_p.{c}")).alias(c) for c in EVENT_COLUMNS],
        F.when(F.col("reason").isNull(), F.date_format(ingested, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx")).alias("_ingested_at"),
        F.when(F.col("reason").isNull(), F.substring(F.col("_p.event_timestamp"), 1, 10)).alias("event_date"),
        F.when(F.col("reason").isNull(), F.date_format(ingested, "yyyy-MM-dd")).alias("ingest_date"),
        F.when(F.col("reason").isNull(), ingested).alias("ingested_at"),
    )
    return out


def ingest_decode(requests: DataFrame) -> DataFrame:
    return parse_requests(requests).select("request_id", "decoded", "is_object")


def ingest_validate(requests: DataFrame) -> DataFrame:
    p = parse_requests(requests).where(F.col("is_object"))
    missing = _missing(F.col("_keys"))
    return p.select("request_id", missing.alias("missing_fields"), (F.size(missing) == 0).alias("valid"))


ROUTE_COLUMNS = ("request_id", "status", "reason", "missing_fields", "event_id", "experiment_id",
                 "event_date", "ingest_date")


def ingest_stamp(routed: DataFrame) -> DataFrame:
    return routed.where(F.col("status") == "accepted").select(
        "request_id", "event_id", "experiment_id", "event_date", "ingest_date", "ingested_at")


def _key_part(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit("None"))


def storage_key() -> Column:
    """events/experiment_id=E/event_date=D/ingest_date=I/<event_id>.json for accepted rows."""
    key = F.concat(
        F.lit("events/experiment_id="), _key_part("experiment_id"),
        F.lit("/event_date="), _key_part("event_date"),
        F.lit("/ingest_date="), _key_part("ingest_date"),
        F.lit("/"), _key_part("event_id"), F.lit(".json"),
    )
    return F.when(F.col("status") == "accepted", key)


def ingest_route(routed: DataFrame) -> DataFrame:
    return routed.select("request_id", "status", "reason", storage_key().alias("storage_key"))


def quarantine_rows(routed: DataFrame) -> DataFrame:
    """Rejected requests as they arrived, with the reason and missing keys."""
    return routed.where(F.col("status") == "rejected").select(
        "request_id", "received_at", "body", "reason", "missing_fields")


def raw_rows(routed: DataFrame) -> DataFrame:
    """Accepted requests as raw-zone rows: the event columns, _ingested_at, and the whole payload text as sent."""
    return routed.where(F.col("status") == "accepted").select(*RAW_COLUMNS, F.col("decoded").alias(PAYLOAD_COLUMN))


def ingest_quarantine_summary(routed: DataFrame) -> DataFrame:
    """Rejected requests per reason, with distinct bodies and the time span."""
    rejected = routed.where(F.col("status") == "rejected")
    return rejected.groupBy("reason").agg(
        F.count(F.lit(1)).alias("requests"),
        (F.count_distinct("body") + F.max(F.col("body").isNull().cast("int"))).cast("long").alias("distinct_bodies"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )


def event_payloads(events: DataFrame, clock: Column | None = None) -> DataFrame:
    """Exported event rows as request envelopes: a JSON object of the 14 columns as text.

    Null values are written as JSON null so no key is dropped.  ``clock``
    stamps ``received_at`` (default: the current time).
    """
    payload = F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in EVENT_COLUMNS]),
                        {"ignoreNullFields": "false"})
    return events.select(
        F.monotonically_increasing_id().alias("request_id"),
        (clock if clock is not None else F.current_timestamp()).alias("received_at"),
        payload.alias("body"),
        F.lit(False).alias("is_base64"),
    )


def tally(routed: DataFrame) -> DataFrame:
    """One row: rows read, accepted and rejected."""
    return routed.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count(F.when(F.col("status") == "accepted", 1)).alias("accepted"),
        F.count(F.when(F.col("status") == "rejected", 1)).alias("rejected"),
    )

