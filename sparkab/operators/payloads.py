"""Which keys senders put into their payloads, and with what kind of values.

Spark's own parsers either turn numbers into text or refuse an object that
repeats a key further down, so each payload is read by Python's, in batches.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkab.functions.parsing import iso_instant
from sparkab.schemas import EVENT_COLUMNS, PAYLOAD_COLUMN

JSON_TYPES = {str: "string", int: "number", float: "number", bool: "boolean", type(None): "null", dict: "object", list: "array"}
DECODER = json.JSONDecoder(strict=False)


def keys_of(payload: str | None) -> list[dict[str, str]]:
    """The top-level keys of one JSON object with their value types; text after the object is ignored."""
    if payload is None:
        return []
    values, _ = DECODER.raw_decode(payload.strip())
    # Half of an escaped surrogate pair is no character that a table can hold.
    return [{"key": key.encode(errors="replace").decode(), "value_type": JSON_TYPES[type(value)]} for key, value in values.items()]


@F.pandas_udf(T.ArrayType(T.StructType().add("key", "string").add("value_type", "string")))
def typed_keys(payloads: pd.Series) -> pd.Series:
    return payloads.map(keys_of)


def payload_schema_drift(landed: DataFrame) -> DataFrame:
    """One row per top-level key and value type found in landed payloads.

    Shows new keys, and known ones whose type changed, with the time they were
    seen.  Keys are exact text.  A key that one payload repeats counts once, by
    its last value.
    """
    found = landed.select(iso_instant("_ingested_at").alias("received_at"), F.explode(typed_keys(PAYLOAD_COLUMN)).alias("entry"))
    return found.groupBy("entry.key", "entry.value_type").agg(
        F.count("*").alias("payloads"), F.min("received_at").alias("first_received_at"), F.max("received_at").alias("last_received_at"),
    ).select("key", "value_type", "payloads", F.col("key").isin(*EVENT_COLUMNS).alias("declared"), "first_received_at", "last_received_at")
