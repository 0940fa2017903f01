"""Column lists and schemas of the event data model."""

from __future__ import annotations

from pyspark.sql import types as T

# The 14 columns of an exported event row, in file order.
EVENT_COLUMNS: tuple[str, ...] = (
    "event_id", "user_id", "session_id", "experiment_id", "variant", "event_name",
    "event_timestamp", "device_type", "country", "traffic_source", "plan_type",
    "revenue", "is_duplicate", "is_late_arriving",
)

# The landing partition columns of the raw zone, outermost first.
PARTITION_COLUMNS: tuple[str, ...] = ("experiment_id", "event_date", "ingest_date")

# The 17 columns of the raw table in landing order: 14 data columns stored in the
# files (experiment_id lives in the folder name) and the 3 partition values.
RAW_COLUMNS: tuple[str, ...] = (
    "event_id", "user_id", "session_id", "variant", "event_name", "event_timestamp",
    "device_type", "country", "traffic_source", "plan_type", "revenue", "is_duplicate",
    "is_late_arriving", "_ingested_at", "experiment_id", "event_date", "ingest_date",
)

RAW_DATA_COLUMNS: tuple[str, ...] = tuple(c for c in RAW_COLUMNS if c not in PARTITION_COLUMNS)

# Every raw value is text: numbers and booleans arrive as JSON strings from some
# senders and as native values from others, and a typed read would silently turn
# the string forms into NULL.
RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])
RAW_DATA_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_DATA_COLUMNS])
EVENT_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in EVENT_COLUMNS])

# Keys every ingest payload must carry.
REQUIRED_PAYLOAD_KEYS: tuple[str, ...] = (
    "event_id", "user_id", "session_id", "experiment_id", "variant", "event_name",
    "event_timestamp",
)

SEGMENT_COLUMNS: tuple[str, ...] = ("device_type", "traffic_source", "plan_type", "country")

TYPED_EVENT_COLUMNS: tuple[str, ...] = (
    "event_id", "user_id", "session_id", "experiment_id", "variant", "event_name",
    "event_ts", "device_type", "country", "traffic_source", "plan_type", "revenue",
    "is_duplicate", "is_late_arriving", "ingested_at",
)

USER_FACT_COLUMNS: tuple[str, ...] = (
    "user_id", "experiment_id", "variant", "device_type", "country", "traffic_source",
    "plan_type", "first_exposed_at", "was_exposed", "did_signup", "did_activate",
    "did_subscribe", "revenue",
)

USER_FACTS_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("experiment_id", T.StringType()),
    T.StructField("variant", T.StringType()),
    T.StructField("device_type", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("traffic_source", T.StringType()),
    T.StructField("plan_type", T.StringType()),
    T.StructField("first_exposed_at", T.TimestampType()),
    T.StructField("was_exposed", T.IntegerType()),
    T.StructField("did_signup", T.IntegerType()),
    T.StructField("did_activate", T.IntegerType()),
    T.StructField("did_subscribe", T.IntegerType()),
    T.StructField("revenue", T.DoubleType()),
])

# The request body that a landed row came from, with every key and number as the sender wrote it.
PAYLOAD_COLUMN = "_payload"
