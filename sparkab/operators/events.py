"""Typing and deduplication of raw event rows.

Raw rows are text.  ``typed_events`` parses the time, money and flag columns;
``latest_landing`` collapses redeliveries that object storage would have
overwritten; ``dedup_events`` then keeps one row per event id.

Scale notes: both dedup steps are ``row_number() == 1`` windows, which Spark
plans as a partial ``WindowGroupLimit`` before the shuffle and a final one
after it.  A hot key (all NULL event ids form one group) is therefore cut to
one row per map task before it is shuffled, so no task receives the whole
group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkab.functions.parsing import decimal_number, iso_instant, text_flag
from sparkab.schemas import RAW_COLUMNS, TYPED_EVENT_COLUMNS

LANDING_KEY = ("experiment_id", "event_date", "ingest_date", "event_id")


def typed_events(raw: DataFrame, keep_landing: bool = False) -> DataFrame:
    """Project raw text events to typed columns.

    ``event_ts`` and ``ingested_at`` are UTC instants (NULL when the text is not
    ISO-8601), ``revenue`` a double, and the two flags booleans.  With
    ``keep_landing`` the partition values and raw ingest text ride along so that
    later steps can still apply landing-key rules.
    """
    cols = [
        F.col("event_id"), F.col("user_id"), F.col("session_id"), F.col("experiment_id"),
        F.col("variant"), F.col("event_name"),
        iso_instant("event_timestamp").alias("event_ts"),
        F.col("device_type"), F.col("country"), F.col("traffic_source"), F.col("plan_type"),
        decimal_number("revenue").alias("revenue"),
        text_flag("is_duplicate").alias("is_duplicate"),
        text_flag("is_late_arriving").alias("is_late_arriving"),
        iso_instant("_ingested_at").alias("ingested_at"),
    ]
    if keep_landing:
        cols += [F.col("event_date"), F.col("ingest_date"), F.col("revenue").alias("revenue_text"),
                 F.col("is_duplicate").alias("is_duplicate_text"),
                 F.col("is_late_arriving").alias("is_late_arriving_text"),
                 F.col("_ingested_at")]
    return raw.select(*cols)


def _first_per(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_landing(raw: DataFrame) -> DataFrame:
    """Keep one raw row per landing key: the latest write, as object storage does.

    The landing key is (experiment_id, event_date, ingest_date, event_id);
    NULLs in it equal each other.  The latest ``_ingested_at`` instant wins
    (unparsable text sorts earliest); ties go to the row smallest over the
    remaining columns, NULLs last.  Raw text columns pass unchanged.
    """
    rest = [c for c in RAW_COLUMNS if c not in LANDING_KEY]
    order = [F.desc_nulls_last(iso_instant("_ingested_at"))] + [F.asc_nulls_last(c) for c in rest]
    return _first_per(raw, list(LANDING_KEY), order)


def dedup_typed(typed_landing: DataFrame) -> DataFrame:
    """Event-id dedup of typed rows that still carry their landing columns."""
    order = [F.asc_nulls_last(c) for c in (
        "event_ts", "ingested_at", "experiment_id", "user_id", "variant", "event_name",
        "session_id", "device_type", "country", "traffic_source", "plan_type", "revenue_text",
        "is_duplicate_text", "is_late_arriving_text", "event_date", "ingest_date",
    )]
    return _first_per(typed_landing, ["event_id"], order)


def dedup_events(raw: DataFrame, drop_flagged_duplicates: bool = False) -> DataFrame:
    """One row per event id, the earliest occurrence by event time.

    Redeliveries under one landing key are collapsed first (last write wins),
    then each event id keeps its row with the earliest ``event_ts`` (NULL last),
    ties going to the earliest ``ingested_at`` and then the smallest
    experiment, user, variant, event name and session.  All NULL ids form one
    group.  Sender flags are ignored unless ``drop_flagged_duplicates`` is set,
    in which case rows flagged ``is_duplicate`` are removed before anything
    else.
    """
    if drop_flagged_duplicates:
        raw = raw.where(~F.coalesce(F.lower(F.col("is_duplicate")) == "true", F.lit(False)))
    landed = latest_landing(raw)
    return dedup_typed(typed_events(landed, keep_landing=True)).select(*TYPED_EVENT_COLUMNS)
