"""Facts and summaries that follow new events at the cost of what these change.

Raw rows are kept by event id, the events that count by user and experiment, and
the facts by the same pair, all in buckets.  New rows are compared with the earlier
rows of their ids only.  The events that count since then, or no longer do, tell
which users and experiments changed; only their facts are computed again, from
their own events, and the summary moves by the difference.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkab.functions.stats import money
from sparkab.operators.events import dedup_events, latest_landing, typed_events
from sparkab.operators.facts import ATTRIBUTE_COLUMNS, user_facts
from sparkab.operators.summaries import KEYS
from sparkab.schemas import RAW_COLUMNS, RAW_SCHEMA, USER_FACTS_SCHEMA
from sparkab.sources.curated import PAIR
from sparkab.sources.layers import BUCKET, VERSION, LayeredTable

TOTALS_SCHEMA = T.StructType([
    T.StructField("experiment_id", T.StringType()), T.StructField("variant", T.StringType()),
    T.StructField("users", T.LongType()), T.StructField("activations", T.LongType()),
    T.StructField("subscriptions", T.LongType()), T.StructField("amounts", T.LongType()),
    T.StructField("revenue", T.DecimalType(38, 9))])
# What facts are computed from, and whether the event no longer counts.
EVENT_SCHEMA = T.StructType([
    *(T.StructField(name, {"event_ts": T.TimestampType(), "revenue": T.DoubleType()}.get(name, T.StringType()))
      for name in ("event_id", *PAIR, *ATTRIBUTE_COLUMNS, "event_name", "event_ts", "revenue")), T.StructField("gone", T.BooleanType())])
# So many users and experiments are sent to every task.
FEW_PAIRS = 100_000
# So many hashes are sent to every task, eight bytes each: the ids that repeat are few beside the events, and moving the events to them is what costs.
FEW_HASHES = 4_000_000


def _latest(*key: str, then: Column) -> Callable[[DataFrame], DataFrame]:
    """The row of the newest version of each key; ``then`` decides within a version."""
    def newest(rows: DataFrame) -> DataFrame:
        order = Window.partitionBy(*key).orderBy(F.desc(VERSION), then)
        return rows.withColumn("_place", F.row_number().over(order)).where("_place = 1").drop("_place")

    return newest


def _summed(rows: DataFrame) -> DataFrame:
    sums = [F.sum(name).cast(TOTALS_SCHEMA[name].dataType).alias(name) for name in TOTALS_SCHEMA.names[2:]]
    return rows.groupBy(*KEYS).agg(*sums, F.max(VERSION).alias(VERSION))


@dataclass(frozen=True)
class LiveTables:
    """What is kept between versions.

    ``landings`` has the raw rows by event id, ``events`` those that count by user
    and experiment, ``facts`` the curated facts by the same pair, and ``totals``
    the sums behind the variant summary.
    """

    landings: LayeredTable
    events: LayeredTable
    facts: LayeredTable
    totals: LayeredTable


def live_tables(work: str, buckets: int = 32, fanout: int = 8) -> LiveTables:
    def table(name: str, schema: T.StructType, key: tuple[str, ...], newest, hides: str | None = None, n: int = buckets) -> LayeredTable:
        return LayeredTable(f"{work}/{name}", schema, key, newest, hides, n, fanout)

    return LiveTables(
        table("landings", RAW_SCHEMA, ("event_id",), latest_landing),
        table("events", EVENT_SCHEMA, PAIR, _latest("event_id", *PAIR, then=F.asc("gone")), "gone"),
        table("facts", USER_FACTS_SCHEMA, PAIR, _latest(*PAIR, then=F.desc("was_exposed")), "was_exposed = 0"),
        table("totals", TOTALS_SCHEMA, KEYS, _summed, "users = 0", 1))


def add_changes(tables: LiveTables, rows: DataFrame, version: int) -> DataFrame:
    """Store ``rows`` and the events that count since then, and with ``gone`` those that no longer do; returns these events.

    Deduplication only ever compares rows of one event id.  Most ids come once,
    and their rows count as they are.  The others are found by a hash of the id
    alone, so only rows that do have company are moved and compared; two ids of
    one hash are merely compared in vain.
    """
    spark, landings = rows.sparkSession, tables.landings
    fresh = landings.add(rows.select(*RAW_COLUMNS), version, gather=False)
    earlier = landings.rows_of(spark, landings.layers(spark, version)).where(F.col(BUCKET).isin(landings.buckets_of(fresh)))
    stored = earlier.unionByName(fresh).withColumn("_id", F.xxhash64("event_id"))
    with _kept(stored.groupBy("_id").agg(F.count("*").alias("rows"), F.max(VERSION).alias("last"))
               .where((F.col("rows") > 1) & (F.col("last") == version)).select("_id")) as hashes:
        repeated = _sent(hashes)
        with _kept(stored.join(repeated, "_id", "left_semi")) as company:
            before, after = (dedup_events(some).select(*EVENT_SCHEMA.names[:-1]) for some in (company.where(F.col(VERSION) < version), company))
            both = before.withColumn("gone", F.lit(True)).unionByName(after.withColumn("gone", F.lit(False)))
            changed = both.groupBy(*EVENT_SCHEMA.names[:-1]).agg(F.max("gone").alias("gone"), F.count("*").alias("_times")).where("_times = 1")
            alone = typed_events(fresh.withColumn("_id", F.xxhash64("event_id")).join(repeated, "_id", "left_anti")).withColumn("gone", F.lit(False))
            return tables.events.add(alone.select(*EVENT_SCHEMA.names).unionByName(changed.drop("_times")), version)


@contextmanager
def _kept(rows: DataFrame) -> Iterator[DataFrame]:
    """``rows``, computed once and kept for the block; joins are then planned by their real size."""
    rows = rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def _sent(hashes: DataFrame) -> DataFrame:
    """``hashes`` for a join that leaves the other side where it is, unless there are too many to send to every task."""
    return F.broadcast(hashes) if hashes.count() <= FEW_HASHES else hashes


def totals_of(facts: DataFrame, sign: int) -> DataFrame:
    """What facts add to the totals of their variants, or take away."""
    signed = lambda value: F.sum(value * sign)
    return facts.groupBy(*KEYS).agg(
        signed(F.lit(1)).alias("users"), signed(F.col("did_activate")).alias("activations"), signed(F.col("did_subscribe")).alias("subscriptions"),
        signed(F.col("revenue").isNotNull().cast("int")).alias("amounts"), signed(money(F.col("revenue"))).cast("decimal(38,9)").alias("revenue"))


def merge_events(tables: LiveTables, rows: DataFrame, version: int, with_summary: bool = True) -> None:
    """Merge new raw rows into the live tables as their next ``version``.

    Each step opens only the buckets of the ids or users at hand, so rows cost as
    much after a year as on the first day.  Merging a version again replaces it.
    """
    spark, events = rows.sparkSession, tables.events
    changes = add_changes(tables, rows, version)
    places = events.buckets_of(changes)
    stored = events.rows_of(spark, events.layers(spark, version + 1)).where(F.col(BUCKET).isin(places)).withColumn("_key", F.xxhash64("event_id", *PAIR))
    # An event has several rows only if one of them takes it back.
    with _kept(changes.select(*PAIR).distinct()) as touched, _kept(stored.where("gone").select("_key").distinct()) as keys:
        def own(rows: DataFrame) -> DataFrame:
            return rows.join(F.broadcast(touched) if few else touched, reduce(and_, (rows[c].eqNullSafe(touched[c]) for c in PAIR)), "left_semi")

        few, revoked = touched.count() <= FEW_PAIRS, _sent(keys)
        counting = stored.join(revoked, "_key", "left_anti").unionByName(events.newest(stored.join(revoked, "_key", "left_semi")).where("NOT gone"))
        # Many pairs are picked from the finished facts, which are far fewer than the events.
        facts = user_facts(own(counting)) if few else own(user_facts(counting))
        marks = touched.withColumn("was_exposed", F.lit(0))
        now = tables.facts.add(facts.unionByName(marks, allowMissingColumns=True), version).where("was_exposed = 1")
        if with_summary:
            before = own(tables.facts.read(spark, version, places))
            tables.totals.add(_summed(totals_of(before, -1).unionByName(totals_of(now, 1)).withColumn(VERSION, F.lit(0))), version)
