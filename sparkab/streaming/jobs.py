"""The streaming jobs.

``run`` starts a query with ``trigger(availableNow=True)``: it processes every
file present in the inbox in micro-batches of ``files_per_batch`` files and
stops; started again with the same checkpoint it processes only files that
arrived since.  Scheduling it continuously instead is a trigger change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkab.functions.parsing import iso_instant
from sparkab.functions.stats import money_round
from sparkab.operators import ingest
from sparkab.operators.summaries import KEYS, with_rates
from sparkab.schemas import PARTITION_COLUMNS, RAW_COLUMNS, RAW_SCHEMA
from sparkab.sources.live_facts import live_tables, merge_events
from sparkab.streaming.sinks import read_batches, write_batch

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
    T.StructField("is_base64", T.BooleanType()),
])


def _stream(spark: SparkSession, inbox: str, schema: T.StructType, files_per_batch: int,
            fmt: str = "parquet") -> DataFrame:
    return (spark.readStream.schema(schema).format(fmt)
            .option("maxFilesPerTrigger", files_per_batch).load(inbox))


def run(stream: DataFrame, checkpoint: str, handler) -> None:
    """Process what is available through ``handler(batch_df, batch_id)``, then stop."""
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


# Continuous ingest -------------------------------------------------------

ROUTED_SCHEMA = T.StructType(
    [T.StructField("request_id", T.LongType()), T.StructField("status", T.StringType()),
     T.StructField("reason", T.StringType()), T.StructField("missing_fields", T.ArrayType(T.StringType())),
     T.StructField("event_id", T.StringType()), T.StructField("experiment_id", T.StringType()),
     T.StructField("event_date", T.StringType()), T.StructField("ingest_date", T.StringType())])


def ingest_stream(spark: SparkSession, inbox: str, work: str, files_per_batch: int = 2) -> None:
    """Apply the ingest rules to requests as they arrive.

    Each batch lands its accepted events in the partitioned raw zone, its
    rejects in quarantine, and its routing rows in the routing table, all
    under the batch's own folder.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        routed = ingest.route_requests(batch).persist()
        try:
            write_batch(ingest.raw_rows(routed), f"{work}/raw", batch_id, "json", PARTITION_COLUMNS)
            write_batch(ingest.quarantine_rows(routed), f"{work}/quarantine", batch_id)
            write_batch(routed.select(*ingest.ROUTE_COLUMNS), f"{work}/routed", batch_id)
        finally:
            routed.unpersist()

    run(_stream(spark, inbox, REQUEST_SCHEMA, files_per_batch), f"{work}/_checkpoint", handle)


def ingest_stream_routing(spark: SparkSession, work: str) -> DataFrame:
    return read_batches(spark, f"{work}/routed", ROUTED_SCHEMA)


# Retry suppression --------------------------------------------------------

SEEN_SCHEMA = T.StructType([T.StructField("event_id", T.StringType()), T.StructField("_first", T.TimestampType()),
                            T.StructField("day", T.DateType())])


def stream_dedup(spark: SparkSession, inbox: str, work: str, files_per_batch: int = 4,
                 retention_days: int = 2) -> None:
    """Drop repeated event ids from raw rows as they arrive, keeping the first arrival.

    State is the set of (event_id, first ingest instant) emitted so far, stored
    per batch and arrival day.  A row is a repeat if its id was emitted in the
    ``retention_days`` before its own arrival, at the same instant, or later.
    A batch therefore reads the state from that long before its earliest row
    on.  Within a batch the earliest copy of each id is the candidate.  All
    NULL ids form one id, which is remembered for good.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        typed = batch.withColumn("_first", iso_instant("_ingested_at"))
        w = Window.partitionBy("event_id").orderBy(F.asc_nulls_last("_first"), *[F.asc_nulls_last(c) for c in RAW_COLUMNS])
        best = typed.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn").persist()
        try:
            # A row without an arrival time may repeat any id, so it needs the whole state.
            earliest = best.agg(F.min(F.coalesce(F.to_date("_first"), F.lit("1970-01-01").cast("date")))).first()[0]
            seen = read_batches(spark, f"{work}/seen", SEEN_SCHEMA, before=batch_id)
            if earliest is not None:
                seen = seen.where(F.col("day").isNull() | (F.col("day") >= F.date_sub(F.lit(earliest), retention_days)))
            seen = seen.select(F.col("event_id").alias("_sid"), F.col("_first").alias("_sfirst"))
            recent = F.col("_sfirst") >= F.col("_first") - F.make_dt_interval(F.lit(retention_days))
            repeat = F.col("event_id").eqNullSafe(F.col("_sid")) & (F.col("event_id").isNull() | F.coalesce(recent, F.lit(True)))
            fresh = best.join(seen, repeat, "left_anti")
            write_batch(fresh.select(*RAW_COLUMNS), f"{work}/emitted", batch_id)
            day = F.when(F.col("event_id").isNotNull(), F.to_date("_first"))
            write_batch(fresh.select("event_id", "_first", day.alias("day")), f"{work}/seen", batch_id, partition_by=("day",))
        finally:
            best.unpersist()

    run(_stream(spark, inbox, RAW_SCHEMA, files_per_batch), f"{work}/_checkpoint", handle)


def stream_dedup_result(spark: SparkSession, work: str) -> DataFrame:
    """The emitted rows."""
    return read_batches(spark, f"{work}/emitted", RAW_SCHEMA)


# Live monitor ---------------------------------------------------------------

COUNT_SCHEMA = T.StructType([T.StructField("experiment_id", T.StringType()),
                             T.StructField("event_name", T.StringType()),
                             T.StructField("window_start", T.TimestampType()),
                             T.StructField("events", T.LongType())])


def stream_event_counts(spark: SparkSession, inbox: str, work: str, files_per_batch: int = 2) -> None:
    """Raw rows per experiment, event name and ingest hour, counted as rows arrive.

    Each batch writes its own partial counts; no state is kept and nothing is
    late, because a row simply adds to its hour whenever it arrives.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        hour = F.window(iso_instant("_ingested_at"), "1 hour").start
        partial = batch.groupBy("experiment_id", "event_name", hour.alias("window_start")).agg(
            F.count(F.lit(1)).alias("events"))
        write_batch(partial, f"{work}/counts", batch_id)

    run(_stream(spark, inbox, RAW_SCHEMA, files_per_batch), f"{work}/_checkpoint", handle)


def stream_event_counts_result(spark: SparkSession, work: str) -> DataFrame:
    partial = read_batches(spark, f"{work}/counts", COUNT_SCHEMA)
    return partial.groupBy("experiment_id", "event_name", "window_start").agg(
        F.sum("events").cast("long").alias("events"))


# Live facts and summaries ----------------------------------------------------

def stream_user_facts(spark: SparkSession, inbox: str, work: str, files_per_batch: int = 2,
                      with_summary: bool = False, buckets: int = 32, fanout: int = 8) -> None:
    """Keep curated facts (and optionally the variant summary) current as raw rows arrive.

    Each batch is landed in the raw zone under its batch folder and merged into
    the live tables.  However late a row is, its facts are recomputed when it
    lands, and a batch that runs again replaces what it wrote.
    """
    tables = live_tables(work, buckets, fanout)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(*RAW_COLUMNS), f"{work}/raw", batch_id, "parquet", PARTITION_COLUMNS)
        merge_events(tables, batch, batch_id, with_summary)

    run(_stream(spark, inbox, RAW_SCHEMA, files_per_batch), f"{work}/_checkpoint", handle)


def stream_user_facts_result(spark: SparkSession, work: str) -> DataFrame:
    return live_tables(work).facts.read(spark)


def stream_variant_summary_result(spark: SparkSession, work: str) -> DataFrame:
    """The variant summary after the latest batch."""
    totals = live_tables(work).totals.read(spark)
    return with_rates(totals.select(*KEYS, "users", "activations", "subscriptions",
                                    F.when(F.col("amounts") > 0, money_round("revenue")).alias("revenue")))
