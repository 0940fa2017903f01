"""Jobs around the experiments: usage, journeys, contamination, launch reviews, clean events, payloads and users' requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkab.operators import activity, cleaning, contamination, features, ingest, interactions, journeys, payloads, review
from sparkab.operators.events import dedup_events
from sparkab.operators.facts import user_facts
from sparkab.plans.ingest import run_ingest
from sparkab.plans.tables import raw_events, table
from sparkab.schemas import PAYLOAD_COLUMN
from sparkab.session import materialize, run_dir
from sparkab.sources import access, archive, curated, erasure, loading
from sparkab.sources.raw_zone import temp_table_name

# The users who asked to be erased.
ERASE = ("user_0000000000", "user_0000000017")
# The users who asked for their data.
ASKED = ("user_0000000000", "user_0000000017")


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated events, stored once for jobs that read them several times."""
    return materialize(dedup_events(raw_events(spark, data_dir)), "events")


def _facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_facts(dedup_events(raw_events(spark, data_dir)))


def cuped_adjusted_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activation lift with its variance reduced by usage before exposure."""
    return activity.cuped_adjusted_lift(_facts(spark, data_dir), table(spark, data_dir, "user_activity"))


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of exposed users still using the product, by week after exposure."""
    return activity.weekly_retention(_facts(spark, data_dir), table(spark, data_dir, "user_activity"))


def experiment_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of treatments whose lifts depend on each other."""
    return interactions.experiment_interactions(_facts(spark, data_dir))


def launch_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review every registered experiment and store the recommendations in place of the last review's."""
    found = review.launch_review(dedup_events(raw_events(spark, data_dir)), table(spark, data_dir, "experiments"))
    return curated.store_version(found, "launch_review", run_dir(spark, "launch_review"))


def processed_events_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store usable events by experiment and date, and the others apart with their reason; returns both."""
    root = run_dir(spark, "processed_events")
    cleaned = cleaning.processed_events(dedup_events(raw_events(spark, data_dir)), table(spark, data_dir, "experiments"))
    cleaned = materialize(cleaned, "cleaned_events")
    usable = curated.store_version(cleaned.where("reason IS NULL"), "processed_events",
                                   f"{root}/processed", ("experiment_id", "event_date"))
    rejects = curated.store_version(cleaned.where("reason IS NOT NULL"), "rejected_events", f"{root}/rejected")
    return usable.unionByName(rejects)


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the requests and profile the keys of the payloads that were accepted."""
    work = run_dir(spark, "payload_schema_drift")
    run_ingest(spark, table(spark, data_dir, "ingest_requests"), work)
    landed = spark.read.schema(f"_ingested_at string, {PAYLOAD_COLUMN} string").json(f"{work}/raw")
    return payloads.payload_schema_drift(landed)


def erase_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the tables, store their facts, then erase the users who asked for it."""
    root = run_dir(spark, "erase_users")
    stored = {}
    for name in ("raw_events", "users", "assignments", "user_activity"):
        stored[name] = temp_table_name(name)
        spark.sql(f"CREATE VIEW {stored[name]} AS SELECT * FROM parquet.`{data_dir.rstrip('/')}/{name}.parquet`")
    facts = temp_table_name("user_experiment_facts")
    curated.full_refresh(spark, raw_events(spark, data_dir), facts, f"{root}/facts")
    return erasure.erase_users(spark, stored, facts, ERASE, root)


def journey_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """The paths that users take after first exposure and where they stop."""
    return journeys.journey_dropoff(_events(spark, data_dir))


def subscription_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of subscribers not yet cancelled by days since subscribing, beside control."""
    return journeys.subscription_survival(_events(spark, data_dir))


def contamination_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the users to leave out of each experiment, and compare its results with and without them."""
    judged = materialize(contamination.judged_users(dedup_events(raw_events(spark, data_dir)), table(spark, data_dir, "assignments")), "judged_users")
    left_out = judged.where("left_out IS NOT NULL").select("user_id", "experiment_id", "variant", F.col("left_out").alias("reason"))
    curated.store_version(left_out, "left_out_users", run_dir(spark, "left_out_users"))
    return contamination.contamination_review(judged)


def exposure_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the training table of what was known before each exposure and whether the user then activated."""
    found = features.exposure_features(_events(spark, data_dir), table(spark, data_dir, "users"), table(spark, data_dir, "user_activity"))
    return curated.store_version(found, "exposure_features", run_dir(spark, "exposure_features"))


def subject_access_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all rows about each user who asked for them, in a folder per user; returns them together."""
    keys = {"users": "user_id", "assignments": "assignment_id", "raw_events": "event_id", "user_activity": "activity_id"}
    tables = {name: (table(spark, data_dir, name), key) for name, key in keys.items()}
    found = access.stored_rows(tables, table(spark, data_dir, "ingest_requests"), ASKED)
    return curated.store_version(found, "subject_access_export", run_dir(spark, "subject_access_export"), ("user_id",))


def payload_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the payloads of all accepted requests and read them back after their small files were merged."""
    routed = materialize(ingest.route_requests(table(spark, data_dir, "ingest_requests")), "routed_requests")
    return archive.archive_payloads(spark, routed, temp_table_name("payload_archive"), run_dir(spark, "payload_archive"))


def end_to_end_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land new requests, set rejects aside, rebuild the facts from stored and new events and account for every row."""
    work = run_dir(spark, "end_to_end_load")
    routed = run_ingest(spark, table(spark, data_dir, "ingest_requests"), work)
    new = ingest.raw_rows(routed)
    landed = spark.read.text(f"{work}/raw").count()
    if landed != new.count():
        raise loading.RowsMissing(f"{landed} of {new.count()} accepted requests were landed")
    return loading.load(spark, raw_events(spark, data_dir), new, temp_table_name("user_experiment_facts"), f"{work}/facts")
