"""Refreshes, table versions and streams that keep state, on small rows made up for the tests."""

import base64
import json
import random
import re

import pytest
from pyspark.sql import functions as F
from sparkab.operators import quality
from sparkab.operators.events import dedup_events
from sparkab.operators.facts import user_facts
from sparkab.operators.ingest import route_requests
from sparkab.operators.summaries import variant_summary
from sparkab.plans import analysis, ingest, validate
from sparkab.schemas import EVENT_COLUMNS, RAW_COLUMNS, RAW_SCHEMA
from sparkab.session import run_dir
from sparkab.sources import curated, live_facts, raw_zone
from sparkab.streaming import jobs
from sparkab.streaming.sinks import replay
from tests.frames import assert_same_rows


def event(event_id, user, experiment, at="2026-03-05T10:00:00Z", landed="2026-03-05T10:00:05+00:00",
          name="experiment_exposed", revenue="0"):
    row = dict.fromkeys(RAW_COLUMNS) | {
        "event_id": event_id, "user_id": user, "experiment_id": experiment, "variant": "control", "event_name": name,
        "event_timestamp": at, "_ingested_at": landed, "event_date": at[:10], "ingest_date": landed[:10], "revenue": revenue}
    return tuple(row[f.name] for f in RAW_SCHEMA.fields)


def frame(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def pairs(facts):
    return sorted((r.user_id, r.experiment_id) for r in facts.collect())


def test_each_id_is_emitted_once_over_batches_and_restarts(spark):
    work = run_dir(spark, "test_dedup")
    day = lambda d, s=0: f"2026-03-{d:02d}T10:00:{s:02d}+00:00"
    waves = [[event("a", "u", "x", landed=day(1)), event("b", "u", "x", landed=day(20)), event(None, "u", "x", landed=day(1))],
             [event("b", "u", "x", landed=day(21)), event("b", "v", "x", landed=day(20)), event("c", "u", "x", landed=day(28))],
             [event("c", "u", "x", landed=day(28, 9)), event(None, "u", "x", landed=day(30)), event("d", "u", "x", landed=day(30))]]
    for wave in waves:
        replay(frame(spark, wave), f"{work}/inbox", files=1)
        jobs.stream_dedup(spark, f"{work}/inbox", work)
    got = jobs.stream_dedup_result(spark, work).select("event_id", "_ingested_at").collect()
    assert sorted(map(tuple, got), key=str) == [("a", day(1)), ("b", day(20)), ("c", day(28)), ("d", day(30)), (None, day(1))]


def test_live_facts_follow_an_earlier_copy_into_another_experiment(spark):
    work = run_dir(spark, "test_live_facts")
    rows = [event("e", "u", "B", at="2026-03-05T10:00:00Z"), event("e", "u", "A", at="2026-03-04T10:00:00Z")]
    for row in rows:
        replay(frame(spark, [row]), f"{work}/inbox", files=1)
        jobs.stream_user_facts(spark, f"{work}/inbox", work)
    assert pairs(jobs.stream_user_facts_result(spark, work)) == pairs(user_facts(dedup_events(frame(spark, rows)))) == [("u", "A")]


def test_a_batch_recomputes_only_what_it_touches(spark):
    work = run_dir(spark, "test_touched_facts")
    first = [event("1", "u", "A"), event("2", "v", "A"), event("3", "w", "B")]
    late = event("4", "v", "A", at="2026-03-01T10:00:00Z", name="signup_completed")
    for rows in (first, [late]):
        replay(frame(spark, rows), f"{work}/inbox", files=1)
        jobs.stream_user_facts(spark, f"{work}/inbox", work)
    facts = jobs.live_tables(work).facts
    assert pairs(facts.rows_of(spark, facts.layers(spark)).where("_version = 1 AND was_exposed = 0")) == [("v", "A")]
    live = jobs.stream_user_facts_result(spark, work)
    assert_same_rows(live, [tuple(r) for r in user_facts(dedup_events(frame(spark, [*first, late]))).collect()])


def test_live_tables_stay_right_and_flat_over_many_batches(spark):
    """Users, ids and experiments come back in random order; landings are replaced and events move between users."""
    rng = random.Random(1)
    work, rows = run_dir(spark, "test_many_batches"), []
    tables = jobs.live_tables(work, buckets=4, fanout=2)
    for batch in range(8):
        new = [event(rng.choice([None, *map(str, range(40))]), rng.choice(["u", "v", "w", None]), rng.choice("AB"),
                     at=f"2026-03-{rng.randint(1, 9):02d}T10:00:00Z", landed=f"2026-03-10T10:00:{batch:02d}+00:00",
                     name=rng.choice(["experiment_exposed", "onboarding_completed", "subscription_started"]),
                     revenue=rng.choice(["0", "5.25", "19.99", None])) for _ in range(rng.randint(5, 20))]
        rows += new
        replay(frame(spark, new), f"{work}/inbox", files=1)
        jobs.stream_user_facts(spark, f"{work}/inbox", work, with_summary=True, buckets=4, fanout=2)
        if batch in (1, 7):
            facts = user_facts(dedup_events(frame(spark, rows)))
            assert_same_rows(tables.facts.read(spark), [tuple(r) for r in facts.collect()])
            assert_same_rows(jobs.stream_variant_summary_result(spark, work), [tuple(r) for r in variant_summary(facts).collect()])
    for table in vars(tables).values():
        layers = table.layers(spark)
        assert len(layers) <= 4 and set(table.unread(spark, keep=1)).isdisjoint(f.rpartition("/_bucket")[0] for f in table.rows_of(spark, layers).inputFiles())
    ids = frame(spark, [event("7", "u", "A")])
    near = tables.landings.read(spark, buckets=tables.landings.buckets_of(ids))
    assert {f.split("_bucket=")[1].split("/")[0] for f in near.inputFiles()} <= set("0123") and near.where("event_id = '7'").count() > 0


def test_only_rows_whose_ids_repeat_are_compared(spark, monkeypatch):
    compared = []
    monkeypatch.setattr(live_facts, "dedup_events", lambda rows: compared.append(sorted(r.event_id for r in rows.collect())) or dedup_events(rows))
    tables = live_facts.live_tables(run_dir(spark, "test_compared"))
    batches = [[event(i, "u", "A") for i in "123"], [event(i, "v", "B", at="2026-03-01T10:00:00Z") for i in "3455"]]
    for version, rows in enumerate(batches):
        live_facts.merge_events(tables, frame(spark, rows), version)
    assert compared == [[], [], ["3"], ["3", "3", "5", "5"]]
    assert pairs(tables.facts.read(spark)) == [("u", "A"), ("v", "B")]


@pytest.mark.parametrize("few", [0, 100])
def test_merged_facts_are_the_same_for_few_and_many_users(spark, monkeypatch, few):
    monkeypatch.setattr(live_facts, "FEW_PAIRS", few)
    rng = random.Random(few)
    tables, rows = live_facts.live_tables(run_dir(spark, "test_few_or_many")), []
    for version in range(3):
        new = [event(rng.choice([None, *map(str, range(20))]), rng.choice(["u", "v", None]), rng.choice(["A", "B", None]),
                     at=f"2026-03-{rng.randint(1, 9):02d}T10:00:00Z", name=rng.choice(["experiment_exposed", "subscription_started"]),
                     revenue=rng.choice(["5.25", None])) for _ in range(12)]
        rows += new
        for _ in range(2):  # merging the same rows again changes nothing
            live_facts.merge_events(tables, frame(spark, new), version, with_summary=False)
            assert_same_rows(tables.facts.read(spark), [tuple(r) for r in user_facts(dedup_events(frame(spark, rows))).collect()])


@pytest.mark.parametrize("few", [0, 100])
def test_stored_events_stay_where_they_are_when_few_ids_repeat(spark, monkeypatch, few):
    """Also where the session sends no table to every task by itself."""
    plans = []
    monkeypatch.setattr(live_facts, "FEW_HASHES", few)
    monkeypatch.setattr(live_facts, "dedup_events", lambda rows: plans.append(rows._jdf.queryExecution().toString()) or dedup_events(rows))
    tables = live_facts.live_tables(run_dir(spark, "test_repeated_ids"))
    batches = [[event(i, "u", "A") for i in "123"], [event(i, "v", "B", at="2026-03-01T10:00:00Z") for i in "345"]]
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for version, rows in enumerate(batches):
            live_facts.merge_events(tables, frame(spark, rows), version)
        assert pairs(tables.facts.read(spark)) == [("u", "A"), ("v", "B")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert len(plans) == 4 and any("SortMergeJoin" in plan for plan in plans) == (few == 0)


def test_a_batch_lands_in_compact_files(spark):
    work = run_dir(spark, "test_compact_files")
    replay(frame(spark, [event("1", "u", "A")]), f"{work}/inbox", files=1)
    jobs.stream_user_facts(spark, f"{work}/inbox", work)
    for folder in ("inbox", "raw", "landings", "events", "facts"):
        files = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").parquet(f"{work}/{folder}").inputFiles()
        assert files and all(f.endswith(".zstd.parquet") for f in files)


def test_a_version_added_again_replaces_itself(spark):
    table = jobs.live_tables(run_dir(spark, "test_again"), fanout=2).facts
    fact = lambda user: spark.createDataFrame([(user, "A", 1)], "user_id string, experiment_id string, was_exposed int")
    full = lambda user: spark.createDataFrame([], table.schema).unionByName(fact(user), allowMissingColumns=True)
    for version, user in ((0, "u"), (1, "v"), (1, "w"), (2, "x"), (2, "y")):
        table.add(full(user), version)
    assert pairs(table.read(spark)) == [("u", "A"), ("w", "A"), ("y", "A")]
    assert pairs(table.read(spark, before=2)) == [("u", "A"), ("w", "A")] and pairs(table.read(spark, before=0)) == []


def test_vanished_experiments_leave_the_table(spark):
    root, name = run_dir(spark, "test_refresh"), raw_zone.temp_table_name("facts")
    a, b = event("1", "u", "A"), event("2", "u", "B")
    assert pairs(curated.full_refresh(spark, frame(spark, [a, b]), name, root)) == [("u", "A"), ("u", "B")]
    assert pairs(curated.full_refresh(spark, frame(spark, [a]), name, root)) == [("u", "A")]
    earlier = event("1", "u", "C", at="2026-03-01T10:00:00Z")
    assert pairs(curated.upsert(spark, frame(spark, [a, earlier]), frame(spark, [earlier]), name, root)) == [("u", "C")]
    curated.full_refresh(spark, frame(spark, [a, b]), name, root)
    left = curated.refresh_experiments(spark, frame(spark, [b]), frame(spark, [a]), name, root)
    assert pairs(left) == [("u", "B")]


def test_a_refresh_of_experiments_is_one_step_and_leaves_the_others_where_they_are(spark, monkeypatch):
    root, name = run_dir(spark, "test_partial_refresh"), raw_zone.temp_table_name("facts")
    odd = "it's 50% a:b=c"
    rows = [event("1", "u", odd), event("2", "u", None), event("3", "u", "A"), event("4", "u", "B")]
    curated.full_refresh(spark, frame(spark, rows), name, root)
    before = curated.experiment_folders(spark, name)
    assert set(before) == {odd, None, "A", "B"}
    late = [event("5", "v", "A"), event("6", "v", "B"), event("7", "v", "C")]
    with monkeypatch.context() as broken:
        broken.setattr(curated, "publish", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            curated.refresh_experiments(spark, frame(spark, rows + late), frame(spark, late), name, root)
    assert curated.experiment_folders(spark, name) == before and len(pairs(curated.table_facts(spark, name).na.fill("none"))) == 4
    for _ in range(2):  # again, from a version that lies in several folders
        facts = curated.refresh_experiments(spark, frame(spark, rows + late), frame(spark, late), name, root)
        assert_same_rows(facts, [tuple(r) for r in user_facts(dedup_events(frame(spark, rows + late))).collect()])
        after = curated.experiment_folders(spark, name)
        assert {e for e in after if after[e] == before.get(e)} == {odd, None}


def test_compaction_switches_whole_versions(spark):
    root = run_dir(spark, "test_compaction")
    rows = frame(spark, [event(str(i), "u", "A") for i in range(8)])
    rows.repartition(4).write.partitionBy("experiment_id", "event_date", "ingest_date").json(f"{root}/raw")
    table = raw_zone.register(spark, raw_zone.temp_table_name("raw"), f"{root}/raw")
    compacted = raw_zone.compact(spark, table, f"{root}/1")
    assert compacted != table and raw_zone.compact(spark, compacted, f"{root}/2") == compacted
    assert spark.table(compacted).inputFiles() != spark.table(table).inputFiles() and len(spark.table(compacted).inputFiles()) == 1
    assert spark.table(compacted).select(*RAW_COLUMNS).exceptAll(rows.select(*RAW_COLUMNS)).count() == 0


def test_compaction_leaves_tidy_partitions_where_they_are(spark):
    root = run_dir(spark, "test_partial_compaction")
    tidy = [event("1", "u", "it's 50% a:b "), event("2", "u", None)]
    scattered = [event(str(i), "u", "A") for i in range(8)]
    for rows, tasks in ((tidy, 1), (scattered, 4)):
        (frame(spark, rows).repartition(tasks).write.mode("append").partitionBy("experiment_id", "event_date", "ingest_date")
         .json(f"{root}/raw"))
    table = raw_zone.register(spark, raw_zone.temp_table_name("raw"), f"{root}/raw")
    compacted = spark.table(raw_zone.compact(spark, table, f"{root}/new"))
    assert sorted(f"{root}/new" in f for f in compacted.inputFiles()) == [False, False, True]
    rows = frame(spark, tidy + scattered).select(*RAW_COLUMNS)
    assert compacted.count() == 10 and compacted.select(*RAW_COLUMNS).exceptAll(rows).isEmpty()


def test_compaction_keeps_payloads_and_unknown_keys(spark):
    root = run_dir(spark, "test_compaction_payload")
    sent = [f'{{"event_id": "{i}", "revenue": 12.50, "extra": [1, null]}}' for i in range(6)]
    landed = frame(spark, [event(str(i), "u", "A") for i in range(6)]).withColumn(
        "_payload", F.concat(F.lit('{"event_id": "'), "event_id", F.lit('", "revenue": 12.50, "extra": [1, null]}')))
    landed.withColumn("later_key", F.lit("x")).repartition(3).write.partitionBy("experiment_id", "event_date", "ingest_date").json(f"{root}/raw")
    table = raw_zone.register(spark, raw_zone.temp_table_name("raw"), f"{root}/raw", columns=[*RAW_COLUMNS[:14], "_payload", *RAW_COLUMNS[14:]])
    compacted = spark.table(raw_zone.compact(spark, table, f"{root}/1"))
    assert len(compacted.inputFiles()) == 1
    assert sorted(r._payload for r in compacted.collect()) == sent
    assert {r.later_key for r in spark.read.json(f"{root}/1").collect()} == {"x"}


def test_landed_payload_is_as_sent(spark):
    sent = ('{"event_id": "1", "user_id": null, "session_id": "s", "experiment_id": "A", "variant": "control", "event_name": "x",'
            ' "event_timestamp": "2026-03-05T10:00:00Z", "revenue": 12.50, "extra": [1, null]}')
    requests = spark.createDataFrame([(1, sent, None), (2, "{}", None), (3, None, None)], "request_id long, body string, is_base64 boolean")
    work = run_dir(spark, "test_payload")
    ingest.run_ingest(spark, requests.withColumn("received_at", F.timestamp_seconds(F.lit(1772700000))), work)
    files = spark.read.text(f"{work}/raw").select("value").collect()
    assert [json.loads(f.value)["_payload"] for f in files] == [sent]
    assert raw_zone.scan(spark, f"{work}/raw").count() == 1
    rejected = {r.request_id: (r.reason, r.body) for r in spark.read.parquet(f"{work}/quarantine").collect()}
    assert rejected == {2: ("missing_fields", "{}"), 3: ("missing_body", None)}


def test_landed_requests_are_compressed_and_plain_bodies_stored_once(spark):
    """The bodies are made up for the test."""
    good = json.dumps(dict.fromkeys(EVENT_COLUMNS, "x") | {"event_timestamp": "2026-03-05T10:00:00Z"})
    bodies = [(1, good, False), (2, base64.b64encode(good.encode()).decode(), True), (3, "?", True), (4, None, None), (5, "{}", False)]
    requests = spark.createDataFrame(bodies, "request_id long, body string, is_base64 boolean").withColumn(
        "received_at", F.timestamp_seconds(F.lit(1772700000)))
    work = run_dir(spark, "test_compressed")
    routed = ingest.run_ingest(spark, requests, work)
    assert_same_rows(routed, [tuple(r) for r in route_requests(requests).collect()], columns=route_requests(requests).columns)
    assert {r.request_id for r in spark.read.parquet(f"{work}/routed").where("decoded IS NOT NULL").collect()} == {2}
    landed = spark.read.text(f"{work}/raw")
    assert all(f.endswith(".gz") for f in landed.inputFiles()) and [json.loads(r.value)["_payload"] for r in landed.collect()] == [good, good]


def test_many_partitions_are_listed_by_few_tasks(spark):
    root, partitions = run_dir(spark, "test_listing"), 60
    raw_zone.land(frame(spark, [event(str(i), "u", f"E{i}") for i in range(partitions)]), root)
    table = raw_zone.register(spark, raw_zone.temp_table_name("raw"), root)
    spark.sparkContext.setJobGroup(table, "read")
    try:
        assert spark.table(table).count() == partitions
        tracker = spark.sparkContext.statusTracker()
        stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup(table) for s in tracker.getJobInfo(job).stageIds]
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert max(s.numTasks for s in stages if s) <= 4 * spark.sparkContext.defaultParallelism < partitions


@pytest.mark.parametrize("column", EVENT_COLUMNS)
def test_validation_reports_a_missing_column(spark, column):
    raw = frame(spark, [event("1", "u", "A")]).drop(column)
    assert quality.dataset_validation(raw).first().missing_columns == [column]
    assert {r.check_name: r.violations for r in quality.dq_report(raw).collect()}["required_columns"] == 1


def test_validation_job_ends_with_a_status(spark):
    work = run_dir(spark, "test_validate")
    frame(spark, [event("1", "u", "A")]).write.parquet(f"{work}/good")
    frame(spark, [event("1", "u", "A")]).drop("variant").write.parquet(f"{work}/bad")
    assert (validate.main(f"{work}/good", f"{work}/report"), validate.main(f"{work}/bad", f"{work}/report-2")) == (0, 1)


def test_looks_count_what_was_known_that_day(spark):
    from sparkab.operators.compare import cumulative_arm_counts
    rows = [("u", "e", "t", "2026-03-01", "2026-03-02", 1), ("v", "e", "t", "2026-03-03", None, 0), ("w", "e", "t", "2026-03-01", "2026-03-09", 1)]
    facts = spark.createDataFrame(rows, "user_id string, experiment_id string, variant string, a string, b string, did_activate int").select(
        "*", F.to_timestamp("a").alias("first_exposed_at"), F.to_timestamp("b").alias("done_at"))
    got = sorted((str(r.d), r.users, r.activations) for r in cumulative_arm_counts(facts, "done_at").collect())
    assert got == [("2026-03-01", 2, 0), ("2026-03-03", 3, 1)]


def test_facts_without_an_experiment_are_scored_and_bounded(spark, odd_dir):
    facts = analysis.user_facts(spark, odd_dir)
    scored = analysis.uplift_model(spark, odd_dir).select("user_id", "experiment_id").distinct()
    with_treatment = facts.where("variant <> 'control'").select("experiment_id").distinct()
    expected = facts.join(with_treatment, facts["experiment_id"].eqNullSafe(with_treatment["experiment_id"]), "left_semi")
    assert scored.count() == expected.select("user_id", "experiment_id").distinct().count()
    assert scored.where("experiment_id IS NULL").count() > 0
    users = {r.variant: r["count"] for r in facts.where("experiment_id IS NULL").groupBy("variant").count().collect()}
    bounded = analysis.bootstrap_revenue_lift(spark, odd_dir).where("experiment_id IS NULL AND ci_lower IS NOT NULL")
    assert {r.variant for r in bounded.collect()} == {v for v, n in users.items() if v not in (None, "control") and n > 1}
