"""Streaming jobs: after every delivery and restart, the result equals the batch form."""

import pytest

from sparkab.plans import duckdb_sql as Q
from sparkab.plans import ingest, streams
from tests.frames import assert_same_rows, duckdb_rows

CASES = {
    "stream_dedup": Q.STREAM_DEDUP,
    "stream_event_counts": Q.STREAM_EVENT_COUNTS,
    "stream_user_facts": Q.STREAM_USER_FACTS,
    "stream_variant_summary": Q.STREAM_VARIANT_SUMMARY,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stream_matches_batch_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    df = getattr(streams, name)(spark, data_dir)
    cols, rows = duckdb_rows(data_dir, CASES[name])
    assert list(df.columns) == list(cols)
    if name == "stream_dedup":
        # Rows tied on the earliest arrival instant may resolve either way:
        # compare ids with their first arrival, and check each kept row is a raw row.
        i, j = cols.index("event_id"), cols.index("_ingested_at")
        assert_same_rows(df.select("event_id", "_ingested_at"), [(r[i], r[j]) for r in rows])
        raw = spark.read.parquet(f"{data_dir}/raw_events.parquet").select(*cols)
        assert df.exceptAll(raw).count() == 0
    else:
        assert_same_rows(df, rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ingest_stream_equals_batch_ingest(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    streamed = streams.ingest_stream(spark, data_dir)
    batch = ingest.ingest_batch(spark, data_dir)
    assert streamed.columns == batch.columns
    assert_same_rows(streamed, [tuple(r) for r in batch.collect()])
