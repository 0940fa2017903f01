"""Structured Streaming jobs: continuous ingest, retry suppression and live summaries.

Every job is a ``readStream`` over a folder of arriving files, checkpointed so a
restart resumes where it stopped, with a ``foreachBatch`` sink whose writes are
keyed by batch id: a replayed batch overwrites its own output instead of
appending twice.  Readers of a job's output see the union of its batches.
"""
