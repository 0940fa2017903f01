"""Jobs over a folder of tables: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds one Parquet file or folder per table (raw_events,
ingest_requests, experiments, users, assignments).
"""
