"""Readers and writers of the lake's zones: raw JSON lines, exports and curated Parquet."""
