"""Event files shared outside the platform: CSV with a header, and JSON lines.

Both are read back with every column as text, so numbers and flags come back
exactly as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkab.schemas import EVENT_COLUMNS, EVENT_TEXT_SCHEMA

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str) -> bool:
    """Write the 14 event columns as CSV with one header row; no file for empty input.

    Values with a comma, quote or line break are quoted with doubled inner
    quotes; NULL is an empty field.  Returns whether anything was written.
    """
    events = df.select(*EVENT_COLUMNS)
    if events.isEmpty():
        return False
    events.write.options(**CSV_OPTIONS).mode("errorifexists").csv(path)
    return True


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read event CSV files as text; empty fields and NULL both read as NULL."""
    df = spark.read.schema(EVENT_TEXT_SCHEMA).options(**CSV_OPTIONS).option("multiLine", "true").csv(path)
    return df.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in EVENT_COLUMNS])


def write_jsonl(df: DataFrame, path: str) -> bool:
    """Write one JSON object per line with every key present (NULL as JSON null)."""
    events = df.select(*EVENT_COLUMNS)
    if events.isEmpty():
        return False
    events.write.option("ignoreNullFields", "false").mode("errorifexists").json(path)
    return True


def read_jsonl(spark: SparkSession, path: str) -> DataFrame:
    """Read event JSON lines with every column as text."""
    return spark.read.schema(EVENT_TEXT_SCHEMA).json(path).select(*EVENT_COLUMNS)
