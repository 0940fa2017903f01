"""Idempotent per-batch outputs and arrival replay for the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COLUMN = "batch"
# How files are compressed, where it is not left to the format.
COMPRESSION = {"parquet": {"compression": "zstd"}, "json": {"compression": "gzip"}}


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{BATCH_COLUMN}={batch_id:010d}"


def write_batch(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet",
                partition_by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch's output under its own batch folder, replacing a replay.

    Partitioned outputs are rebalanced on their partition columns first, so a
    batch's folders are written by several tasks and a hot folder is split.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite").format(fmt).options(**COMPRESSION.get(fmt, {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(batch_path(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: T.StructType, fmt: str = "parquet",
                 before: int | None = None, numbered: bool = False) -> DataFrame:
    """Union of all batch outputs under ``root`` (optionally only batches before ``before``).

    With ``numbered``, the column ``batch`` tells which batch a row comes from.

    Returns an empty frame of ``schema`` when nothing has been written yet.
    """
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COLUMN, T.LongType())])
    try:
        df = spark.read.schema(full).format(fmt).option("basePath", root).load(f"{root.rstrip('/')}/{BATCH_COLUMN}=*")
    except Exception as exc:  # no batch folder yet
        if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
            raise
        df = spark.createDataFrame([], full)
    if before is not None:
        df = df.where(F.col(BATCH_COLUMN) < F.lit(before))
    return df if numbered else df.drop(BATCH_COLUMN)


def replay(df: DataFrame, inbox: str, fmt: str = "parquet", files: int = 4) -> None:
    """Deliver rows of a table into a stream's inbox folder as new files.

    Used to backfill a streaming job from history, one delivery at a time.
    """
    df.repartition(files).write.mode("append").format(fmt).options(**COMPRESSION.get(fmt, {})).save(inbox)
