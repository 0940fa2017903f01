"""Session settings the jobs rely on, and where they may write scratch data."""

from __future__ import annotations

import atexit
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def ensure_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Event dates, ingest dates and exposure days are UTC calendar dates, and
    timestamp text without a zone means UTC.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def ensure_grouped_listing(spark: SparkSession) -> SparkSession:
    """Let each task list many folders.

    Spark lists the folders of a partitioned table in up to 10,000 tasks, one for
    each.  Starting such a task takes far longer than listing a folder.
    """
    tasks, setting = 4 * spark.sparkContext.defaultParallelism, "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    if int(spark.conf.get(setting, "10000")) > tasks:
        spark.conf.set(setting, str(tasks))
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder (``spark.checkpoint.dir``).

    Jobs that land files, keep streaming checkpoints or cut lineage write
    below it, so every executor sees the same files and a lost executor's
    work can be recomputed from them.  Only a session whose executors live in
    this very process may do without the setting; it gets a temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder that all executors share")
        root = tempfile.mkdtemp(prefix="sparkab-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, below the shared folder."""
    return f"{shared_root(spark)}/sparkab-runs/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the shared folder and read it back.

    Used where several branches of one plan read the same intermediate
    result: they then share one computation, and a lost executor recomputes
    from the stored files rather than from the raw data.  The files are
    needed as long as a DataFrame built on them may still run, so they go
    with ``drop_intermediates`` or when the Python process ends.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    _intermediates.append((folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder))
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


_intermediates: list[tuple] = []


@atexit.register
def drop_intermediates() -> None:
    """Delete the tables that ``materialize`` wrote in this process.

    Call it between jobs of a long session, once their results are stored.
    """
    while _intermediates:
        file_system, folder = _intermediates.pop()
        file_system.delete(folder, True)
