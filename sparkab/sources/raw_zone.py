"""The raw zone: event rows as JSON lines under experiment_id=/event_date=/ingest_date=.

Every stored value is text.  The zone is always read with the declared
all-text schema, which also stops Spark from inferring partition types (so
``007`` stays ``007`` and dates stay text).  Filters on the partition columns
become ``PartitionFilters`` and prune folders before any file is opened.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import islice
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkab.schemas import PARTITION_COLUMNS, PAYLOAD_COLUMN, RAW_COLUMNS, RAW_SCHEMA
from sparkab.session import ensure_grouped_listing

# Cap on rows per output file so no single file grows with a hot partition.
MAX_RECORDS_PER_FILE = 1_000_000
# Two files of one partition that are smaller than this are merged.
SMALL_FILE_BYTES = 16 << 20
# How new folders are written that nobody reads before the job ends: tasks put their files in place themselves, at the same time,
# instead of leaving it to the end of the job, where thousands of small files are moved one by one.
INTO_NEW_FOLDER = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}
# The table property that lists where a table's partitions lie, newest folder first.
ROOTS = "raw.roots"


def land(df: DataFrame, root: str, mode: str = "append", fmt: str = "json") -> None:
    """Write raw rows under ``root`` partitioned by experiment, event date and ingest date.

    The ``rebalance`` hint lets adaptive execution group rows of a partition
    into few tasks while splitting skewed partitions (a dominant experiment or
    day) across several, so files are neither tiny nor unbounded.  The payload
    as sent is stored too where ``df`` has it.  Files are compressed, because
    each line repeats the column names, and the payload repeats the columns.
    """
    (
        df.select(*RAW_COLUMNS, *(c for c in df.columns if c == PAYLOAD_COLUMN))
        .hint("rebalance", *PARTITION_COLUMNS)
        .write.partitionBy(*PARTITION_COLUMNS)
        .mode(mode)
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .option("compression", "gzip")
        .format(fmt)
        .save(root)
    )


def scan(spark: SparkSession, root: str, experiment_id: str | None = None,
         event_date_from: str | None = None, event_date_to: str | None = None,
         fmt: str = "json") -> DataFrame:
    """Read the raw zone with its declared text schema, optionally pruned.

    ``experiment_id`` and the event-date bounds (inclusive, compared as text)
    are partition filters, so only matching folders are listed and read.
    """
    df = spark.read.schema(RAW_SCHEMA).format(fmt).load(root)
    cond: Column | None = None
    if experiment_id is not None:
        cond = F.col("experiment_id") == F.lit(experiment_id)
    if event_date_from is not None:
        c = F.col("event_date") >= F.lit(event_date_from)
        cond = c if cond is None else cond & c
    if event_date_to is not None:
        c = F.col("event_date") <= F.lit(event_date_to)
        cond = c if cond is None else cond & c
    return df if cond is None else df.where(cond)


def register(spark: SparkSession, name: str, root: str, fmt: str = "json",
             columns: Sequence[str] = RAW_COLUMNS, earlier_roots: Sequence[str] = ()) -> str:
    """Register ``root`` as an external table with the declared text schema, then
    discover its partitions.  Partitions landed later appear after ``discover``.

    With ``PAYLOAD_COLUMN`` among ``columns`` the table also shows the payloads as
    sent.  ``earlier_roots`` are folders that hold partitions added from elsewhere.
    """
    ensure_grouped_listing(spark)
    cols = ", ".join(f"`{c}` STRING" for c in columns)
    parts = ", ".join(PARTITION_COLUMNS)
    roots = _quoted(json.dumps([root, *earlier_roots]))
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING {fmt} PARTITIONED BY ({parts}) "
              f"LOCATION {_quoted(root)} TBLPROPERTIES ('{ROOTS}' = {roots})")
    discover(spark, name)
    return name


def _quoted(value: str | None) -> str:
    return "null" if value is None else "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def discover(spark: SparkSession, name: str) -> None:
    """Add partitions found in the table's folder to the catalog."""
    spark.catalog.recoverPartitions(name)


def partition_counts(spark: SparkSession, name: str) -> DataFrame:
    """Rows per registered partition of the raw table."""
    return spark.table(name).groupBy(*PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("row_count"))


def publish(spark: SparkSession, name: str, table: str) -> None:
    """Let readers of ``name`` read ``table`` from now on; the view is replaced in one step."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {table}")


def partition_folders(spark: SparkSession, roots: Sequence[str]) -> DataFrame:
    """Each partition's ``folder`` below its root, the place of that ``root`` in ``roots``, and whether it is ``scattered``.

    Comes from a listing of file names and sizes; no file is opened.  A partition
    that several roots have is the one of the first.
    """
    listed = [spark.read.format("binaryFile").load(root).select(
        F.lit(place).alias("root"), "length", F.regexp_extract("path", r"((?:/[^/=]+=[^/]*){%d})/[^/]*$" % len(PARTITION_COLUMNS), 1).alias("folder"))
        for place, root in enumerate(roots)]
    partitions = reduce(DataFrame.union, listed).groupBy("folder", "root").agg(
        (F.count_if(F.col("length") < SMALL_FILE_BYTES) > 1).alias("scattered"))
    return partitions.groupBy("folder").agg(F.min_by("scattered", "root").alias("scattered"), F.min("root").alias("root"))


def compact(spark: SparkSession, table: str, new_root: str) -> str:
    """Merge the files of the partitions of a registered raw table that have several small ones.

    The new files go to a fresh folder and are registered as a table of their
    own, whose name is returned; ``publish`` it to switch readers over.  Lines are
    copied as they are, so payloads and keys that no column shows stay too.  Other
    partitions are neither read nor copied: the new table points to the folders
    where they lie, so these must stay.  Without small files there is nothing to
    do, and the name is that of ``table``.
    """
    ensure_grouped_listing(spark)
    roots = json.loads(spark.sql(f"SHOW TBLPROPERTIES {table} ('{ROOTS}')").first()["value"])
    partitions = partition_folders(spark, roots).collect()  # as many as the catalog lists for any scan of the table
    scattered = [p for p in partitions if p.scattered]
    if not scattered:
        return table
    schema = ", ".join(f"{c} string" for c in ("value", *PARTITION_COLUMNS))
    lines = [spark.read.schema(schema).option("basePath", root).text([root + p.folder for p in scattered if p.root == place])
             for place, root in enumerate(roots) if any(p.root == place for p in scattered)]
    (reduce(DataFrame.union, lines).hint("rebalance", *PARTITION_COLUMNS)
     .write.partitionBy(*PARTITION_COLUMNS).options(maxRecordsPerFile=MAX_RECORDS_PER_FILE, **INTO_NEW_FOLDER).text(new_root))
    compacted = register(spark, temp_table_name("raw_events"), new_root, columns=spark.table(table).columns, earlier_roots=roots)
    add_partitions(spark, compacted, [(roots[p.root], p.folder) for p in partitions if not p.scattered])
    return compacted


def add_partitions(spark: SparkSession, table: str, folders: Iterable[tuple[str, str]], at_once: int = 500) -> None:
    """Let ``table`` also read partitions of other roots, given as root and folder below it."""
    def spec(root: str, folder: str) -> str:
        values = (part.partition("=")[2] for part in folder.strip("/").split("/"))
        named = (f"{c} = {_quoted(None if v == '__HIVE_DEFAULT_PARTITION__' else unquote(v))}" for c, v in zip(PARTITION_COLUMNS, values))
        return f"PARTITION ({', '.join(named)}) LOCATION {_quoted(root + folder)}"

    specs = (spec(*folder) for folder in folders)
    while some := list(islice(specs, at_once)):
        spark.sql(f"ALTER TABLE {table} ADD {' '.join(some)}")


def temp_table_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def strict_json_line(line: Column) -> Column:
    """True when ``line`` is exactly one strict JSON object, surrounding white space aside.

    A strict parse (no single quotes, no NaN) must succeed, the top level must
    be an object, and wrapping the line in brackets must give an array of one
    element, which rules out any text after the object.
    """
    parsed = F.from_json(line, "struct<_corrupt: string>", {
        "allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
        "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt",
    })
    one = F.json_array_length(F.concat(F.lit("["), line, F.lit("]"))) == 1
    ok = F.json_object_keys(line).isNotNull() & parsed.isNotNull() & parsed["_corrupt"].isNull() & one
    return F.coalesce(ok, F.lit(False))


def scan_json_lines(spark: SparkSession, path: str, schema: str, malformed_out: str | None = None) -> DataFrame:
    """Read JSON-lines files without failing on bad records.

    Lines are read as text and parsed with a strict JSON parser; good lines
    become rows of ``schema`` plus ``_line``, and bad lines are written verbatim
    to ``malformed_out`` (text files) when given.  Returns every line with
    ``malformed`` and the parsed ``record``.
    """
    lines = spark.read.text(path).withColumnRenamed("value", "_line")
    out = lines.withColumn("malformed", ~strict_json_line(F.col("_line"))).withColumn(
        "record", F.when(~F.col("malformed"), F.from_json(F.col("_line"), schema)))
    if malformed_out:
        out.where(F.col("malformed")).select("_line").write.mode("errorifexists").text(malformed_out)
    return out
