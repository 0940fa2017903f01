"""The curated zone: user-experiment facts as Snappy Parquet partitioned by experiment.

Readers always go through a catalog table.  Rebuilds write a complete new
folder and only then point the table at it, so a failed rebuild leaves the
previous table readable and whole.  A refresh of single experiments writes only
their partitions; the new version reads all others where they already lie.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable
from functools import reduce
from importlib import resources
from operator import and_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkab.operators.events import dedup_events
from sparkab.operators.facts import user_facts
from sparkab.schemas import USER_FACT_COLUMNS, USER_FACTS_SCHEMA
from sparkab.session import materialize
from sparkab.sources.raw_zone import add_partitions, publish
from sparkab.spec import DEFAULT_SPEC, ExperimentSpec

PAIR = ("user_id", "experiment_id")


def new_version(root: str) -> str:
    """A fresh folder below ``root`` for one complete version of a table."""
    return f"{root.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"


def write_facts(facts: DataFrame, location: str, mode: str = "errorifexists") -> None:
    (facts.select(*USER_FACT_COLUMNS).write.mode(mode).option("compression", "snappy")
     .partitionBy("experiment_id").parquet(location))


def read_facts(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema(USER_FACTS_SCHEMA).parquet(location).select(*USER_FACT_COLUMNS)


def point_table(spark: SparkSession, name: str, location: str, kept: Iterable[str] = ()) -> None:
    """Register the facts at ``location``, and the partition folders ``kept``, as a version of its own and let ``name`` show it.

    ``name`` is a view that is replaced in one step, so readers see one whole
    version, and partitions that only an earlier version had are gone.
    """
    version = version_name(name)
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in USER_FACTS_SCHEMA.fields)
    spark.sql(f"CREATE TABLE {version} ({cols}) USING parquet OPTIONS (compression 'snappy') "
              f"PARTITIONED BY (experiment_id) LOCATION '{location}'")
    spark.catalog.recoverPartitions(version)
    add_partitions(spark, version, ((root, f"/{folder}") for root, _, folder in (path.rpartition("/") for path in kept)))
    publish(spark, name, version)
    forget_versions(spark, name, version)


def version_name(name: str) -> str:
    return f"{name}_{uuid.uuid4().hex[:12]}"


def forget_versions(spark: SparkSession, name: str, current: str) -> None:
    """Take all versions of ``name`` but the current one out of the catalog.

    Nobody finds old rows by their table any more, such as those of erased users.
    The files stay for readers that have started, and then go with the storage's
    own clean-up: no table in the catalog has them.
    """
    own = re.compile(rf"{re.escape(name.lower())}_[0-9a-f]{{12}}")
    for row in spark.sql(f"SHOW TABLES LIKE '{name}_*'").collect():
        if own.fullmatch(row.tableName) and row.tableName != current.lower():
            spark.sql(f"DROP TABLE {row.tableName}")


def store_version(df: DataFrame, name: str, root: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Store ``df`` as a complete new version of the table ``name`` and let readers see it.

    The version before stays readable until the switch, which is one step.
    """
    spark, version, location = df.sparkSession, version_name(name), new_version(root)
    rows = df.hint("rebalance", *partition_by) if partition_by else df
    rows.write.mode("errorifexists").format("parquet").option("path", location).partitionBy(*partition_by).saveAsTable(version)
    publish(spark, name, version)
    forget_versions(spark, name, version)
    return spark.read.schema(df.schema).parquet(location).select(*df.columns)


def table_facts(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(name).select(*USER_FACT_COLUMNS)


def full_refresh(spark: SparkSession, raw: DataFrame, name: str, root: str) -> DataFrame:
    """Rebuild the facts table from every raw row and swap it in when complete."""
    location = new_version(root)
    write_facts(user_facts(dedup_events(raw)), location)
    point_table(spark, name, location)
    return read_facts(spark, location)


def _id_closure(raw: DataFrame, seed: DataFrame) -> DataFrame:
    """All raw rows whose event id occurs among ``seed`` rows, plus every NULL-id row.

    Event-id dedup only ever compares rows of one id, so these rows are all a
    recomputation over the seed's events needs; the semi join on the ids is
    shuffled, never collected.
    """
    ids = seed.where(F.col("event_id").isNotNull()).select("event_id").distinct()
    return raw.join(ids, "event_id", "left_semi").select(*raw.columns).unionByName(
        raw.where(F.col("event_id").isNull()))


def _same(a: DataFrame, b: DataFrame, *keys: str) -> Column:
    return reduce(and_, (a[key].eqNullSafe(b[key]) for key in keys))


def experiment_folders(spark: SparkSession, name: str) -> dict[str | None, str]:
    """Where each experiment's partition of the facts table lies, from the listing of its files."""
    folders = {unquote(file).rpartition("/")[0] for file in spark.table(name).inputFiles()}
    values = {folder.rpartition("/experiment_id=")[2]: folder for folder in folders}
    return {None if v == "__HIVE_DEFAULT_PARTITION__" else unquote(v): folder for v, folder in values.items()}


def refresh_experiments(spark: SparkSession, raw: DataFrame, increment: DataFrame, name: str, root: str) -> DataFrame:
    """Recompute facts only for experiments that have rows in ``increment``, and show them all at once.

    ``raw`` must already include the increment.  The partitions of these
    experiments are written to a new folder below ``root``.  When they are
    complete, readers of the table ``name`` are switched in one step to a version
    that has them and the untouched partitions of the version before.  A refresh
    that fails midway changes nothing.
    """
    touched = materialize(increment.select("experiment_id").distinct(), "touched_experiments")
    seed = raw.join(touched, _same(raw, touched, "experiment_id"), "left_semi")
    facts = user_facts(dedup_events(_id_closure(raw, seed)))
    location = new_version(root)
    write_facts(facts.join(touched, _same(facts, touched, "experiment_id"), "left_semi"), location)
    replaced = {row.experiment_id for row in touched.collect()}  # at most as many as the table has partitions, and the new ones
    point_table(spark, name, location, [folder for experiment, folder in experiment_folders(spark, name).items() if experiment not in replaced])
    return table_facts(spark, name)


def touched_pairs(raw: DataFrame, increment: DataFrame) -> DataFrame:
    """The (user, experiment) pairs whose facts may change when ``increment`` joins ``raw``.

    These are the pairs of its rows and those of any row that shares an event
    id with it, because another copy of that event may now be the one that
    counts.  ``raw`` must already include the increment.
    """
    return _id_closure(raw, increment).select(*PAIR).unionByName(increment.select(*PAIR)).distinct()


def facts_of(raw: DataFrame, pairs: DataFrame) -> DataFrame:
    """The facts of ``pairs``, from all raw rows of their events.  Pairs without an exposure have none."""
    own = raw.join(pairs, _same(raw, pairs, *PAIR), "left_semi")
    facts = user_facts(dedup_events(_id_closure(raw, own)))
    return facts.join(pairs, _same(facts, pairs, *PAIR), "left_semi")


def upsert(spark: SparkSession, raw: DataFrame, increment: DataFrame, name: str, root: str) -> DataFrame:
    """Merge an increment of raw rows into the facts table by (user, experiment).

    The facts of touched pairs are recomputed and all others keep their rows.
    The merged table is written to a new version and swapped in, so replaying
    the same increment gives the same table.  ``raw`` must already include the
    increment.
    """
    touched = materialize(touched_pairs(raw, increment), "touched_pairs")
    current = table_facts(spark, name)
    kept = current.join(touched, _same(current, touched, *PAIR), "left_anti")
    location = new_version(root)
    write_facts(kept.unionByName(facts_of(raw, touched)), location)
    point_table(spark, name, location)
    return read_facts(spark, location)


def default_template() -> str:
    """The facts definition as a SQL template with ${CURATED_LOCATION}."""
    return resources.files("sparkab.sources").joinpath("templates/create_user_experiment_facts.sql").read_text()


def fill_template(template: str, location: str, table: str, spec: ExperimentSpec = DEFAULT_SPEC) -> str:
    """Fill in where the table lies, its name, and the event names of ``spec``, such as ${SIGNUP_EVENT}."""
    values = {"CURATED_LOCATION": location, "CURATED_TABLE": table}
    values |= {name.upper(): value for name, value in vars(spec).items() if name.endswith("_event")}
    for name, value in values.items():
        template = template.replace(f"${{{name}}}", value)
    return template


def sql_transform(spark: SparkSession, raw: DataFrame, location: str, table: str,
                  template: str | None = None) -> DataFrame:
    """Run a SQL template over ``raw`` registered as ``raw_events`` and read the result back."""
    text = fill_template(template if template is not None else default_template(), location, table)
    raw.createOrReplaceTempView("raw_events")
    for statement in [s for s in re.split(r";\s*(?:\n|$)", text) if s.strip()]:
        spark.sql(statement)
    return spark.table(table)
