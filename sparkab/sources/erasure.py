"""Erasing users from the stored tables at their request."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkab.session import materialize
from sparkab.sources import curated


def erase_users(spark: SparkSession, tables: Mapping[str, str], facts: str, user_ids: Sequence[str], root: str) -> DataFrame:
    """Store every table anew without the given users, and bring the facts in line.

    ``tables`` maps what each table is called in the report to its name in the
    catalog; ``raw_events`` must be among them.  ``facts`` is the table of
    user-experiment facts.  Their new version follows from the raw events that
    remain: an event id that an erased user shared can now belong to someone
    else.  Only facts that this may touch are computed again.

    Readers see each new version as soon as it is complete, and no version that
    they see has files with an erased user's rows.  The versions before leave the
    catalog, and their files are left to the clean-up of the storage.

    Returns ``table_name``, ``rows_before``, ``erased_rows`` and ``rows_after``.
    """
    def erased(df: DataFrame) -> Column:
        return F.coalesce(df["user_id"].isin(*user_ids), F.lit(False))

    def counts(df: DataFrame) -> tuple[int, int]:
        return tuple(df.agg(F.count("*"), F.count_if(erased(df))).first())

    report = []
    current = {name: spark.table(table) for name, table in tables.items()}
    before = {name: counts(df) for name, df in current.items()}
    before["user_experiment_facts"] = counts(spark.table(facts))
    gone = materialize(current["raw_events"].where(erased(current["raw_events"])), "erased_events")  # its table goes first
    remaining = {name: curated.store_version(df.where(~erased(df)), tables[name], f"{root}/{name}") for name, df in current.items()}
    remaining["user_experiment_facts"] = curated.upsert(spark, remaining["raw_events"], gone, facts, f"{root}/facts")
    for name, df in remaining.items():
        report.append(spark.range(1).select(
            F.lit(name).alias("table_name"), *(F.lit(n).cast("long").alias(c) for n, c in zip(before[name], ("rows_before", "erased_rows"))),
            F.lit(df.count()).cast("long").alias("rows_after")))
    return reduce(DataFrame.unionByName, report)
