"""Loading new events into the facts, with an account of every row."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkab.operators.events import dedup_typed, latest_landing, typed_events
from sparkab.operators.facts import user_facts
from sparkab.schemas import RAW_COLUMNS, TYPED_EVENT_COLUMNS
from sparkab.session import materialize
from sparkab.sources import curated

COUNTS = ("stored_rows", "new_rows", "overwritten_rows", "repeated_rows", "fact_rows", "unexposed_rows", "users")


class RowsMissing(RuntimeError):
    """The facts were not replaced, because some rows are not accounted for."""


def load(spark: SparkSession, stored: DataFrame, new: DataFrame, name: str, root: str) -> DataFrame:
    """Rebuild the facts table ``name`` from stored and new raw rows, and say what became of each row.

    Returns one row per experiment.  Its stored and new rows are those that a
    later landing overwrote, that repeated another event's id, that belong to a
    user who was never exposed, and that went into the facts of its ``users``.
    The last two are counted from the facts as they were written.  The table is
    replaced only if these add up in every experiment.
    """
    landed = materialize(latest_landing(stored.select(*RAW_COLUMNS).unionByName(new.select(*RAW_COLUMNS))), "landed_events")
    kept = materialize(dedup_typed(typed_events(landed, keep_landing=True)).select(*TYPED_EVENT_COLUMNS), "kept_events")
    location = curated.new_version(root)
    curated.write_facts(user_facts(kept), location)
    facts = curated.read_facts(spark, location)

    pairs = kept.groupBy(*curated.PAIR).agg(F.count("*").alias("events"))  # a heavy user is one row before the join
    exposed = facts.select(*(F.col(c).alias(f"_{c}") for c in curated.PAIR), F.lit(True).alias("exposed"))
    same = reduce(lambda a, b: a & b, (pairs[c].eqNullSafe(exposed[f"_{c}"]) for c in curated.PAIR))
    fates = pairs.join(exposed, same, "left").groupBy("experiment_id").agg(
        F.sum(F.when(F.col("exposed"), F.col("events"))).alias("fact_rows"),
        F.sum(F.when(F.col("exposed").isNull(), F.col("events"))).alias("unexposed_rows"))

    def count(df: DataFrame, column: str) -> DataFrame:
        return df.groupBy("experiment_id").agg(F.count("*").alias(column))

    parts = [count(stored, "stored_rows"), count(new, "new_rows"), count(landed, "landed"), count(kept, "kept"), fates, count(facts, "users")]
    joined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), parts).groupBy("experiment_id").agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("landed", "kept", *COUNTS) if c not in ("overwritten_rows", "repeated_rows")))
    account = materialize(joined.select("*", (F.col("stored_rows") + F.col("new_rows") - F.col("landed")).alias("overwritten_rows"),
                                        (F.col("landed") - F.col("kept")).alias("repeated_rows")).select("experiment_id", *COUNTS), "load_account")
    explained = F.col("overwritten_rows") + F.col("repeated_rows") + F.col("fact_rows") + F.col("unexposed_rows")
    wrong = account.where((F.col("stored_rows") + F.col("new_rows") != explained) | (F.least("overwritten_rows", "repeated_rows") < 0))
    if not wrong.isEmpty():
        raise RowsMissing(f"rows of experiment {wrong.first().experiment_id} are not accounted for; {name} stays as it was")
    curated.point_table(spark, name, location)
    return account.select("experiment_id", "stored_rows", "new_rows", "overwritten_rows", "repeated_rows", "fact_rows", "unexposed_rows", "users")
