"""Bootstrap interval for the difference in mean revenue per exposed user.

Resampling n users with replacement from an arm only depends on how many
users hold each distinct revenue value, so each arm is first reduced in Spark
to a histogram (value, users).  A resample is then one multinomial draw over
that histogram, done with numpy inside ``applyInPandas`` for each part of an
arm's histogram: the work per resample grows with the number of distinct values, never with the number of
users, and no user rows leave their executors.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkab.operators.compare import with_control
from sparkab.session import materialize
from sparkab.spec import DEFAULT_SPEC, ExperimentSpec

RESAMPLE_SCHEMA = "experiment_id string, variant string, resample int, total double"
#: Parts into which an arm's histogram is dealt.
BUCKETS = 16


def _resample_bucket(resamples: int, seed: int):
    """Draw one bucket of an arm's histogram.

    How many of an arm's users fall into each bucket is drawn first, from a
    seed of the arm, so all its buckets agree and arm sizes stay exact.
    """
    def draw(pdf: pd.DataFrame) -> pd.DataFrame:
        exp, var, bucket, sizes = pdf[["experiment_id", "variant", "bucket", "sizes"]].iloc[0]
        arm = [seed, zlib.crc32(f"{exp}\x1f{var}".encode())]
        sizes = np.asarray(sizes, np.int64)
        users = np.random.default_rng(arm).multinomial(sizes.sum(), sizes / sizes.sum(), size=resamples)[:, bucket]
        values = pdf["revenue"].to_numpy(dtype=float)
        shares = pdf["users"].to_numpy(dtype=float) / sizes[bucket]
        rng = np.random.default_rng([*arm, int(bucket)])
        step = max(1, 2_000_000 // len(values))
        totals = [rng.multinomial(users[i:i + step], shares) @ values for i in range(0, resamples, step)]
        return pd.DataFrame({"experiment_id": exp, "variant": var,
                             "resample": np.arange(resamples, dtype=np.int32), "total": np.concatenate(totals)})
    return draw


def bootstrap_revenue_lift(facts: DataFrame, resamples: int = 1000, seed: int = 20260101,
                           spec: ExperimentSpec = DEFAULT_SPEC) -> DataFrame:
    """Per treatment: exact mean difference and bootstrap 2.5/97.5 percentiles.

    Bounds are NULL when an arm has fewer than 2 users or there is no control.
    """
    # As a struct, an arm with a NULL experiment id equals itself in joins.
    arm = F.struct("experiment_id", "variant").alias("arm")
    revenue = F.coalesce("revenue", F.lit(0.0)).alias("revenue")
    hist = (facts.where(F.col("variant").isNotNull()).select(arm, revenue)
            .groupBy("arm", "revenue").agg(F.count(F.lit(1)).alias("users")))
    hist = materialize(hist, "revenue_histogram").withColumn(
        "bucket", F.pmod(F.xxhash64("revenue"), F.lit(BUCKETS)).cast("int"))
    in_bucket = [F.coalesce(F.sum(F.when(F.col("bucket") == b, F.col("users"))), F.lit(0)) for b in range(BUCKETS)]
    sizes = hist.groupBy("arm").agg(
        F.array(*in_bucket).alias("sizes"), F.sum("users").alias("users"),
        (F.sum(F.col("revenue") * F.col("users")) / F.sum("users")).alias("mean"))
    draws = (hist.join(sizes.select("arm", "sizes"), "arm").select("arm.*", "bucket", "revenue", "users", "sizes")
             .groupBy("experiment_id", "variant", "bucket").applyInPandas(_resample_bucket(resamples, seed), RESAMPLE_SCHEMA)
             .groupBy(arm, "resample").agg(F.sum("total").alias("total"))
             .join(sizes.select("arm", "users"), "arm")
             .select("arm.*", "resample", (F.col("total") / F.col("users")).alias("mean")))
    difference = F.col("mean") - F.col("mean_c")
    bounds = with_control(draws, ["mean"], spec, by=("experiment_id", "resample")).groupBy(arm).agg(
        F.percentile(difference, F.lit(0.025)).alias("ci_lower"), F.percentile(difference, F.lit(0.975)).alias("ci_upper"))
    exact = with_control(sizes.select("arm.*", "users", "mean"), ["users", "mean"], spec).withColumn("arm", arm)
    ok = (F.col("users") >= 2) & (F.col("users_c") >= 2)
    return exact.join(bounds, "arm", "left").select(
        "experiment_id", "variant", difference.alias("diff"),
        F.when(ok, F.col("ci_lower")).alias("ci_lower"),
        F.when(ok, F.col("ci_upper")).alias("ci_upper"),
        F.lit(resamples).cast("int").alias("resamples"),
    )
