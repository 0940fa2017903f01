"""The payload archive: every accepted payload as it was sent, in files of a healthy size."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkab.schemas import PARTITION_COLUMNS, PAYLOAD_COLUMN
from sparkab.sources import raw_zone

ARCHIVE_COLUMNS = ("event_id", "request_id", "received_at", PAYLOAD_COLUMN, *PARTITION_COLUMNS)


@F.pandas_udf(T.StringType())
def object_text(texts: pd.Series) -> pd.Series:
    """The first JSON object of each text, character by character, without what stands around it."""
    decoder = json.JSONDecoder(parse_int=str, parse_float=str, strict=False)

    def cut(text: str) -> str:
        start = text.index("{")
        return text[start:decoder.raw_decode(text, start)[1]]

    return texts.map(cut)


def latest_payloads(routed: DataFrame) -> DataFrame:
    """Accepted requests, only the last received of those that share a place in the archive."""
    place = Window.partitionBy(*PARTITION_COLUMNS, "event_id").orderBy(F.desc("received_at"), F.desc("request_id"))
    latest = (routed.where("status = 'accepted'").withColumn("_place", F.row_number().over(place)).where("_place = 1")
              .withColumn(PAYLOAD_COLUMN, object_text("decoded")))
    return latest.select(*(F.col(c).cast("string") for c in ARCHIVE_COLUMNS))


def archive_payloads(spark: SparkSession, routed: DataFrame, name: str, root: str) -> DataFrame:
    """Land the payloads below ``root``, merge small files within their partitions and show the result as ``name``.

    Readers of ``name`` see the files as landed until the merged ones are
    complete.  Merging copies lines as they are, so it changes no payload.
    """
    latest_payloads(routed).hint("rebalance").write.partitionBy(*PARTITION_COLUMNS).json(f"{root}/landed")
    landed = raw_zone.register(spark, raw_zone.temp_table_name(name), f"{root}/landed", columns=ARCHIVE_COLUMNS)
    raw_zone.publish(spark, name, landed)
    raw_zone.publish(spark, name, raw_zone.compact(spark, landed, f"{root}/merged"))
    return spark.table(name).select(F.col("request_id").cast("long").alias("request_id"), F.col("received_at").cast("timestamp").alias("received_at"),
                                    F.col(PAYLOAD_COLUMN).alias("payload"))
