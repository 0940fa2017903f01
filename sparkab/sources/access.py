"""Answering people's requests for their data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkab.operators.ingest import STRICT_JSON, parse_requests


def stored_rows(tables: Mapping[str, tuple[DataFrame, str]], requests: DataFrame, user_ids: Sequence[str]) -> DataFrame:
    """Every stored row about the given users: ``user_id``, ``table_name``, ``record_id`` and the whole row as JSON, ``record``.

    ``tables`` maps each table's name to its rows, which have a ``user_id``, and to the column that
    identifies them.  Requests count if their body is a JSON object whose
    ``user_id`` is one of the users, whether or not ingest accepted them; their
    record shows the body decoded.  Ids are compared exactly and repeated rows
    are all listed.
    """
    def records(df: DataFrame, name: str, key: str, user, columns: Sequence[str]) -> DataFrame:
        record = F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
        return df.where(user.isin(*user_ids)).select(
            user.alias("user_id"), F.lit(name).alias("table_name"), F.col(key).cast("string").alias("record_id"), record.alias("record"))

    parts = [records(df, name, key, F.col("user_id"), df.columns) for name, (df, key) in tables.items()]
    sender = F.from_json("body", "struct<user_id: variant>", STRICT_JSON)["user_id"]
    decoded = (parse_requests(requests).where("is_object").withColumn("body", F.col("decoded"))
               .withColumn("_user", F.when(F.schema_of_variant(sender) == "STRING", sender.cast("string"))))
    return reduce(DataFrame.unionByName, [*parts, records(decoded, "ingest_requests", "request_id", F.col("_user"), requests.columns)])
