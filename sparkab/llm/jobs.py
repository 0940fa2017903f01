"""The corpus jobs over a folder of tables, each returning one DataFrame.

``data_dir`` holds ``documents``, ``benchmark``, ``pages`` and ``labels`` as
``<name>.parquet``.  Every job reads its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkab.llm import (byte_bpe, decontaminate, html, licenses, lines, packing, pii, quality, ranked_search,
                         secrets, simhash, urls)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def compression_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of each document, and whether its compression ratios pass."""
    return quality.score(_table(spark, data_dir, "documents"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=3)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1024 tokens, with a checksum of its ids."""
    limits = packing.Limits(segments=1024)  # even one-token documents fill a sequence
    pieces = packing.pack(_table(spark, data_dir, "documents"), os.environ["TOKENIZER_DIR"], limits)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "loss_tokens")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie inside passages of benchmark items, and a digest of the items."""
    found = decontaminate.score(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "dropped")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the passages that an earlier one has."""
    return lines.score(_table(spark, data_dir, "documents"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in each document and how much of each is there."""
    return licenses.scan(_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    return html.extract(_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "path")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal identifiers in each document, and the words that disclose them."""
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == pii.KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return pii.find(_table(spark, data_dir, "documents")).select(
        "doc_id", *map(count, pii.KINDS[:4]), F.sha2(pii.joined(F.col("base")), 256).alias("base_sha256"),
        pii.joined(F.array_sort(F.concat("base", "terms"))).alias("spans"))


SITES = [
    urls.Listed("block", "net/"),
    urls.Listed("allow", "example.net/en/"),
    urls.Listed("block", "example.com/de/"),
    urls.Listed("allow", "org/fr/"),
]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to fetch each page, by listed sites and by rules mined from labelled documents.

    The last number in an address is the id of the document made from the page.
    """
    pages = _table(spark, data_dir, "pages")
    number = F.regexp_extract(urls.path_of(F.col("url")), r"([0-9]+)[^0-9]*$", 1).try_cast("long")
    unwanted = ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("unwanted")
    labelled = pages.select("url", number.alias("doc_id")).join(_table(spark, data_dir, "labels"), "doc_id").select("url", unwanted)
    return urls.judge(pages, SITES, urls.mine(labelled))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in each document."""
    found = secrets.scan(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base", 256).alias("base_sha256"), "spans")


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes that they decode to."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    numbers = F.array_join(F.col("ids").cast("array<string>"), ",")
    return byte_bpe.encode(_table(spark, data_dir, "documents"), ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(numbers, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that resemble each benchmark item most."""
    return ranked_search.search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
