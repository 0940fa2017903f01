"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in at most two bits.

Each fingerprint is mapped to a vector of bit counts, one for each of its 32
two-bit segments.  Changing one bit changes one count by one, so the Manhattan
distance between two vectors never exceeds the number of differing bits.  On
the grid of all vectors, fingerprints that share no cell within distance one
are therefore too far apart.  The rest is verified exactly: two fingerprints
differ in at most two bits just when some 64-bit value lies within one bit of
both.  Linking all that meet at such a value to the smallest of them keeps
every connection without listing the pairs of a large group.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkab.session import materialize

SEED = 42
LOW_BITS = 0x5555555555555555


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


#: Zero, then each single bit.
FLIPS = [0, *(_signed(1 << i) for i in range(64))]
#: Zero, then what turns the count of one segment into a neighbouring count: 0 and 1 differ in 01, 1 and 2 in 11.
STEPS = [0, *(_signed(step << i) for i in range(0, 64, 2) for step in (1, 3))]


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text as a signed 64-bit number; zero without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(s) for s in zip(*(words[i:] for i in range(shingle_words)))] or [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64, len(shingles))
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65536):
        block = hashes[start:start + 65536].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(shingle_words: int):
    """A function of a text column that returns the fingerprints."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return simhash


def segment_counts(value: Column) -> Column:
    """The bit counts of the 32 two-bit segments, each in its segment's place."""
    low, high = value.bitwiseAND(F.lit(LOW_BITS)), F.shiftrightunsigned(value, 1).bitwiseAND(F.lit(LOW_BITS))
    return F.shiftleft(low.bitwiseAND(high), 1).bitwiseOR(low.bitwiseXOR(high))


def cells(value: Column) -> Column:
    """The grid cells within Manhattan distance one of a fingerprint's vector."""
    counts = segment_counts(value)
    near = F.transform(F.array(*map(F.lit, STEPS)), lambda step: step.bitwiseXOR(counts))
    no_three = lambda c: c.bitwiseAND(F.shiftrightunsigned(c, 1)).bitwiseAND(F.lit(LOW_BITS)) == 0
    return F.filter(near, no_three)


def links(distinct: DataFrame) -> DataFrame:
    """Edges (a, b), b the smaller, that connect all of the distinct fingerprints ``f`` within two bits."""
    cell = Window.partitionBy("cell")
    near = (distinct.select("f", F.explode(cells(F.col("f"))).alias("cell"))
            .select("f", (F.min("f").over(cell) != F.max("f").over(cell)).alias("shared"))
            .where("shared").select("f").distinct())
    middle = Window.partitionBy("middle")
    flips = F.transform(F.array(*map(F.lit, FLIPS)), lambda flip: flip.bitwiseXOR(F.col("f")))
    return (near.select("f", F.explode(flips).alias("middle"))
            .select(F.col("f").alias("a"), F.min("f").over(middle).alias("b"))
            .where("a != b").distinct())


def components(edges: DataFrame) -> DataFrame:
    """The smallest member ``b`` of the component of each linked node ``a`` but the smallest itself.

    Each step links every node's larger neighbours, then its smaller ones, to
    the smallest of its neighbourhood, until only stars are left; that takes
    about as many steps as the logarithm of the largest component.
    """
    edges, before = materialize(edges, "links"), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return edges
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (large.join(least, "a")
                 .select(F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
                 .select("e.*").where("a != b").distinct())
        edges = materialize(small, "links")


def near_duplicates(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Each document's fingerprint and its group of near-duplicates.

    Returns a row for each row of ``docs``: ``doc_id``, ``fingerprint`` (16
    hexadecimal digits), ``component_id`` (the smallest ``doc_id`` that links
    of at most two differing bits reach, itself included), ``group_key``,
    which tells groups apart even where every ``doc_id`` is null, and
    ``text_id``, a hash of the text.  Texts that are null or have no words
    share fingerprint zero.
    """
    prints = materialize(docs.select("doc_id", fingerprints(shingle_words)("text").alias("f"),
                                     F.xxhash64("text").alias("text_id")), "fingerprints")
    distinct = materialize(prints.groupBy("f").agg(F.min("doc_id").alias("doc_id")), "distinct_fingerprints")
    labels = (distinct.join(components(links(distinct)), distinct.f == F.col("a"), "left")
              .select("f", "doc_id", F.coalesce("b", "f").alias("group_key")))
    smallest = labels.groupBy("group_key").agg(F.min("doc_id").alias("component_id"))
    groups = labels.select("f", "group_key").join(smallest, "group_key")
    return prints.join(groups, "f").select(
        "doc_id", F.lpad(F.lower(F.hex("f")), 16, "0").alias("fingerprint"), "component_id", "group_key", "text_id")


def keep_one(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: that of the smallest ``doc_id``.

    Of rows that repeat the smallest ``doc_id`` of a group, one stays.
    """
    named = F.struct(F.col("doc_id").isNull(), "doc_id", "text_id")
    chosen = (near_duplicates(docs, shingle_words).groupBy("group_key").agg(F.min(named).alias("c"))
              .select(F.concat_ws(":", "c.text_id", "c.doc_id").alias("__row_key")))
    text_id = F.xxhash64("text")
    same = Window.partitionBy("__row_key").orderBy(text_id)
    return (docs.withColumn("__row_key", F.concat_ws(":", text_id, "doc_id")).join(chosen, "__row_key", "left_semi")
            .withColumn("__row", F.row_number().over(same)).where("__row = 1").select(*docs.columns))
