"""Ranked lexical search by impact vectors in order of their length.

A document is a vector with one coordinate for each query term that it holds: the
term's impact, which grows with its frequency and falls with the document's length.
An item is a vector of term weights, and a score is their product.  Each task reads
its vectors from the longest to the shortest, in buckets.  By the Cauchy-Schwarz
inequality no score exceeds the product of both lengths, so an item is done once
this product falls below its tenth best score.  Inside a bucket, the item's heaviest
coordinates are added up exactly, and the same inequality bounds what the others can
add.  Only documents that may still be among the best are scored in full, in integers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from sparkab.session import materialize

#: Lower-cases A-Z and turns every other ASCII byte but letters and digits into a space.
_FOLD = bytes(b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
#: The coordinates that are added up exactly leave this share of an item's squared length.
REST = 0.02
#: Documents scored in full at a time; each time may raise the score that the others have to reach.
CHUNK = 64


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_FOLD).split()


@dataclass
class Item:
    """An item's term numbers and weights, heaviest first, and its best documents so far."""

    item_id: object
    number: int
    terms: np.ndarray
    weights: np.ndarray
    exact: int = 0
    length: float = 0.0
    rest: float = 0.0
    best: list[tuple] = field(default_factory=list)

    def __post_init__(self):
        squares = np.cumsum((self.weights.astype(float) ** 2)[::-1])[::-1]
        self.exact = int((squares > REST * squares[:1]).sum())
        self.length = math.sqrt(squares[0]) if len(squares) else 0.0
        self.rest = math.sqrt(squares[self.exact]) if self.exact < len(squares) else 0.0

    def least(self, k: int) -> int:
        """The score that a document needs."""
        return -self.best[k - 1][0] if len(self.best) >= k else 1


class Bucket:
    """Vectors of similar length, by document and, for the terms that items add up exactly, by term."""

    def __init__(self, batch: pa.RecordBatch, exact: np.ndarray):
        terms, impacts = batch.column("terms"), batch.column("impacts")
        self.doc_ids = batch.column("doc_id")
        self.squares = batch.column("squares").to_numpy().astype(float)
        self.starts = terms.offsets.to_numpy()
        self.terms = terms.values.to_numpy()
        self.impacts = impacts.values.to_numpy()
        rows = np.repeat(np.arange(len(self.squares)), np.diff(self.starts))
        first, last = self.starts[0], self.starts[-1]
        listed = np.flatnonzero(exact[self.terms[first:last]])
        listed = listed[np.argsort(self.terms[first:last][listed], kind="stable")]
        self.rows, self.listed = rows[listed], self.impacts[first:last][listed]
        self.places = np.searchsorted(self.terms[first:last][listed], np.arange(len(exact) + 1))

    def search(self, item: Item, k: int, weights: np.ndarray) -> None:
        """Add the bucket's best documents to those of the item.  ``weights`` has a zero for each term."""
        n = int((item.length * np.sqrt(self.squares) * (1 + 1e-9) >= item.least(k)).sum())  # the longest come first
        known, others = np.zeros(len(self.squares), np.int64), self.squares.copy()
        for term, weight in zip(item.terms[:item.exact], item.weights):
            found = slice(self.places[term], self.places[term + 1])
            impacts = self.listed[found]
            known[self.rows[found]] += weight * impacts
            others[self.rows[found]] -= impacts.astype(float) ** 2
        bounds = (known + item.rest * np.sqrt(np.maximum(others, 0)))[:n] * (1 + 1e-9)
        if n > k:
            least = max(item.least(k), np.partition(known[:n], n - k)[n - k])
        else:
            least = item.least(k)
        near = np.flatnonzero(bounds >= least)
        near = near[np.argsort(-bounds[near])]
        weights[item.terms] = item.weights
        size = CHUNK
        while near.size and bounds[near[0]] >= item.least(k):
            part, near = near[:size], near[size:]
            size *= 2
            starts, sizes = self.starts[part], self.starts[part + 1] - self.starts[part]
            ends = np.cumsum(sizes)
            entries = np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1])
            scores = np.add.reduceat(weights[self.terms[entries]] * self.impacts[entries], ends - sizes)
            good = np.flatnonzero(scores >= item.least(k))
            ids = self.doc_ids.take(pa.array(part[good])).to_pylist()
            item.best = sorted(item.best + [(-int(s), d is None, d) for s, d in zip(scores[good], ids)], key=_order)[:k]
        weights[item.terms] = 0


def _order(found: tuple) -> tuple:
    return found[0], found[1], found[2] or 0


def blocks_of(items: DataFrame, block_terms: int) -> Iterator[list[tuple]]:
    """Item ids and term counts, in blocks of bounded size; the Spark driver holds one block at a time."""
    block, size = [], 0
    for item_id, text in items.select("item_id", "text").toLocalIterator():
        counts = Counter(terms_of(text))
        block.append((item_id, counts))
        size += len(counts)
        if size >= block_terms:
            yield block
            block, size = [], 0
    if size:
        yield block


def vectors(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc_id``, all ``n`` terms of the text, and which of the numbered terms it holds how often; texts without terms go."""
    known = docs.sparkSession.sparkContext.broadcast(numbers)

    @F.pandas_udf("n long, terms array<int>, counts array<long>")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        number = known.value.get
        for texts in batches:
            found = []
            for text in texts:
                words = terms_of(text)
                counts = Counter(map(number, words))
                counts.pop(None, None)
                found.append((len(words), np.fromiter(counts, np.int32, len(counts)),
                              np.fromiter(counts.values(), np.int64, len(counts))))
            yield pd.DataFrame(found, columns=["n", "terms", "counts"])

    return docs.select("doc_id", count("text").alias("v")).select("doc_id", "v.*")


def _search_block(docs: DataFrame, items: DataFrame, block: list[tuple], first: int, k: int) -> DataFrame:
    """Each task's best documents for the items of a block, which are numbered from ``first``."""
    numbers = {term: i for i, term in enumerate(sorted(set().union(*(counts for _, counts in block))))}
    stored = materialize(vectors(docs, numbers), "term_vectors").where("n > 0")
    n_docs, n_terms = stored.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = dict(stored.select(F.explode("terms").alias("t")).groupBy("t").count().collect())  # at most one row a number
    weight = {term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held.get(i, 0) + 1))) for term, i in numbers.items()}
    weighed = []
    for number, (item_id, counts) in enumerate(block, first):
        found = sorted(((count * weight[t], numbers[t]) for t, count in counts.items() if numbers[t] in held), reverse=True)
        weighed.append(Item(item_id, number, np.array([t for _, t in found], np.int64), np.array([w for w, _ in found], np.int64)))
    shared = docs.sparkSession.sparkContext.broadcast(weighed)

    schema = StructType([StructField("number", LongType()), items.schema["item_id"], docs.schema["doc_id"],
                         StructField("score", LongType())])
    types = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left = [Item(i.item_id, i.number, i.terms, i.weights) for i in shared.value if i.terms.size]
        exact, weights = np.zeros(len(numbers), bool), np.zeros(len(numbers), np.int64)
        for item in left:
            exact[item.terms[:item.exact]] = True
        done = []
        for batch in batches:
            if not batch.num_rows:
                continue
            longest = math.sqrt(batch.column("squares")[0].as_py()) * (1 + 1e-9)
            done += [i for i in left if i.length * longest < i.least(k)]
            left = [i for i in left if i.length * longest >= i.least(k)]
            if not left:
                break
            bucket = Bucket(batch, exact)
            for item in left:
                bucket.search(item, k, weights)
        found = [(i.number, i.item_id, doc_id, -score) for i in done + left for score, _, doc_id in i.best]
        yield pa.RecordBatch.from_pylist([dict(zip(types.names, row)) for row in found], types)

    impacts = (stored.selectExpr("doc_id", "terms", "counts", f"100 - 75 + 75 * n * {n_docs}L div {max(n_terms, 1)}L AS m")
               .selectExpr("doc_id", "terms", "transform(counts, c -> 1000000000 * c div (1000 * c + 8 * m)) AS impacts")
               .selectExpr("*", "aggregate(impacts, 0L, (s, i) -> s + i * i) AS squares").where("squares > 0"))
    return impacts.sortWithinPartitions(F.desc("squares")).mapInArrow(run, schema)


def search(docs: DataFrame, items: DataFrame, k: int = 10, block_terms: int = 200_000) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each row of ``items`` (``item_id``, ``text``).

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``; equal scores
    stand in the order of ``doc_id``, null last.  Null and empty texts have no terms:
    such documents are never found, and such items find nothing, like all items
    over an empty table.  Repeated documents are all ranked, and repeated items are
    each answered.  Items of more than ``block_terms`` terms are searched in several passes.
    """
    ranked, first = None, 0
    for block in blocks_of(items, block_terms):
        found = _search_block(docs, items, block, first, k)
        ranked, first = ranked.union(found) if ranked else found, first + len(block)
    if ranked is None:
        ranked = docs.limit(0).select(F.lit(0).alias("number"), F.lit(None).cast(items.schema["item_id"].dataType).alias("item_id"),
                                      "doc_id", F.lit(0).cast("long").alias("score"))
    order = Window.partitionBy("number").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))
