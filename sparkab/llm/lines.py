"""Line dedup: passages that an earlier document already has are deleted from later ones.

A passage is a run of lines with ``min_words`` words or more; unlike single
lines such as a heading, these are rare.  Each document is covered with
windows, short passages that are the same wherever the same lines stand.  An
equi-join on their hashes pairs each document with the first one that has a
window, not with all that have it.  Each pair is aligned by patience diff, and
the common blocks go from the later document.  A shared window that the
alignment leaves, because its passage was moved or repeated, is where another
common block starts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkab.llm import patience
from sparkab.session import materialize

MIN_WORDS = 30


def _hash(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) - (1 << 63)


def windows(words: list[int], min_words: int) -> list[tuple[int, int]]:
    """Line ranges that cover every passage from within, whatever lines lie around it.

    These are the fewest lines with enough words from each line on and up to
    each line, and neighbours that have enough each, which join two windows.
    """
    total = np.concatenate([[0], np.cumsum(words, dtype=np.int64)])
    lines = range(len(words))
    ends = np.searchsorted(total, total[:-1] + min_words).tolist()
    starts = (np.searchsorted(total, total[1:] - min_words, "right") - 1).tolist()
    return sorted({(i, ends[i]) for i in lines if ends[i] <= len(words)} | {(starts[i], i + 1) for i in lines if starts[i] >= 0}
                  | {(i, i + 2) for i in lines[:-1] if min(words[i], words[i + 1]) >= min_words})


def outline(min_words: int):
    """A function of a text column: its lines with words, and the windows as ranges of these.

    A line has its ``number`` in the text, the hash of its words and their count.
    """
    @F.pandas_udf("numbers array<int>, lines array<long>, words array<int>, passage array<long>, first array<int>, last array<int>")
    def windows_of(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            lines = [(i, words) for i, line in enumerate((text or "").encode().split(b"\n")) if (words := line.split())]
            hashes = np.array([_hash(b" ".join(words)) for _, words in lines], np.int64)
            counts = [len(words) for _, words in lines]
            found = windows(counts, min_words)
            rows.append(([i for i, _ in lines], hashes, counts, [_hash(hashes[i:j].tobytes()) for i, j in found],
                         [i for i, _ in found], [j - 1 for _, j in found]))
        return pd.DataFrame(rows, columns=["numbers", "lines", "words", "passage", "first", "last"])

    return windows_of


def common_blocks(later: list[int], earlier: list[int], words: list[int], starts: list[tuple[int, int, int]],
                  min_words: int) -> list[tuple[int, int]]:
    """First and last lines of the passages of ``later`` that ``earlier`` has too.

    ``starts`` are shared windows: their first and last line in ``later`` and
    the first in ``earlier``.  No common block around them reaches further than
    ``later`` is long, so only that part of ``earlier`` is aligned.
    """
    low = max(0, min(j - i for i, _, j in starts))
    high = max(j - i for i, _, j in starts) + len(later)
    blocks, run, done = [], [], bytearray(len(later))
    for i, j in [*patience.align(later, earlier[low:high]), (-1, -1)]:
        if run and (i, j) != (run[-1][0] + 1, run[-1][1] + 1):
            first, last = run[0][0], run[-1][0]
            if sum(words[first:last + 1]) >= min_words:
                blocks.append((first, last))
                done[first:last + 1] = b"\1" * (last + 1 - first)
            run = []
        run.append((i, j))
    for first, last, j in starts:
        if 0 in done[first:last + 1]:
            shift = j - first
            while first and not done[first - 1] and first + shift and later[first - 1] == earlier[first + shift - 1]:
                first -= 1
            while last + 1 < len(later) and not done[last + 1] and last + shift + 1 < len(earlier) and later[last + 1] == earlier[last + shift + 1]:
                last += 1
            blocks.append((first, last))
            done[first:last + 1] = b"\1" * (last + 1 - first)
    return blocks


def _row() -> Column:
    """Which document a row is, in order: by ``doc_id``, null ones last, and the text where that repeats."""
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("text_id"))


def repeated_blocks(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """For each later document with repeated passages: its ``row``, the line ranges ``kept`` before them, and the first line of the ``rest``."""
    outlines = materialize(docs.select(_row().alias("row"), outline(min_words)("text").alias("o")).dropDuplicates(["row"])
                           .select("row", "o.*"), "line_windows")
    found = outlines.select("row", F.inline(F.arrays_zip("passage", "first", "last")))
    shared = (found.groupBy("passage").agg(F.min(F.struct("row", "first")).alias("origin"), F.max("row").alias("latest"))
              .where("origin.row != latest").select("passage", "origin"))
    starts = (found.join(shared, "passage").where("row != origin.row").repartition("row")
              .groupBy("row", F.col("origin.row").alias("origin"))
              .agg(F.sort_array(F.collect_list(F.struct("first", "last", F.col("origin.first").alias("there")))).alias("starts")))
    pairs = (starts.join(outlines.select("row", "numbers", "lines", "words"), "row")
             .join(outlines.select(F.col("row").alias("origin"), F.col("lines").alias("earlier")).hint("merge"), "origin"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, last = [], []
            for numbers, later, words, earlier, starts in zip(*(batch.column(c).to_pylist() for c in ("numbers", "lines", "words", "earlier", "starts"))):
                cuts = common_blocks(later, earlier, words, [(s["first"], s["last"], s["there"]) for s in starts], min_words)
                first.append([numbers[i] for i, _ in cuts])
                last.append([numbers[j] for _, j in cuts])
            lists = [pa.array(c, pa.list_(pa.int32())) for c in (first, last)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in row), *lists], [*row, "first", "last"])

    key = docs.schema["doc_id"].dataType.simpleString()
    row = ["unnamed", "doc_id", "text_id"]
    cuts = (pairs.select("row.*", "numbers", "lines", "words", "earlier", "starts")
            .mapInArrow(align, f"unnamed boolean, doc_id {key}, text_id long, first array<int>, last array<int>")
            .select(*row, F.inline(F.arrays_zip("first", "last"))))
    before = F.coalesce(F.max("last").over(Window.partitionBy(*row).orderBy("first").rowsBetween(Window.unboundedPreceding, -1)) + 1, F.lit(0))
    gap = F.struct(F.col("before").alias("start"), (F.col("first") - F.col("before")).alias("size"))
    return (cuts.withColumn("before", before).groupBy(*row)
            .agg(F.sort_array(F.collect_list(F.when(F.col("first") > F.col("before"), gap))).alias("kept"), (F.max("last") + 1).alias("rest")))


def _marked(docs: DataFrame, min_words: int) -> DataFrame:
    blocks = repeated_blocks(docs, min_words).select(
        F.col("doc_id").alias("__doc"), F.col("text_id").alias("__text_id"), F.col("kept").alias("__kept"), F.col("rest").alias("__rest"))
    return docs.join(blocks, F.col("doc_id").eqNullSafe(F.col("__doc")) & (F.xxhash64("text") == F.col("__text_id")), "left")


def _left(lines: Column) -> Column:
    """The lines outside the repeated blocks."""
    before = F.transform("__kept", lambda gap: F.slice(lines, gap["start"] + 1, gap["size"]))
    return F.concat(F.flatten(before), F.slice(lines, F.col("__rest") + 1, F.size(lines)))


def score(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """One row per document: its lines, how many of them go, and the ``text`` that remains.

    Lines are compared by their words.  Rows that repeat a ``doc_id`` and its
    text are one document and are treated alike.  A null text stays null and
    has no lines.
    """
    lines = F.split("text", "\n", -1)
    left = F.when(F.col("__rest").isNull(), lines).otherwise(_left(lines))
    return (_marked(docs.select("doc_id", "text"), min_words).withColumn("__left", left)
            .select("doc_id", F.coalesce(F.size(lines), F.lit(0)).cast("long").alias("n_lines"),
                    F.coalesce(F.size(lines) - F.size("__left"), F.lit(0)).cast("long").alias("n_removed"),
                    F.array_join("__left", "\n").alias("text")))


def remove(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without passages that an earlier document has; a document with nothing else goes.

    Untouched texts stay exactly as they are; ``n_chars``, where there is such
    a column, follows the text.
    """
    text = F.array_join(_left(F.split("text", "\n", -1)), "\n")
    touched = F.col("__rest").isNotNull()
    out = _marked(docs, min_words).withColumn("__left", F.when(touched, text)).where(~touched | F.col("__left").rlike(r"[^\s]"))
    changed = {"text": F.coalesce("__left", "text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(touched, F.length("__left")).otherwise(F.col("n_chars"))
    return out.withColumns(changed).select(*docs.columns)
