"""Benchmark decontamination with a generalised suffix automaton.

The automaton accepts every run of words that occurs in some benchmark item.
Streaming a document through it gives, at each word, the longest run ending
there that an item also holds.  Runs of ``window`` words or more are hits, and
so are occurrences of whole items that are shorter than a window.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: Lower-cases A-Z and turns every byte that no word holds into a space.
_FOLD = bytes(b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_FOLD).split()


@dataclass(frozen=True)
class Limits:
    """``window`` words make a hit.  A document whose hits cover more than ``coverage`` of its words goes whole."""

    window: int = 10
    coverage: float = 0.5


class SuffixAutomaton:
    """States stand for sets of runs with the same ends; ``link`` leads to the longest run of another set."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.longest = [-1], [0]
        texts = [(name, words) for name, text in items if (words := words_of(text))]
        for _, words in texts:
            last = 0
            for word in words:
                last = self._extend(last, word)
        #: The items that hold the run of ``window`` words which the state stands for.
        self.items: list[set[str]] = [set() for _ in self.link]
        #: Whole short items that end where a run of the state ends, with their lengths.
        self.short: list[tuple[tuple[int, str], ...]] = [()] * len(self.link)
        for name, words in texts:
            state = 0
            for length, word in enumerate(words, 1):
                state = self.next[state][word]
                if length >= window:
                    self.items[self.home(state, window)].add(name)
            if len(words) < window:
                self.short[state] += ((len(words), name),)
        for state in sorted(range(1, len(self.link)), key=self.longest.__getitem__):
            self.short[state] += self.short[self.link[state]]

    def _state(self, longest: int, link: int, following: dict[bytes, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.longest.append(longest)
        return len(self.link) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """The state of the run of ``state`` and ``word``, made out of ``target`` if that also has longer runs."""
        length = self.longest[state] + 1
        if self.longest[target] == length:
            return target
        part = self._state(length, self.link[target], dict(self.next[target]))
        self.link[target] = part
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = part
            state = self.link[state]
        return part

    def _extend(self, last: int, word: bytes) -> int:
        if (known := self.next[last].get(word)) is not None:
            return self._split(last, word, known)
        new, state = self._state(self.longest[last] + 1, 0, {}), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word, self.next[state][word])
        return new

    def home(self, state: int, length: int) -> int:
        """The state of the last ``length`` words of a run of ``state``."""
        while self.longest[self.link[state]] >= length:
            state = self.link[state]
        return state

    def match(self, words: list[bytes]) -> tuple[list[list[int]], set[str]]:
        """Hit spans, as [first word, one past the last], and the items they come from."""
        following, link, longest, short = self.next, self.link, self.longest, self.short
        window, spans, found = self.window, [], set()
        state = length = 0
        for end, word in enumerate(words, 1):
            target = following[state].get(word)
            while target is None and state:
                state = link[state]
                length = longest[state]
                target = following[state].get(word)
            if target is None:
                continue
            state = target
            length += 1
            hit = 0
            if length >= window:
                hit = window
                found |= self.items[self.home(state, window)]
            if short[state]:
                for size, name in short[state]:
                    if size <= length:
                        hit = max(hit, size)
                        found.add(name)
            if hit:
                start = end - hit
                while spans and spans[-1][0] >= start:
                    spans.pop()
                if spans and spans[-1][1] >= start:
                    spans[-1][1] = end
                else:
                    spans.append([start, end])
        return spans, found


def blocks_of(benchmark: DataFrame, block_chars: int) -> Iterator[list[tuple[str, str]]]:
    """The items in blocks of bounded size; the Spark driver holds one block at a time."""
    block, size = [], 0
    for item in benchmark.select(F.col("item_id").cast("string"), "text").where("text IS NOT NULL").toLocalIterator():
        block.append((item[0] or "", item[1]))
        size += len(item[1])
        if size >= block_chars:
            yield block
            block, size = [], 0
    if block:
        yield block


def joined(a: list[list[int]], b: list[list[int]]) -> list[list[int]]:
    """The union of two lists of spans."""
    out: list[list[int]] = []
    for start, end in sorted(a + b):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def cleaned(text: str, spans: list[list[int]]) -> str:
    """The text without the spans, from the first character of each span's first word to the last of its last."""
    folded = text.translate({i: i + 32 for i in range(65, 91)})
    places = [m.span() for m in WORD.finditer(folded)]
    out, last = [], 0
    for start, end in spans:
        out.append(text[last:places[start][0]])
        last = places[end - 1][1]
    return "".join([*out, text[last:]])


def matcher(spark: SparkSession, benchmark: DataFrame, limits: Limits, block_chars: int = 4_000_000):
    """A function of a text column that returns counts, items and the cleaned text as a struct.

    Workers hold one automaton at a time.  A benchmark of several blocks is
    matched block by block against each batch of documents.
    """
    blocks = [spark.sparkContext.broadcast(b) for b in blocks_of(benchmark, block_chars)]
    schema = "n_words long, n_hit long, items array<string>, clean string"

    @F.pandas_udf(schema)
    def match(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = SuffixAutomaton(blocks[0].value, limits.window) if len(blocks) == 1 else None
        for texts in batches:
            spans: list[list[list[int]]] = [[] for _ in texts]
            items: list[set[str]] = [set() for _ in texts]
            sizes = [0] * len(texts)
            for block in blocks or [None]:
                current = automaton or SuffixAutomaton(block.value if block else [], limits.window)
                for i, text in enumerate(texts):
                    words = words_of(text)
                    sizes[i] = len(words)
                    hits, found = current.match(words)
                    if hits:
                        spans[i] = joined(spans[i], hits)
                        items[i] |= found
            yield pd.DataFrame({
                "n_words": sizes,
                "n_hit": [sum(e - s for s, e in x) for x in spans],
                "items": [sorted(x) for x in items],
                "clean": [cleaned(t, s) if s else None for t, s in zip(texts, spans)],
            })

    return match.asNondeterministic()  # else Spark copies it into the filter and runs it twice


def score(docs: DataFrame, benchmark: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """One row per document: its words, those inside benchmark windows, and the items they come from.

    ``items`` holds the ``item_id`` values as strings in string order, each
    once; a null one counts as an empty string.  A null text has no words.
    """
    match = matcher(docs.sparkSession, benchmark, limits)
    return (docs.select("doc_id", match("text").alias("m"))
            .select("doc_id", "m.n_words", "m.n_hit", "m.items", (F.col("m.n_hit") > 0).alias("contaminated"),
                    _too_much(F.col("m"), limits).alias("dropped")))


def _too_much(match: Column, limits: Limits) -> Column:
    return match["n_hit"] > limits.coverage * match["n_words"]


def remove(docs: DataFrame, benchmark: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """``docs`` without benchmark passages, and without the documents that mostly consist of them.

    Texts without a hit stay exactly as they are; ``n_chars``, where there is
    such a column, follows the text.
    """
    match = matcher(docs.sparkSession, benchmark, limits)
    marked = docs.withColumn("__match", match("text")).where(~_too_much(F.col("__match"), limits))
    text = F.coalesce("__match.clean", "text")
    changed = {"text": text}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("__match.clean").isNull(), F.col("n_chars")).otherwise(F.length(text))
    return marked.withColumns(changed).select(*docs.columns)
