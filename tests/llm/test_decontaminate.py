import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from sparkab.llm import decontaminate
from sparkab.llm.decontaminate import Limits, SuffixAutomaton


def brute(words, items, window):
    hit, found = set(), set()
    for name, item in items:
        size = min(window, len(item))
        runs = {tuple(item[k:k + size]) for k in range(len(item) - size + 1)} if item else set()
        for k in range(len(words) - size + 1):
            if tuple(words[k:k + size]) in runs:
                hit |= set(range(k, k + size))
                found.add(name)
    return hit, found


SMALL_WORDS = st.lists(st.sampled_from("abc"), max_size=14)


@settings(max_examples=300, deadline=None)
@given(st.lists(SMALL_WORDS, max_size=4), SMALL_WORDS, st.integers(1, 5))
def test_automaton_against_brute_force(items, words, window):
    items = [(str(i), item) for i, item in enumerate(items)]
    automaton = SuffixAutomaton([(name, " ".join(item)) for name, item in items], window)
    spans, found = automaton.match([w.encode() for w in words])
    assert ({i for s, e in spans for i in range(s, e)}, found) == brute(words, items, window)
    assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))


def test_passages_go_and_leaked_documents_too(spark):
    rng = random.Random(5)
    item = [f"w{rng.randint(0, 99)}" for _ in range(30)]
    filler = " ".join(f"f{i}" for i in range(60))
    rows = [(1, filler, 7), (2, f"{filler}, {' '.join(item[5:20]).upper()}! {filler}", 7), (3, " ".join(item), 7),
            (4, None, None), (5, "", 0), (None, filler, 7), (6, "Short-Item", 7), (7, f"a short item {filler}", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_hit int")
    benchmark = spark.createDataFrame([("b", " ".join(item)), ("a", " ".join(item)), ("s", "short ITEM"), ("n", None), ("e", "?")],
                                      "item_id string, text string")
    got = {r.doc_id: r for r in decontaminate.score(docs, benchmark).collect()}
    assert [got[i].n_hit for i in (1, 2, 3, 4, 5, 6, 7)] == [0, 15, 30, 0, 0, 2, 2]
    assert got[2]["items"] == ["a", "b"] and got[6]["items"] == ["s"] and got[3].dropped and not got[2].dropped
    kept = {r.doc_id: r.text for r in decontaminate.remove(docs, benchmark).collect()}
    assert kept == {1: filler, 2: f"{filler}, ! {filler}", 4: None, 5: "", None: filler, 7: f"a  {filler}"}
    assert decontaminate.score(docs, benchmark.limit(0)).where("contaminated").count() == 0


def test_benchmark_in_blocks(spark):
    benchmark = spark.createDataFrame([(i, f"x{i} y{i} z{i}") for i in range(9)], "item_id long, text string")
    docs = spark.createDataFrame([(1, "x3 y3 z3 x8 y8 z8 and x1 y1")], "doc_id long, text string")
    match = decontaminate.matcher(spark, benchmark, Limits(), block_chars=20)
    row = docs.select(match("text").alias("m")).first().m
    assert (row.n_hit, row["items"], re.sub(" +", " ", row.clean)) == (6, ["3", "8"], " and x1 y1")
