import math
import random
import re
from collections import Counter

from sparkab.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return ["".join(c.lower() if c.isascii() else c for c in t) for t in TERM.findall(text or "")]


def brute_force(docs, items, k=10):
    """Score every document for every item by the formula."""
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)]
    n_docs, n_terms = len(counted), sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    rows = []
    for item_id, text in items:
        scores = []
        for doc_id, counts in counted:
            m = 100 - 75 + 75 * counts.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) *
                        (1000000000 * counts[t] // (1000 * counts[t] + 8 * m)) for t in terms(text) if counts[t])
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        rows += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows, key=str)


def found(spark, docs, items, **options):
    rows = ranked_search.search(spark.createDataFrame(docs, "doc_id long, text string, score string").repartition(3),
                                spark.createDataFrame(items, "item_id int, text string"), **options).collect()
    return sorted(map(tuple, rows), key=str)


def test_against_brute_force(spark):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(300)]
    often = [1 / (i + 1) for i in range(300)]  # a few words are everywhere
    texts = [" ".join(rng.choices(words, often, k=rng.choice((1, 5, 40, 400)))) for _ in range(1500)]
    texts += texts[:40] + ["W3. w4-w5_w3 é", "É é w3", "", None, " .,"]
    docs = [(i, t) for i, t in enumerate(texts)] + [(None, texts[3]), (7, texts[7])]
    items = [(i, " ".join(rng.choices(words, k=rng.choice((1, 3, 12, 40))))) for i in range(60)]
    items += [(60, texts[5]), (61, None), (62, ""), (63, "unheard"), (64, "w0 w0 é"), (None, "w3 w9")]
    want = brute_force(docs, items)
    assert found(spark, [(*d, "x") for d in docs], items) == want
    assert found(spark, [(*d, "x") for d in docs], items, block_terms=100) == want


def test_empty_tables(spark):
    assert found(spark, [], [(1, "a b")]) == []
    assert found(spark, [(1, "a b", "x")], []) == []
    assert found(spark, [(1, "a", "x")], [(1, "a"), (1, "a")]) == [(1, 1, 1, 287 * (1000000000 // 1800))] * 2
