import random

from sparkab.llm import lines
from sparkab.llm.patience import align, longest_increasing


def line(seed, n=12):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))


def test_alignment_is_ordered_and_equal():
    rng = random.Random(4)
    for _ in range(300):
        a, b = ([rng.randint(0, 9) for _ in range(rng.randint(0, 15))] for _ in range(2))
        pairs = align(a, b)
        assert all(a[i] == b[j] for i, j in pairs)
        assert all(p[0] < q[0] and p[1] < q[1] for p, q in zip(pairs, pairs[1:]))
    assert align("abcXdef", "abcYdef") == [(0, 0), (1, 1), (2, 2), (4, 4), (5, 5), (6, 6)]
    assert longest_increasing([(0, 3), (1, 1), (2, 2), (3, 0), (4, 5)]) == [(1, 1), (2, 2), (4, 5)]


def brute(docs, min_words):
    """Lines of each document outside every long run of lines that a document before it has."""
    out = {}
    for n, (key, text) in enumerate(docs):
        own, gone = text.split("\n"), set()
        for _, earlier in docs[:n]:
            other = earlier.split("\n")
            for i in range(len(own)):
                for j in range(len(other)):
                    k = 0
                    while i + k < len(own) and j + k < len(other) and own[i + k] == other[j + k]:
                        k += 1
                    if sum(len(x.split()) for x in own[i:i + k]) >= min_words:
                        gone |= set(range(i, i + k))
        out[key] = "\n".join(x for i, x in enumerate(own) if i not in gone)
    return out


def test_every_repeated_passage_goes_once(spark):
    rng = random.Random(8)
    docs = []
    for key in range(60):
        parts = [line(1000 * key + i, rng.randint(3, 20)) for i in range(rng.randint(1, 5))]
        for passage in rng.sample(range(8), rng.randint(0, 3)):  # whole passages, in any order
            at = rng.randint(0, len(parts))
            parts[at:at] = [line(-passage * 10 - k - 1) for k in range(4)]
        docs.append((key, "\n".join(parts)))
    long, short = [line(f"long {k}", 60) for k in range(4)], [line(f"short {k}", 5) for k in range(4)]
    docs += [(100 + i, "\n".join(parts)) for i, parts in enumerate([
        ["u", long[0], "v", long[0], "w"], ["x", long[0], "y"],  # twice in the earlier document
        ["u", long[1], "v"], ["x", long[1], "y", long[1], "z"],  # twice in the later one
        [long[2], *short[:2]], [*short[:2], long[2]],  # moved behind lines that are shared too
        [long[3], "u"], [long[3], short[2]], ["x", long[3], short[2]],  # extended by a document between
    ])]
    rows = spark.createDataFrame(docs, "doc_id long, text string")
    assert {r.doc_id: r.text for r in lines.score(rows).collect()} == brute(docs, lines.MIN_WORDS)


def test_blank_lines_inside_a_passage_go_with_it(spark):
    first, second = line(1, 40), line(2, 40)
    docs = [(1, f"{first}\n\n{second}"), (2, f"x\n\n{first}\n\n{second}\n\ny"), (3, f"{second}\n\n{first}")]
    got = {r.doc_id: r.text for r in lines.score(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got == {1: docs[0][1], 2: "x\n\n\ny", 3: ""}


def test_odd_rows(spark):
    passage = "\n".join(line(k) for k in range(4))
    rows = [(2, passage, 5), (1, f"{line(9)}\n\n{passage}", 5), (1, f"{line(9)}\n\n{passage}", 5), (3, None, None), (4, "", 0),
            (None, f"x\n{passage}\ny", 5), (5, "Yes.\nYes.", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars int")
    kept = lines.remove(docs)
    assert kept.columns == docs.columns
    got = sorted(((r.doc_id or 0, r.text, r.n_chars) for r in kept.collect()), key=str)
    first = (1, f"{line(9)}\n\n{passage}", 5)
    assert got == sorted([first, first, (3, None, None), (4, "", 0), (0, "x\ny", 3), (5, "Yes.\nYes.", 9)], key=str)
    assert lines.score(docs.limit(0)).count() == 0
    assert {(r.doc_id, r.n_lines, r.n_removed) for r in lines.score(docs).collect()} >= {(2, 4, 4), (3, 0, 0), (1, 6, 0)}


def test_a_repeated_text_of_very_many_lines(spark):
    cycle = [line(k, 3) for k in range(50)] * 2000
    big = 1 << 60
    docs = [(big + 1, "\n".join(cycle)), (big + 2, "\n".join(["mine", *cycle[7:], *cycle[:7], "too"])), (None, "x\n" + "\n".join(cycle[:500]))]
    got = {r.doc_id: (r.n_lines, r.text) for r in lines.score(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got == {big + 1: (100_000, docs[0][1]), big + 2: (100_002, "mine\ntoo"), None: (501, "x")}
