import random
from string import ascii_letters, digits

from sparkab.llm import quality

SCHEMA = "doc_id long, text string, kept string, n_words int"


def prose(seed, n):
    rng = random.Random(seed)
    words = ["".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9))) for _ in range(400)]
    return " ".join(rng.choices(words, k=n))


def test_counts():
    raw = "a b c a b c\n#x\n#x\n\n".encode()
    assert quality.repeated_words(b"a b c a b c".split()) == 6
    assert quality.repeated_words(b"a a a a".split()) == 4
    assert quality.repeated_words(b"a b".split()) == 0
    assert quality.repeated_lines(raw) == 1


def test_repetitive_and_random_texts_go(spark):
    rng = random.Random(1)
    noise = " ".join("".join(rng.choices(ascii_letters + digits + "+/", k=76)) for _ in range(90))
    # Numbered lines differ in every window of three words but compress far too well.
    numbered = " ".join(f"same words {i} come back {i} every line {i}" for i in range(3000))
    rows = [(1, prose(1, 300), "x", 1), (2, numbered, "x", 1), (3, noise, "x", 1), (4, None, None, None), (5, "", "x", 1),
            (6, prose(2, 30000), "x", 1), (None, prose(1, 300), "x", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: r for r in quality.score(docs).collect()}
    assert [i for i in (1, 2, 3, 4, 5, 6, None) if got[i].kept] == [1, 6, None]
    assert got[2].zstd_ratio > 7 and not got[2].base_failed and got[3].zstd_ratio < 1.35
    assert got[4].n_words == got[5].n_words == 0 and got[4].base_failed
    kept = quality.keep(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 6]
    assert quality.score(docs.limit(0)).count() == 0


def test_short_random_texts_go(spark):
    rng = random.Random(5)
    noise = " ".join("".join(rng.choices(ascii_letters + digits + "+/", k=rng.randint(2, 7))) for _ in range(400))
    rows = [(0, noise[:n]) for n in (300, 600, 900, 1500)] + [(1, prose(n, 400)[:n]) for n in (370, 600, 900, 1500)]
    got = quality.score(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert not any(r.base_failed for r in got) and [r.kept for r in got] == [False] * 4 + [True] * 4


def test_the_end_of_a_text_is_judged_too(spark):
    start = prose(7, 1200)[:4096]
    tail = " ".join(f"the same {i} again and again in every single line of it" for i in range(100))[:3500]
    rows = [(1, f"{start}{tail}"), (2, f"{start}{prose(8, 1200)[:3500]}")]
    got = {r.doc_id: r for r in quality.score(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[1].n_chunks, got[1].n_bad_chunks, got[1].kept, got[1].base_failed) == (2, 1, False, False)
    assert got[1].zstd_ratio < 5.5 and got[2].kept
