import random

import xxhash

from sparkab.llm import simhash


def brute_fingerprint(text, n=3):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\x0b", " ").split()
    shingles = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(prints):
    """Smallest key that each key reaches over differences of at most two bits."""
    least = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2 and least[b] < least[a]:
                    least[a], changed = least[b], True
    return least


def test_fingerprints():
    for text in ("", None, "One", "A b", "A b C d É É f", "x " * 70000 + "y z"):
        assert simhash.fingerprint(text, 3) % (1 << 64) == brute_fingerprint(text)


def test_links_reach_every_pair_within_two_bits(spark):
    rng = random.Random(3)
    values = {0, (1 << 64) - 1}
    for _ in range(12):  # chains and crowds around random centres
        value = rng.getrandbits(64)
        for _ in range(25):
            values.add(value)
            for bit in rng.sample(range(64), rng.choice((1, 2, 2, 3))):
                value ^= 1 << bit
    signed = {simhash._signed(v): v for v in values}
    distinct = spark.createDataFrame([(v,) for v in signed], "f long")
    got = {v: v for v in signed} | {r.a: r.b for r in simhash.components(simhash.links(distinct)).collect()}
    assert got == groups_of(signed)


def test_one_of_each_group_stays(spark):
    text = "one two three four five six seven eight nine ten"
    rows = [(5, text, "a"), (3, text.upper(), "b"), (3, text.upper(), "b"), (7, "quite another text stands here", None),
            (None, None, "c"), (8, "", "d"), (9, " \n", "e"), (None, "some more words without a name", "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = sorted((r.doc_id or 0, r.component_id or 0) for r in simhash.near_duplicates(docs).collect())
    assert got == [(0, 0), (0, 8), (3, 3), (3, 3), (5, 3), (7, 7), (8, 8), (9, 8)]
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.fingerprint or "") for r in kept.collect()) == [(0, "f"), (3, "b"), (7, ""), (8, "d")]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
