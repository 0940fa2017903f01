import random
from itertools import combinations

from sparkab.llm import urls

SITES = [urls.Listed("block", "net/"), urls.Listed("allow", "example.net/en/"), urls.Listed("allow", "org/fr/")]


def test_mined_rules_need_all_their_words(spark):
    # "bets" alone is harmless and so is "free"; together they are unwanted.
    kinds = [("free-bets.example.com", True), ("free-books.example.com", False), ("old-bets.example.com", False), ("a.example.com", False)]
    labelled = [(f"http://{host}/en/{i}", unwanted) for i in range(40) for host, unwanted in kinds]
    labelled += [(None, True), ("http://free-bets.example.com/", None)]
    rules = urls.mine(spark.createDataFrame(labelled, "url string, unwanted boolean"))
    pages = [(1, "https://www.Free-Bets.example.com/x?y"), (2, "http://free.example.com/bets"), (3, "http://bets.example.com/free-bets"),
             (4, "http://x.net/"), (5, "http://x.net"), (6, "http://m.example.net/en/1"), (7, "http://badexample.net/en/1"),
             (8, None), (9, "free-bets.example.com"), (10, "HTTP://ORG/fr/#a"), (1, "https://www.Free-Bets.example.com/x?y")]
    got = urls.judge(spark.createDataFrame(pages, "page_id long, url string"), SITES, rules).collect()
    assert sorted((r.page_id, r.host, r.path, r.rule, r.verdict) for r in got) == [
        (1, "www.free-bets.example.com", "/x", None, "block"), (1, "www.free-bets.example.com", "/x", None, "block"),
        (2, "free.example.com", "/bets", None, "allow"), (3, "bets.example.com", "/free-bets", None, "allow"),
        (4, "x.net", "/", "net/", "block"), (5, "x.net", "", None, "allow"), (6, "m.example.net", "/en/1", "example.net/en/", "allow"),
        (7, "badexample.net", "/en/1", "net/", "block"), (8, "", "", None, "allow"), (9, "", "", None, "allow"), (10, "org", "/fr/", "org/fr/", "allow")]


def test_a_rule_needs_the_same_evidence_at_every_size(spark):
    pages = spark.createDataFrame([(1, "http://bets.example.com/"), (2, "http://rare.example.com/")], "page_id long, url string")
    for others in (0, 100, 20000):
        labelled = [(f"http://bets.example.com/{i}", True) for i in range(20)] + [(f"http://rare.example.com/{i}", True) for i in range(19)]
        labelled += [(f"http://example.com/{i}", False) for i in range(others + 39)]
        rules = urls.mine(spark.createDataFrame(labelled, "url string, unwanted boolean"))
        assert {r.page_id: r.verdict for r in urls.judge(pages, [], rules).collect()} == {1: "block", 2: "allow"}
    few = spark.createDataFrame(labelled[:19], "url string, unwanted boolean")
    assert urls.mine(few).count() == 0


def test_empty_tables(spark):
    labelled = spark.createDataFrame([], "url string, unwanted boolean")
    pages = spark.createDataFrame([(1, "http://a.example.com/x")], "page_id long, url string")
    assert [r.verdict for r in urls.judge(pages, SITES, urls.mine(labelled)).collect()] == ["allow"]
    assert urls.judge(pages.limit(0), SITES, urls.mine(labelled)).count() == 0


def test_rules_block_what_all_word_combinations_would(spark):
    """Every combination of words is tried on its own; made-up labels depend on pairs of words."""
    draw = random.Random(5)
    vocabulary = ["bets", "free", "news", "cards", "win", "blog"]
    labelled = []
    for _ in range(400):
        words = sorted(w for w in vocabulary if draw.random() < 0.4)
        unwanted = {"bets", "free"} <= set(words) or "win" in words or draw.random() < 0.1
        labelled.append((f"http://example.com/{'-'.join(words)}", unwanted))
    rules = []
    for size in range(1, 7):
        for some in combinations(vocabulary, size):
            fits = [unwanted for url, unwanted in labelled if set(some) <= set(url.split("/")[-1].split("-"))]
            if sum(fits) >= 20 and sum(fits) >= 0.9 * len(fits):
                rules.append(set(some))
    assert {"win"} in rules and {"bets", "free"} in rules
    every = [set(some) for size in range(7) for some in combinations(vocabulary, size)]
    pages = spark.createDataFrame([(i, f"http://example.com/{'-'.join(sorted(words))}") for i, words in enumerate(every)], "page_id long, url string")
    mined = urls.mine(spark.createDataFrame(labelled, "url string, unwanted boolean"))
    got = {r.page_id: r.verdict for r in urls.judge(pages, [], mined).collect()}
    assert got == {i: "block" if any(rule <= words for rule in rules) else "allow" for i, words in enumerate(every)}


def test_long_shared_headlines_are_mined_in_little_space(spark):
    bad, mixed = ("-".join(f"{kind}{letter}{other}" for letter in "abcdefgh" for other in "abcde") for kind in "xy")
    labelled = [(f"http://example.com/{bad}/{i}", True) for i in range(25)]
    labelled += [(f"http://example.com/{mixed}/{'bets' if i % 2 else 'news'}/{i}", bool(i % 2)) for i in range(50)]
    rules = urls.mine(spark.createDataFrame(labelled, "url string, unwanted boolean"))
    assert rules.count() < 100
    pages = [(1, f"http://example.com/{bad}/99"), (2, f"http://example.com/{mixed}/bets/7"), (3, f"http://example.com/{mixed}/news/7")]
    got = urls.judge(spark.createDataFrame(pages, "page_id long, url string"), [], rules).collect()
    assert {r.page_id: r.verdict for r in got} == {1: "block", 2: "block", 3: "allow"}
