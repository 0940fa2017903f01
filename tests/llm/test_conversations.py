import heapq
import random
import re

from sparkab.llm import conversations

INITIALS = re.compile(r"(s?(ua)+)?")


def brute_force(turns):
    """Search all lists of edits, cheapest first and in the order of the alphabet.  Any number of insertions is tried."""
    queue, done = [(0, "", 0, "")], set()
    while True:
        cost, audit, row, roles = heapq.heappop(queue)
        if row == len(turns) and INITIALS.fullmatch(roles):
            return cost, audit
        last = roles[-1:]
        if (row, last) in done or not any(INITIALS.fullmatch(roles + end) for end in ("", "a", "ua")):
            continue
        done.add((row, last))
        for role in "ua":
            heapq.heappush(queue, (cost + 3, audit + "I", row, roles + role))
        if row < len(turns):
            initial, stay = turns[row]
            heapq.heappush(queue, (cost + 4, audit + "D", row + 1, roles))
            if stay is not None:
                heapq.heappush(queue, (cost + stay, audit + "K", row + 1, roles + (initial or "?")))
                for role in "ua":
                    heapq.heappush(queue, (cost + stay + 3, audit + "R", row + 1, roles + role))


def random_turns(rng, longest):
    return [(rng.choice("sua? "), rng.choice((0, 0, 0, 3, None))) for _ in range(rng.randint(0, longest))]


def test_cheapest_edits_against_brute_force():
    rng = random.Random(2)
    for _ in range(3000):
        turns = random_turns(rng, 9)
        assert conversations.cheapest(turns) == brute_force(turns), turns


def test_sections_do_not_change_the_edits(monkeypatch):
    rng = random.Random(4)
    for _ in range(300):
        turns = random_turns(rng, 60)
        monkeypatch.setattr(conversations, "SECTION", 1000)
        whole = conversations.cheapest(turns)
        monkeypatch.setattr(conversations, "SECTION", rng.randint(1, 7))
        assert conversations.cheapest(turns) == whole


def test_a_very_long_conversation():
    cost, audit = conversations.cheapest([("u", 0)] * 100_000)
    assert cost == 150_000 and audit == "KR" * 50_000


def test_repaired_conversations(spark):
    # Chat turns made up for this test.
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello."),
        (2, 3, "assistant", "Second."), (2, 0, "user", "First."), (2, 0, "user", "First."), (2, 9, "user", "Not finis"),
        (3, None, None, None), (3, None, "user", " \t"),
        (None, 1, "tool", "A result."), (None, 2, "assistant", "Well."),
    ]
    table = spark.createDataFrame([(*row, "x") for row in rows], "conv_id int, turn int, role string, text string, audit string")
    got = {r.conv_id: r for r in conversations.repair(table).collect()}
    counts = lambda r: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit)
    assert counts(got[1]) == (0, 0, 0, 0, 0, 0, "KKK")
    assert counts(got[2]) == (7, 0, 1, 1, 1, 8, "KDKD")
    assert counts(got[3]) == (0, 2, 0, 0, 1, 8, "DD")
    assert counts(got[None]) == (0, 0, 0, 0, 1, 3, "RK")
    assert [tuple(t) for t in got[2].turns] == [("user", "First."), ("assistant", "Second.")]
    assert [tuple(t) for t in got[None].turns] == [("user", "A result."), ("assistant", "Well.")]
    assert got[3].turns == []
    assert conversations.repair(table.limit(0)).count() == 0
