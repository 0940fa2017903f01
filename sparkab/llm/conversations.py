"""Repairing the structure of chat conversations by their cheapest edits.

A repaired conversation is an optional system turn and then pairs of a user and an
assistant turn.  Each turn is kept, given the other role or deleted, and empty turns
are inserted.  Every edit weighs one integer: its high digits are the cost, and its
low digits hold the edit's letter at the place of its turn.  The smallest sum is
therefore the cheapest list of edits, and the first in the alphabet among equals.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE = " \t\n\v\f\r"
#: Edits by their digits: delete, insert, keep and rerole.  0 fills up the end.
LETTERS = "\0DIKR"
DELETE, INSERT, KEEP, REROLE = 1, 2, 3, 4
COST = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
#: What a truncated turn costs if it stays.
TRUNCATED = 3
ROLES = {"u": "user", "a": "assistant"}
#: The role after each last role.  At the start, a system turn may come instead.
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
#: Turns whose letters share one integer.  Sums stay short however long a conversation is.
SECTION = 128

#: The initial of its role, and what it costs to keep the turn; None if it has to go.
Turn = tuple[str, int | None]


def _after(ways: dict[str, int], turn: Turn, unit: int, place: int) -> dict[str, int]:
    """The least sum for each last role after one more turn.

    A turn has two digits, for an insertion before it and for itself.  More than
    one insertion is never cheapest: two of them lead back to the same role.
    """
    initial, stay = turn
    best: dict[str, int] = {}

    def reach(role: str, total: int, edit: int, digit: int, extra: int = 0) -> None:
        total += (COST[edit] + extra) * unit + (edit << digit)
        if role not in best or total < best[role]:
            best[role] = total

    starts = [(role, total, place + 3) for role, total in ways.items()]
    starts += [(NEXT[role], total + COST[INSERT] * unit + (INSERT << place + 3), place) for role, total in ways.items()]
    for role, total, digit in starts:
        reach(role, total, DELETE, digit)
        if stay is not None:
            reach(NEXT[role], total, REROLE, digit, stay)
            if initial == NEXT[role] or initial == "s" and not role:
                reach(initial, total, KEEP, digit, stay)
    return best


def cheapest(turns: list[Turn]) -> tuple[int, str]:
    """The least cost of a repair, and its edits as letters."""
    sections, costs, order = [], {"": 0}, [""]
    for first in range(0, len(turns), SECTION):
        part = turns[first:first + SECTION]
        width = 6 * len(part)
        unit = 1 << width + 2
        # the letters of all earlier sections enter as their rank among the at most four ways so far
        ways = {role: costs[role] * unit + (rank << width) for rank, role in enumerate(order)}
        for i, turn in enumerate(part, 1):
            ways = _after(ways, turn, unit, width - 6 * i)
        sections.append((order, {role: total % unit for role, total in ways.items()}, width))
        costs = {role: total // unit for role, total in ways.items()}
        order = sorted(ways, key=sections[-1][1].__getitem__)
    ends = {"": 0, "a": 0, "u": COST[INSERT]}
    role = min((r for r in order if r in ends), key=lambda r: costs[r] + ends[r])  # the first of equals in order
    cost, audit = costs[role] + ends[role], ["I"] if role == "u" else []
    for before, letters, width in reversed(sections):
        total = letters[role]
        audit.append("".join(LETTERS[total >> place & 7] for place in range(width - 3, -1, -3)).replace("\0", ""))
        role = before[total >> width]
    return cost, "".join(reversed(audit))


def apply(audit: str, turns: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """The roles and texts that the edits leave."""
    out: list[tuple[str, str]] = []
    rows, last = iter(turns), ""
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(rows)
        if letter == "D":
            continue
        if letter != "K":
            role = ROLES[NEXT[last]]
        last = role[:1]
        out.append((role, text))
    return out


def examine(turns: list[tuple[int | None, str, str]]) -> dict:
    """Faults, cheapest edits and repaired turns of one conversation, given as turn numbers, roles and texts in order."""
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    seen, weighed = set(), []
    for _, role, text in turns:
        core = text.rstrip(WHITE)
        fault = "blank" if not core else "duplicate" if (role, text) in seen else "truncated" if core[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        weighed.append((role[:1], {None: 0, "truncated": TRUNCATED}.get(fault)))
    numbers = {number for number, _, _ in turns} - {None}
    initials = [initial for initial, _ in weighed]
    cost, audit = cheapest(weighed)
    return faults | {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "cost": cost,
        "audit": audit,
        "turns": [{"role": r, "text": t} for r, t in apply(audit, [(role, text) for _, role, text in turns])],
    }


def repair(conversations: DataFrame) -> DataFrame:
    """One row per ``conv_id``: its faults, its cheapest edits and the repaired ``turns`` (``role``, ``text``).

    Turns stand in the order of ``turn``, null first, then of ``role`` and ``text``.
    Null roles and texts count as empty, and rows with a null ``conv_id`` as one
    conversation.  A turn's first fault counts: ``blank`` (only white space),
    ``duplicate`` (an earlier turn has its role and text; so do repeated rows) or
    ``truncated`` (it does not end in a full stop, exclamation or question mark).
    ``gaps`` are the missing turn numbers and ``illegal`` the neighbours whose roles
    do not follow each other.  ``audit`` has a letter for each edit: K keeps, R gives
    the fitting role, D deletes, I inserts an empty turn.  Blank and repeated turns
    always go.  An empty table gives an empty one.  A task holds one conversation at a time.
    """
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = None

        def rows():
            nonlocal types
            for batch in batches:
                types = batch.schema
                yield from zip(*(column.to_pylist() for column in batch.columns))

        out, size = [], 0
        for conv_id, group in groupby(rows(), key=lambda row: row[0]):
            found = examine([row[1:] for row in group])
            out.append({"conv_id": conv_id} | found)
            size += 1 + len(found["turns"])
            if size > 10_000:
                yield batch_of(out, types)
                out, size = [], 0
        if out:
            yield batch_of(out, types)

    def batch_of(out: list[dict], types: pa.Schema) -> pa.RecordBatch:
        turn = pa.struct([("role", pa.string()), ("text", pa.string())])
        return pa.RecordBatch.from_pylist(out, pa.schema([
            types.field("conv_id"), *((name, pa.int64()) for name in counts), ("audit", pa.string()), ("turns", pa.list_(turn))]))

    words = [F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("role", "text")]
    key = conversations.schema["conv_id"].dataType.simpleString()
    return (conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), *words)
            .repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
            .mapInArrow(run, f"conv_id {key}, {', '.join(f'{name} long' for name in counts)}, audit string, "
                             "turns array<struct<role: string, text: string>>"))
