"""Patience alignment of two sequences."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Sequence


def longest_increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Of pairs sorted by their first number, a longest choice whose second numbers increase."""
    tops: list[int] = []
    ends: list[int] = []
    before: list[int] = []
    for k, (_, second) in enumerate(pairs):
        pile = bisect_left(tops, second)
        before.append(ends[pile - 1] if pile else -1)
        tops[pile:pile + 1] = [second]
        ends[pile:pile + 1] = [k]
    out, k = [], ends[-1] if ends else -1
    while k >= 0:
        out.append(pairs[k])
        k = before[k]
    return out[::-1]


def align(a: Sequence, b: Sequence) -> list[tuple[int, int]]:
    """Places (i, j), in order, where ``a[i]`` is aligned with the equal ``b[j]``.

    Equal elements at both ends of a section are aligned first.  Elements that
    occur once in each section then serve as anchors, as far as their order
    agrees, and the gaps between them are sections to align in turn.
    """
    found = []
    sections = [(0, len(a), 0, len(b))]
    while sections:
        a0, a1, b0, b1 = sections.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            found.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            found.append((a1, b1))
        if a0 == a1 or b0 == b1:
            continue
        often_a, often_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {b[j]: j for j in range(b0, b1) if often_b[b[j]] == 1}
        anchors = longest_increasing([(i, place[a[i]]) for i in range(a0, a1) if often_a[a[i]] == 1 and a[i] in place])
        for i, j in anchors:
            sections.append((a0, i, b0, j))
            a0, b0 = i, j
        if anchors:
            sections.append((a0, a1, b0, b1))
    return sorted(found)
