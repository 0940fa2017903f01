"""License scans: how much of a license notice a document holds, by patience alignment of words."""

from __future__ import annotations

import math
import re
from collections.abc import Mapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkab.llm.patience import align

WORD = re.compile(r"[^\W_]+(?:\.[0-9]+)*")
VERSION = re.compile(r"v?([0-9]+(?:\.[0-9]+)*+)")
#: Words that tell the licenses of one family apart.
VARIANTS = frozenset(
    "affero alike commercial derivatives derivs lesser library nc nd noncommercial noderivatives noderivs sa sharealike".split())

#: Notices by which works state their license.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                    "provided that the following conditions are met",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "GPL-3.0": "licensed under the GNU General Public License, version 3",
    "GPL-2.0-or-later": "you can redistribute it and/or modify it under the terms of the GNU General Public License as "
                        "published by the Free Software Foundation; either version 2 of the License, or (at your "
                        "option) any later version",
    "MIT": "Released under the MIT License",
    "MIT permission": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
                      "and associated documentation files, to deal in the Software without restriction",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "GPL-2.0": "licensed under the GNU General Public License, version 2",
    "GPL-3.0-or-later": "you can redistribute it and/or modify it under the terms of the GNU General Public License as "
                        "published by the Free Software Foundation, either version 3 of the License, or (at your "
                        "option) any later version",
    "LGPL-2.1": "licensed under the GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "licensed under the GNU Lesser General Public License, version 3",
    "AGPL-3.0": "licensed under the GNU Affero General Public License, version 3",
    "LGPL-2.1-or-later": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License "
                         "as published by the Free Software Foundation; either version 2.1 of the License, or (at your "
                         "option) any later version",
    "LGPL-3.0-or-later": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License "
                         "as published by the Free Software Foundation, either version 3 of the License, or (at your "
                         "option) any later version",
    "AGPL-3.0-or-later": "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License "
                         "as published by the Free Software Foundation, either version 3 of the License, or (at your "
                         "option) any later version",
    "CC0-1.0": "This work is marked with CC0 1.0 Universal",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
           "granted, provided that the above copyright notice and this permission notice appear in all copies",
    "Unlicense": "This is free and unencumbered software released into the public domain",
} | {
    f"CC-{short}-4.0 in full": f"licensed under a Creative Commons {full} 4.0 International License" for short, full in {
        "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
        "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items()
} | {f"CC-{short}-4.0": f"Licensed under CC {short} 4.0" for short in ("BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")}


def normal(word: str) -> str:
    """A word in lower case; versions such as v3.0 and 3 are the same."""
    word = word.lower()
    if word[-1].isdigit() and (version := VERSION.fullmatch(word)):
        return version[1].removesuffix(".0")
    return word


def distinctions(words: list[str], versions: bool) -> list[str]:
    """The words that tell variants of a license apart, with version numbers if wanted, sorted."""
    return sorted(w for w in words if w in VARIANTS or versions and VERSION.fullmatch(w))


class Notice:
    """A license notice, ready to be looked for.

    At least ``coverage`` of its words must be found, and those that tell variants
    of a license apart must be the same, without others between them.  Of its rarest words in a
    text, one more than may be missing are therefore enough to lead to every match.
    """

    def __init__(self, name: str, text: str, coverage: float):
        self.name, self.coverage = name, coverage
        self.words = [normal(word) for word in WORD.findall(text)]
        self.spare = len(self.words) - math.ceil(coverage * len(self.words))
        self.versions = any(map(VERSION.fullmatch, self.words))
        self.distinctions = distinctions(self.words, self.versions)

    def find(self, words: list[str], places: Mapping[str, list[int]]) -> list[tuple[int, int, float]]:
        """Matches as (first word, last word, share of the notice that is there), from left to right."""
        rarest = sorted(range(len(self.words)), key=lambda k: len(places.get(self.words[k], ())))[:self.spare + 1]
        starts = sorted({place - k for k in rarest for place in places.get(self.words[k], ())})
        found: list[tuple[int, int, float]] = []
        slack = self.spare + 2
        for start in starts:
            low = max(0, start - slack, found[-1][1] + 1 if found else 0)
            pairs = self._together(align(words[low:start + len(self.words) + slack], self.words))
            share = len(pairs) / len(self.words)
            if pairs and share >= self.coverage:
                first, last = low + pairs[0][0], low + pairs[-1][0]
                if distinctions(words[first:last + 1], self.versions) == self.distinctions:
                    found.append((first, last, share))
        return found

    def _together(self, pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
        """The longest run of aligned words without a gap wider than the notice may miss."""
        runs: list[list[tuple[int, int]]] = [[]]
        for pair in pairs:
            if runs[-1] and pair[0] - runs[-1][-1][0] > self.spare + 2:
                runs.append([])
            runs[-1].append(pair)
        return max(runs, key=len)


def scan(docs: DataFrame, notices: Mapping[str, str] = NOTICES, coverage: float = 0.85) -> DataFrame:
    """One row per document: ``doc_id``, ``n_notices`` and ``notices``.

    ``notices`` holds name:start:end:coverage in characters, by start and name;
    of matches that overlap, the one with most words found stays.  A null text
    has none.
    """
    @F.pandas_udf("array<string>")
    def find(texts: pd.Series) -> pd.Series:
        wanted = [Notice(name, text, coverage) for name, text in notices.items()]
        vocabulary = {w for n in wanted for w in n.words}
        return pd.Series([_in_text(text or "", wanted, vocabulary) for text in texts], dtype=object)

    return docs.select("doc_id", find("text").alias("notices")).select(
        "doc_id", F.size("notices").cast("long").alias("n_notices"), "notices")


def _in_text(text: str, wanted: list[Notice], vocabulary: set[str]) -> list[str]:
    spans = [m.span() for m in WORD.finditer(text)]
    words = [normal(text[i:j]) for i, j in spans]
    known = vocabulary.intersection(words)
    likely = [n for n in wanted if sum(w in known for w in n.words) >= len(n.words) - n.spare]
    if not likely:
        return []
    places: dict[str, list[int]] = {}
    for i, word in enumerate(words):
        if word in known:
            places.setdefault(word, []).append(i)
    matches = [(share * len(n.words), n.name, first, last, share) for n in likely for first, last, share in n.find(words, places)]
    chosen: list[tuple] = []
    for match in sorted(matches, key=lambda m: (-m[0], m[2], m[1])):
        if all(match[3] < c[2] or match[2] > c[3] for c in chosen):
            chosen.append(match)
    return [f"{name}:{spans[first][0]}:{spans[last][1]}:{share:.2f}"
            for _, name, first, last, share in sorted(chosen, key=lambda m: (m[2], m[1]))]
