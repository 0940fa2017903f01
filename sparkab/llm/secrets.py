"""Secret scans: well-known credential formats, and literals assigned to names that say they are secret.

A small lexer reads the assignments in source code and configuration files,
``name = value``, ``name: type = value``, ``name: value`` and ``"name" => value``.  A value is a sum of
literals and of names that were assigned before, so a secret that is put
together from constants, or reached through one, is found where it is written.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Span = tuple[int, int]
#: What a value is made of: spans of literals, and the parts of constants.
Parts = list["Span | Parts"]
#: A value is judged by its first characters; sums of constants may grow without bound.
JUDGED = 1000

KINDS = ("assign", "access", "hex", "literal")
#: Keywords followed by a value; only ASCII letters match in either case.
ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")

OPERATOR = re.compile(r":=|=>|(?<![=!<>:])=(?![=~])|(?<!:):(?![:/])")
NAME_BEFORE = re.compile(r"""([A-Za-z_][\w.-]*)["'\]]{0,2}\s*\Z""")
#: A quoted or bare operand of an assignment, and what may follow it.
OPERAND = re.compile(r"""\s*(?:"((?:[^"\\\n]|\\.)*+)"|'((?:[^'\\\n]|\\.)*+)'|([^\s"'`,;#(){}\[\]<>+]+))""")
#: The type that a declaration gives between the name's colon and the equals sign, such as ``str | None`` or ``&'static str``.
TYPE = r"""(?:&(?:'\w+[ \t]+)?(?:mut[ \t]+)?|\*)?[A-Za-z_][\w.]*+(?:::\w+)*+(?:<[^=\n;(){}]*>|\[[^=\n;(){}]*\])*+[?!]?"""
DECLARED = re.compile(rf"""[ \t]*{TYPE}(?:[ \t]*\|[ \t]*{TYPE})*+[ \t]*=(?=[ \t]*["'\w])""")
PLUS = re.compile(r"[ \t]*\+(?=\s*[\"'\w])")

SENSITIVE = frozenset("apikey credential credentials passphrase passwd password pwd secret token".split())
#: Pairs of words that name a secret together.
SENSITIVE_PAIRS = frozenset({("access", "key"), ("api", "key"), ("auth", "key"), ("encryption", "key"), ("private", "key"), ("signing", "key")})
#: Last words of names that describe a secret but do not hold it.
DESCRIBING = frozenset("count date expiry field file hint id label length limit name path prompt size type url".split())
PLACEHOLDER = re.compile(r"(?i)\A(?:\$\{.*|\$\w+|%\w+%|<.*|x+|\*+|\.+|.*(?:example|changeme|placeholder|your[-_ ]).*)\Z")


def name_score(name: str) -> float:
    """How surely a value of this name is secret, from 0 to 1."""
    words = [w.lower() for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|\d+", name)]
    if not words or words[-1] in DESCRIBING:
        return 0.0
    if SENSITIVE & set(words) or SENSITIVE_PAIRS & set(zip(words, words[1:])):
        return 1.0
    return 0.4 if words[-1] in ("auth", "key", "salt") else 0.0


def value_score(value: str) -> float:
    """How much a value looks like a key: its information content in bits, as a share of 40."""
    if len(value) < 6 or PLACEHOLDER.match(value):
        return 0.0
    counts = Counter(value)
    bits = -sum(n * math.log2(n / len(value)) for n in counts.values())
    return min(1.0, bits / 40)


def assignments(text: str) -> Iterator[tuple[str, str, Parts]]:
    """Each assigned name, the beginning of its value with constants put in, and what the value is made of."""
    constants: dict[str, tuple[str, Parts]] = {}
    declared_to = 0
    for operator in OPERATOR.finditer(text):
        if operator.start() < declared_to:
            continue
        name = NAME_BEFORE.search(text, max(0, operator.start() - 200), operator.start())
        if not name:
            continue
        value, parts, position = "", [], operator.end()
        if operator[0] == ":" and (declared := DECLARED.match(text, position)):
            position = declared_to = declared.end()
        while operand := OPERAND.match(text, position):
            if "\n" in text[position:operand.start(operand.lastindex)]:
                break
            position = operand.end()
            if operand.lastindex == 3 and operand[3] in constants:
                known, part = constants[operand[3]]
            else:
                known, part = operand[operand.lastindex], operand.span(operand.lastindex)
            value += known[:JUDGED - len(value)] if len(value) < JUDGED else ""
            parts.append(part)
            if not (plus := PLUS.match(text, position)):
                break
            position = plus.end()
        if value:
            constants[name[1]] = value, parts
            yield name[1], value, parts


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans of the fixed formats as (start, place of the kind in ``KINDS``, end)."""
    lower = text.lower()
    found = []
    if any(word in lower for word in ("passw", "secret", "token", "api")):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def assigned_secrets(text: str, threshold: float) -> set[tuple[int, int, int]]:
    """Literals that are secret by name and value; one with spaces, like a passphrase, only if the name leaves no doubt."""
    waiting = [parts for name, value, parts in assignments(text)
               if (score := name_score(name)) and score * value_score(value) >= threshold
               and (score == 1 or not re.search(r"\s", value))]
    found, seen = set(), set()
    while waiting:  # constants may be part of many values; each is looked into once
        part = waiting.pop()
        if isinstance(part, tuple):
            found.add((part[0], 3, part[1]))
        elif id(part) not in seen:
            seen.add(id(part))
            waiting += part
    return found


def joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan(docs: DataFrame, threshold: float = 0.6) -> DataFrame:
    """One row per document: spans of each fixed format, and all spans with those the lexer adds.

    ``base`` and ``spans`` list kind:start:end in characters, by start.  A
    literal inside a span of a fixed format is not listed again.  A null text
    has none.
    """
    @F.pandas_udf("n_assign long, n_access long, n_hex long, base string, spans string")
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            base = base_spans(text) if text else []
            more = assigned_secrets(text, threshold) if text else set()
            more = {s for s in more if not any(b[0] <= s[0] and s[2] <= b[2] for b in base)}
            kinds = Counter(kind for _, kind, _ in base)
            rows.append((kinds[0], kinds[1], kinds[2], joined(base), joined(sorted([*base, *more]))))
        return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base", "spans"])

    return docs.select("doc_id", find("text").alias("s")).select("doc_id", "s.*")
