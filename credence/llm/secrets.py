"""Find credentials in texts, source code and configuration.

Fixed patterns catch access keys, long hexadecimal strings and assignments to the
usual names.  On top of that, ``name = value`` pairs are read the way code and
configuration files write them: quoted or bare values, joined strings, and names
that stand for constants set elsewhere in the same text.  A literal counts as a
secret when the name it ends up under is sensitive enough for how random it looks.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Kinds in the order that spans at the same place are listed.
KINDS = ("assign", "access", "hex", "named")

_ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")

#: How much a part of a name says that its value is secret.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 0.9, "secret": 1.0, "token": 0.9, "apikey": 1.0,
    "privatekey": 1.0, "accesskey": 1.0, "credential": 0.9, "credentials": 0.9, "auth": 0.6, "key": 0.4,
}
#: Parts of names whose values are known not to be secret.
HARMLESS = frozenset({"public", "path", "file", "url", "name", "id", "length", "type", "format", "header", "field"})
LEAST_SCORE = 0.6
LEAST_LENGTH = 8

_PAIR = re.compile(
    r"""(?a)(?<![\w.$-])["']?([A-Za-z_$][\w.$-]*)["']?\]?[ \t]*(?::=|=>|[:=](?!=))[ \t]*(?=["'\w$+/])""")
_LITERAL = re.compile(r"""(?a)"((?:[^"\\\n]|\\.)*)"|'((?:[^'\\\n]|\\.)*)'|([\w$./+=-]+)""")
_JOIN = re.compile(r"[ \t]*[+.][ \t]*(?=[\"'])")
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+")


class Pair(NamedTuple):
    name: str
    value: str
    start: int
    end: int
    quoted: bool


def pairs(text: str) -> list[Pair]:
    """All ``name = value`` pairs of a text, with the span of each value.

    Strings joined by ``+`` or ``.`` are one value.
    """
    found = []
    for m in _PAIR.finditer(text):
        at, value, quoted = m.end(), "", False
        start = end = None
        while piece := _LITERAL.match(text, at):
            group = piece.lastindex or 3
            quoted = quoted or group < 3
            start = piece.start(group) if start is None else start
            value, end = value + piece.group(group), piece.end(group)
            joined = _JOIN.match(text, piece.end()) if group < 3 else None
            if not joined:
                break
            at = joined.end()
        if end is not None and value:
            found.append(Pair(m.group(1), value, start, end, quoted))
    return found


def sensitivity(name: str) -> float:
    """From 0 to 1: how surely a variable of this name holds a secret."""
    parts = [p.lower() for p in _PARTS.findall(name)]
    if not parts or HARMLESS & set(parts[-1:]) or "public" in parts:
        return 0.0
    return max(SENSITIVE.get(p, 0.0) for p in parts + [a + b for a, b in zip(parts, parts[1:])])


def randomness(value: str) -> float:
    """From 0 to 1: entropy of the characters against that of 16 evenly used ones."""
    n = len(value)
    return min(1.0, -sum(c / n * math.log2(c / n) for c in Counter(value).values()) / 4)


def named_secrets(text: str) -> list[tuple[int, int]]:
    """Spans of literals that end up under a sensitive name, through constants if need be."""
    found = pairs(text)
    literals = {p.name: p for p in found if p.quoted}
    spans = set()
    for pair in found:
        source, seen = pair, set()
        while not source.quoted and source.value in literals and source.value not in seen:
            seen.add(source.value)
            source = literals[source.value]
        if (len(source.value) >= LEAST_LENGTH and not re.search(r"\s", source.value)
                and (source.quoted or re.search(r"[0-9]", source.value))
                and sensitivity(pair.name) * (0.5 + randomness(source.value) / 2) >= LEAST_SCORE):
            spans.add((source.start, source.end))
    return sorted(spans)


def find_secrets(text: str | None) -> list[tuple[int, int, str]]:
    """All secrets of a text as (start, end, kind), by start and then kind; null has none.

    Positions count characters; an end is the position after the last one.
    """
    if not text:
        return []
    spans = [(*m.span(), "hex") for m in _HEX.finditer(text)]
    if "AKIA" in text:
        spans += [(*m.span(), "access") for m in _ACCESS.finditer(text) if m.end() - m.start() >= 18]
    if "=" in text or ":" in text:
        lower = text.lower()
        if any(word in lower for word in _ASSIGN_WORDS):
            spans += [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
        if any(word in lower for word in ("pass", "pwd", "secret", "token", "key", "credential", "auth")):
            spans += [(*span, "named") for span in named_secrets(text)]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def secrets_of(text: Column) -> Column:
    """All secrets of a text: an array of (start, end, kind)."""

    @F.arrow_udf("array<struct<start: int, end: int, kind: string>>")
    def find(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))
        return pa.array([[dict(zip(("start", "end", "kind"), s)) for s in find_secrets(text.as_py())] for text in texts], kind)

    return find(text)


def redact(text: Column, mark: str = "[secret]") -> Column:
    """The text with every secret replaced by ``mark``; overlapping ones become one mark."""

    @F.arrow_udf("string")
    def clean(texts: pa.Array) -> pa.Array:
        out = []
        for value in texts:
            whole, parts, at = value.as_py(), [], 0
            for start, end, _ in find_secrets(whole):
                if start >= at:
                    parts += [whole[at:start], mark]
                at = max(at, end)
            out.append(whole if whole is None else "".join(parts) + whole[at:])
        return pa.array(out, pa.string())

    return clean(text)
