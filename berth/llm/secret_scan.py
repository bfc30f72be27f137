"""Secrets in source and configuration text.

Three patterns find credentials by their own shape: a value assigned to a telling name,
cloud access keys, and long hexadecimal runs. On top of them, the text is read as source or
configuration: assignments become pairs of a name and a literal, a name assigned from
another name takes over its literal, and a literal is scored by how sensitive the names are
that it reaches. That finds quoted passwords with spaces, keys split off into constants,
and names such as ``db_pwd`` that the patterns do not know.

Odd input: a null text counts as empty; an empty text has no secret. Repeated rows are
scanned one by one.
"""

from __future__ import annotations

import hashlib
import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from berth.llm.support import table

ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_RUN = re.compile(r"[0-9a-f]{24,}")
PATTERN_KINDS = ("assign", "access", "hex")
#: Kinds in the order in which spans with one start are listed.
KINDS = (*PATTERN_KINDS, "literal", "constant")

ASSIGNMENT = re.compile(
    r"""(?<![\w.$-])["']?(?P<name>[A-Za-z_$][\w.$-]{0,99})["']?[ \t]*(?::=|=>|=(?!=)|:(?!:))[ \t]*"""
    r"""(?:"(?P<double>(?:[^"\\\n]|\\.)*+)"|'(?P<single>(?:[^'\\\n]|\\.)*+)'|(?P<bare>[^\s"',;(){}\[\]<>]++)(?=[ \t]*(?:[,;}\r\n]|$)))"""
)
NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|\d+")
#: How strongly a part of a name says that its value is secret.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 0.9, "secret": 0.9, "credential": 0.8, "credentials": 0.8,
    "token": 0.8, "apikey": 0.9, "privatekey": 1.0, "accesskey": 0.8, "signature": 0.5, "auth": 0.5, "salt": 0.5, "key": 0.3,
}
#: Parts that strengthen a weak one next to them, as in ``api_key`` or ``private_key``.
QUALIFIERS = {"api", "private", "access", "client", "master", "encryption", "signing", "session"}
PLACEHOLDER = re.compile(r"(?i)(?:change.?me|example|placeholder|none|null|true|false|x{3,}|\*{3,}|<.*>|\$\{.*\}|your[-_ ].*)")


def sensitivity(name: str) -> float:
    """From 0 to 1: how much a name says that its value is a secret."""
    parts = [part.lower() for part in NAME_PART.findall(name)]
    score = max((SENSITIVE.get(part, 0.0) for part in [*parts, *map("".join, zip(parts, parts[1:]))]), default=0.0)
    return min(1.0, score + 0.5 * (score > 0 and not QUALIFIERS.isdisjoint(parts)))


def literal_score(name: str, literal: str) -> float:
    """A literal's score under a name: lower if it is short, nothing if it is a placeholder."""
    if len(literal) < 4 or PLACEHOLDER.fullmatch(literal):
        return 0.0
    return sensitivity(name) * min(1.0, len(literal) / 8) * (0.5 if literal.isalpha() and literal.islower() else 1.0)


def read_assignments(text: str) -> list[tuple[str, str, int, int, bool]]:
    """(name, value, start, end, quoted) of every assignment, in order."""
    found = []
    for match in ASSIGNMENT.finditer(text):
        kind = match.lastgroup
        found.append((match["name"], match[kind], *match.span(kind), kind != "bare"))
    return found


def named_literals(text: str, least: float = 0.6) -> list[tuple[str, int, int]]:
    """Spans of literals whose names, direct or through other names, are sensitive."""
    if "=" not in text and ":" not in text:
        return []
    held: dict[str, tuple[str, int, int]] = {}
    spans = []
    for name, value, start, end, quoted in read_assignments(text):
        source = None if quoted else held.get(value)
        literal = source or (value, start, end)
        held[name] = literal
        if literal_score(name, literal[0]) >= least and (quoted or source or re.search(r"\d", value)):
            spans.append(("constant" if source else "literal", *literal[1:]))
    return spans


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every finding by start, then in the order of ``KINDS``."""
    text = text or ""
    spans = [("assign", *m.span()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 6]
    spans += [("access", *m.span()) for m in ACCESS_KEY.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX_RUN.finditer(text)]
    return sorted({*spans, *named_literals(text)}, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def redact(text: str | None) -> str | None:
    """The text with every finding replaced by ``<secret>``; overlapping ones become one."""
    if text is None:
        return None
    pieces, at = [], 0
    for _, start, end in find_secrets(text):
        if start >= at:
            pieces += [text[at:start], "<secret>"]
        at = max(at, end)
    return "".join([*pieces, text[at:]])


def secrets(text):
    """A column array<struct(kind, start, end)>: places in code points, the end left out."""

    @F.pandas_udf("array<struct<kind: string, start: int, end: int>>")
    def found(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: [{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(text)])

    return found(text)


def redacted(text):
    """A column with the text column's secrets replaced."""

    @F.pandas_udf("string")
    def cleaned(texts: pd.Series) -> pd.Series:
        return texts.map(redact)

    return cleaned(text)


def _listed(spans):
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: findings of each pattern, a digest of their places, and all findings."""
    scanned = table(spark, tables_dir, "documents").select("doc_id", secrets("text").alias("found"))
    own_shape = F.filter("found", lambda s: s["kind"].isin(*PATTERN_KINDS))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return scanned.select("doc_id", *map(count, PATTERN_KINDS), F.sha2(_listed(own_shape), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))
