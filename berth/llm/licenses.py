"""Licenses in whole texts, by patience alignment with known wordings.

A wording is looked for wherever the text has one of its rarer words. There, text and
wording are aligned: words that occur once in both are anchors, the longest increasing run
of anchors is kept, and the gaps between them are aligned in the same way. The share of the
wording's words that are matched is its coverage.

Licenses of one family differ in a word or a number only. The version is read from the text,
and a wording does not stand where such a word is missing or added: "CC BY-NC 4.0" is no
"CC BY 4.0", and the Lesser General Public License is not the General one.

Odd input: null and empty texts have no license. A text may have several, each listed with
its place; where two wordings claim the same words, the better covered one stays, then the
one with more words. Repeated rows are scanned one by one.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from itertools import product

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from berth.llm.support import table

WORD = re.compile(r"[a-z0-9]+(?:\.[0-9]+)*")

#: A version number, which is aligned with any other; "2" and "v2.0" are the same version.
VERSION = re.compile(r"v?(\d{1,2})(?:\.(\d{1,2}))?(?:\.0)*")
ANY_VERSION = "#"

#: The parts of Creative Commons licenses, with their spellings in full.
CREATIVE_COMMONS = {"NC": ("NonCommercial", "Non-Commercial"), "ND": ("NoDerivatives", "NoDerivs", "No Derivative Works"), "SA": ("ShareAlike", "Share Alike")}
GNU = {"GPL": "GNU General", "LGPL": "GNU Lesser General", "AGPL": "GNU Affero General"}


def _creative_commons() -> list[tuple[str, str]]:
    wordings = []
    for parts in ((), ("SA",), ("NC",), ("ND",), ("NC", "SA"), ("NC", "ND")):
        code = "-".join(("BY", *parts))
        wordings.append((f"CC-{code}-{{}}", f"Licensed under CC {code} 4.0"))
        for names in product(*[CREATIVE_COMMONS[part] for part in parts]):
            full = "-".join(("Attribution", *names))
            wordings.append((f"CC-{code}-{{}}", f"This work is licensed under a Creative Commons {full} 4.0 International License"))
    return wordings


def _gnu() -> list[tuple[str, str]]:
    wordings = []
    for code, name in [*GNU.items(), ("LGPL", "GNU Library General")]:
        free = f"This program is free software: you can redistribute it and/or modify it under the terms of the {name} Public License"
        wordings += [
            (f"{code}-{{}}", f"This work is licensed under the {name} Public License, version 3"),
            (f"{code}-{{}}", f"{free} as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"),
            (f"{code}-{{}}", f"{free} version 2 as published by the Free Software Foundation"),
        ]
    return wordings


#: Wordings by license identifier: the notices that stand in files, and short permissions.
#: The text's version takes the place of the braces.
WORDINGS = [
    ("Apache-{}", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), "
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
        "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies",
    ),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("MPL-{}", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    *_gnu(),
    *_creative_commons(),
]
COVERAGE = 0.85
#: Words that say little about a license; the others lead to the places to align.
COMMON = frozenset("a all and any are at be by can do following for free from in is it may met not of or or person software subject terms that the this to under use with work you".split())
#: Words that tell the licenses of a family apart.
TELLING = frozenset("nc nd sa noncommercial commercial noderivatives noderivs derivative sharealike alike lesser affero".split())


def aligned_form(word: str) -> str:
    return ANY_VERSION if VERSION.fullmatch(word) else word


def patience(text: list[str], wording: list[str]) -> list[tuple[int, int]]:
    """Matched places (in the text, in the wording), both increasing."""
    matched, waiting = [], [(0, len(text), 0, len(wording))]
    while waiting:
        t0, t1, w0, w1 = waiting.pop()
        head = 0
        while t0 < t1 and w0 < w1 and text[t0] == wording[w0]:
            matched.append((t0, w0))
            t0, w0, head = t0 + 1, w0 + 1, head + 1
        while t0 < t1 and w0 < w1 and text[t1 - 1] == wording[w1 - 1]:
            t1, w1 = t1 - 1, w1 - 1
            matched.append((t1, w1))
        if t0 == t1 or w0 == w1:
            continue
        in_text, in_wording = Counter(text[t0:t1]), Counter(wording[w0:w1])
        at = {word: i for i, word in enumerate(wording[w0:w1], w0) if in_wording[word] == 1}
        anchors = longest_increasing([(i, at[word]) for i, word in enumerate(text[t0:t1], t0) if in_text[word] == 1 and word in at])
        if anchors:
            matched += anchors
            edges = [(t0 - 1, w0 - 1), *anchors, (t1, w1)]
            waiting += [(a + 1, c, b + 1, d) for (a, b), (c, d) in zip(edges, edges[1:])]
    return sorted(matched)


def longest_increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of ``pairs`` whose second places increase, by patience sorting."""
    tops: list[int] = []
    piles: list[int] = []
    below: list[int | None] = []
    for i, (_, place) in enumerate(pairs):
        pile = bisect_left(tops, place)
        below.append(piles[pile - 1] if pile else None)
        tops[pile : pile + 1], piles[pile : pile + 1] = [place], [i]
    run, i = [], piles[-1] if piles else None
    while i is not None:
        run.append(pairs[i])
        i = below[i]
    return run[::-1]


class Wording:
    def __init__(self, license_id: str, text: str):
        self.license_id, self.words = license_id, [aligned_form(word) for word in WORD.findall(text.lower())]
        self.version = self.words.index(ANY_VERSION) if "{}" in license_id else None
        self.needed = {i for i, word in enumerate(self.words) if word in TELLING or i == self.version}
        # So many of the rarer words that a text with enough coverage has one of them.
        lost = int(len(self.words) * (1 - COVERAGE)) + 1
        counts = Counter(self.words)
        rare = sorted(counts, key=lambda word: (word in COMMON, -len(word), word))
        self.leads: dict[str, list[int]] = {}
        for word in rare:
            if sum(map(len, self.leads.values())) < lost:
                self.leads[word] = [i for i, other in enumerate(self.words) if other == word]

    def stands(self, matched: list[tuple[int, int]], words: list[str]) -> bool:
        """Whether enough is matched, and every word that tells this license from its family."""
        if len(matched) < COVERAGE * len(self.words) or not self.needed <= {place for _, place in matched}:
            return False
        own = {at for at, _ in matched}
        return self.version is None or not any(words[at] in TELLING and at not in own for at in range(matched[0][0], matched[-1][0]))

    def find(self, words: list[str], places: dict[str, list[int]]) -> list[tuple[int, int, int, int | None]]:
        """(matched words, first word, last word, version's word) of every place where the wording stands."""
        size, found, seen = len(self.words), [], -1
        starts = sorted({at - place for word, own in self.leads.items() for at in places.get(word, ()) for place in own})
        slack = max(2, size // 5)
        for start in starts:
            if start <= seen:
                continue
            low = max(0, start - slack, found[-1][2] + 1 if found else 0)
            near = words[low : start + size + slack]
            matched = patience(near, self.words)
            if self.stands(matched, near):
                version = next((low + at for at, place in matched if place == self.version), None)
                found.append((len(matched), low + matched[0][0], low + matched[-1][0], version))
                seen = low + matched[-1][0]
        return found

    def named(self, version: str | None) -> str:
        """The identifier, with the version as the text has it."""
        if version is None:
            return self.license_id
        major, minor = VERSION.fullmatch(version).groups()
        return self.license_id.format(f"{major}.{minor or 0}")


KNOWN = [Wording(*wording) for wording in WORDINGS]
LEADS = frozenset(word for wording in KNOWN for word in wording.leads)


def find_licenses(text: str | None) -> list[dict]:
    """Every license wording in the text, by its place in code points."""
    lowered = (text or "").lower()
    if not LEAD_PATTERN.search(lowered):
        return []
    spans = [match.span() for match in WORD.finditer(lowered)]
    words = [aligned_form(lowered[a:b]) for a, b in spans]
    places: dict[str, list[int]] = {}
    for i, word in enumerate(words):
        if word in LEADS:
            places.setdefault(word, []).append(i)
    claims = []
    for known in KNOWN:
        for matched, first, last, version in known.find(words, places):
            name = known.named(None if version is None else lowered[slice(*spans[version])])
            claims.append((matched / len(known.words), matched, name, first, last))
    kept: list[tuple] = []
    for claim in sorted(claims, key=lambda c: (-c[0], -c[1], c[2], c[3])):
        if all(claim[4] < other[3] or claim[3] > other[4] for other in kept):
            kept.append(claim)
    found = [{"license": c[2], "start": spans[c[3]][0], "end": spans[c[4]][1], "coverage": c[0]} for c in kept]
    return sorted(found, key=lambda f: f["start"])


LEAD_PATTERN = re.compile("|".join(sorted(map(re.escape, LEADS))))


def licenses(text):
    """A column array<struct(license, start, end, coverage)> of the text column."""

    @F.pandas_udf("array<struct<license: string, start: int, end: int, coverage: double>>")
    def found(texts: pd.Series) -> pd.Series:
        return texts.map(find_licenses)

    return found(text)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row for every license wording in every document."""
    documents = table(spark, tables_dir, "documents")
    return documents.select("doc_id", F.explode(licenses("text")).alias("found")).select("doc_id", "found.*")
