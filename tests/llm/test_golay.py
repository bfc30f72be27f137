"""Fingerprints and their groups against plain versions."""

from __future__ import annotations

import os
import re

import numpy as np
import pandas as pd
import xxhash

from berth.llm import golay
from tests.conftest import tables_dir


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def grouped(values):
    """The smallest place that links lead to, for each place."""
    values = np.array(values, np.uint64)
    group = np.arange(len(values))
    near = [np.flatnonzero(np.bitwise_count(values ^ value) <= 2) for value in values]
    while True:
        after = np.array([group[own].min() for own in near])
        if (after == group).all():
            return group.tolist()
        group = after


def test_golay_code_is_perfect():
    codes = golay.codeword(np.arange(1 << 23))
    assert (np.bincount(codes) == 1 << 11).all() and len(np.unique(codes)) == 1 << 12


def test_documents_equal_all_pairs(spark):
    documents = pd.read_parquet(os.path.join(tables_dir("sf0.01"), "documents.parquet")).sort_values("doc_id")
    found = golay.near_duplicate_documents(spark, tables_dir("sf0.01")).toPandas().sort_values("doc_id")
    fingerprints = [plain_fingerprint(text) for text in documents.text]
    assert found.fingerprint.tolist() == [f"{value:016x}" for value in fingerprints]
    ids = documents.doc_id.tolist()
    assert found.component_id.tolist() == [ids[group] for group in grouped(fingerprints)]


def test_crowded_and_sparse_fingerprints_equal_all_pairs(spark):
    draw = np.random.default_rng(3)
    flipped = lambda value, bits: value ^ sum(1 << int(bit) for bit in bits)
    values = {int(value) for value in draw.integers(0, 1 << 63, 200)}
    for value in sorted(values)[:40]:
        values |= {flipped(value, draw.choice(64, size, replace=False)) for size in (1, 2, 3, 4)}
    centre = sorted(values)[100]
    values |= {flipped(centre, draw.choice(64, size, replace=False)) for size in (2, 3, 4, 5) for _ in range(300)}
    values = sorted(values)
    given = spark.createDataFrame([(int(np.uint64(value).astype(np.int64)),) for value in values], "node long")
    links = golay.near_links(given).collect()
    assert len(links) < 40 * len(values)
    place = {int(np.uint64(value).astype(np.int64)): i for i, value in enumerate(values)}
    group = list(range(len(values)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for a, b in links:
        assert ((a ^ b) % (1 << 64)).bit_count() <= 4
        group[max(top(place[a]), top(place[b]))] = min(top(place[a]), top(place[b]))
    assert [top(i) for i in group] == grouped(values)


def test_odd_and_empty_tables(spark):
    # Made up for the test.
    rows = [(5, None), (4, ""), (None, " \n"), (7, "Two Words"), (8, "two  words"), (None, "two\twords"), (9, "word " * 200_000), (None, "only here"), (9, "word " * 200_000)]
    given = spark.createDataFrame([(*row, 1, "x") for row in rows], "doc_id long, text string, node long, fingerprint string")
    found = sorted(((r.doc_id, r.component_id, r.fingerprint) for r in golay.near_duplicates(given).collect()), key=str)
    named = {None: None, 4: 4, 5: 4, 7: 7, 8: 7, 9: 9}
    assert len(found) == len(rows)
    assert all(component == named[i] for i, component, _ in found if i is not None)
    assert {f for i, _, f in found if i in (4, 5)} == {"0" * 16}
    assert golay.near_duplicates(given.limit(0)).count() == 0
