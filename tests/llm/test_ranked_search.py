"""Ranked search against scoring every document for every question."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from berth.llm import ranked_search
from tests.conftest import tables_dir

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERMS.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def scored(documents, questions, k=10):
    """(item, rank, document, score) of the k best by the plain sums."""
    counts = [(i, Counter(terms(text))) for i, text in documents]
    counts = [(i, own, sum(own.values())) for i, own in counts if own]
    texts, total = len(counts), sum(size for *_, size in counts)
    holders = Counter(term for _, own, _ in counts for term in own)
    ranked = []
    for item, text in questions:
        asked = {term: math.floor(1000 * math.log((2 * texts + 2) / (2 * holders[term] + 1))) for term in set(terms(text)) & holders.keys()}
        found = []
        for i, own, size in counts:
            damp = 100 - 90 + (90 * size * texts) // total
            score = sum(w * (1_000_000_000 * own[t] // (1000 * own[t] + 8 * damp)) for t, w in asked.items() if t in own)
            found += [(-score, i is None, i or 0)] if score > 0 else []
        ranked += [(item, rank, None if unnamed else i, -score) for rank, (score, unnamed, i) in enumerate(sorted(found)[:k], 1)]
    return sorted(ranked, key=str)


def test_benchmark_results_equal_plain_scores(spark):
    folder = tables_dir("sf0.01")
    documents, questions = (pd.read_parquet(os.path.join(folder, f"{name}.parquet")) for name in ("documents", "benchmark"))
    expected = scored(zip(documents.doc_id, documents.text), zip(questions.item_id, questions.text))
    found = sorted(map(tuple, ranked_search.documents_for_benchmark(spark, folder).collect()), key=str)
    assert found == expected and len(found) == 400


def test_odd_texts_shares_and_ties(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "SHARE_TERMS", 40)
    monkeypatch.setattr(ranked_search, "BLOCK_QUESTIONS", 2)
    # Made up for the test: ties, nulls, other spaces, repeats, one long text.
    documents = [(i, f"common words number {i % 5} and Été{i % 3} {'again ' * (i % 4)}") for i in range(60)]
    documents += [(None, "common été1"), (70, None), (71, ""), (72, "?!"), (73, "a b common"), (74, "common " * 5000), (0, documents[0][1])]
    questions = [(1, "Common Été1, again!"), (1, "common"), (2, None), (3, "nowhere"), (None, "number 3 a b"), (5, "?")]
    given = spark.createDataFrame([(*row, "x") for row in documents], "doc_id int, text string, terms string")
    asked = spark.createDataFrame([(*row, "x") for row in questions], "item_id long, text string, score string")
    found = sorted(map(tuple, ranked_search.search(given, asked).collect()), key=str)
    assert found == scored(documents, questions)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, item_id long, text string")
    one = spark.createDataFrame([(1, 1, "word")], none.schema)
    assert [ranked_search.search(a, b).count() for a, b in ((none, none), (none, one), (one, none))] == [0, 0, 0]


@pytest.mark.parametrize("seed", range(20))
def test_best_positions_keep_every_tie(seed):
    draw = np.random.default_rng(seed)
    held = draw.random((6, 300)) < draw.random((6, 1))
    impact = draw.integers(1, 6, held.shape) * held
    term, doc = np.nonzero(held)
    lists = ranked_search.Lists(term, doc, impact[term, doc], 6, 300)
    for own in ([0, 1, 2], [5], [1, 3, 4, 5]):
        weights = draw.integers(1, 4, len(own))
        scores = weights @ impact[own]
        expected = [i for i in np.lexsort((np.arange(300), -scores))[:10] if scores[i]]
        found, given = lists.best(np.array(own), weights, 10)
        assert found.tolist() == expected and given.tolist() == scores[expected].tolist()
