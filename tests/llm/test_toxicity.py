"""The misspelling search against plain edit distance, and what makes a term or a quotation."""

from __future__ import annotations

import numpy as np
import pytest

from berth.llm import toxicity

#: Made-up stand-ins for abusive words.
TERMS = ["grobnik", "zorp", "flumwitted", "skrell", "grobnar"]


def distance(one: str, other: str) -> int:
    row = list(range(len(other) + 1))
    for i, a in enumerate(one, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(other, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (a != b))
    return row[-1]


def test_search_equals_edit_distance():
    draw = np.random.default_rng(3)
    lexicon, letters = toxicity.Lexicon(TERMS), list("abefgiklmnoprstuwz")
    found = 0
    for _ in range(3000):
        word = list(draw.choice(TERMS))
        for _ in range(draw.integers(0, 4)):
            at = int(draw.integers(0, len(word) + 1))
            word[at : at + int(draw.integers(0, 2))] = list(draw.choice(letters, int(draw.integers(0, 2))))
        word = "".join(word)
        near = [(distance(word, term), term) for term in TERMS if distance(word, term) <= min(2, len(term) // 5)]
        assert lexicon.nearest(word) == (min(near)[::-1] if near else None), word
        found += bool(near)
    assert 1000 < found < 3000


@pytest.mark.parametrize(
    "text, quoted",
    [
        ('"you are a zorp and a fool", came the reply from the man', True),
        ("he heard «what a great zorp this is» from afar", True),
        ("they shouted 'don't be such a zorp about it' at him", True),
        ("a zorp like that, she wrote to them", True),
        ("you are a zorp and a fool", False),
        ('"fine words" but you are a zorp and not "clever"', False),
        ("it's plain that you're a zorp and that's it", False),
    ],
)
def test_quotation_is_told_from_abuse(text, quoted):
    counts = toxicity.ToxicityModel(["zorp"]).features(text)
    assert (counts[2] > 0, counts[0] > 0) == (quoted, not quoted)


def test_rare_terms_count_and_copies_do_not(spark):
    """Of 3,000 made-up texts, 1% hold a term; a toxic text with a name in it comes 40 times."""
    draw = np.random.default_rng(4)
    plain = [f"w{i}" for i in range(300)]

    def text(*extra: str) -> str:
        words = list(draw.choice(plain, 30))
        for word in extra:
            words.insert(int(draw.integers(0, 30)), word)
        return " ".join(words)

    rows = [(text(), 0) for _ in range(1500)] + [(text(), 1) for _ in range(1430)]
    rows += [(text("skrell"), 1) for _ in range(30)] + [(text("smithson"), 1)] * 40
    examples = spark.createDataFrame(rows, "text string, toxic int")
    assert toxicity.learn_terms(examples) == ["skrell"]
