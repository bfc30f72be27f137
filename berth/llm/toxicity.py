"""Toxicity of whole texts, from a lexicon learned on labelled documents.

Words that mark toxic documents form a trie. A Levenshtein automaton walks it together with
each word of a text, so misspelled terms are found too. Every find is weighed by the words
around it: anywhere inside quotation marks or near a verb of saying it counts as quoted, next
to an address such as "you" as direct. A logistic regression over these counts gives the score.

The lexicon and the regression are fitted on a sample of labelled documents, bounded by
``per_label``; every text is scored whole. A word enters the lexicon by a significance test,
however few texts hold it, and the lexicon has no size limit of its own.

Odd input: a null, empty or wordless text has no find and gets the score of a text without
any. Without toxic examples no text scores above 0.5. Conflicting labels of one document
are each an example.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from berth.llm.language import fold
from berth.llm.support import Memory, keep, table

WORD = re.compile(r"[^\W_]+")
SAYING = frozenset("said says wrote called quote quoted word term dit dijo sagte schrieb".split())
ADDRESS = frozenset("you your youre u du dich ihr tu vous toi te usted".split())
#: A quotation ends in its own line; a single mark inside a word is an apostrophe.
QUOTATION = re.compile(
    r"""\"[^"\n]*+"|“[^“”\n]*+”|„[^“”\n]*+[“”]|«[^«»\n]*+»|(?<!\w)['‘](?:[^'’\n]|(?<=\w)['’](?=\w))*+['’](?!\w)"""
)
WINDOW = 4
FEATURES = 4


class Lexicon:
    """Terms in a trie, searched by all words within a few edits of a term.

    The automaton's state is the set of trie nodes reached with the fewest edits for each.
    States and their steps are remembered, so a word costs one lookup per letter, and most
    words are given up after a few letters.
    """

    def __init__(self, terms: Iterable[str], letters_per_edit: int = 5):
        self.children: list[dict[str, int]] = [{}]
        self.term: list[str | None] = [None]
        self.allowed: list[int] = [0]
        for term in sorted(terms):
            node, edits = 0, min(2, len(term) // letters_per_edit)
            for letter in term:
                self.allowed[node] = max(self.allowed[node], edits)
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.term.append(None)
                    self.allowed.append(0)
                node = self.children[node][letter]
            self.term[node], self.allowed[node] = term, max(self.allowed[node], edits)
        self.edits = {term: min(2, len(term) // letters_per_edit) for term in terms}
        self.start = self._skip_letters({0: 0})
        self.steps: dict[tuple[frozenset, str], frozenset] = {}

    def _skip_letters(self, nodes: dict[int, int]) -> frozenset:
        """Add the nodes reached by leaving out letters of a term."""
        waiting = list(nodes.items())
        while waiting:
            node, edits = waiting.pop()
            for child in self.children[node].values():
                if edits + 1 <= self.allowed[child] and edits + 1 < nodes.get(child, 9):
                    nodes[child] = edits + 1
                    waiting.append((child, edits + 1))
        return frozenset(nodes.items())

    def _step(self, state: frozenset, letter: str) -> frozenset:
        after: dict[int, int] = {}
        for node, edits in state:
            moves = [(node, edits + 1)]  # an added letter
            moves += [(child, edits + (there != letter)) for there, child in self.children[node].items()]
            for to, cost in moves:
                if cost <= self.allowed[to] and cost < after.get(to, 9):
                    after[to] = cost
        return self._skip_letters(after)

    def nearest(self, word: str) -> tuple[str, int] | None:
        """The closest term within its allowed edits, and the edits; ties by the alphabet."""
        state = self.start
        for letter in word:
            following = self.steps.get((state, letter))
            if following is None:
                if len(self.steps) > 200_000:
                    self.steps.clear()
                following = self.steps[state, letter] = self._step(state, letter)
            state = following
            if not state:
                return None
        ends = [(edits, self.term[node]) for node, edits in state if self.term[node] and edits <= self.edits[self.term[node]]]
        return min(ends)[::-1] if ends else None


@dataclass
class ToxicityModel:
    terms: list[str]
    usual: frozenset[str] = frozenset()
    weights: np.ndarray = field(default_factory=lambda: np.zeros(FEATURES + 1))

    def __post_init__(self) -> None:
        lexicon = Lexicon(self.terms)
        self.find = Memory(lambda word: None if word in self.usual else lexicon.nearest(word))

    def __reduce__(self):
        return ToxicityModel, (self.terms, self.usual, self.weights)

    def features(self, text: str | None) -> np.ndarray:
        """Finds used directly, as spelled and misspelled; finds quoted; finds addressed."""
        counts = np.zeros(FEATURES)
        text = (text or "").lower()
        words = WORD.findall(text)
        found = {word for word in set(words) if self.find[word]}
        if not found:
            return counts
        starts = [match.start() for match in WORD.finditer(text)]
        quotations = [match.span() for match in QUOTATION.finditer(text)]
        for i, word in enumerate(words):
            if word in found:
                around = words[max(0, i - WINDOW) : i + WINDOW + 1]
                before = bisect_right(quotations, (starts[i], 0)) - 1
                marked = before >= 0 and starts[i] < quotations[before][1]
                if marked or not SAYING.isdisjoint(around):
                    counts[2] += 1
                else:
                    counts[1 if self.find[word][1] else 0] += 1
                    counts[3] += not ADDRESS.isdisjoint(around)
        return np.log1p(counts)

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-(self.features(text) @ self.weights[:-1] + self.weights[-1]))))


def sample_labels(labels: DataFrame, per_label: int) -> DataFrame:
    """About ``per_label`` documents with each label, chosen by a hash of their id."""
    labels = labels.select("doc_id", "toxic").where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
    sizes = dict(labels.groupBy("toxic").count().collect())
    draw = F.pmod(F.xxhash64("doc_id", F.lit("toxicity")), F.lit(1_000_000)) / 1_000_000
    share = F.when(F.col("toxic") == 1, per_label / sizes.get(1, 1)).otherwise(per_label / sizes.get(0, 1))
    return labels.where(draw < share).distinct()


def _passages(text):
    """Each distinct word of the text column, with the words around its first occurrence."""

    def found(text: str) -> list[dict[str, str]]:
        words = WORD.findall(text.lower())
        first = {word: i for i, word in reversed(list(enumerate(words)))}
        return [{"word": word, "passage": " ".join(words[max(0, i - WINDOW) : i + WINDOW + 1])} for word, i in first.items()]

    @F.pandas_udf("array<struct<word: string, passage: string>>")
    def passages(texts: pd.Series) -> pd.Series:
        return texts.map(found)

    return passages(text)


def learn_terms(examples: DataFrame, least_texts: int = 5, least_odds: float = 20.0, least_evidence: float = 25.0) -> list[str]:
    """Words far likelier in toxic than in other texts, and not by chance.

    The evidence is the likelihood ratio statistic of the word's counts against one rate for
    all texts; 25 leaves less than one chance find in a million words. Texts that share the
    passage around a word count once for it, so copies of one text prove nothing.
    """
    toxic = F.sum("toxic")
    totals = examples.agg(toxic, F.count("*")).first()
    positive, negative = totals[0] or 0, (totals[1] or 0) - (totals[0] or 0)
    words = examples.select("toxic", F.explode(_passages("text")).alias("found")).select("toxic", "found.*").where(F.length("word") >= 3)
    counts = words.distinct().groupBy("word").agg(toxic.alias("t"), (F.count("*") - toxic).alias("c"))
    odds = (F.col("t") / max(positive, 1)) / ((F.col("c") + 0.5) / max(negative, 1))

    def surprise(count, texts: int):
        expected = (F.col("t") + F.col("c")) * (max(texts, 1) / max(positive + negative, 1))
        return F.when(count > 0, 2 * count * F.log(count / expected)).otherwise(0.0)

    evidence = surprise(F.col("t"), positive) + surprise(F.col("c"), negative)
    marked = counts.where((F.col("t") >= least_texts) & (odds >= least_odds) & (evidence >= least_evidence))
    return sorted(row["word"] for row in marked.select("word").collect())


def _misspelled(text, terms: list[str]):
    model = ToxicityModel(terms)

    @F.pandas_udf("array<string>")
    def near(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: [w for w in set(WORD.findall(text.lower())) if (model.find[w] or ("", 0))[1]])

    return near(text)


def fit(examples: DataFrame) -> ToxicityModel:
    """Learn from the columns ``text`` and ``toxic`` (0 or 1) of a bounded set of examples.

    One half of the texts gives the lexicon, the other half the regression, which so sees
    the finds as they are in texts the lexicon was not learned from.
    """
    halved = keep(examples.select("text", "toxic", (F.pmod(F.xxhash64("text"), F.lit(2)) == 0).alias("for_terms")), "toxicity-examples")
    for_terms = halved.where("for_terms")
    terms = learn_terms(for_terms)
    # Words near a term that ordinary texts use are words of their own, not misspellings.
    plain = for_terms.where("toxic = 0").select(F.explode(_misspelled("text", terms)).alias("word")).distinct()
    model = ToxicityModel(terms, frozenset(row["word"] for row in plain.collect()))

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(model.features)

    rows = halved.where("not for_terms").groupBy(features("text").alias("x"), "toxic").count().collect()
    if rows:
        rows.sort()
        model.weights = fit_logistic(np.array([row["x"] for row in rows]), np.array([row["toxic"] for row in rows]), np.array([row["count"] for row in rows]))
    else:
        model.weights[-1] = -1.0
    return model


def fit_logistic(x: np.ndarray, y: np.ndarray, times: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Newton steps for a ridge-penalised logistic regression; the last weight is the intercept."""
    x = np.column_stack([x, np.ones(len(x))])
    weights, penalty = np.zeros(x.shape[1]), np.diag([ridge] * (x.shape[1] - 1) + [1e-3])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (times * (chance - y)) + penalty @ weights
        curve = (x * (times * chance * (1 - chance))[:, None]).T @ x + penalty
        step = np.linalg.solve(curve, slope)
        weights = weights - step / max(1.0, np.abs(step).max() / 3)
    return weights


def score(text, model: ToxicityModel):
    """A column with the score of the text column, from 0 to 1."""

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(text) for text in texts], dtype=float)

    return scored(text)


def document_toxicity(spark: SparkSession, tables_dir: str, per_label: int = 5000) -> DataFrame:
    """The toxicity of every document, learned from labels of four fifths of them.

    A document whose id falls into the remaining fifth is marked ``held_out``.
    """
    held_out = F.coalesce(fold("doc_id", 5) == 0, F.lit(False))
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    sample = sample_labels(table(spark, tables_dir, "labels").where(~held_out), per_label)
    model = fit(documents.where(~held_out & F.col("text").isNotNull()).join(F.broadcast(sample), "doc_id"))
    scored = documents.select("doc_id", held_out.alias("held_out"), score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
