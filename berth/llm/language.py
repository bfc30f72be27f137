"""Language identification from character n-grams.

A text is lower-cased, everything but letters becomes a space, and its runs of one to
three characters are counted in hashed buckets. The TF-IDF weighted counts feed a sparse
multinomial logistic regression trained by follow-the-regularised-leader steps with an
elastic-net penalty; a temperature fitted on texts set aside calibrates its probabilities.

Document frequencies come from every learning row. The regression itself is fitted on a
sample of distinct texts, bounded by ``texts_per_language``.

Odd input: a text that is null or has no letter is ``und`` with score 0, and so is every
text when there is nothing to learn from. Rows without a language are not learned from.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from berth.llm.support import mix, release_held, table

UNDETERMINED = "und"
BUCKETS = 1 << 16
#: Odd numbers; the upper half of a sum of products with them is an n-gram's bucket.
MULTIPLIERS = (mix(np.arange(1, 7, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.array([chr(point).isalpha() for point in range(sys.maxunicode + 1)])


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of the text's 1- to 3-grams, and how often each occurs."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[points]
    # Other characters become spaces, and of several in a row the first one stays.
    points = np.where(letter, points, np.uint32(ord(" ")))[np.append(True, letter[1:] | letter[:-1])]
    a, b, c, d, e, f = MULTIPLIERS
    grams = np.concatenate([points * a, points[:-1] * b + points[1:] * c, points[:-2] * d + points[1:-1] * e + points[2:] * f])
    buckets = np.sort((grams >> np.uint32(16)).astype(np.uint16), kind="stable")
    first = np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1]))
    return buckets[first].astype(np.int64), np.diff(np.append(first, len(buckets)))


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


@dataclass
class LanguageModel:
    """Weights by bucket and language; the last weight row is the intercept."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def features(self, found: np.ndarray, counts: np.ndarray) -> np.ndarray:
        values = (1 + np.log(counts)) * self.idf[found]
        return values / (np.linalg.norm(values) or 1.0)

    def probabilities(self, found: np.ndarray, counts: np.ndarray) -> np.ndarray:
        logits = self.features(found, counts) @ self.weights[found] + self.weights[-1]
        return softmax(logits / self.temperature)

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.languages or not has_letter(text):
            return UNDETERMINED, 0.0
        chances = self.probabilities(*ngram_counts(text))
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def _bucket_frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For one partition: in how many texts each bucket occurs."""
    release_held()
    totals = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for text in batch["text"]:
            totals[ngram_counts(text)[0]] += 1
    found = np.flatnonzero(totals)
    yield pd.DataFrame({"bucket": found, "texts": totals[found]})


def document_frequencies(texts: DataFrame) -> np.ndarray:
    """In how many of all ``texts`` each bucket occurs (as many numbers as buckets)."""
    sums = (
        texts.mapInPandas(_bucket_frequencies, "bucket long, texts long")
        .groupBy("bucket")
        .agg(F.sum("texts").alias("texts"))
        .toPandas()
    )
    totals = np.zeros(BUCKETS)
    totals[sums["bucket"].to_numpy(np.int64)] = sums["texts"].to_numpy(float)
    return totals


def _ngrams_of(text):
    """A column struct(found, counts) of the text column's buckets."""

    @F.pandas_udf("struct<found: array<int>, counts: array<int>>")
    def counted(texts: pd.Series) -> pd.DataFrame:
        pairs = [ngram_counts(text) for text in texts]
        return pd.DataFrame({"found": [a.astype(np.int32) for a, _ in pairs], "counts": [b.astype(np.int32) for _, b in pairs]})

    return counted(text)


def sample_texts(labelled: DataFrame, texts_per_language: int) -> DataFrame:
    """About ``texts_per_language`` distinct texts of each language, chosen by their hash."""
    sizes = {row["lang"]: row["n"] for row in labelled.groupBy("lang").agg(F.approx_count_distinct("text").alias("n")).collect()}
    if not sizes:
        return labelled.limit(0)
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, texts_per_language / max(n, 1)))])
    draw = F.pmod(F.xxhash64("text", F.lit("sample")), F.lit(1_000_000)) / 1_000_000
    return labelled.where(draw < share[F.col("lang")]).dropDuplicates(["lang", "text"])


def fit_weights(rows: list[tuple[np.ndarray, np.ndarray, int]], languages: int, seed: int, epochs: int, l1: float, l2: float, rate: float = 0.5) -> np.ndarray:
    """Follow-the-regularised-leader: one softmax step per text, sparse by the L1 penalty."""
    z, n = np.zeros((BUCKETS + 1, languages)), np.zeros((BUCKETS + 1, languages))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((1 + np.sqrt(n)) / rate + l2))

    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for place in order.permutation(len(rows)):
            found, values, label = rows[place]
            found, values = np.append(found, BUCKETS), np.append(values, 1.0)
            old_z, old_n = z[found], n[found]
            now = weights(old_z, old_n)
            error = softmax(values @ now)
            error[label] -= 1
            gradient = values[:, None] * error
            new_n = old_n + gradient**2
            z[found] = old_z + gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / rate * now
            n[found] = new_n
    return weights(z, n)


def fit(labelled: DataFrame, texts_per_language: int = 400, epochs: int = 3, l1: float = 0.02, l2: float = 0.1, seed: int = 7) -> LanguageModel:
    """Learn from the columns ``text`` and ``lang`` of ``labelled``."""
    labelled = labelled.select("text", "lang").where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sample = sample_texts(labelled, texts_per_language).select("lang", _ngrams_of("text").alias("grams"), F.xxhash64("text").alias("key"))
    rows = sorted(sample.collect(), key=lambda row: (row["lang"], row["key"]))
    languages = sorted({row["lang"] for row in rows})
    frequencies = document_frequencies(labelled.select("text")) if rows else np.zeros(BUCKETS)
    total = frequencies.max(initial=0.0)  # the space around words is in every text
    model = LanguageModel(languages, np.log((1 + total) / (1 + frequencies)) + 1, np.zeros((BUCKETS + 1, len(languages))))
    counted = [(np.asarray(r["grams"]["found"]), np.asarray(r["grams"]["counts"]), languages.index(r["lang"])) for r in rows]
    ready = [(found, model.features(found, counts), label) for found, counts, label in counted]
    aside = ready[::5] if len(ready) >= 50 else ready
    model.weights = fit_weights([r for i, r in enumerate(ready) if i % 5 or aside is ready], len(languages), seed, epochs, l1, l2)
    if ready:
        logits = np.array([values @ model.weights[found] + model.weights[-1] for found, values, _ in aside])
        model.temperature = calibrate(logits, np.array([label for *_, label in aside]))
    return model


def calibrate(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which the set-aside labels are likeliest."""
    temperatures = np.geomspace(0.1, 10, 121)
    chances = [softmax(logits / t)[np.arange(len(labels)), labels] for t in temperatures]
    return float(temperatures[np.argmax([np.log(c + 1e-12).mean() for c in chances])])


def predict(text, model: LanguageModel):
    """A column struct(lang_pred, score) for the text column."""

    @F.pandas_udf("struct<lang_pred: string, score: double>")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(text) for text in texts], columns=["lang_pred", "score"])

    return predicted(text)


def fold(column: str, folds: int):
    """The remainder that decides whether a document is learned from or held out."""
    return F.pmod(F.crc32(F.col(column).cast("string")), F.lit(folds))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them.

    A document whose id falls into the remaining third is marked ``held_out``: comparing
    its ``lang_pred`` with its ``lang`` measures the model.
    """
    documents = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    documents = documents.withColumn("held_out", F.coalesce(fold("doc_id", 3) == 1, F.lit(False)))
    model = fit(documents.where(~F.col("held_out")))
    return documents.select("doc_id", "held_out", predict("text", model).alias("found")).select("doc_id", "held_out", "found.lang_pred", "found.score")
