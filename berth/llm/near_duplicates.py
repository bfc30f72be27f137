"""Near-duplicate documents by ProbMinHash over weighted shingles.

A document is the set of its runs of five words, each weighted by how often it occurs. Every
shingle sends arrivals to random registers at a rate equal to its weight, and a register
keeps the shingle that came first. Two documents agree in a register with the probability
that is their similarity, the probability Jaccard index. A shingle stops sending once it
can no longer be first anywhere, which keeps the work near the number of shingles.

Bands of registers are bucket keys. Documents that share a key are compared exactly, each
with a few others of its bucket (see ``classes``), and the links of ``threshold`` or more
are chained into classes. Equal texts are one item from the start.

Odd input: a null text counts as empty; texts without words are only like equal texts; a
text of fewer than five words is one shingle. A null id is never a class's name unless the
class has no other. Repeated rows are in one class.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from berth.llm.classes import crowded, equal_places, link_classes
from berth.llm.support import GOLDEN, keep, mix, shingle_hashes, table, unused

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BANDS, ROWS = 24, 6
#: Registers of the longer signature that estimates the similarity of two texts of a bucket.
REGISTERS = 512


def weighted_shingles(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The text's distinct shingles and their weights, damped for frequent ones."""
    found, counts = np.unique(shingle_hashes(text.lower(), SHINGLE_WORDS), return_counts=True)
    return found, 1 + np.log(counts)


def signature(shingles: np.ndarray, weights: np.ndarray, registers: int) -> np.ndarray:
    """For each register the shingle that arrives first."""
    first, holder = np.full(registers, np.inf), np.zeros(registers, np.uint64)
    at_once = 2 + 5 * registers // max(1, len(shingles))  # arrivals drawn per shingle and pass, mostly enough for all registers
    clock, drawn = np.zeros(len(shingles)), 0
    while len(shingles):
        number = np.arange(drawn + 1, drawn + at_once + 1, dtype=np.uint64)
        draws = mix(shingles[:, None] + number * GOLDEN)
        gaps = -np.log1p((draws >> np.uint64(11)) * -(2.0**-53)) / weights[:, None]
        times = clock[:, None] + np.cumsum(gaps, axis=1)
        slots = (mix(draws) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first, slots.ravel(), times.ravel())
        shingle, arrival = np.nonzero(times == first[slots])
        holder[slots[shingle, arrival]] = shingles[shingle]
        going = times[:, -1] < first.max()
        shingles, weights, clock, drawn = shingles[going], weights[going], times[going, -1], drawn + at_once
    return holder


def band_keys(text: str | None) -> np.ndarray:
    """One bucket key for each band of the text's signature; none for a text without words."""
    shingles, weights = weighted_shingles(text or "")
    if not len(shingles):
        return np.empty(0, np.int64)
    rows = signature(shingles, weights, BANDS * ROWS).reshape(BANDS, ROWS)
    key = np.arange(BANDS, dtype=np.uint64)
    for place in range(ROWS):
        key = mix(key * GOLDEN + rows[:, place])
    return key.view(np.int64)


def sketch(text: str) -> np.ndarray:
    """Four bits of each register of a longer signature, to estimate the similarity."""
    bits = (signature(*weighted_shingles(text), REGISTERS) & np.uint64(15)).astype(np.uint8)
    return (bits[::2] << 4 | bits[1::2]).view(np.int64)


def similarity(one: str, other: str) -> float:
    """The exact probability Jaccard index of two texts' weighted shingles.

    A common shingle i adds 1 / sum over j of max(x_j / x_i, y_j / y_i). With the shingles
    ordered by x / y, the sum is a part of x's total and a part of y's.
    """
    (a, x), (b, y) = weighted_shingles(one), weighted_shingles(other)
    common, in_a, in_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    if not len(common):
        return 0.0
    x_both, y_both = x[in_a], y[in_b]
    order = np.argsort(-x_both / y_both, kind="stable")
    x_both, y_both = x_both[order], y_both[order]
    x_part = np.cumsum(x_both) + (x.sum() - x_both.sum())
    y_part = y.sum() - np.cumsum(y_both)
    return float((1 / (x_part / x_both + y_part / y_both)).sum())


def _numbers(text, function):
    @F.pandas_udf("array<long>")
    def numbers(texts: pd.Series) -> pd.Series:
        return texts.map(function)

    return numbers(text)


def _similarity(one, other):
    @F.pandas_udf("double")
    def compared(ones: pd.Series, others: pd.Series) -> pd.Series:
        return pd.Series([similarity(a, b) for a, b in zip(ones, others)], dtype=float)

    return compared(one, other)


def least_equal(threshold: float) -> int:
    """Registers in which the sketches of two texts of this similarity agree, less 3.6
    standard deviations; a sixteenth of the different registers agree by chance.

    One pair in several thousand at the threshold itself agrees in fewer, about as many as
    share no band.
    """
    chance = threshold + (1 - threshold) / 16
    return int(REGISTERS * chance - 3.6 * (REGISTERS * chance * (1 - chance)) ** 0.5)


def text_key(text="text"):
    """A digest that stands for a text; null counts as empty."""
    return F.unhex(F.md5(F.coalesce(F.col(text), F.lit(""))))


def duplicate_classes(documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(doc_id, node, class_id) of every row: its text's digest, and its class's least id."""
    documents = documents.select("doc_id", "text")
    signed = keep(documents.select("doc_id", text_key().alias("node"), _numbers("text", band_keys).alias("bands")), "signatures")
    texts = keep(signed.groupBy("node").agg(F.min("doc_id").alias("first_id"), F.first("bands").alias("bands")), "distinct-texts")
    keys = F.posexplode("bands").alias("band", "key")
    members = crowded(texts.select("node", keys).select("node", F.struct("band", "key").alias("key")))
    compared = members.select("node").distinct()
    contents = documents.groupBy(text_key().alias("node")).agg(F.first("text").alias("text"))
    contents = contents.join(compared, "node", "left_semi").withColumn("registers", _numbers("text", sketch))
    contents = keep(contents, "compared-texts")

    def linked(pairs: DataFrame) -> DataFrame:
        ones = contents.select(F.col("node").alias("a"), F.col("text").alias("one"))
        others = contents.select(F.col("node").alias("b"), F.col("text").alias("other"))
        # A little below the threshold, as the sum of the index is not exact.
        return pairs.join(others, "b").join(ones, "a").where(_similarity("one", "other") >= threshold - 1e-9)

    def may_link(one, other, key):
        shared = F.array_position(F.zip_with(one["bands"], other["bands"], lambda x, y: x == y), True)
        return (equal_places(one["registers"], other["registers"]) >= least_equal(threshold)) & (shared == key["band"] + 1)

    sketches = contents.select("node", "registers").join(texts.select("node", "bands"), "node").select("node", F.struct("registers", "bands").alias("sketch"))
    classes = texts.select("node", "first_id").join(link_classes(members, sketches, may_link, linked), "node", "left").withColumn("class", F.coalesce("class", "node"))
    names = classes.groupBy("class").agg(F.min("first_id").alias("class_id"))
    named = keep(classes.join(names, "class").select("node", "class", "class_id"), "named-classes")
    return signed.select("doc_id", "node").join(named, "node")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of every document: the least doc_id among its near duplicates."""
    return duplicate_classes(table(spark, tables_dir, "documents")).select("doc_id", "class_id")


def without_near_duplicates(documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row of each class: that with the least id, of equal ids the first text by digest."""
    classed = duplicate_classes(documents, threshold)
    best = classed.groupBy("class").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "node")).alias("best"))
    chosen = keep(best.select("best.doc_id", "best.node"), "chosen")
    node = unused(documents, "_node")
    keyed = documents.withColumn(node, text_key())
    same = keyed[node].eqNullSafe(chosen["node"]) & keyed["doc_id"].eqNullSafe(chosen["doc_id"])
    return keyed.join(chosen, same, "left_semi").dropDuplicates(["doc_id", node]).drop(node)
