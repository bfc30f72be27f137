"""Near-duplicate texts by SimHash fingerprints of 64 bits, met through a Golay code.

Every run of three words votes with the bits of its hash; a fingerprint bit is the majority.
Texts whose fingerprints differ in at most ``RADIUS`` bits are linked, and links are chained.

The binary Golay code puts every word of 23 bits within three bits of exactly one of 4096
codewords. A word's keys are the codewords of all words at most one bit away: one to six of
them. Two words that differ in two bits have a word between them, so they share a key. A
fingerprint is cut into three segments. Two errors leave one segment as it is, and the next
segment has at most both; so the plain segment together with a key of the next is a bucket in
which the two fingerprints meet.

In a bucket of few fingerprints each is compared with each. Those of fuller buckets meet at
the words one bit away instead: two fingerprints share such a word if and only if they differ
in at most two bits, and no word has more than 65 fingerprints around it. So a large group of
near copies costs 65 rows a fingerprint, not a row a pair, and no link is lost.

Odd input: a null text counts as empty; texts without words have the fingerprint zero and are
linked like any other. A text of fewer than three words is one run. Equal texts are always
linked. A null id names a group only if it has no other.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from berth.llm.classes import connected
from berth.llm.support import keep, table

SHINGLE_WORDS = 3
RADIUS = 2
#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1, which generates the Golay code.
GENERATOR = 0b101011100011
#: Low bit and width of each segment.
SEGMENTS = [(0, 22), (22, 21), (43, 21)]
FEW = 16
SHINGLES_AT_ONCE = 1 << 16

UPPER_TO_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: str | None) -> int:
    """The majority of the hashes' bits, as a signed integer."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(UPPER_TO_LOWER).split()
    width = min(SHINGLE_WORDS, len(words))
    runs = len(words) - width + 1 if words else 0
    votes = np.zeros(64, np.int64)
    for at in range(0, runs, SHINGLES_AT_ONCE):
        some = words[at : at + SHINGLES_AT_ONCE + width - 1]
        hashes = [xxhash.xxh64_intdigest(b" ".join(run), 42) for run in zip(*(some[i:] for i in range(width)))]
        votes += np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * votes > runs, bitorder="little")
    return int(bits.view("<i8")[0])


def _syndrome(words: np.ndarray) -> np.ndarray:
    """The remainders of the words, as polynomials, by the generator."""
    for bit in range(22, 10, -1):
        words = words ^ np.where(words >> bit & 1, GENERATOR << (bit - 11), 0)
    return words


@lru_cache(maxsize=1)
def _errors() -> np.ndarray:
    """By syndrome, the at most three bits in which a word differs from its codeword."""
    bits = np.append(0, 1 << np.arange(23))
    patterns = np.unique(bits[:, None, None] ^ bits[:, None] ^ bits)
    errors = np.zeros(1 << 11, np.int64)
    errors[_syndrome(patterns)] = patterns
    return errors


def codeword(words: np.ndarray) -> np.ndarray:
    """The number, from 0 to 4095, of the codeword nearest to each word of 23 bits."""
    return (words ^ _errors()[_syndrome(words)]) >> 11


def bucket_keys(fingerprints: np.ndarray) -> list[np.ndarray]:
    """The buckets of each fingerprint: segment number, plain segment, and a key of the next."""
    parts = [fingerprints.view(np.uint64) >> np.uint64(low) & np.uint64((1 << width) - 1) for low, width in SEGMENTS]
    parts = [part.astype(np.int64) for part in parts]
    keys = []
    for number, plain in enumerate(parts):
        following = (number + 1) % len(parts)
        near = np.append(0, 1 << np.arange(SEGMENTS[following][1]))
        codes = codeword(parts[following][:, None] ^ near)
        keys.append((number << 34 | plain << 12)[:, None] | codes)
    return [np.unique(own) for own in np.hstack(keys)]


def _fingerprints(text):
    @F.pandas_udf("long")
    def marked(texts: pd.Series) -> pd.Series:
        return texts.map(fingerprint).astype("int64")

    return marked(text)


def _buckets(node):
    @F.pandas_udf("array<long>")
    def keyed(nodes: pd.Series) -> pd.Series:
        return pd.Series(bucket_keys(nodes.to_numpy()), dtype=object)

    return keyed(node)


def near_links(fingerprints: DataFrame) -> DataFrame:
    """Links (a, b) that chain all fingerprints (node) within ``RADIUS`` bits; no row repeats."""
    members = keep(fingerprints.select("node", F.explode(_buckets("node")).alias("key")), "buckets")
    sizes = members.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    shared = keep(members.join(sizes, "key"), "shared-buckets")
    few = shared.where(F.col("size") <= FEW)
    others = few.select("key", F.col("node").alias("b"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= RADIUS
    compared = few.select("key", F.col("node").alias("a")).join(others, "key").where((F.col("a") < F.col("b")) & near).select("a", "b")
    around = F.array(F.lit(0).cast("long"), *[F.expr(f"shiftleft(1L, {bit})") for bit in range(64)])
    crowded = shared.where(F.col("size") > FEW).select("node").distinct()
    met = crowded.select("node", F.explode(around).alias("bit")).groupBy(F.col("node").bitwiseXOR(F.col("bit"))).agg(F.array_sort(F.collect_list("node")).alias("met"))
    chained = met.where(F.size("met") > 1).select(F.col("met")[0].alias("a"), F.explode(F.slice("met", 2, 64)).alias("b"))
    return keep(compared.unionByName(chained).distinct(), "near-links")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``documents`` (doc_id, text).

    ``component_id`` is the smallest doc_id that links lead to, its own included.
    """
    marked = keep(documents.select("doc_id", _fingerprints("text").alias("node")), "fingerprints")
    distinct = keep(marked.groupBy("node").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    classed = distinct.join(connected(near_links(distinct)), "node", "left").withColumn("class", F.coalesce("class", "node"))
    names = classed.groupBy("class").agg(F.min("first_id").alias("component_id"))
    named = keep(classed.join(names, "class").select("node", "component_id"), "named-fingerprints")
    return marked.join(named, "node").select("doc_id", F.lower(F.lpad(F.hex("node"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document and the smallest id among its near duplicates."""
    return near_duplicates(table(spark, tables_dir, "documents"))
