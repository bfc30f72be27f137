"""SimHash fingerprints of whole texts, and the texts that are near by them.

Every pair of neighbouring words is a term. The bits of its hash vote for or against each
bit of the fingerprint with the term's weight, so texts with much in common have
fingerprints that differ in few bits.

To find all fingerprints within a radius, their bits are cut into blocks. Two that differ in
``radius`` bits agree on all but as many blocks, so each choice of the other blocks is the
key of a table in which they meet.

Odd input: a null text counts as empty; a text without words has only zero bits. Equal
texts have equal fingerprints.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from berth.llm.classes import crowded, link_classes
from berth.llm.support import GOLDEN, mix, shingle_hashes

BITS = 128
TERM_WORDS = 2
TERMS_AT_ONCE = 16_384
#: Bits of a table's key, at most.
KEY_BITS = 48


def simhash(text: str | None) -> str:
    """The fingerprint as hexadecimal digits."""
    terms, counts = np.unique(shingle_hashes((text or "").lower(), TERM_WORDS), return_counts=True)
    weights = (1 + np.log(counts)).astype(np.float32)
    votes = np.zeros(BITS)
    for at in range(0, len(terms), TERMS_AT_ONCE):
        some = terms[at : at + TERMS_AT_ONCE]
        bits = np.unpackbits(np.stack([some, mix(some + GOLDEN)], axis=1).view(np.uint8), axis=1)
        votes += weights[at : at + TERMS_AT_ONCE] @ (bits.astype(np.float32) - 0.5)
    return np.packbits(votes > 0).tobytes().hex()


def fingerprint(text):
    """A column with the text column's fingerprints."""

    @F.pandas_udf("string")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return texts.map(simhash)

    return fingerprints(text)


def _parts(fingerprint) -> list:
    """The fingerprint column as four numbers of 32 bits."""
    return [F.conv(F.substring(fingerprint, at, 8), 16, 10).cast("long") for at in range(1, BITS // 4, 8)]


def _different(some: list, others: list):
    return sum((F.bit_count(one.bitwiseXOR(other)) for one, other in zip(some, others)), F.lit(0))


def distance(one, other):
    """The number of bits in which two fingerprint columns differ."""
    return _different(_parts(one), _parts(other))


def likeness(one, other):
    """From 0 to 1: the share of bits that two fingerprint columns have in common."""
    return 1 - distance(one, other) / BITS


def _blocks(parts: list, blocks: int) -> list[tuple]:
    """(bits, width) of each block; ``blocks`` is a multiple of four."""
    each = blocks // 4
    cuts = [32 * i // each for i in range(each + 1)]
    return [(F.shiftright(part, low).bitwiseAND(F.lit((1 << high - low) - 1)), high - low) for part in parts for low, high in zip(cuts, cuts[1:])]


def near_fingerprints(fingerprints: DataFrame, radius: int = 10, blocks: int = 12, reach: int | None = None) -> DataFrame:
    """(fingerprint, class) of those with others within ``radius`` bits, chained together.

    Every pair within ``radius`` is found. Those up to ``reach`` bits apart, by default the
    same, are linked too where they share a table. Fewer blocks give longer keys, which few
    other fingerprints share, and fewer tables: with a radius of 6 and 8 blocks 28 keys of 32
    bits, with the defaults 66 keys of 20 to 22 bits.

    In texts of 200 to 400 words, one changed word changes 4 bits (median) and at most 10 in
    99 of 100 texts; with one word in a hundred changed it is 8 bits, and at most 10 in 83 of
    100. A radius of 6 that reaches to 10 finds 98 and 78 of 100.
    """
    reach, exact = radius if reach is None else reach, blocks - radius
    distinct = fingerprints.select(F.unhex("fingerprint").alias("node"), "fingerprint").distinct()
    tables = []
    for chosen in combinations(enumerate(_blocks(_parts("fingerprint"), blocks)), exact):
        bits = F.lit(0).cast("long")
        for _, (block, width) in chosen:
            bits = F.shiftleft(bits, width).bitwiseOR(block)
        # One number holds the table, named by its blocks, and their bits.
        tables.append(bits.bitwiseOR(F.lit(sum(1 << number for number, _ in chosen) << KEY_BITS)))
    members = crowded(distinct.select("node", F.explode(F.array(*tables)).alias("key")))

    def may_link(one, other, key):
        some, others = ([sketch[i] for i in range(4)] for sketch in (one, other))
        equal = _blocks([a.bitwiseXOR(b) for a, b in zip(some, others)], blocks)
        left = sum((F.when(block == 0, 1 << number).otherwise(0) for number, (block, _) in enumerate(equal)), F.lit(0))
        # The first table in which the two meet has the first blocks that they share.
        first = F.lit(0)
        for _ in range(exact):
            lowest = left.bitwiseAND(-left)
            first, left = first + lowest, left - lowest
        return (_different(some, others) <= reach) & (first == F.shiftright(key, KEY_BITS))

    classes = link_classes(members, distinct.select("node", F.array(*_parts("fingerprint")).alias("sketch")), may_link)
    return classes.select(F.lower(F.hex("node")).alias("fingerprint"), F.lower(F.hex("class")).alias("class"))
