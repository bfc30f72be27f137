"""Ranked lexical search over whole texts by the Best Position Algorithm.

Texts and questions are sets of terms: runs of letters and digits, with A to Z in lower case.
A term weighs more the fewer texts hold it; its impact on a text grows with its occurrences
there and falls with the text's length. Scores are sums of integers, so ranks are exact.

Texts are dealt into shares of bounded size. In a share every term has a list of its texts by
falling impact. A question reads the lists of its terms side by side and looks up each text
it meets in all of them directly. That marks positions further down as seen, so each list
has a best position: all before it is seen. A text not yet met lies beyond every best
position, which bounds its score; the search stops once that bound is strictly below the
k-th best score, so no tie is lost. The best of all shares together are the answer.

Only terms that some question holds are kept from the texts. A bit set of fixed size, sent
to all tasks, sorts out nearly all others; the rest never meet a question.

Odd input: a null text or one without terms is found by nothing; a question without terms,
or whose terms no text holds, finds nothing. Repeated texts and questions are rows of their
own; of equal scores the smaller id comes first, null last.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from berth.llm.support import Memory, keep, table

#: Bits of the set of question terms: 1 MB.
TERM_BITS = 1 << 23
#: Terms of texts in a share and questions in a block, about.
SHARE_TERMS = 2_000_000
BLOCK_QUESTIONS = 512

#: ASCII bytes that are no letter or digit part terms; A to Z become a to z.
TO_TERMS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

FOUND = "question_row long, item_id {item}, doc_id {doc}, doc_row long, score long"


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(TO_TERMS).split()


def _slot(term: bytes) -> int:
    return xxhash.xxh64_intdigest(term) % TERM_BITS


def _counted(asked: np.ndarray | None = None):
    """Texts to (all their terms with repeats, distinct terms that may be asked for, how often)."""

    @F.pandas_udf("length long, terms array<string>, times array<int>")
    def counted(texts: pd.Series) -> pd.DataFrame:
        def name(term: bytes) -> str | None:
            slot = _slot(term)
            return term.decode("utf-8", "surrogatepass") if asked is None or int(asked[slot >> 6]) >> (slot & 63) & 1 else None

        names, rows = Memory(name), []
        for text in texts:
            terms = terms_of(text)
            held = [(named, times) for term, times in Counter(terms).items() if (named := names[term]) is not None]
            rows.append((len(terms), [named for named, _ in held], [times for _, times in held]))
        return pd.DataFrame(rows, columns=["length", "terms", "times"])

    return counted


def _asked_terms(questions: DataFrame) -> np.ndarray:
    """A set of ``TERM_BITS`` bits, one for each term's slot, however many terms there are."""

    @F.pandas_udf("array<long>")
    def slots(terms):
        return terms.map(lambda own: [_slot(term.encode("utf-8", "surrogatepass")) for term in own])

    slot = questions.select(F.explode(slots("terms")).alias("slot"))
    word = F.shiftright("slot", 6)
    bit = F.expr("shiftleft(1L, cast(slot & 63 as int))")
    bits = np.zeros(TERM_BITS // 64, np.uint64)
    for row in slot.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits")).toLocalIterator():
        bits[row["word"]] = row["bits"] % (1 << 64)
    return bits


class Lists:
    """The impact lists of a share's terms, with direct access to each text's place in them."""

    def __init__(self, term: np.ndarray, doc: np.ndarray, impact: np.ndarray, terms: int, docs: int):
        order = np.lexsort((doc, -impact, term))
        self.docs, self.doc, self.impact = docs, doc[order], impact[order]
        self.start = np.searchsorted(term[order], np.arange(terms + 1))
        keys = term[order] * docs + self.doc
        self.place = np.argsort(keys)
        self.keys = keys[self.place]
        self.seen = np.zeros(len(keys), bool)

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k best texts and their scores; of equal ones those with the smaller number."""
        at, ends = self.start[terms].copy(), self.start[terms + 1]
        top, scores, chunk, touched = np.empty(0, np.int64), np.empty(0, np.int64), 16, []
        while (at < ends).any():
            # Read on from each list's best position.
            reach = np.minimum(at + chunk, ends)
            read = np.concatenate([np.arange(a, b) for a, b in zip(at, reach)])
            met = np.unique(self.doc[read[~self.seen[read]]])
            # Look the texts up in all lists.
            wanted = (terms[:, None] * self.docs + met).ravel()
            found = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            held = self.keys[found] == wanted
            places = self.place[found]
            self.seen[places[held]] = True
            touched.append(places[held])
            gained = weights @ np.where(held, self.impact[places], 0).reshape(len(terms), -1)
            top, scores = np.concatenate([top, met]), np.concatenate([scores, gained])
            first = np.lexsort((top, -scores))[:k]
            top, scores = top[first], scores[first]
            # Everything up to ``reach`` is seen now, and often more.
            at = reach
            for i in np.flatnonzero(at < ends):
                unseen = ~self.seen[at[i] : ends[i]]
                gap = unseen[:4096].argmax() if unseen[:4096].any() else unseen.argmax() if unseen.any() else len(unseen)
                at[i] += gap
            bound = int((weights * np.where(at < ends, self.impact[at - 1], 0)).sum())
            if len(top) == k and bound < scores[-1]:
                break
            chunk *= 2
        for places in touched:
            self.seen[places] = False
        return top[scores > 0], scores[scores > 0]


def _search_share(k: int, texts: int, total: int):
    def search(share: pa.Table, questions: pa.Table) -> pa.Table:
        names = ["question_row", "item_id", "doc_id", "doc_row", "score"]
        types = [pa.int64(), questions.schema.field("item_id").type, share.schema.field("doc_id").type, pa.int64(), pa.int64()]
        rows: list[tuple] = []
        if len(share) and len(questions):
            share = share.sort_by([("unnamed", "ascending"), ("doc_id", "ascending"), ("doc_row", "ascending")])
            asked = questions["terms"].combine_chunks()
            vocabulary = pc.unique(asked.flatten())
            held = share["terms"].combine_chunks()
            term = pc.index_in(held.flatten(), value_set=vocabulary)
            known = pc.is_valid(term).to_numpy(zero_copy_only=False)
            doc = np.repeat(np.arange(len(share)), pc.list_value_length(held).to_numpy(zero_copy_only=False))[known]
            times = share["times"].combine_chunks().flatten().to_numpy()[known].astype(np.int64)
            length = share["length"].to_numpy()
            damp = 100 - 90 + (90 * length * texts) // total
            impact = 1_000_000_000 * times // (1000 * times + 8 * damp[doc])
            lists = Lists(pc.drop_null(term).to_numpy().astype(np.int64), doc, impact, len(vocabulary), len(share))
            ids, numbers = share["doc_id"].to_pylist(), share["doc_row"].to_pylist()
            for row, item, own, weights in zip(*(questions[name].to_pylist() for name in ("question_row", "item_id")), asked, questions["weights"]):
                terms = pc.index_in(own.values, value_set=vocabulary).to_numpy().astype(np.int64)
                found, scores = lists.best(terms, weights.values.to_numpy(), k) if len(doc) else ((), ())
                rows += [(row, item, ids[i], numbers[i], int(score)) for i, score in zip(found, scores)]
        return pa.table([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(types)], names=names)

    return search


def search(documents: DataFrame, questions: DataFrame, k: int = 10) -> DataFrame:
    """The k best of all ``documents`` (doc_id, text) for each of ``questions`` (item_id, text).

    Returns item_id, rank, doc_id and score.
    """
    asked = questions.select("item_id", _counted()("text").alias("own")).select("item_id", "own.terms")
    asked = keep(asked.withColumn("question_row", F.monotonically_increasing_id()), "questions")
    bits = _asked_terms(asked)
    counted = documents.select("doc_id", _counted(bits)("text").alias("own")).select("doc_id", "own.*")
    counted = keep(counted.withColumn("doc_row", F.monotonically_increasing_id()), "counted-terms")
    texts, total, held = counted.agg(F.count_if(F.col("length") > 0), F.sum("length"), F.sum(F.size("terms"))).first()
    # A term's weight: the fewer texts hold it, the more.
    holders = counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("holders"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * (texts or 0) + 2) / (2 * F.col("holders") + 1).cast("double")))
    weighed = asked.select("question_row", "item_id", F.explode("terms").alias("term")).join(holders, "term")
    weighed = weighed.groupBy("question_row", "item_id").agg(F.collect_list(F.struct("term", weight.alias("weight"))).alias("own"))
    weighed = weighed.select("question_row", "item_id", F.col("own.term").alias("terms"), F.col("own.weight").alias("weights"))

    shares, blocks = -(-(held or 0) // SHARE_TERMS) or 1, -(-asked.count() // BLOCK_QUESTIONS) or 1
    dealt = lambda row, count: F.pmod(F.xxhash64(row), F.lit(count))
    each = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))
    texts_dealt = counted.where(F.size("terms") > 0).withColumn("unnamed", F.col("doc_id").isNull()).withColumn("share", dealt("doc_row", shares)).withColumn("block", each(blocks))
    asked_dealt = weighed.withColumn("block", dealt("question_row", blocks)).withColumn("share", each(shares))
    types = {"item": questions.schema["item_id"].dataType.simpleString(), "doc": documents.schema["doc_id"].dataType.simpleString()}
    best = texts_dealt.groupBy("share", "block").cogroup(asked_dealt.groupBy("share", "block")).applyInArrow(_search_share(k, texts or 0, total or 1), FOUND.format(**types))
    order = Window.partitionBy("question_row").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last(), "doc_row")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def documents_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that score highest for each benchmark item."""
    return search(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
