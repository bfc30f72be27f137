"""Packing tokenized documents into training sequences.

Texts become token ids with an end-of-text id behind each. A document longer than a
sequence is cut into full sequences and a rest. The pieces are dealt to partitions of a
bounded size, and each partition packs its own by best-fit decreasing: longest first, each
into the fullest sequence that still has room.

Lower bounds from dual feasible functions certify the result: a partition that uses as few
sequences as its bound is done. The others give up the pieces of their unfilled sequences,
exchange them, and pack again, until all are certified or the allowed exchanges are used up.

Odd input: a null text counts as empty, and an empty document is its end id alone. Repeated
rows are packed each on their own. Extra columns are not read.
"""

from __future__ import annotations

import os
import re
import zlib
from bisect import bisect_left
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from berth.llm.support import HELD, Memory, keep, table

SEQUENCE = 4096
END_OF_TEXT = 1
ID_BYTES = 4

#: The characters below U+0130 that the vocabulary's own pre-splitting treats as letters,
#: digits and spaces once lower-cased. Texts with others go through the tokenizer whole.
LETTERS, DIGITS, SPACES = "a-zªµºß-öø-ÿĀ-į", "0-9²³¹¼-¾", "\t-\r \x85\xa0"
WORDS = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[{DIGITS}]|[^{SPACES}{LETTERS}{DIGITS}]+")
RARE = re.compile("[^\x00-į]")


class WordTokenizer:
    """Token ids as little-endian 32-bit bytes, tokenizing each distinct word once."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.letters = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.words = HELD["token ids"] = Memory(self._encode_word, 700_000)

    def _encode(self, text: str) -> bytes:
        return np.asarray(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _encode_word(self, word: str) -> bytes:
        if not (word.isascii() and word.isprintable()):
            word = self.letters.pre_tokenize_str(word)[0][0]
        return b"".join([token.id.to_bytes(ID_BYTES, "little") for token in self.tokenizer.model.tokenize(word)])

    def encode(self, text: str) -> bytes:
        if RARE.search(text) or "<|" in text:
            return self._encode(text)
        return b"".join(map(self.words.__getitem__, WORDS.findall(text.lower())))


@cache
def _tokenizer(path: str) -> WordTokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokenizer(path)


def cut(ids: bytes, sequence: int = SEQUENCE) -> list[dict[str, int]]:
    """A document's pieces: lengths, and checksums of the ids as 32-bit numbers."""
    step = sequence * ID_BYTES
    parts = [ids[at : at + step] for at in range(0, len(ids), step)]
    return [{"length": len(part) // ID_BYTES, "ids_crc32": zlib.crc32(part)} for part in parts]


def pieces(text, tokenizer_path: str, sequence: int = SEQUENCE):
    """A column array<struct(length, ids_crc32)> of the text column's pieces."""
    end = np.asarray([END_OF_TEXT], "<u4").tobytes()

    @F.pandas_udf("array<struct<length: long, ids_crc32: long>>")
    def tokenized(texts: pd.Series) -> pd.Series:
        tokenizer = _tokenizer(tokenizer_path)
        return texts.map(lambda text: cut(tokenizer.encode(text or "") + end, sequence))

    return tokenized(text)


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Best-fit decreasing: each piece's bin and place in it, and the number of bins."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_room: dict[int, list[int]] = {}
    rooms: list[int] = []  # the rooms of the open bins, in order
    used = 0
    for piece in np.argsort(-lengths, kind="stable"):
        length = int(lengths[piece])
        at = bisect_left(rooms, length)
        if at == len(rooms):
            chosen, room, used = used, size, used + 1
        else:
            room = rooms[at]
            chosen = by_room[room].pop()
            if not by_room[room]:
                del by_room[room], rooms[at]
        bins[piece], offsets[piece] = chosen, size - room
        if left := room - length:
            if left not in by_room:
                rooms.insert(bisect_left(rooms, left), left)
                by_room[left] = []
            by_room[left].append(chosen)
    return bins, offsets, used


def fewest_bins(lengths: np.ndarray, size: int) -> int:
    """A lower bound on the bins: the best of a family of dual feasible functions.

    Each function gives pieces new sizes so that no full bin exceeds its size: pieces above
    ``size - t`` count as a whole bin, those below ``t`` as nothing, the others as they are.
    ``t = 0`` is the plain total.
    """
    counts = np.bincount(lengths, minlength=size + 1)
    tokens = np.cumsum(counts * np.arange(size + 1))
    below = np.cumsum(counts)
    t = np.arange(1, size // 2 + 1)
    whole = below[size] - below[size - t]
    between = tokens[size - t] - tokens[t - 1]
    return int(max(-(-tokens[size] // size), (whole + -(-between // size)).max(initial=0)))


PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"
PACKED = f"{PIECE}, sequence_id long, offset long"


def _pack_group(size: int, attempt: int):
    """Pack one share; ``open`` marks the pieces of unfilled sequences of an uncertified one."""

    def pack(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending"), ("ids_crc32", "ascending")])
        lengths = group["length"].to_numpy()
        bins, offsets, used = best_fit(lengths, size)
        filled = np.bincount(bins, weights=lengths, minlength=used)
        gap = used > fewest_bins(lengths, size)
        number = (attempt << 58) | (group["share"][0].as_py() << 26)
        added = {"sequence_id": number | bins, "offset": offsets, "open": gap & (filled[bins] < size)}
        group = group.drop_columns("share")
        for name, values in added.items():
            group = group.append_column(name, pa.array(values))
        return group

    return pack


def pack(cut_pieces: DataFrame, size: int = SEQUENCE, pieces_per_share: int = 50_000, exchanges: int = 4) -> DataFrame:
    """Place every piece (doc_id, piece, start, length, ids_crc32) into a sequence.

    ``pieces_per_share`` bounds what one task packs at once.
    """
    full = cut_pieces.where(F.col("length") == size)
    waiting, placed = cut_pieces.where(F.col("length") < size), []
    piece, place = ([name.split()[0] for name in schema.split(", ")] for schema in (PIECE, PACKED))
    for attempt in range(exchanges + 1):
        count = waiting.count()
        shares = -(-count // pieces_per_share)
        if not shares:
            break
        share = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32", F.lit(attempt)), F.lit(shares))
        packed = keep(waiting.withColumn("share", share).groupBy("share").applyInArrow(_pack_group(size, attempt), f"{PACKED}, open boolean"), "packing")
        last = shares == 1 or attempt == exchanges
        placed.append(packed if last else packed.where("not open"))
        if last:
            break
        waiting = packed.where("open").select(*piece)
    # A full piece is a sequence of its own; its number is drawn from the negative ones.
    alone = full.withColumn("sequence_id", -1 - F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long"))
    result = alone.select(*place)
    for packed in placed:
        result = result.unionByName(packed.select(*place))
    return result


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces and their places in training sequences of 4096 tokens."""
    return pack_texts(table(spark, tables_dir, "documents"), tokenizer_dir)


def pack_texts(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack ``documents`` (doc_id, text); the vocabulary defaults to TOKENIZER_DIR's."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenized = documents.select("doc_id", F.posexplode(pieces("text", path)).alias("piece", "cut"))
    start = F.col("piece").cast("long") * SEQUENCE
    return pack(keep(tokenized.select("doc_id", "piece", start.alias("start"), "cut.length", "cut.ids_crc32"), "tokens"))
