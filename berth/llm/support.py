"""What the corpus operators share."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from berth.sources.storage import checkpoint_root, materialize

GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def keep(df: DataFrame, step: str) -> DataFrame:
    """``df`` written under the shared checkpoint folder and read back.

    Later steps read the written rows, so a lost executor costs a re-read and nothing that
    was drawn or numbered can change between two uses.
    """
    path = os.path.join(checkpoint_root(df.sparkSession), "berth-llm", f"{step}-{uuid.uuid4().hex}")
    return materialize(df, path)


def unused(df: DataFrame, name: str) -> str:
    """``name``, or with underscores before it if ``df`` has such a column already."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


class Memory(dict):
    """A function's results by argument, forgotten all at once when ``size`` are held.

    Words repeat a lot within a task; a bounded memory makes the per-word work a lookup.
    """

    def __init__(self, function: Callable, size: int = 400_000):
        super().__init__()
        self.function, self.size = function, size

    def __missing__(self, key):
        if len(self) >= self.size:
            self.clear()
        value = self[key] = self.function(key)
        return value


#: Memories that tasks leave to the next ones in the same worker process, by name.
HELD: dict[str, Memory] = {}


def release_held() -> None:
    """Give back what an earlier job's tasks left in this worker process."""
    for memory in HELD.values():
        memory.clear()


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the finalizer of the splitmix64 generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: Words are hashed as polynomials in this odd number, modulo 2**64.
BASE = int(GOLDEN)


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


def shingle_hashes(text: str, width: int) -> np.ndarray:
    """A 64-bit hash for each run of ``width`` words, in order; a shorter text is one run.

    The polynomial of a run is the difference of two running totals over the whole text.
    """
    words = text.split()
    if not words:
        return np.empty(0, np.uint64)
    points = np.frombuffer((" ".join(words) + " ").encode("utf-32-le", "surrogatepass"), np.uint32)
    size = max(1 << 16, 1 << len(points).bit_length())
    totals = np.cumsum(points * _powers(BASE, size)[: len(points)])
    ends = np.flatnonzero(points == ord(" "))
    width = min(width, len(words))
    before = ends[: len(words) - width]
    starts, earlier = np.append(0, before + 1), np.append(np.uint64(0), totals[before])
    return mix((totals[ends[width - 1 :]] - earlier) * _powers(pow(BASE, -1, 1 << 64), size)[starts])
