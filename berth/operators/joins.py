"""Joins against a side whose size is checked before it is broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows of a narrow side (a key and a few short columns) sent to every
# executor; beyond it the join shuffles both sides and adaptive execution splits skewed keys.
BROADCAST_ROW_LIMIT = 1_000_000


def small_enough(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; stops counting past the limit."""
    return df.limit(max_rows + 1).count() <= max_rows


def join_checked(
    big: DataFrame,
    small: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    max_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only when its row count is proven
    to be within ``max_rows``; otherwise a shuffle join (skew handled by adaptive execution).
    """
    if small_enough(small, max_rows):
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)
