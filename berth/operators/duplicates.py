"""Repeated keys and whole-row duplicates.

Rows are equal when every column is equal, null equal to null and NaN equal to NaN, which
is how Spark groups and orders values. Both operators shuffle once on the key, after a
partial aggregation per partition, so a key repeated across a third of the table still
reaches its reducer as one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _value_columns(df: DataFrame, keys: Sequence[str]) -> list[str]:
    return [c for c in df.columns if c not in keys]


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys with two or more rows: ``row_count`` (rows) and ``versions`` (distinct rows)."""
    values = F.struct(*_value_columns(df, keys))
    return (
        df.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(values).alias("versions"),
        )
        .filter(F.col("row_count") >= 2)
    )


def agreement(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key: ``keys``, ``row_count``, ``agrees`` and the value columns.

    ``agrees`` is true when all the key's rows are equal; the value columns then hold that
    row, and are null otherwise. The smallest and largest row per key (partial aggregates)
    decide agreement: they are equal exactly when all the key's rows are.
    """
    value_cols = _value_columns(df, keys)
    row = F.struct(*value_cols)
    summary = df.groupBy(*keys).agg(
        F.min(row).alias("low"),
        F.max(row).alias("high"),
        F.count(F.lit(1)).alias("row_count"),
    )
    same = F.col("low").eqNullSafe(F.col("high"))
    return summary.select(
        *[F.col(k) for k in keys],
        "row_count",
        same.alias("agrees"),
        *[F.when(same, F.col(f"low.{c}")).alias(c) for c in value_cols],
    )


def split_by_agreement(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """``(agreed, conflicting)`` views of ``agreement``.

    ``agreed`` holds one row per key all of whose rows are equal (exact repeats collapse);
    ``conflicting`` lists keys whose rows differ, with their ``row_count``.
    """
    decided = agreement(df, keys)
    agreed = decided.filter("agrees").select(*keys, *_value_columns(df, keys))
    conflicting = decided.filter(~F.col("agrees")).select(*keys, "row_count")
    return agreed, conflicting
