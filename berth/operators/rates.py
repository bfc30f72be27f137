"""Outcome rates per group: how many members, how many positives, and their share.

Aggregation is partial per partition before the shuffle, so a group holding a large part
of the table (a big group ticket, the most common port) costs one row per partition, not a
hot reducer.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from berth.functions import rate_pct


def outcome_rate(
    df: DataFrame,
    keys: Sequence[str],
    label: str = "Survived",
    id_col: str = "PassengerId",
    ordered: bool = True,
) -> DataFrame:
    """Per distinct key: ``total`` (rows with a non-null id), ``positives`` (sum of the label)
    and ``rate_pct`` (positives / total * 100, rounded to 2 decimals; null for total 0).

    Null keys form their own group. With ``ordered`` the result is sorted by key, nulls first.
    """
    out = df.groupBy(*keys).agg(
        F.count(F.col(id_col)).alias("total"),
        F.sum(F.col(label)).cast("bigint").alias("positives"),
    )
    out = out.withColumn("rate_pct", rate_pct("positives", "total"))
    if ordered:
        out = out.orderBy(*[F.asc_nulls_first(k) for k in keys])
    return out


def stacked_outcome_rates(
    df: DataFrame,
    dimensions: Mapping[str, Column],
    label: str = "Survived",
    id_col: str = "PassengerId",
) -> DataFrame:
    """Several single-key outcome-rate reports from one scan and one shuffle.

    ``dimensions`` maps a report name to its key expression. The reports are computed as
    grouping sets of one aggregate, and stacked as ``dimension, key_value, total, positives,
    rate_pct`` with the key as text (null keys stay null).
    """
    names = list(dimensions)
    keyed = df.select(
        *[expr.alias(name) for name, expr in dimensions.items()], F.col(id_col), F.col(label)
    )
    grouped = keyed.groupingSets([[F.col(n)] for n in names], *names).agg(
        F.count(F.col(id_col)).alias("total"),
        F.sum(F.col(label)).cast("bigint").alias("positives"),
        *[F.grouping(n).alias(f"g_{i}") for i, n in enumerate(names)],
    )
    dimension = None
    key_value = None
    for i, n in enumerate(names):
        cond = F.col(f"g_{i}") == 0
        dimension = F.when(cond, F.lit(n)) if dimension is None else dimension.when(cond, F.lit(n))
        text = F.col(n).cast("string")
        key_value = F.when(cond, text) if key_value is None else key_value.when(cond, text)
    position = F.array_position(F.array(*[F.lit(n) for n in names]), dimension)
    out = grouped.select(
        dimension.alias("dimension"),
        key_value.alias("key_value"),
        "total",
        "positives",
        rate_pct("positives", "total").alias("rate_pct"),
        position.alias("_position"),
        *[F.col(n) for n in names],
    )
    return out.orderBy("_position", *[F.asc_nulls_first(n) for n in names]).select(
        "dimension", "key_value", "total", "positives", "rate_pct"
    )


def signed_outcome_counts(df: DataFrame, dimensions: Mapping[str, Column], label: str = "Survived", id_col: str = "PassengerId") -> DataFrame:
    """What rows add to the stacked reports (``sign`` 1) or take from them (``sign`` -1).

    ``dimension, key_value, members, total, positives``; these counts may be summed over any
    parts of a table and its changes. A null label adds nothing to ``positives``.
    """
    keys = F.array(*[F.struct(F.lit(name).alias("dimension"), key.cast("string").alias("key_value")) for name, key in dimensions.items()])
    sign = F.col("sign").cast("bigint")
    counted = F.when(F.col(id_col).isNotNull(), sign).otherwise(0)
    positive = sign * F.coalesce(F.col(label), F.lit(0))
    signed = df.select(F.inline(keys), sign.alias("members"), counted.alias("total"), positive.alias("positives"))
    return sum_outcome_counts(signed)


def sum_outcome_counts(counts: DataFrame) -> DataFrame:
    """Signed counts summed per group."""
    sums = [F.sum(c).alias(c) for c in ("members", "total", "positives")]
    return counts.groupBy("dimension", "key_value").agg(*sums)
