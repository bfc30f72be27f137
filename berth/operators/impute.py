"""Imputation with table statistics frozen once per table.

A fill value is computed by one small aggregate, brought back as a literal and written into
the plan. Every consumer of the imputed table then sees the same value, however often the
plan is re-run or re-planned (an approximate median recomputed over a different
partitioning could otherwise differ), and no join is needed to apply it.

"Missing" differs by rule and is kept that way: medians replace only nulls (NaN stays, so
it remains visible as bad data), while the mode also replaces the empty string.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from berth.operators.profile import most_frequent
from berth.operators.quantiles import approx_medians


@dataclass(frozen=True)
class ModeValue:
    """The most frequent value of a column; ``found`` is False for an empty table."""

    found: bool
    value: str | None


def median_values(
    df: DataFrame, columns: Sequence[str], relative_error: float = 0.01
) -> dict[str, float | None]:
    """Column -> approximate median (null and NaN ignored; None when no value remains)."""
    rows = approx_medians(df, columns, relative_error).collect()
    return {row["column_name"]: row["median"] for row in rows}


def mode_value(df: DataFrame, column: str) -> ModeValue:
    """The modal value where null and ``''`` compete as values; ties to the smallest value."""
    rows = most_frequent(df, column).collect()
    if not rows:
        return ModeValue(False, None)
    return ModeValue(True, rows[0][column])


def impute_median(df: DataFrame, fills: Mapping[str, float | None]) -> DataFrame:
    """Replace nulls of each column with its fill value; NaN and other values stay."""
    replaced = {
        c: F.coalesce(F.col(c), F.lit(float(v)).cast(df.schema[c].dataType))
        for c, v in fills.items()
        if v is not None
    }
    return df.withColumns(replaced) if replaced else df


def impute_mode(df: DataFrame, column: str, mode: ModeValue) -> DataFrame:
    """Replace null or ``''`` with the mode. A null mode leaves nulls and turns ``''`` to null."""
    if not mode.found:
        return df
    c = F.col(column)
    missing = c.isNull() | (c == F.lit(""))
    filled = F.when(missing, F.lit(mode.value).cast("string")).otherwise(c)
    return df.withColumn(column, filled)
