"""Table profiling: sizes, missing values, frequencies, previews and numeric summaries.

Each operator is one aggregation over a column-pruned scan. A filtered count per column
would cost a full scan per column; here every column's statistic is a separate aggregate
expression inside a single ``agg``, so the table is read once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from berth.functions import is_missing


def row_count(df: DataFrame) -> DataFrame:
    """One row, ``row_count``: the number of rows, repeats included."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name, row_count`` for several tables, one row each."""
    parts = [
        row_count(df).select(F.lit(name).alias("table_name"), F.col("row_count"))
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def missing_counts(df: DataFrame) -> DataFrame:
    """One row: ``rows`` and one ``missing_<i>`` count per column, in a single pass."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, field in enumerate(df.schema.fields):
        aggs.append(F.count_if(is_missing(F.col(field.name), field.dataType)).alias(f"missing_{i}"))
    return df.agg(*aggs)


def profile_from_counts(counts: DataFrame, schema: T.StructType) -> DataFrame:
    """Turn the one-row output of ``missing_counts`` into one row per column."""
    entries = F.array(
        *[
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.lit(i + 1).alias("position"),
                F.lit(field.dataType.simpleString()).alias("data_type"),
                F.col(f"missing_{i}").alias("missing"),
            )
            for i, field in enumerate(schema.fields)
        ]
    )
    return counts.select(F.col("rows"), F.inline(entries)).select(
        "column_name",
        "position",
        "data_type",
        "missing",
        (F.try_divide(F.col("missing").cast("double"), F.col("rows").cast("double")) * 100.0).alias(
            "missing_pct"
        ),
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: name, 1-based position, type, missing count and missing share of all rows.

    A value is missing when it is null, a NaN double, or text reading ``NaN``; ``''`` is a
    value. ``missing_pct`` is not rounded and is null for an empty table.
    """
    return profile_from_counts(missing_counts(df), df.schema)


def missing_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is missing (null or NaN), unchanged."""
    return df.filter(is_missing(F.col(column), df.schema[column].dataType))


def value_counts(df: DataFrame, column: str, ordered: bool = True) -> DataFrame:
    """How often each value occurs, null and ``''`` being values of their own."""
    out = df.groupBy(column).agg(F.count(F.lit(1)).alias("count"))
    if ordered:
        out = out.orderBy(F.desc("count"), F.asc_nulls_last(column))
    return out


def most_frequent(df: DataFrame, column: str) -> DataFrame:
    """The value with the highest count and that count; ties to the smallest value, null last.

    No row for an empty table. Runs as a partial aggregate, a shuffle of one row per value
    and partition, and a top-1 that never sorts the whole table.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("count"))
    return counts.orderBy(F.desc("count"), F.asc_nulls_last(column)).limit(1)


def preview(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """The first ``n`` rows in the given order (ascending, nulls first, NaN after numbers).

    Spark plans this as a per-partition top-n followed by a merge, not a full sort.
    """
    return df.orderBy(*[F.asc_nulls_first(c) for c in order_by]).limit(n)


def _without_nan(c: str, data_type: T.DataType) -> Column:
    col = F.col(c).cast("double")
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(F.col(c)), col)
    return col


def numeric_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Min, max, mean and sample standard deviation per column, ignoring nulls and NaN.

    One aggregate pass computes all columns; the result has one row per column.
    """
    aggs = []
    for i, c in enumerate(columns):
        v = _without_nan(c, df.schema[c].dataType)
        aggs += [
            F.min(v).alias(f"min_{i}"),
            F.max(v).alias(f"max_{i}"),
            F.avg(v).alias(f"mean_{i}"),
            F.stddev_samp(v).alias(f"sd_{i}"),
        ]
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"min_{i}").alias("min_value"),
                F.col(f"max_{i}").alias("max_value"),
                F.col(f"mean_{i}").alias("mean_value"),
                F.col(f"sd_{i}").alias("stddev_value"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return df.agg(*aggs).select(F.inline(entries))
