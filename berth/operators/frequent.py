"""Frequent values of columns with very many different ones, in bounded memory.

A summary keeps counters for up to ``COUNTERS`` values. When they run out, it lowers all of
them and forgets those that reach zero; how much it lowered them is the error of every count.
Summaries of parts of a table can be combined, and their errors add up to the same share of
all rows, whatever the order in which the rows came.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Counters per column: three quarters of a table of 32,768, so counts are off by at most
#: 3.5 / 32,768 of the rows, about one in ten thousand.
COUNTERS = 24_576
#: A value is frequent if at least this share of the rows has it.
FREQUENT = 0.001


def summarize_values(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """``column_name, row_count, counters``: one row for each column; null and '' get no counter."""
    entries = F.array(*[F.struct(F.lit(name).alias("column_name"), value.alias("value")) for name, value in columns.items()])
    counters = F.expr(f"approx_top_k_accumulate(value, {COUNTERS}) FILTER (WHERE value != '')")
    return df.select(F.inline(entries)).groupBy("column_name").agg(F.count(F.lit(1)).alias("row_count"), counters.alias("counters"))


def combine_frequent(summaries: DataFrame) -> DataFrame:
    """One summary for each column from those of any parts of the table."""
    counters = F.expr(f"approx_top_k_combine(counters, {COUNTERS})")
    return summaries.groupBy("column_name").agg(F.sum("row_count").alias("row_count"), counters.alias("counters"))


def frequent_values(summaries: DataFrame, share: float = FREQUENT) -> DataFrame:
    """``column_name, value, row_count`` of the values that reach ``share`` of the rows.

    Counts are never too low, so no value that reaches the share is missing. Those that
    are listed without reaching it miss it by the summary's error at most.
    """
    found = F.expr(f"approx_top_k_estimate(counters, {COUNTERS})")
    values = summaries.select("column_name", F.col("row_count").alias("rows"), F.explode(found).alias("found"))
    listed = values.where(F.col("found.count") >= share * F.col("rows"))
    return listed.select("column_name", F.col("found.item").alias("value"), F.col("found.count").alias("row_count"))
