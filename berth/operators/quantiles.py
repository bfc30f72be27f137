"""Medians: approximate (quantile sketch) and exact (distributed selection).

Both ignore nulls and NaN and return an observed value, never an interpolation.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _masked(df: DataFrame, c: str):
    col = F.col(c).cast("double")
    if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(F.col(c)), col)
    return col


def approx_medians(df: DataFrame, columns: Sequence[str], relative_error: float = 0.01) -> DataFrame:
    """``column_name, median``: a sketch median whose rank is within ``relative_error * n``.

    All columns are summarised in one pass; each partition builds a small quantile sketch and
    only the sketches are merged, so memory does not grow with the data. NaN is masked first
    because the sketch would otherwise count it as the largest value.
    """
    if relative_error <= 0:
        return exact_lower_medians(df, columns)
    accuracy = max(1, int(round(1.0 / relative_error)))
    aggs = [
        F.percentile_approx(_masked(df, c), 0.5, accuracy).alias(f"m_{i}") for i, c in enumerate(columns)
    ]
    entries = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"m_{i}").cast("double").alias("median"))
            for i, c in enumerate(columns)
        ]
    )
    return df.agg(*aggs).select(F.inline(entries))


def exact_lower_medians(df: DataFrame, columns: Sequence[str], buckets: int | None = None) -> DataFrame:
    """``column_name, median``: the smallest value v with at least half the values <= v.

    Exact at any size without holding a column in one task:

    1. a sketch gives ``buckets - 1`` value boundaries per column (a bounded, small result);
    2. each value gets its bucket by binary search over its column's boundaries;
    3. values are counted per (column, bucket, value), which collapses repeated values, so a
       value held by a third of all rows becomes one row;
    4. bucket totals (columns x buckets rows) give each bucket's rank offset;
    5. a running count within each bucket plus its offset gives every distinct value's
       global rank, and the median is the smallest value whose rank reaches half.
    """
    spark = df.sparkSession
    if buckets is None:
        buckets = max(2, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
    names = spark.createDataFrame([(c,) for c in columns], "column_name string")
    masked = df.select(*[_masked(df, c).alias(f"_v{i}") for i, c in enumerate(columns)])

    probs = [i / buckets for i in range(1, buckets)]
    accuracy = max(10000, 10 * buckets)
    bound_row = masked.agg(
        *[F.percentile_approx(f"_v{i}", probs, accuracy).alias(f"_b{i}") for i in range(len(columns))]
    ).first()
    # Bucket splits per column; a column without values still needs one inner split.
    edges = [sorted(set(bound_row[f"_b{i}"] or [])) or [0.0] for i in range(len(columns))]
    splits = [[-math.inf, *e, math.inf] for e in edges]
    bucketed = Bucketizer(
        splitsArray=splits,
        inputCols=[f"_v{i}" for i in range(len(columns))],
        outputCols=[f"_k{i}" for i in range(len(columns))],
        handleInvalid="keep",
    ).transform(masked)
    entries = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"_v{i}").alias("v"), F.col(f"_k{i}").alias("bucket"))
            for i, c in enumerate(columns)
        ]
    )
    long = bucketed.select(F.inline(entries)).filter(F.col("v").isNotNull())

    distinct = long.groupBy("column_name", "bucket", "v").agg(F.count(F.lit(1)).alias("n"))
    totals = distinct.groupBy("column_name", "bucket").agg(F.sum("n").alias("bucket_n"))
    before = Window.partitionBy("column_name").orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.select(
        "column_name",
        "bucket",
        F.coalesce(F.sum("bucket_n").over(before), F.lit(0)).alias("offset"),
        F.sum("bucket_n").over(Window.partitionBy("column_name")).alias("total"),
    )
    running = Window.partitionBy("column_name", "bucket").orderBy("v").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = distinct.withColumn("cum", F.sum("n").over(running)).join(
        F.broadcast(offsets), ["column_name", "bucket"]
    )
    medians = (
        ranked.filter((F.col("offset") + F.col("cum")) * 2 >= F.col("total"))
        .groupBy("column_name")
        .agg(F.min("v").alias("median"))
    )
    order = F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("column_name"))
    return names.join(medians, "column_name", "left").orderBy(order).select("column_name", "median")
