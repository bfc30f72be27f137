"""Mixing sources to target weights by repeating and leaving out whole documents.

Every document of a source should be taken equally often on average: the source's target
over its size, between 0 and 2 times. The whole part is taken as it is. The fractional
parts are rounded by the pivotal method: two documents exchange words, in a random
direction that keeps every expectation, until one of them is taken a whole number of times;
the other goes on to the next exchange. So a source's total stays exactly on its target
until one document is left.

Groups of a bounded size do this side by side. What each group leaves over goes up a
reduction tree, level by level, to the last document of a source. That one is rounded to the
nearer side, and a few documents of fitting size then change sides to even out the rest.

Odd input: documents without words have size 0 and are never taken; a null source is a
source of its own, the last in order. Repeated rows count each on their own. All draws
depend on the rows alone, so a rerun takes the same documents.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from berth.llm.support import keep, table

WEIGHTS = (5, 2, 1)
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Per source: its size and target, from the columns ``source`` and ``size``.

    The sources share ``share`` times all words by weight, but none gets over ``most`` times
    its own; what one cannot use goes to the others. That is one common level: each source
    gets its weight times the level, or its limit. The level is found by filling the sources
    in the order in which they reach their limits. This sees one row per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(WEIGHTS)))
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), turn + 1).cast("double")
    sources = keep(sources.withColumn("weight", weight).withColumn("limit", F.col("source_size") * most), "sources")
    everyone = sources.agg(F.sum("source_size").alias("words"), F.sum("weight").alias("weights"))
    filling = Window.orderBy(F.col("limit") / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    full = F.coalesce(F.sum("limit").over(filling), F.lit(0.0))
    rest = F.col("weights") - F.coalesce(F.sum("weight").over(filling), F.lit(0.0))
    level = (F.col("words") * share - full) / rest
    reached = sources.join(F.broadcast(everyone)).select(level.alias("level"), (F.col("limit") / F.col("weight")).alias("own"))
    # The first source that the level does not fill; if all are filled, any level will do.
    common = reached.where("own >= level").agg(F.min_by("level", "own").alias("level"))
    target = F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit")))
    return sources.join(F.broadcast(common)).select("source", "source_size", "documents", target.alias("target"))


def pivot(sizes: np.ndarray, shares: np.ndarray, draw: np.random.Generator) -> np.ndarray:
    """Round ``shares`` to 0 or 1 but for one at most, keeping the sum of shares times sizes."""
    shares, held = shares.copy(), None
    for other in np.flatnonzero((shares > 0) & (shares < 1)):
        if held is None:
            held = other
            continue
        a, b = sizes[held], sizes[other]
        gain = min((1 - shares[held]) * a, shares[other] * b)  # words that can go to the one held
        loss = min(shares[held] * a, (1 - shares[other]) * b)
        words = gain if draw.random() * (gain + loss) < loss else -loss
        shares[held] += words / a
        shares[other] -= words / b
        for one in (held, other):
            if min(shares[one], 1 - shares[one]) < 1e-9:
                shares[one] = round(shares[one])
        held = next((one for one in (held, other) if 0 < shares[one] < 1), None)
    return shares


def _pivot_group(group: pa.Table) -> pa.Table:
    group = group.sort_by([("size", "descending"), ("doc_id", "ascending"), ("row", "ascending")])
    seed = zlib.crc32(repr((group["source"][0].as_py(), group["leaf"][0].as_py(), group.num_rows)).encode())
    shares = pivot(group["size"].to_numpy().astype(float), group["share"].to_numpy(), np.random.default_rng(seed))
    return group.set_column(group.schema.get_field_index("share"), "share", pa.array(shares))


def round_shares(documents: DataFrame, group_rows: int = 20_000) -> DataFrame:
    """Round the column ``share`` of rows (row, doc_id, source, size, share, leaf).

    ``leaf`` numbers a source's groups from 0; each level joins ``group_rows`` of them.
    """
    schema, done = documents.schema, None
    while True:
        level = keep(documents.groupBy("source", "leaf").applyInArrow(_pivot_group, schema), "mixing")
        groups = level.agg(F.max("leaf")).first()[0] or 0
        left = (F.col("share") > 0) & (F.col("share") < 1)
        if not groups:
            level = level.withColumn("share", F.round("share"))
            return level if done is None else done.unionByName(level)
        settled = level.where(~left)
        done = settled if done is None else done.unionByName(settled)
        documents = level.where(left).withColumn("leaf", F.floor(F.col("leaf") / group_rows))


def even_out(documents: DataFrame, sources: DataFrame, rounds: int = 3) -> DataFrame:
    """Change one document per source and round where that brings the total nearer."""
    for _ in range(rounds):
        taken = documents.groupBy("source").agg(F.sum(F.col("size") * (F.col("whole") + F.col("share"))).alias("taken"))
        same = taken["source"].eqNullSafe(sources["source"])
        missing = taken.join(sources, same).select(taken["source"].alias("of"), (F.col("target") - F.col("taken")).alias("missing"))
        fits = F.when(F.col("missing") > 0, (F.col("share") == 0) & F.col("movable")).otherwise(F.col("share") == 1)
        after = F.abs(F.abs("missing") - F.col("size"))
        able = documents.join(F.broadcast(missing), documents["source"].eqNullSafe(F.col("of"))).where(fits & (after < F.abs("missing")))
        best = able.groupBy("source").agg(F.min(F.struct(after.alias("after"), "doc_id", "row")).alias("best"))
        changed = best.select(F.col("best.row").alias("row"), F.lit(True).alias("changed"))
        share = F.when(F.col("changed"), 1 - F.col("share")).otherwise(F.col("share"))
        documents = keep(documents.join(F.broadcast(changed), "row", "left").withColumn("share", share).drop("changed"), "mixing")
    return documents


def mix_sources(documents: DataFrame, row_column: str | None = None, group_rows: int = 20_000) -> DataFrame:
    """How often each document is taken: the column ``copies`` next to doc_id, source, size,
    source_size, target and ``row``.

    ``row`` numbers the given rows, or is their ``row_column``, in which no value repeats.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    number = F.col(row_column) if row_column else F.monotonically_increasing_id()
    sized = keep(documents.select(number.alias("row"), "doc_id", "source", size.alias("size")), "sizes")
    sources = keep(source_targets(sized), "targets")
    goal = sources.withColumnRenamed("source", "of")
    joined = sized.join(F.broadcast(goal), sized["source"].eqNullSafe(goal["of"]), "left").drop("of")
    times = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    leaf = F.pmod(F.xxhash64("doc_id", "size"), F.ceil(F.col("documents") / group_rows))
    shared = joined.withColumn("times", times).withColumn("whole", F.floor("times")).withColumn("share", F.col("times") - F.col("whole"))
    shared = shared.select("row", "doc_id", "source", "size", "whole", "share", (F.col("share") > 0).alias("movable"), leaf.alias("leaf"))
    rounded = even_out(round_shares(shared, group_rows), sources)
    copies = (F.col("whole") + F.col("share")).cast("long")
    return rounded.join(F.broadcast(goal), rounded["source"].eqNullSafe(goal["of"])).select(
        "row", "doc_id", "source", "size", "source_size", "target", copies.alias("copies")
    )


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its size, its source's size and target, and the words taken from it."""
    mixed = mix_sources(table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
