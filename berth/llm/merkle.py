"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Every group of rows is a tree: its leaves stand in order, and each run of ``FANOUT`` nodes
becomes the hash of their digests until one is left. The groups' roots, in order, are the
leaves of the tree above. A row's proof is the digests that stood beside it in each run on
its way up; whoever has the row and its proof can compute the root.

Leaves are dealt into aligned blocks of ``BLOCK`` leaves, each one task's work. Above them the
blocks exchange digests as in a butterfly network: in each round a block meets the blocks at
its own place in the other subtrees of its run, and all of them hash the run. So a block has
the root and its whole upper proof after as many rounds as the tree has levels, and nothing
is sent back down.

Odd input: null groups come first and are one group, null keys come first in theirs. Rows
with equal keys are ordered by their digests; equal rows are leaves of their own. An empty
dataset has no rows and no root.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from berth.llm.support import keep

FANOUT = 16
BLOCK_LEVELS = 3
BLOCK = FANOUT**BLOCK_LEVELS

RESULT = "row_key {key}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def row_digest(*columns):
    """SHA-256 of the columns: each its length in bytes, a colon and its value, or - for null."""

    def field(column):
        value = F.col(column).cast("string") if isinstance(column, str) else column
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(field, columns)), 256)


def placed(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``place``, their place in their group from 0, and the group's ``size``.

    Rows are ordered over ranges of (group, order), so a large group is many tasks' work. A
    range's first place follows from the counts of the ranges before it.
    """
    ranged = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    ranged = keep(ranged.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("at")), "ordered-leaves")
    ranged = ranged.withColumn("range", F.shiftright("at", 33))
    ranges = ranged.groupBy(F.col("row")[group].alias("own"), F.col("range").alias("from")).agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    whole = Window.partitionBy("own")
    before = F.sum("rows").over(whole.orderBy("from").rowsBetween(Window.unboundedPreceding, -1))
    ranges = ranges.select("own", "from", "first", F.coalesce(before, F.lit(0)).alias("before"), F.sum("rows").over(whole).alias("size"))
    same = F.col("row")[group].eqNullSafe(F.col("own")) & (F.col("range") == F.col("from"))
    return ranged.join(ranges, same).select("row.*", (F.col("at") - F.col("first") + F.col("before")).alias("place"), "size")


def exchanged(nodes: DataFrame) -> DataFrame:
    """``nodes`` (tree, place, size, digest) with the root as digest and the ``path`` of each to it.

    ``size`` is the number of nodes in the tree. ``path`` has the digests before and after the
    node's own ancestor in each run.
    """
    largest = nodes.agg(F.max("size")).first()[0] or 0
    others = [name for name in nodes.columns if name != "digest"]
    nodes = nodes.withColumn("path", F.array().cast("array<struct<before:string,after:string>>"))
    stride = 1
    while stride < largest:
        subtree, low = F.expr(f"place div {stride}"), F.col("place") % stride
        last = F.expr(f"(size - 1) div {stride}")
        state = nodes.select("*", F.expr(f"place div {stride * FANOUT}").alias("run"), low.alias("low"), (subtree % FANOUT).alias("digit"))
        # A last, smaller subtree lacks blocks at some places; those it has stand in for them.
        held = F.when(subtree == last, F.col("size") - last * stride).otherwise(stride)
        to = F.explode(F.sequence(low, F.lit(stride - 1).cast("long"), held))
        sent = state.where(last > 0).select("tree", "run", to.alias("low"), F.struct("digit", "digest").alias("member"))
        # At most FANOUT members each.
        runs = sent.groupBy(F.col("tree").alias("to_tree"), F.col("run").alias("to_run"), F.col("low").alias("to_low")).agg(F.sort_array(F.collect_list("member")).alias("members"))
        meet = state["tree"].eqNullSafe(runs["to_tree"]) & (state["run"] == runs["to_run"]) & (state["low"] == runs["to_low"])
        joined = lambda kept: F.array_join(F.transform(F.filter("members", kept), lambda member: member["digest"]), "")
        step = F.struct(joined(lambda m: m["digit"] < F.col("digit")).alias("before"), joined(lambda m: m["digit"] > F.col("digit")).alias("after"))
        met = F.col("members").isNotNull()
        nodes = state.join(runs, meet, "left").select(
            *others,
            F.when(met, F.sha2(joined(lambda m: F.lit(True)), 256)).otherwise(F.col("digest")).alias("digest"),
            F.when(met, F.concat("path", F.array(step))).otherwise(F.col("path")).alias("path"),
        )
        nodes = keep(nodes, "exchanged-roots")
        stride *= FANOUT
    return nodes


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _runs(leaves: list[str], size: int) -> tuple[list[list[str]], str]:
    """The joined digests of each run, level by level, and the top of a block's tree."""
    levels, nodes = [], leaves
    while size > 1 and len(levels) < BLOCK_LEVELS:
        runs = ["".join(nodes[at : at + FANOUT]) for at in range(0, len(nodes), FANOUT)]
        levels.append(runs)
        nodes, size = [_digest(run) for run in runs], -(-size // FANOUT)
    return levels, nodes[0]


def _block_root(block: pa.Table) -> pa.Table:
    block = block.sort_by("place")
    size = block["size"][0].as_py()
    top = _runs(block["leaf"].to_pylist(), size)[1]
    place = block["place"][0].as_py() // BLOCK
    return pa.table({"tree": block["tree"][:1].combine_chunks(), "place": [place], "size": [-(-size // BLOCK)], "digest": [top]})


def _proofs(block: pa.Table, upper: pa.Table) -> pa.Table:
    """Proof, and the root that follows from the claimed leaf, for each leaf of a block."""
    block = block.sort_by("place")
    subroot, root, path = (upper[name][0].as_py() for name in ("subroot", "root", "path"))
    levels, _ = _runs(block["leaf"].to_pylist(), block["size"][0].as_py())
    above = "".join(step["before"] + step["after"] for step in path)
    proofs, folded = [], []
    for at, node in enumerate(block["claimed"].to_pylist()):
        beside = []
        for runs in levels:
            at, own = divmod(at, FANOUT)
            before, after = runs[at][: 64 * own], runs[at][64 * own + 64 :]
            beside += [before, after]
            node = _digest(before + node + after)
        for step in path:
            node = _digest(step["before"] + node + step["after"])
        proofs.append(_digest("".join(beside) + above))
        folded.append(node)
    same = [found == root for found in folded]
    return pa.table({
        "row_key": block["row_key"], "leaf": block["leaf"], "subroot": [subroot] * len(same), "root": [root] * len(same),
        "proof_sha256": proofs, "folded_root": folded, "verified": same,
    })


def manifest(rows: DataFrame, group, key, leaf, claimed=None) -> DataFrame:
    """Roots and checked proofs of all ``rows``, one row each.

    ``leaf`` is the digest of a row (see ``row_digest``), ``key`` orders the rows of a
    ``group``. ``claimed`` is the digest of the row as someone else holds it, by default the
    same; ``verified`` tells whether it leads to the root. ``proof_sha256`` identifies the proof.
    """
    hashed = rows.select(group.alias("tree"), key.alias("row_key"), leaf.alias("leaf"), (leaf if claimed is None else claimed).alias("claimed"))
    leaves = keep(placed(keep(hashed, "leaves"), "tree", ["row_key", "leaf"]).withColumn("block", F.expr(f"place div {BLOCK}")), "placed-leaves")
    tree = hashed.schema["tree"].dataType.simpleString()
    blocks = leaves.drop("row_key", "claimed").groupBy("tree", "block").applyInArrow(_block_root, f"tree {tree}, place long, size long, digest string")
    blocks = exchanged(keep(blocks, "block-roots"))
    # The groups' roots are the leaves of one more tree.
    subroots = blocks.where("place = 0").select(F.col("tree").alias("group"), F.lit(0).alias("tree"), F.col("digest").alias("subroot"), "digest")
    tops = exchanged(keep(placed(subroots, "tree", ["group"]), "group-roots"))
    return _with_proofs(leaves, blocks, tops)


def _with_proofs(leaves: DataFrame, blocks: DataFrame, tops: DataFrame) -> DataFrame:
    above = tops.select(F.col("group").alias("tree"), "subroot", F.col("digest").alias("root"), F.col("path").alias("group_path"))
    upper = blocks.join(above, blocks["tree"].eqNullSafe(above["tree"])).select(blocks["tree"], F.col("place").alias("block"), "subroot", "root", F.concat("path", "group_path").alias("path"))
    key = leaves.schema["row_key"].dataType.simpleString()
    return leaves.groupBy("tree", "block").cogroup(upper.groupBy("tree", "block")).applyInArrow(_proofs, RESULT.format(key=key))
