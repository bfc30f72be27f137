"""Chaining similar items into classes without comparing all pairs.

Items that share a bucket key may be similar. In each bucket every item is compared with a
few others only, its hubs: those that meet the most items over all buckets, which is where
the centre of a group of copies lies. The links found give classes, and only buckets whose
items are still in several classes go on, with the next and more hubs. So no link between
two classes is left untried, while a large group of copies costs a few comparisons an item.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from berth.llm.support import keep


def crowded(buckets: DataFrame) -> DataFrame:
    """The rows (key, node) of buckets with several nodes, and how many each node meets."""
    shared = buckets.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    members = keep(buckets.join(shared, "key"), "buckets")
    met = members.groupBy("node").agg(F.sum("size").alias("met"))
    return keep(members.select("key", "node").join(met, "node").select("key", "node", F.struct((-F.col("met")).alias("met"), "node").alias("turn")), "buckets")


def connected(links: DataFrame) -> DataFrame:
    """(node, class) of the components of the distinct links (a, b); a class is its smallest node.

    Each pass takes over the smallest class among a node's neighbours and the class of its
    own class, which shortens the way in long chains.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    nearest = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
    labels = keep(nearest.select("node", F.least("node", "near").alias("class")), "classes")
    while True:
        near = both.join(labels.select(F.col("node").alias("b"), "class"), "b").groupBy(F.col("a").alias("node")).agg(F.min("class").alias("near"))
        above = labels.select(F.col("node").alias("class"), F.col("class").alias("above"))
        lowest = F.least("class", "near", "above")
        after = labels.join(near, "node").join(above, "class").select("node", lowest.alias("class"), (lowest != F.col("class")).alias("moved"))
        after = keep(after, "classes")
        labels = after.select("node", "class")
        if after.where("moved").isEmpty():
            return labels


def equal_places(one, other):
    """In how many places of four bits two columns of integer arrays agree."""

    def different(x, y):
        bits = x.bitwiseXOR(y)
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 2))
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 1))
        return F.bit_count(bits.bitwiseAND(F.lit(0x1111111111111111)))

    return F.aggregate(F.zip_with(one, other, different), 16 * F.size(one), lambda left, some: left - some)


def link_classes(members: DataFrame, sketches: DataFrame, may_link: Callable, linked: Callable[[DataFrame], DataFrame] = lambda pairs: pairs) -> DataFrame:
    """(node, class) of all nodes with a link, from ``crowded`` buckets.

    ``sketches`` (node, sketch) has what ``may_link(hub_sketch, sketch, key)`` needs to tell
    whether two nodes of a bucket are worth a full comparison. It must hold in the first
    bucket only that both share, so that each pair is compared once. That spares the outer
    members of a large group, near it but like none of it, the comparison with all of it.
    ``linked`` gets pairs (a, b) and returns those that are similar enough.
    """
    classed = keep(members.join(sketches, "node").withColumn("class", F.col("node")), "buckets")
    labels = classed.select("node", "class").limit(0)
    hubs = 1
    while not classed.isEmpty():
        first = classed.withColumn("place", F.row_number().over(Window.partitionBy("key").orderBy("turn"))).where(F.col("place") <= hubs)
        first = first.select("key", F.col("node").alias("a"), F.col("turn").alias("hub_turn"), F.col("class").alias("hub_class"), F.col("sketch").alias("hub_sketch"))
        first = keep(first, "hubs")
        able = (F.col("turn") > F.col("hub_turn")) & (F.col("class") != F.col("hub_class")) & may_link(F.col("hub_sketch"), F.col("sketch"), F.col("key"))
        pairs = classed.join(first, "key").where(able).select("a", F.col("node").alias("b"), "hub_class", "class")
        # Classes are linked, not nodes: many links between two classes count as one.
        links = keep(linked(pairs).select(F.col("hub_class").alias("a"), F.col("class").alias("b")).distinct(), "links")
        # A hub has met its whole bucket. The others go on among themselves, in buckets of several classes.
        members = classed.join(first.select("key", F.col("a").alias("node")), ["key", "node"], "left_anti")
        if not links.isEmpty():
            joined = connected(links).select(F.col("node").alias("class"), F.col("class").alias("above"))
            above = F.coalesce("above", "class").alias("class")
            new = joined.join(labels, joined["class"] == labels["node"], "left_anti").select(F.col("class").alias("node"), F.col("above").alias("class"))
            labels = keep(labels.join(joined, "class", "left").select("node", above).unionByName(new), "labels")
            members = members.join(joined, "class", "left").select("key", "node", "turn", "sketch", above)
        members = keep(members, "buckets")
        several = members.groupBy("key").agg(F.min("class").alias("least"), F.max("class").alias("most")).where("least < most")
        classed = keep(members.join(several, "key", "left_semi"), "buckets")
        hubs *= 16
    return labels
