"""Connected components of links between numbered items."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_lowest_neighbour(links: DataFrame) -> DataFrame:
    """Every higher neighbour of an item is linked to the lowest of its neighbours and itself."""
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("item", "other")
    lowest = both.groupBy("item").agg(F.least("item", F.min("other")).alias("lowest"))
    return both.where("other > item").join(lowest, "item").select(F.col("other").alias("high"), F.col("lowest").alias("low"))


def _lower_ones_together(links: DataFrame) -> DataFrame:
    """An item and all its lower neighbours are linked to the lowest of them."""
    lowest = links.groupBy("high").agg(F.min("low").alias("lowest"))
    moved = links.join(lowest, "high").where("low > lowest").select(F.col("low").alias("high"), F.col("lowest").alias("low"))
    return moved.unionByName(lowest.withColumnRenamed("lowest", "low"))


def component_roots(links: DataFrame, keep: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """``item, root``: the lowest item reachable, for every item that is linked to a lower one.

    ``links`` has the columns ``high`` and ``low``, high > low. Two steps take turns until
    nothing changes. They keep components as they are, and even long chains shrink to stars in
    few turns. ``keep(df, name)`` writes a turn's links and reads them back.
    """
    links, before = keep(links.distinct(), "links-0"), None
    turn = 0
    while True:
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before:
            return links.select(F.col("high").alias("item"), F.col("low").alias("root"))
        turn, before = turn + 1, state
        links = keep(_lower_ones_together(_to_lowest_neighbour(links).distinct()).distinct(), f"links-{turn}")
