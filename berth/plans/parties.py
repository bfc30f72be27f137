"""Who travelled together: passengers linked by their tickets, or by surname and cabin."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from berth.operators.components import component_roots
from berth.plans.passengers import surname
from berth.sources import labelled_passengers, materialize, run_dir, unlabelled_passengers
from berth.sources.tables import ID


def parties(passengers: DataFrame, work: str) -> DataFrame:
    """``PassengerId, party_id, party_size`` from PassengerId, Ticket, Name and Cabin.

    A party is everyone reachable over shared tickets or a shared surname and cabin; its id is
    the lowest number in it. Null and empty values link nobody. Each group of equal values
    links its members to the lowest one only, so its links don't outnumber its members.
    ``work`` is a new folder for the links between turns.
    """
    def filled(column):
        return F.when(column != "", column)

    ticket = F.struct(F.lit("ticket"), filled(F.col("Ticket")), F.lit(""))
    cabin = F.struct(F.lit("cabin"), filled(surname()), filled(F.col("Cabin")))
    shared = passengers.select(ID, F.explode(F.array(ticket, cabin)).alias("shared")).select(ID, "shared.*").toDF(ID, "kind", "one", "two")
    # Most rows differ, so they are dealt out before repeats are dropped; a large part of a table
    # would otherwise have to fit in the memory of the task that reads it.
    filled_in = F.col(ID).isNotNull() & F.col("one").isNotNull() & F.col("two").isNotNull()
    shared = shared.where(filled_in).repartition(ID, "kind", "one", "two").distinct()
    lowest = shared.groupBy("kind", "one", "two").agg(F.min(ID).alias("low"))
    links = shared.join(lowest, ["kind", "one", "two"]).where(F.col(ID) > F.col("low")).select(F.col(ID).alias("high"), "low")
    roots = component_roots(links, lambda df, name: materialize(df, f"{work}/{name}")).withColumnRenamed("item", ID)
    members = passengers.select(ID).distinct().join(roots, ID, "left").select(ID, F.coalesce("root", ID).alias("party_id"))
    sizes = members.groupBy("party_id").agg(F.count(F.lit(1)).alias("party_size"))
    return members.join(sizes, "party_id").select(ID, "party_id", "party_size")


def travel_parties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``parties`` over the labelled and the unlabelled table together."""
    tables = (labelled_passengers(spark, tables_dir), unlabelled_passengers(spark, tables_dir))
    one, two = (table.select(ID, "Ticket", "Name", "Cabin") for table in tables)
    return parties(one.unionByName(two), run_dir(spark, "travel_parties", tables_dir))
