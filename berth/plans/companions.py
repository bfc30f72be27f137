"""How the labelled companions on a passenger's ticket fared, the passenger left out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from berth.sources import labelled_passengers, materialize, run_dir, unlabelled_passengers


def companion_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every row of both passenger tables: the others on the same ticket whose outcome is
    known, how many of them survived, and their rate (null without companions).

    A person counts once, and survived if any of their rows says so. A passenger's own rows
    are taken out of the ticket's totals, so the feature never contains the passenger's label.
    The totals are written first: adaptive execution can then split the rows of a very large
    group ticket over several tasks.
    """
    labelled = labelled_passengers(spark, tables_dir)
    work = run_dir(spark, "companion_outcomes", tables_dir)
    people = labelled.groupBy("Ticket", "PassengerId").agg(F.max("Survived").alias("own_survived"))
    people = materialize(people, f"{work}/people")
    totals = people.groupBy("Ticket").agg(F.count("*").alias("people"), F.sum("own_survived").alias("survived"))
    totals = materialize(totals, f"{work}/tickets")
    rows = labelled.select(F.lit("passenger_train").alias("table_name"), "PassengerId", "Ticket").unionByName(
        unlabelled_passengers(spark, tables_dir).select(F.lit("passenger_test").alias("table_name"), "PassengerId", "Ticket")
    )
    known = rows.join(people, ["Ticket", "PassengerId"], "left").join(totals, "Ticket", "left")
    own = F.when(F.col("own_survived").isNotNull(), 1).otherwise(0)
    counted = known.select(
        "table_name",
        "PassengerId",
        "Ticket",
        (F.coalesce("people", F.lit(0)) - own).cast("bigint").alias("companions"),
        (F.coalesce("survived", F.lit(0)) - F.coalesce("own_survived", F.lit(0))).cast("bigint").alias("companions_survived"),
    )
    return counted.withColumn("companion_rate", F.try_divide(F.col("companions_survived").cast("double"), F.col("companions")))


# Reference SQL (DuckDB): every row compared with the labelled passengers on its ticket.
COMPANION_OUTCOMES_SQL = """
WITH people AS (
  SELECT Ticket, PassengerId, max(Survived) AS survived FROM passenger_train GROUP BY Ticket, PassengerId
), passengers AS (
  SELECT 'passenger_train' AS table_name, row_number() OVER () AS n, PassengerId, Ticket FROM passenger_train
  UNION ALL SELECT 'passenger_test', row_number() OVER (), PassengerId, Ticket FROM passenger_test
)
SELECT r.table_name, r.PassengerId, r.Ticket, count(p.PassengerId) AS companions,
  CAST(coalesce(sum(p.survived), 0) AS BIGINT) AS companions_survived,
  CASE WHEN count(p.PassengerId) > 0 THEN sum(p.survived)::DOUBLE / count(p.PassengerId) END AS companion_rate
FROM passengers r LEFT JOIN people p ON p.Ticket = r.Ticket AND p.PassengerId <> r.PassengerId
GROUP BY r.table_name, r.n, r.PassengerId, r.Ticket
"""
