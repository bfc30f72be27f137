"""Outcome-rate reports and ticket-group figures over the raw labelled table.

Each report is one grouped aggregate (partial aggregation, one shuffle of the group keys);
``survival_report`` stacks four of them from a single scan with grouping sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from berth.operators.rates import outcome_rate, stacked_outcome_rates
from berth.plans import passengers as p
from berth.sources import labelled_passengers, materialize, run_dir


def _rate(spark: SparkSession, tables_dir: str, key: str, expr=None, ordered: bool = True) -> DataFrame:
    df = labelled_passengers(spark, tables_dir)
    if expr is not None:
        df = df.withColumn(key, expr)
    return outcome_rate(df, [key], ordered=ordered).select(key, "total", "positives", "rate_pct")


def rate_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome rate per ticket class."""
    return _rate(spark, tables_dir, "Pclass")


def rate_by_sex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome rate per sex value, exactly as written ('MALE' and 'male' differ)."""
    return _rate(spark, tables_dir, "Sex")


def rate_by_family_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome rate per family size."""
    return _rate(spark, tables_dir, "FamilySize", p.family_size())


def rate_by_port(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome rate per port; null and '' are groups of their own."""
    return _rate(spark, tables_dir, "Embarked")


def rate_by_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome rate per normalized title."""
    return _rate(spark, tables_dir, "Title", p.title())


def rate_by_age_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome rate per band of the raw age."""
    return _rate(spark, tables_dir, "AgeGroup", p.age_group())


def rate_by_fare_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome rate per band of the raw fare."""
    return _rate(spark, tables_dir, "FareGroup", p.fare_group())


def rate_by_cabin_letter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome rate per cabin deck letter (U for unknown)."""
    return _rate(spark, tables_dir, "CabinLetter", p.cabin_letter())


def rate_by_ticket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome rate per ticket code; every ticket is listed, the large group tickets too.

    Tickets grow with the table, so the result is left unsorted: sorting it would add a
    range shuffle of a result nearly as large as the input for no reader's benefit.
    """
    return _rate(spark, tables_dir, "Ticket", ordered=False)


def rate_by_class_and_sex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome rate per (class, sex) pair."""
    df = labelled_passengers(spark, tables_dir)
    return outcome_rate(df, ["Pclass", "Sex"]).select("Pclass", "Sex", "total", "positives", "rate_pct")


def report_dimensions() -> dict[str, Column]:
    """The groups of the stacked report and their keys."""
    return {"Pclass": F.col("Pclass"), "Sex": F.col("Sex"), "FamilySize": p.family_size(), "Embarked": F.col("Embarked")}


def survival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rates by class, sex, family size and port, stacked; one scan, one shuffle."""
    return stacked_outcome_rates(labelled_passengers(spark, tables_dir), report_dimensions())


def _rate_sql(key_expr: str, key: str) -> str:
    return (
        f"SELECT {key_expr} AS {key}, COUNT(PassengerId) AS total, CAST(SUM(Survived) AS BIGINT) AS positives, "
        f"ROUND(CAST(SUM(Survived) AS DOUBLE) / NULLIF(CAST(COUNT(PassengerId) AS DOUBLE), 0) * 100, 2) AS rate_pct "
        f"FROM passenger_train GROUP BY 1"
    )


_TITLE_EXPR = (
    "CASE regexp_extract(Name, '([A-Za-z]+)\\.', 1) WHEN 'Mr' THEN 'Mr' WHEN 'Miss' THEN 'Miss' "
    "WHEN 'Ms' THEN 'Miss' WHEN 'Mlle' THEN 'Miss' WHEN 'Mrs' THEN 'Mrs' WHEN 'Mme' THEN 'Mrs' "
    "WHEN 'Master' THEN 'Master' ELSE 'Other' END"
)
_AGE_EXPR = (
    "CASE WHEN Age IS NULL THEN 'Unknown' WHEN isnan(Age) THEN 'Senior' WHEN Age <= 12 THEN 'Child' "
    "WHEN Age <= 18 THEN 'Teenager' WHEN Age <= 30 THEN 'YoungAdult' WHEN Age <= 50 THEN 'Adult' ELSE 'Senior' END"
)
_FARE_EXPR = (
    "CASE WHEN Fare IS NULL THEN 'Unknown' WHEN isnan(Fare) THEN 'High' WHEN Fare <= 7.91 THEN 'Low' "
    "WHEN Fare <= 14.454 THEN 'LowMedium' WHEN Fare <= 31 THEN 'Medium' ELSE 'High' END"
)

# Reference SQL (DuckDB) for the outcome-rate reports.
RATE_BY_CLASS_SQL = _rate_sql("Pclass", "Pclass")
RATE_BY_SEX_SQL = _rate_sql("Sex", "Sex")
RATE_BY_FAMILY_SIZE_SQL = _rate_sql("CAST(SibSp + Parch + 1 AS INTEGER)", "FamilySize")
RATE_BY_PORT_SQL = _rate_sql("Embarked", "Embarked")
RATE_BY_TITLE_SQL = _rate_sql(_TITLE_EXPR, "Title")
RATE_BY_AGE_GROUP_SQL = _rate_sql(_AGE_EXPR, "AgeGroup")
RATE_BY_FARE_GROUP_SQL = _rate_sql(_FARE_EXPR, "FareGroup")
RATE_BY_CABIN_LETTER_SQL = _rate_sql("COALESCE(substr(Cabin, 1, 1), 'U')", "CabinLetter")
RATE_BY_TICKET_SQL = _rate_sql("Ticket", "Ticket")
RATE_BY_CLASS_AND_SEX_SQL = """
SELECT Pclass, Sex, COUNT(PassengerId) AS total, CAST(SUM(Survived) AS BIGINT) AS positives,
  ROUND(CAST(SUM(Survived) AS DOUBLE) / NULLIF(CAST(COUNT(PassengerId) AS DOUBLE), 0) * 100, 2) AS rate_pct
FROM passenger_train GROUP BY Pclass, Sex
"""
SURVIVAL_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS dimension, CAST({name} AS VARCHAR) AS key_value, total, positives, rate_pct FROM ({sql})"
    for name, sql in (
        ("Pclass", RATE_BY_CLASS_SQL),
        ("Sex", RATE_BY_SEX_SQL),
        ("FamilySize", RATE_BY_FAMILY_SIZE_SQL),
        ("Embarked", RATE_BY_PORT_SQL),
    )
)


def ticket_fare_per_person(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each labelled passenger's ticket group size and fare per person.

    A ticket's fare is shared by everyone travelling on it, so the comparable price is the
    fare divided by the number of rows holding that ticket. Group sizes come from a partial
    aggregate joined back on the ticket. The sizes are written first: adaptive execution
    splits the rows of a large group ticket (a tenth of all rows) across tasks only where
    the other side of the join is not an aggregate.
    """
    df = labelled_passengers(spark, tables_dir)
    sizes = df.groupBy("Ticket").agg(F.count(F.lit(1)).alias("group_size"))
    sizes = materialize(sizes, f"{run_dir(spark, 'ticket_fare_per_person', tables_dir)}/sizes")
    joined = df.select("PassengerId", "Ticket", "Fare").join(sizes, "Ticket")
    return joined.select(
        "PassengerId",
        "Ticket",
        "group_size",
        "Fare",
        (F.col("Fare") / F.col("group_size").cast("double")).alias("fare_per_person"),
    )


# Reference SQL (DuckDB) for the fare per person.
FARE_PER_PERSON_SQL = """
SELECT t.PassengerId, t.Ticket, g.group_size, t.Fare, t.Fare / CAST(g.group_size AS DOUBLE) AS fare_per_person
FROM passenger_train t JOIN (SELECT Ticket, COUNT(*) AS group_size FROM passenger_train GROUP BY Ticket) g
  ON t.Ticket = g.Ticket
"""
