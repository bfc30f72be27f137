"""Profiling jobs over the passenger tables: sizes, missing values, summaries, medians,
duplicates and the fill values the feature build uses.

Every function takes ``(spark, tables_dir)`` and returns a DataFrame. Reports run on the raw
tables, before any filling, so they describe the data as delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from berth.operators import profile
from berth.operators.duplicates import agreement, repeated_keys
from berth.operators.impute import impute_median, impute_mode, median_values, mode_value
from berth.operators.quantiles import approx_medians, exact_lower_medians
from berth.plans.passengers import MEDIAN_ERROR, fill_values
from berth.sources import job_dir, labelled_passengers, publish, unlabelled_passengers

NUMERIC_COLUMNS = ["Survived", "Pclass", "Age", "SibSp", "Parch", "Fare"]
SUMMARY_COLUMNS = ["column_name", "min_value", "max_value", "mean_value", "stddev_value"]


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the labelled and the unlabelled table."""
    return profile.table_row_counts(
        {
            "passenger_train": labelled_passengers(spark, tables_dir),
            "passenger_test": unlabelled_passengers(spark, tables_dir),
        }
    )


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type, missing count and missing share per column of the labelled table (one scan)."""
    return profile.column_profile(labelled_passengers(spark, tables_dir))


def missing_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled rows whose Age is null or NaN."""
    return profile.missing_rows(labelled_passengers(spark, tables_dir), "Age")


def value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each port code occurs, null and '' included."""
    return profile.value_counts(labelled_passengers(spark, tables_dir), "Embarked")


def most_frequent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most common port code and its count (null and '' compete as values)."""
    return profile.most_frequent(labelled_passengers(spark, tables_dir), "Embarked")


def preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five labelled rows by passenger number, then by the other columns."""
    df = labelled_passengers(spark, tables_dir)
    return profile.preview(df, 5, df.columns)


def age_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Min, max, mean and sample deviation of the raw Age."""
    return profile.numeric_summary(labelled_passengers(spark, tables_dir), ["Age"])


def fare_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Min, max, mean and sample deviation of the raw Fare."""
    return profile.numeric_summary(labelled_passengers(spark, tables_dir), ["Fare"])


def numeric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four statistics for every numeric column except the id, in one pass."""
    return profile.numeric_summary(labelled_passengers(spark, tables_dir), NUMERIC_COLUMNS)


def profile_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing share per labelled-table column in both tables, side by side."""
    train = profile.column_profile(labelled_passengers(spark, tables_dir))
    test = profile.column_profile(unlabelled_passengers(spark, tables_dir))
    return (
        train.select("column_name", "position", F.col("missing_pct").alias("train_missing_pct"))
        .join(test.select("column_name", F.col("missing_pct").alias("test_missing_pct")), "column_name", "left")
        .orderBy("position")
        .select("column_name", "train_missing_pct", "test_missing_pct")
    )


def column_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch medians of Age and Fare within a one-percent rank error."""
    return approx_medians(labelled_passengers(spark, tables_dir), ["Age", "Fare"], MEDIAN_ERROR)


def column_median_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact lower medians of Age and Fare."""
    return exact_lower_medians(labelled_passengers(spark, tables_dir), ["Age", "Fare"])


def impute_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled table with null ages set to the table's median age."""
    df = labelled_passengers(spark, tables_dir)
    return impute_median(df, median_values(df, ["Age"], MEDIAN_ERROR))


def impute_fare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled table with null fares set to the table's median fare."""
    df = labelled_passengers(spark, tables_dir)
    return impute_median(df, median_values(df, ["Fare"], MEDIAN_ERROR))


def impute_port(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled table with null or empty ports set to the table's modal port."""
    df = labelled_passengers(spark, tables_dir)
    return impute_mode(df, "Embarked", mode_value(df, "Embarked"))


def imputation_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median age, modal port and median fare of each table, as its feature build uses them."""
    rows = []
    for name, df in (
        ("passenger_train", labelled_passengers(spark, tables_dir)),
        ("passenger_test", unlabelled_passengers(spark, tables_dir)),
    ):
        fills = fill_values(df)
        rows.append((name, fills.median_age, fills.port.value, fills.median_fare))
    return spark.createDataFrame(
        rows, "table_name string, median_age double, modal_port string, median_fare double"
    )


def duplicate_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids with two or more rows in either table, with row and distinct-row counts."""
    parts = []
    for name, df in (
        ("passenger_train", labelled_passengers(spark, tables_dir)),
        ("passenger_test", unlabelled_passengers(spark, tables_dir)),
    ):
        parts.append(
            repeated_keys(df, ["PassengerId"]).select(
                F.lit(name).alias("table_name"), "PassengerId", "row_count", "versions"
            )
        )
    return parts[0].unionByName(parts[1])


def dedup_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per labelled id whose rows all agree; conflicting ids go to a review table.

    One aggregate decides every id and is written once, split by agreement: the
    ``agrees=false`` part is the review table (id and row count, for resolving by hand) and
    the clean rows are read from the ``agrees=true`` part.
    """
    df = labelled_passengers(spark, tables_dir)
    decided = agreement(df, ["PassengerId"])
    path = f"{job_dir(spark, 'dedup_passengers', tables_dir)}/decided"
    stored = publish(decided, path, partition_by=["agrees"])
    return stored.filter("agrees").select(*df.columns)


# Reference SQL (DuckDB) for the exact profiling queries above.
ROW_COUNT_SQL = """
SELECT 'passenger_train' AS table_name, COUNT(*) AS row_count FROM passenger_train
UNION ALL SELECT 'passenger_test', COUNT(*) FROM passenger_test
"""

MISSING_AGE_ROWS_SQL = """
SELECT * FROM passenger_train WHERE Age IS NULL OR isnan(Age)
"""

PORT_COUNTS_SQL = """
SELECT Embarked, COUNT(*) AS count FROM passenger_train GROUP BY Embarked
"""

MODAL_PORT_SQL = """
SELECT Embarked, COUNT(*) AS count FROM passenger_train GROUP BY Embarked
ORDER BY count DESC, Embarked ASC NULLS LAST LIMIT 1
"""

FIRST_FIVE_SQL = """
SELECT * FROM passenger_train
ORDER BY PassengerId NULLS FIRST, Survived NULLS FIRST, Pclass NULLS FIRST, Name NULLS FIRST,
  Sex NULLS FIRST, Age NULLS FIRST, SibSp NULLS FIRST, Parch NULLS FIRST, Ticket NULLS FIRST,
  Fare NULLS FIRST, Cabin NULLS FIRST, Embarked NULLS FIRST
LIMIT 5
"""


def _summary_sql(column: str) -> str:
    value = f"CASE WHEN isnan(CAST({column} AS DOUBLE)) THEN NULL ELSE CAST({column} AS DOUBLE) END"
    return (
        f"SELECT '{column}' AS column_name, MIN({value}) AS min_value, MAX({value}) AS max_value, "
        f"AVG({value}) AS mean_value, STDDEV_SAMP({value}) AS stddev_value FROM passenger_train"
    )


AGE_SUMMARY_SQL = _summary_sql("Age")
FARE_SUMMARY_SQL = _summary_sql("Fare")
NUMERIC_SUMMARY_SQL = "\nUNION ALL\n".join(_summary_sql(c) for c in NUMERIC_COLUMNS)


def _missing_sql(column: str, kind: str, table: str) -> str:
    if kind == "double":
        test = f"{column} IS NULL OR isnan({column})"
    elif kind == "string":
        test = f"{column} IS NULL OR regexp_matches({column}, '^\\s*(?i:nan)\\s*$')"
    else:
        test = f"{column} IS NULL"
    return f"COUNT(*) FILTER (WHERE {test})"


_TRAIN_KINDS = [
    ("PassengerId", "bigint"), ("Survived", "int"), ("Pclass", "int"), ("Name", "string"),
    ("Sex", "string"), ("Age", "double"), ("SibSp", "int"), ("Parch", "int"),
    ("Ticket", "string"), ("Fare", "double"), ("Cabin", "string"), ("Embarked", "string"),
]


def _profile_sql(table: str, kinds: list[tuple[str, str]]) -> str:
    parts = []
    for i, (c, kind) in enumerate(kinds):
        parts.append(
            f"SELECT '{c}' AS column_name, {i + 1} AS position, '{kind}' AS data_type, "
            f"{_missing_sql(c, kind, table)} AS missing, "
            f"{_missing_sql(c, kind, table)} / NULLIF(COUNT(*), 0) * 100.0 AS missing_pct FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


COLUMN_PROFILE_SQL = _profile_sql("passenger_train", _TRAIN_KINDS)

PROFILE_COMPARE_SQL = f"""
WITH tr AS ({COLUMN_PROFILE_SQL}),
te AS ({_profile_sql("passenger_test", [k for k in _TRAIN_KINDS if k[0] != "Survived"])})
SELECT tr.column_name, tr.missing_pct AS train_missing_pct, te.missing_pct AS test_missing_pct
FROM tr LEFT JOIN te ON tr.column_name = te.column_name
"""

LOWER_MEDIANS_SQL = """
SELECT 'Age' AS column_name,
  quantile_disc(CASE WHEN isnan(Age) THEN NULL ELSE Age END, 0.5) AS median FROM passenger_train
UNION ALL
SELECT 'Fare', quantile_disc(CASE WHEN isnan(Fare) THEN NULL ELSE Fare END, 0.5) FROM passenger_train
"""

REPEATED_IDS_SQL = """
SELECT 'passenger_train' AS table_name, PassengerId, COUNT(*) AS row_count,
  COUNT(DISTINCT (Survived, Pclass, Name, Sex, Age, SibSp, Parch, Ticket, Fare, Cabin, Embarked)) AS versions
FROM passenger_train GROUP BY PassengerId HAVING COUNT(*) >= 2
UNION ALL
SELECT 'passenger_test', PassengerId, COUNT(*),
  COUNT(DISTINCT (Pclass, Name, Sex, Age, SibSp, Parch, Ticket, Fare, Cabin, Embarked))
FROM passenger_test GROUP BY PassengerId HAVING COUNT(*) >= 2
"""

AGREED_PASSENGERS_SQL = """
WITH versions AS (
  SELECT PassengerId, COUNT(DISTINCT (Survived, Pclass, Name, Sex, Age, SibSp, Parch, Ticket, Fare, Cabin, Embarked)) AS v
  FROM passenger_train GROUP BY PassengerId
)
SELECT DISTINCT t.* FROM passenger_train t JOIN versions USING (PassengerId) WHERE v = 1
"""

TEST_COLUMN_PROFILE_SQL = _profile_sql("passenger_test", [k for k in _TRAIN_KINDS if k[0] != "Survived"])

MODE_FILLED_PORT_SQL = """
SELECT PassengerId, Survived, Pclass, Name, Sex, Age, SibSp, Parch, Ticket, Fare, Cabin,
  CASE WHEN Embarked IS NULL OR Embarked = '' THEN (
    SELECT Embarked FROM passenger_train GROUP BY Embarked ORDER BY COUNT(*) DESC, Embarked ASC NULLS LAST LIMIT 1
  ) ELSE Embarked END AS Embarked
FROM passenger_train
"""
