"""Declared schemas of the passenger tables and readers that apply them.

Reading with a declared schema (rather than inferring one) keeps every job's column types
fixed whatever the files hold, and lets Spark prune columns and push filters into the
Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Passenger columns, in table order, with their types.
PASSENGER_FIELDS: list[tuple[str, T.DataType]] = [
    ("PassengerId", T.LongType()),
    ("Survived", T.IntegerType()),
    ("Pclass", T.IntegerType()),
    ("Name", T.StringType()),
    ("Sex", T.StringType()),
    ("Age", T.DoubleType()),
    ("SibSp", T.IntegerType()),
    ("Parch", T.IntegerType()),
    ("Ticket", T.StringType()),
    ("Fare", T.DoubleType()),
    ("Cabin", T.StringType()),
    ("Embarked", T.StringType()),
]

LABEL = "Survived"
ID = "PassengerId"

LABELLED_COLUMNS = [name for name, _ in PASSENGER_FIELDS]
UNLABELLED_COLUMNS = [name for name in LABELLED_COLUMNS if name != LABEL]

LABELLED_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in PASSENGER_FIELDS])
UNLABELLED_SCHEMA = T.StructType([f for f in LABELLED_SCHEMA.fields if f.name != LABEL])

CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType(), True),
        T.StructField("PassengerId", T.LongType(), True),
        T.StructField("op", T.StringType(), True),
        T.StructField("changed_at", T.TimestampType(), True),
        T.StructField("loaded_at", T.TimestampType(), True),
    ]
    + [f for f in LABELLED_SCHEMA.fields if f.name != ID]
)

LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType(), True),
        T.StructField("arrived_at", T.TimestampType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "passenger_train": LABELLED_SCHEMA,
    "passenger_test": UNLABELLED_SCHEMA,
    "manifest_changes": CHANGE_SCHEMA,
    "manifest_lines": LINE_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` under ``tables_dir`` (one Parquet dataset per table)."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def labelled_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "passenger_train")


def unlabelled_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "passenger_test")


def manifest_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "manifest_changes")


def manifest_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "manifest_lines")
