"""Fill values within their rank bound, and the feature tables against SQL using them."""

from __future__ import annotations

import math
import os

import pyarrow.parquet as pq
import pytest

from berth.plans import passengers, profiling
from tests.conftest import assert_same_rows, data_root, duck_rows

TABLES = ["passenger_train", "passenger_test", "manifest_lines", "manifest_changes"]
SCALES = ["sf0.01", "odd"]


def _values(tables: str, table: str, column: str) -> list[float]:
    raw = pq.read_table(os.path.join(tables, f"{table}.parquet"), columns=[column]).column(0).to_pylist()
    return sorted(v for v in raw if v is not None and not math.isnan(v))


def _within_bound(values: list[float], m: float, error: float = 0.01) -> bool:
    below = sum(1 for v in values if v < m)
    at_most = sum(1 for v in values if v <= m)
    half, slack = len(values) / 2, error * len(values)
    return m in set(values) and below - slack <= half <= at_most + slack


@pytest.mark.parametrize("scale", SCALES)
def test_fill_values_meet_the_rank_bound(spark, scale):
    tables = os.path.join(data_root(), scale)
    for row in profiling.imputation_values(spark, tables).collect():
        assert _within_bound(_values(tables, row["table_name"], "Age"), row["median_age"])
        assert _within_bound(_values(tables, row["table_name"], "Fare"), row["median_fare"])
    for row in profiling.column_median(spark, tables).collect():
        assert _within_bound(_values(tables, "passenger_train", row["column_name"]), row["median"])


def _engineered_sql(table: str, name: str, age: float, fare: float, port: str | None) -> str:
    label = "Survived" if table == "passenger_train" else "CAST(NULL AS INTEGER) AS Survived"
    port_sql = "NULL" if port is None else "'" + port.replace("'", "''") + "'"
    return f"""
SELECT '{name}' AS table_name, PassengerId, {label}, Pclass, Name, Sex,
  COALESCE(Age, {age!r}) AS Age, SibSp, Parch, Ticket, COALESCE(Fare, {fare!r}) AS Fare, Cabin,
  CASE WHEN Embarked IS NULL OR Embarked = '' THEN {port_sql} ELSE Embarked END AS Embarked,
  CASE regexp_extract(Name, '([A-Za-z]+)\\.', 1) WHEN 'Mr' THEN 'Mr' WHEN 'Miss' THEN 'Miss'
    WHEN 'Ms' THEN 'Miss' WHEN 'Mlle' THEN 'Miss' WHEN 'Mrs' THEN 'Mrs' WHEN 'Mme' THEN 'Mrs'
    WHEN 'Master' THEN 'Master' ELSE 'Other' END AS Title,
  CAST(SibSp + Parch + 1 AS INTEGER) AS FamilySize,
  CASE WHEN SibSp + Parch + 1 = 1 THEN 1 ELSE 0 END AS IsAlone,
  CASE WHEN Age IS NULL THEN 'Unknown' WHEN isnan(Age) THEN 'Senior' WHEN Age <= 12 THEN 'Child'
    WHEN Age <= 18 THEN 'Teenager' WHEN Age <= 30 THEN 'YoungAdult' WHEN Age <= 50 THEN 'Adult'
    ELSE 'Senior' END AS AgeGroup,
  CASE WHEN Fare IS NULL THEN 'Unknown' WHEN isnan(Fare) THEN 'High' WHEN Fare <= 7.91 THEN 'Low'
    WHEN Fare <= 14.454 THEN 'LowMedium' WHEN Fare <= 31 THEN 'Medium' ELSE 'High' END AS FareGroup,
  CASE WHEN Name IS NULL THEN NULL WHEN strpos(Name, ',') > 0 THEN substr(Name, 1, strpos(Name, ',') - 1)
    ELSE '' END AS Surname,
  COALESCE(substr(Cabin, 1, 1), 'U') AS CabinLetter
FROM {table}
"""


@pytest.mark.parametrize("scale", SCALES)
def test_feature_tables_match_sql_with_their_fill_values(spark, scale):
    tables = os.path.join(data_root(), scale)
    fills = {r["table_name"]: r for r in profiling.imputation_values(spark, tables).collect()}
    sql = "\nUNION ALL\n".join(
        _engineered_sql(t, name, fills[t]["median_age"], fills[t]["median_fare"], fills[t]["modal_port"])
        for t, name in (("passenger_train", "train"), ("passenger_test", "test"))
    )
    assert_same_rows(passengers.feature_table_build(spark, tables), duck_rows(tables, sql, TABLES))
