"""The passenger preset: the manifest's feature rules and the feature-table build.

``engineer_features`` derives, in this order: Title, FamilySize, IsAlone, AgeGroup and
FareGroup from the raw values; then fills null Age and Fare with the table's median and null
or empty Embarked with its mode; then Surname and CabinLetter. Bands are assigned before
filling, so a filled age keeps the band ``Unknown``. Each table is filled from its own
statistics.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from berth.functions import bin_labels, group_size, indicator, prefix, recode, regex_token, text_before
from berth.operators.impute import ModeValue, impute_median, impute_mode, median_values, mode_value
from berth.sources import job_dir, labelled_passengers, publish, unlabelled_passengers
from berth.sources.tables import LABELLED_COLUMNS

# Title token: the first run of ASCII letters directly followed by a dot.
TITLE_PATTERN = r"([A-Za-z]+)\."
# Title classes and the raw tokens each one takes (exact, case-sensitive); the rest is Other.
TITLE_GROUPS = {
    "Mr": ["Mr"],
    "Miss": ["Miss", "Ms", "Mlle"],
    "Mrs": ["Mrs", "Mme"],
    "Master": ["Master"],
}
TITLE_OTHER = "Other"
# Age bands: upper bounds (inclusive) and labels; above the last bound is Senior.
AGE_BOUNDS = [12.0, 18.0, 30.0, 50.0]
AGE_LABELS = ["Child", "Teenager", "YoungAdult", "Adult", "Senior"]
# Fare bands: upper bounds (inclusive) and labels; above the last bound is High.
FARE_BOUNDS = [7.91, 14.454, 31.0]
FARE_LABELS = ["Low", "LowMedium", "Medium", "High"]
UNKNOWN_BAND = "Unknown"
UNKNOWN_CABIN = "U"

NUMERIC_FEATURES = ["Pclass", "Age", "Fare", "FamilySize", "IsAlone"]
CATEGORICAL_FEATURES = ["Sex", "Embarked", "Title", "CabinLetter"]
DERIVED_COLUMNS = ["Title", "FamilySize", "IsAlone", "AgeGroup", "FareGroup", "Surname", "CabinLetter"]
FEATURE_VIEW_COLUMNS = [
    "PassengerId", "Survived", "Pclass", "Sex", "Age", "AgeGroup", "FamilySize",
    "IsAlone", "Title", "Fare", "FareGroup", "Embarked", "CabinLetter",
]
MEDIAN_ERROR = 0.01


def raw_title():
    return regex_token("Name", TITLE_PATTERN, 1)


def title():
    return recode(raw_title(), TITLE_GROUPS, TITLE_OTHER)


def family_size():
    return group_size(["SibSp", "Parch"], 1)


def is_alone():
    return indicator(family_size() == 1)


def age_group():
    return bin_labels("Age", AGE_BOUNDS, AGE_LABELS, UNKNOWN_BAND)


def fare_group():
    return bin_labels("Fare", FARE_BOUNDS, FARE_LABELS, UNKNOWN_BAND)


def surname():
    return text_before("Name", ",")


def cabin_letter():
    return prefix("Cabin", 1, UNKNOWN_CABIN)


@dataclass(frozen=True)
class FillValues:
    """A table's fill values, computed once and reused by every consumer."""

    median_age: float | None
    median_fare: float | None
    port: ModeValue


def fill_values(df: DataFrame, relative_error: float = MEDIAN_ERROR) -> FillValues:
    """Median Age and Fare (one pass) and the modal Embarked (one pass) of ``df``."""
    medians = median_values(df, ["Age", "Fare"], relative_error)
    return FillValues(medians.get("Age"), medians.get("Fare"), mode_value(df, "Embarked"))


def derive_raw_features(df: DataFrame) -> DataFrame:
    """Title, FamilySize, IsAlone, AgeGroup and FareGroup from the unfilled values."""
    return df.withColumns(
        {
            "Title": title(),
            "FamilySize": family_size(),
            "IsAlone": is_alone(),
            "AgeGroup": age_group(),
            "FareGroup": fare_group(),
        }
    )


def engineer_features(df: DataFrame, fills: FillValues | None = None) -> DataFrame:
    """Keep every row, add the seven derived columns and fill Age, Fare and Embarked.

    ``fills`` defaults to the table's own statistics.
    """
    if fills is None:
        fills = fill_values(df)
    out = derive_raw_features(df)
    out = impute_median(out, {"Age": fills.median_age, "Fare": fills.median_fare})
    out = impute_mode(out, "Embarked", fills.port)
    return out.withColumns({"Surname": surname(), "CabinLetter": cabin_letter()})


def _with_label(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    if "Survived" in df.columns:
        return df
    return df.withColumn("Survived", F.lit(None).cast("int")).select(*keys, *LABELLED_COLUMNS)


def feature_columns() -> list[str]:
    return ["table_name", *LABELLED_COLUMNS, *DERIVED_COLUMNS]


@dataclass(frozen=True)
class FeatureTables:
    train: DataFrame
    test: DataFrame
    train_fills: FillValues
    test_fills: FillValues


def feature_tables(train_raw: DataFrame, test_raw: DataFrame, out_dir: str | None = None, keys: Sequence[str] = ()) -> FeatureTables:
    """Engineer a labelled and an unlabelled passenger table, each from its own statistics.

    The fill values are computed once per table and frozen into the plan as literals, so
    the engineered tables are a deterministic projection of the raw ones: every consumer
    (and every recomputation after a lost executor) sees the same values without a copy of
    the tables being written. With ``out_dir`` both feature tables are also published
    there (as a new version) and the returned tables read the published files. ``keys`` are
    further columns of the unlabelled table to carry along.
    """
    train_fills = fill_values(train_raw)
    test_fills = fill_values(test_raw)
    train = engineer_features(train_raw, train_fills).withColumn("table_name", F.lit("train"))
    test = engineer_features(_with_label(test_raw, keys), test_fills).withColumn("table_name", F.lit("test"))
    train, test = train.select(*feature_columns()), test.select(*keys, *feature_columns())
    if out_dir is not None:
        train = publish(train, f"{out_dir}/train")
        test = publish(test, f"{out_dir}/test")
    return FeatureTables(train, test, train_fills, test_fills)


def build_feature_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> FeatureTables:
    """``feature_tables`` of the passenger tables in a folder."""
    return feature_tables(labelled_passengers(spark, tables_dir), unlabelled_passengers(spark, tables_dir), out_dir)


def feature_table_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both engineered passenger tables, stacked with ``table_name`` 'train' or 'test'.

    The two feature tables are published (as a new version) in the job's folder.
    """
    tables = build_feature_tables(spark, tables_dir, job_dir(spark, "feature_table_build", tables_dir))
    return tables.train.unionByName(tables.test)


def engineered_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled table with its derived columns, filled from its own statistics."""
    return engineer_features(labelled_passengers(spark, tables_dir))


def feature_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The thirteen model-facing columns of the engineered labelled table."""
    train = engineer_features(labelled_passengers(spark, tables_dir))
    return train.select(*FEATURE_VIEW_COLUMNS)


# --- per-row feature queries over the labelled table -------------------------------------


def title_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw title token of each name, such as Mr or Countess ('' without one)."""
    return labelled_passengers(spark, tables_dir).select("PassengerId", "Name", raw_title().alias("Title"))


def title_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each name's title mapped onto Mr, Miss, Mrs, Master or Other."""
    return labelled_passengers(spark, tables_dir).select("PassengerId", "Name", title().alias("Title"))


def family_size_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Siblings and spouses plus parents and children plus one."""
    return labelled_passengers(spark, tables_dir).select(
        "PassengerId", "SibSp", "Parch", family_size().alias("FamilySize")
    )


def is_alone_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1 for passengers travelling without family, else 0."""
    return labelled_passengers(spark, tables_dir).select("PassengerId", "SibSp", "Parch", is_alone().alias("IsAlone"))


def age_group_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age band from the raw, unfilled age."""
    return labelled_passengers(spark, tables_dir).select("PassengerId", "Age", age_group().alias("AgeGroup"))


def fare_group_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fare band from the raw, unfilled fare."""
    return labelled_passengers(spark, tables_dir).select("PassengerId", "Fare", fare_group().alias("FareGroup"))


def surname_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The name's text before its first comma, unchanged."""
    return labelled_passengers(spark, tables_dir).select("PassengerId", "Name", surname().alias("Surname"))


def cabin_letter_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cabin's first character; U when the cabin is unknown."""
    return labelled_passengers(spark, tables_dir).select("PassengerId", "Cabin", cabin_letter().alias("CabinLetter"))


# Reference SQL (DuckDB) for the per-row feature queries above.
TITLE_TOKEN_SQL = r"""
SELECT PassengerId, Name, regexp_extract(Name, '([A-Za-z]+)\.', 1) AS Title FROM passenger_train
"""

TITLE_CLASS_SQL = r"""
SELECT PassengerId, Name,
  CASE regexp_extract(Name, '([A-Za-z]+)\.', 1)
    WHEN 'Mr' THEN 'Mr' WHEN 'Miss' THEN 'Miss' WHEN 'Ms' THEN 'Miss' WHEN 'Mlle' THEN 'Miss'
    WHEN 'Mrs' THEN 'Mrs' WHEN 'Mme' THEN 'Mrs' WHEN 'Master' THEN 'Master' ELSE 'Other' END AS Title
FROM passenger_train
"""

FAMILY_SIZE_SQL = """
SELECT PassengerId, SibSp, Parch, CAST(SibSp + Parch + 1 AS INTEGER) AS FamilySize FROM passenger_train
"""

IS_ALONE_SQL = """
SELECT PassengerId, SibSp, Parch,
  CASE WHEN SibSp + Parch + 1 = 1 THEN 1 ELSE 0 END AS IsAlone FROM passenger_train
"""

AGE_BAND_SQL = """
SELECT PassengerId, Age,
  CASE WHEN Age IS NULL THEN 'Unknown' WHEN isnan(Age) THEN 'Senior'
       WHEN Age <= 12 THEN 'Child' WHEN Age <= 18 THEN 'Teenager'
       WHEN Age <= 30 THEN 'YoungAdult' WHEN Age <= 50 THEN 'Adult' ELSE 'Senior' END AS AgeGroup
FROM passenger_train
"""

FARE_BAND_SQL = """
SELECT PassengerId, Fare,
  CASE WHEN Fare IS NULL THEN 'Unknown' WHEN isnan(Fare) THEN 'High'
       WHEN Fare <= 7.91 THEN 'Low' WHEN Fare <= 14.454 THEN 'LowMedium'
       WHEN Fare <= 31 THEN 'Medium' ELSE 'High' END AS FareGroup
FROM passenger_train
"""

SURNAME_SQL = """
SELECT PassengerId, Name,
  CASE WHEN Name IS NULL THEN NULL WHEN strpos(Name, ',') > 0 THEN substr(Name, 1, strpos(Name, ',') - 1)
       ELSE '' END AS Surname
FROM passenger_train
"""

CABIN_LETTER_SQL = """
SELECT PassengerId, Cabin, COALESCE(substr(Cabin, 1, 1), 'U') AS CabinLetter FROM passenger_train
"""
