"""Feature rules, imputation and profiling on small hand-built rows, odd cases included."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from berth.functions import is_missing, rate_pct
from berth.operators.impute import impute_median, impute_mode, median_values, mode_value
from berth.operators.profile import column_profile, most_frequent
from berth.operators.quantiles import approx_medians, exact_lower_medians
from berth.operators.rates import outcome_rate
from berth.plans.passengers import engineer_features
from berth.sources.tables import LABELLED_SCHEMA

# Invented passengers exercising every band edge, title shape and missing-value rule.
EDGE_ROWS = [
    (1, 0, 3, "Ash, Mr. Al", "male", 12.0, 0, 0, "T1", 7.91, None, "S"),
    (2, 1, 2, "Birch, Ms. Bo", "female", 12.5, 1, 0, "T2", 7.92, "C10", "S"),
    (3, 1, 3, "Cedar, Mlle. Cy", "female", 18.0, 0, 2, "T3", 14.454, "F G1", "C"),
    (4, 1, 1, "de Elm, Mme. Di", "female", 18.5, 1, 1, "T4", 14.4542, "B1 B2", "S"),
    (5, 0, 3, "Fir, Master. Ed", "male", 30.0, 0, 0, "T5", 31.0, "", "Q"),
    (6, 0, 3, "St. Oak, Mr. Fo", "male", 30.5, 0, 0, "T6", 31.01, None, None),
    (7, 0, 1, "Pine, Dr. Gi", "male", 50.0, None, 0, "T7", 0.0, None, ""),
    (8, 0, 3, "No separators", "male", 50.5, 8, 2, "T8", None, None, "S"),
    (9, 1, 1, None, "female", None, 0, 0, "T9", 500.0, None, "C"),
]

EXPECTED = {
    1: ("Mr", 1, 1, "Child", "Low", "Ash", "U", 12.0, 7.91, "S"),
    2: ("Miss", 2, 0, "Teenager", "LowMedium", "Birch", "C", 12.5, 7.92, "S"),
    3: ("Miss", 3, 0, "Teenager", "LowMedium", "Cedar", "F", 18.0, 14.454, "C"),
    4: ("Mrs", 3, 0, "YoungAdult", "Medium", "de Elm", "B", 18.5, 14.4542, "S"),
    5: ("Master", 1, 1, "YoungAdult", "Medium", "Fir", "", 30.0, 31.0, "Q"),
    6: ("Other", 1, 1, "Adult", "High", "St. Oak", "U", 30.5, 31.01, "S"),
    7: ("Other", None, 0, "Adult", "Low", "Pine", "U", 50.0, 0.0, "S"),
    8: ("Other", 11, 0, "Senior", "Unknown", "", "U", 50.5, 14.454, "S"),
    9: ("Other", 1, 1, "Unknown", "High", None, "U", 18.5, 500.0, "C"),
}


@pytest.fixture(scope="module")
def edge(spark):
    return spark.createDataFrame(EDGE_ROWS, LABELLED_SCHEMA)


def test_engineer_features_edge_rows(edge):
    out = engineer_features(edge).collect()
    assert len(out) == len(EDGE_ROWS)
    for row in out:
        got = (
            row["Title"], row["FamilySize"], row["IsAlone"], row["AgeGroup"], row["FareGroup"],
            row["Surname"], row["CabinLetter"], row["Age"], row["Fare"], row["Embarked"],
        )
        assert got == EXPECTED[row["PassengerId"]], row["PassengerId"]


def test_nan_age_is_missing_not_filled_and_senior(spark):
    rows = [(1, 0, 3, "A, Mr. B", "male", float("nan"), 0, 0, "T", 5.0, None, "S"),
            (2, 1, 3, "A, Mr. C", "male", None, 0, 0, "T", 5.0, None, "S"),
            (3, 1, 3, "A, Mr. D", "male", 40.0, 0, 0, "T", 5.0, None, "S")]
    df = spark.createDataFrame(rows, LABELLED_SCHEMA)
    out = {r["PassengerId"]: r for r in engineer_features(df).collect()}
    assert math.isnan(out[1]["Age"]) and out[1]["AgeGroup"] == "Senior"
    assert out[2]["Age"] == 40.0 and out[2]["AgeGroup"] == "Unknown"
    profile = {r["column_name"]: r["missing"] for r in column_profile(df).collect()}
    assert profile["Age"] == 2


def test_text_nan_counts_as_missing(spark):
    df = spark.createDataFrame([("abc",), ("NaN",), ("",), (None,), (" nan ",)], "v string")
    missing = df.select(F.count_if(is_missing(F.col("v"), df.schema["v"].dataType))).first()[0]
    assert missing == 3


def test_medians_ignore_nan_and_are_observed(spark):
    df = spark.createDataFrame(
        [(1.0,), (2.0,), (3.0,), (4.0,), (float("nan"),), (float("nan"),), (float("nan"),), (None,)], "v double"
    )
    assert approx_medians(df, ["v"]).first()["median"] == 2.0
    assert exact_lower_medians(df, ["v"]).first()["median"] == 2.0


def test_all_null_and_empty_columns_stay_unchanged(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "id int, v double")
    assert median_values(df, ["v"]) == {"v": None}
    assert impute_median(df, {"v": None}).filter("v IS NULL").count() == 2
    empty = spark.createDataFrame([], "v double")
    assert exact_lower_medians(empty, ["v"]).first()["median"] is None
    assert impute_mode(empty.withColumn("e", F.lit("x")), "e", mode_value(empty.withColumn("e", F.lit("x")), "e")).count() == 0


@pytest.mark.parametrize("buckets", [2, 3, 8, 50])
def test_exact_median_matches_sorting(spark, buckets):
    values = [float((i * 37) % 101) for i in range(500)] + [7.0] * 300
    df = spark.createDataFrame([(v,) for v in values], "v double")
    ordered = sorted(values)
    expected = ordered[(len(ordered) + 1) // 2 - 1]
    assert exact_lower_medians(df, ["v"], buckets=buckets).first()["median"] == expected


def test_approx_median_rank_within_bound(spark):
    values = [float(i % 997) * 1.5 for i in range(20000)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    m = approx_medians(df, ["v"], 0.01).first()["median"]
    ordered = sorted(values)
    assert m in set(values)
    below = sum(1 for v in ordered if v < m)
    at_most = sum(1 for v in ordered if v <= m)
    half, slack = len(values) / 2, 0.01 * len(values)
    assert below - slack <= half <= at_most + slack


def test_mode_null_wins_and_ties(spark):
    df = spark.createDataFrame([(None,), (None,), ("S",), ("",)], "Embarked string")
    mode = mode_value(df, "Embarked")
    assert mode.found and mode.value is None
    assert [r[0] for r in impute_mode(df, "Embarked", mode).collect()] == [None, None, "S", None]
    tie = spark.createDataFrame([("C",), ("C",), ("S",), ("S",), (None,)], "Embarked string")
    assert most_frequent(tie, "Embarked").first()["Embarked"] == "C"
    assert impute_mode(tie, "Embarked", mode_value(tie, "Embarked")).filter("Embarked IS NULL").count() == 0


def test_rate_rounding_and_null_ids(spark):
    rows = [(i, 1 if i < 23 else 0, "a") for i in range(160)] + [(None, 1, "b"), (None, 0, "b")]
    df = spark.createDataFrame(rows, "PassengerId bigint, Survived int, k string")
    out = {r["k"]: r for r in outcome_rate(df, ["k"]).collect()}
    assert out["a"]["rate_pct"] == 14.37 and out["a"]["total"] == 160
    assert out["b"]["total"] == 0 and out["b"]["rate_pct"] is None
    assert spark.range(1).select(rate_pct(F.lit(1), F.lit(0))).first()[0] is None


def test_agreement_treats_nan_and_null_as_equal(spark):
    from berth.operators.duplicates import repeated_keys, split_by_agreement

    nan = float("nan")
    # Invented rows: key 1 repeats exactly (NaN and null included), key 2 differs only in
    # letter case, key 3 occurs once.
    rows = [(1, nan, None, "a"), (1, nan, None, "a"), (2, 1.0, 5, "x"), (2, 1.0, 5, "X"), (3, 2.0, 1, "y")]
    df = spark.createDataFrame(rows, "k bigint, v double, n int, s string")
    agreed, conflicting = split_by_agreement(df, ["k"])
    assert sorted(r["k"] for r in agreed.collect()) == [1, 3]
    assert [(r["k"], r["row_count"]) for r in conflicting.collect()] == [(2, 2)]
    repeats = {r["k"]: (r["row_count"], r["versions"]) for r in repeated_keys(df, ["k"]).collect()}
    assert repeats == {1: (2, 1), 2: (2, 2)}
