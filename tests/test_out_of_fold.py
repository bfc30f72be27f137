"""Scores by forests that never saw the passenger, and the report of their errors."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from berth.plans import out_of_fold, survival
from berth.sources import labelled_passengers
from tests.conftest import data_root


@pytest.fixture(scope="module")
def scored(spark):
    return out_of_fold._scored_folds(spark, os.path.join(data_root(), "sf0.01"))


def test_every_row_is_scored_in_its_passengers_fold(spark, scored):
    labelled = labelled_passengers(spark, os.path.join(data_root(), "sf0.01")).select("PassengerId", "Survived")
    rows = scored.select("PassengerId", "Survived")
    assert labelled.exceptAll(rows).isEmpty() and rows.exceptAll(labelled).isEmpty()
    assert scored.groupBy("PassengerId").agg(F.count_distinct("fold").alias("n")).where("n > 1").isEmpty()
    assert scored.where("probability is null or (prediction = 1) != (probability > 0.5)").isEmpty()


def test_report_adds_up_and_beats_the_majority(spark, scored):
    report = out_of_fold.report_errors(scored, out_of_fold.GROUPS).collect()
    whole = next(r for r in report if r["dimension"] == "all")
    assert whole["accuracy"] > max(whole["positives"], whole["total"] - whole["positives"]) / whole["total"]
    for name in out_of_fold.GROUPS:
        for count in ("total", "positives", "true_positives", "false_positives", "false_negatives", "true_negatives"):
            assert sum(r[count] for r in report if r["dimension"] == name) == whole[count]
    rates = survival.survival_report(spark, os.path.join(data_root(), "sf0.01")).collect()
    want = {(r["dimension"], r["key_value"]): (r["total"], r["positives"]) for r in rates}
    assert {(r["dimension"], r["key_value"]): (r["total"], r["positives"]) for r in report if r is not whole} == want


def test_rates_without_a_divisor_are_null(spark):
    # Made-up scores: nobody survived and nobody was predicted to.
    scored = spark.createDataFrame([(0, 0, "x"), (0, 0, None)], "Survived int, prediction int, g string")
    rows = {(r["dimension"], r["key_value"]): (r["accuracy"], r["precision"], r["recall"]) for r in out_of_fold.report_errors(scored, {"G": "g"}).collect()}
    assert rows == {key: (1.0, None, None) for key in [("G", "x"), ("G", None), ("all", None)]}
