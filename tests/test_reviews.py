"""Companions, feature shift, file audit and change history."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from berth.plans import companions, history, manifest, shift
from berth.sources import manifest_lines
from tests.conftest import assert_same_rows, data_root, duck_rows, sorted_rows
from tests.test_reference_sql import TABLES, _scales


@pytest.mark.parametrize("scale", _scales())
@pytest.mark.parametrize(
    "query,sql",
    [(companions.companion_outcomes, companions.COMPANION_OUTCOMES_SQL), (shift.feature_shift, shift.FEATURE_SHIFT_SQL)],
    ids=["companion_outcomes", "feature_shift"],
)
def test_matches_reference_sql(spark, scale, query, sql):
    tables = os.path.join(data_root(), scale)
    assert_same_rows(query(spark, tables), duck_rows(tables, sql, TABLES))


def test_every_line_is_accounted_for(spark):
    # Made-up files: one damaged and incomplete, one without a header, one with only a header.
    header = "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"
    good = '1,0,3,"Doe, Mr. Al",male,20,0,0,T1,7.5,,S'
    rows = [(1, 1, header), (1, 2, good), (1, 3, " "), (1, 4, header), (1, 5, "1,2"), (1, 9, good), (2, 2, good), (3, 1, header.replace("Survived,", ""))]
    lines = spark.createDataFrame(rows, "file_id long, line_no int, line string").withColumn("arrived_at", F.lit("2026-03-01").cast("timestamp"))
    got = {r["file_id"]: tuple(r)[2:] for r in history.account_for_lines(lines).collect()}
    assert got == {1: (True, 6, 9, 2, 2, 1), 2: (None, 1, 2, None, None, None), 3: (False, 1, 1, 0, 0, 0)}


def test_file_audit_agrees_with_ingestion(spark):
    tables = os.path.join(data_root(), "sf0.001")
    total = history.manifest_file_audit(spark, tables).agg(F.sum("line_count"), F.sum("valid_lines"), F.sum("rejected_lines")).first()
    counts = [manifest_lines(spark, tables), manifest.manifest_csv_ingest(spark, tables), manifest.manifest_quarantine(spark, tables)]
    assert list(total) == [df.count() for df in counts]


@pytest.mark.parametrize("scale", _scales())
def test_history_ends_in_the_current_table(spark, scale):
    tables = os.path.join(data_root(), scale)
    steps = history.passenger_changes_timeline(spark, tables).cache()
    last = steps.groupBy("PassengerId").agg(F.max_by("after", "step").alias("after"))
    current = manifest.manifest_upsert(spark, tables).join(last.select("PassengerId"), "PassengerId", "left_semi")
    ended = last.where("after is not null").select("PassengerId", "after.*")
    assert sorted_rows(map(tuple, ended.collect())) == sorted_rows(map(tuple, current.select(ended.columns).collect()))
    after = {(r["PassengerId"], r["step"]): str(r["after"]) for r in steps.collect()}
    assert all(str(r["before"]) == after[r["PassengerId"], r["step"] - 1] for r in steps.where("step > 1").collect())
    starts = steps.where("step = 1 and before is not null").select("PassengerId", "before.*")
    train = spark.read.parquet(f"{tables}/passenger_train.parquet").join(last, "PassengerId", "left_semi").distinct()
    assert sorted_rows(map(tuple, starts.collect())) == sorted_rows(map(tuple, train.select(starts.columns).collect()))
