"""Reasons, corrections and the certainty of a ranking, against their definitions."""

from __future__ import annotations

import math
import os
import random
import tempfile

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from berth.plans import explain, modeling
from berth.plans.passengers import engineer_features
from berth.sources import unlabelled_passengers
from tests.conftest import data_root

FEATURES = ["Pclass", "Age", "Fare", "FamilySize", "IsAlone", "Sex", "Embarked", "Title", "CabinLetter"]


def test_reasons_add_up_to_the_prediction(spark):
    tables = os.path.join(data_root(), "sf0.001")
    reasons = explain.prediction_reasons(spark, tables)
    assert reasons.columns == ["PassengerId", "probability", "base", *FEATURES]
    rows = reasons.collect()
    assert len(rows) == unlabelled_passengers(spark, tables).count()
    for row in rows:
        assert sum(row[2:]) == pytest.approx(math.log(row["probability"] / (1 - row["probability"])), abs=1e-9)
    same = modeling.logistic_regression(spark, tables).collect()
    assert sorted(row["probability"] for row in rows) == pytest.approx(sorted(row["probability"] for row in same), abs=1e-9)
    sexes = engineer_features(unlabelled_passengers(spark, tables)).select("PassengerId", F.col("Sex").alias("value")).distinct()
    per_value = reasons.join(sexes, "PassengerId").groupBy("value").agg(F.countDistinct("Sex").alias("effects")).collect()
    assert {row["effects"] for row in per_value} == {1}


def test_corrections_change_predictions_only_if_valid(spark):
    source, tables = os.path.join(data_root(), "sf0.001"), tempfile.mkdtemp(prefix="berth-retrain-")
    for name in ("passenger_train", "passenger_test", "manifest_changes"):
        pq.write_table(pq.read_table(os.path.join(source, f"{name}.parquet")), os.path.join(tables, f"{name}.parquet"))
    # The newest correction leaves a passenger with nothing but a label.
    changes = pq.read_table(os.path.join(source, "manifest_changes.parquet"))
    newest = changes.sort_by([("changed_at", "descending")]).to_pylist()[0]
    known = pq.read_table(os.path.join(source, "passenger_train.parquet"))["PassengerId"][0].as_py()
    bare = {name: None for name in newest} | {"change_id": -1, "PassengerId": known, "op": "update", "Survived": 1}
    bare |= {"changed_at": newest["changed_at"], "loaded_at": newest["loaded_at"]}
    pq.write_table(pa.concat_tables([changes, pa.Table.from_pylist([bare], changes.schema)]), os.path.join(tables, "manifest_changes.parquet"))
    output = os.path.join(tables, "predictions")
    rows = explain.retrain_after_corrections(spark, tables, output).collect()
    assert len(rows) == unlabelled_passengers(spark, tables).count()
    assert all({row["before"], row["after"]} <= {0, 1} and row["changed"] == (row["before"] != row["after"]) for row in rows)
    written = spark.read.csv(output, header=True, inferSchema=True).collect()
    assert sorted(map(tuple, written)) == sorted((row["PassengerId"], row["after"]) for row in rows)
    # Without a valid change, the rows are the same in another order and other files.
    changes = spark.read.parquet(os.path.join(source, "manifest_changes.parquet")).withColumn("op", F.lit("unknown"))
    changes.write.mode("overwrite").parquet(os.path.join(tables, "none", "manifest_changes.parquet"))
    for name in ("passenger_train", "passenger_test"):
        pq.write_table(pq.read_table(os.path.join(source, f"{name}.parquet")), os.path.join(tables, "none", f"{name}.parquet"))
    assert not any(row["changed"] for row in explain.retrain_after_corrections(spark, os.path.join(tables, "none")).collect())


def test_gap_range_agrees_with_plain_resampling(spark):
    """Passengers with one to three rows; the second model is a little worse than the first."""
    draw = random.Random(3)
    made = [(i // 2 if i % 3 else i, int(draw.random() < 0.8), int(draw.random() < 0.77), 1) for i in range(1500)]
    made = [(key, one, two, one) for key, one, two, _ in made]
    hits = spark.createDataFrame(made, "PassengerId long, one int, two int, same int").repartition(3)
    found = {row["model"]: row for row in explain.ranking_certainty(hits, ["one", "two", "same"]).collect()}
    assert tuple(found["same"][3:]) == tuple(found["one"][3:]) == (0, 0, 0.0, 0.0, 0.0)
    row = found["two"]
    assert row["held_out_rows"] == 1500 and row["accuracy"] == pytest.approx(np.mean([r[2] for r in made]))
    assert row["best_only"] == sum(r[1] > r[2] for r in made) and row["this_only"] == sum(r[1] < r[2] for r in made)
    groups: dict[int, list[int]] = {}
    for key, one, two, _ in made:
        groups.setdefault(key, []).append(one - two)
    sums, sizes = np.array([(sum(g), len(g)) for g in groups.values()]).T
    picks = np.random.default_rng(1).integers(0, len(sums), (4000, len(sums)))
    low, high = np.percentile(sums[picks].sum(1) / sizes[picks].sum(1), [2.5, 97.5])
    assert abs(row["gap_low"] - low) < (high - low) / 10 and abs(row["gap_high"] - high) < (high - low) / 10


def test_ranking_covers_models_and_rules(spark):
    tables = os.path.join(data_root(), "sf0.001")
    rows = explain.model_ranking_certainty(spark, tables).collect()
    board = {row["model"]: row["accuracy"] for row in modeling.holdout_leaderboard(spark, tables).collect()}
    assert {row["model"]: pytest.approx(row["accuracy"]) for row in rows} == board
    assert all(row["gap_low"] <= row["gap"] <= row["gap_high"] and row["gap"] >= 0 for row in rows)
