"""CSV exchange and the job from manifest files to predictions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from berth.plans import files, manifest, modeling
from berth.sources import LABELLED_SCHEMA, LINE_SCHEMA, read_csv
from tests.conftest import tables_dir


def test_text_with_line_breaks_comes_back_as_written(spark, tmp_path):
    # Made-up names: line breaks, quotes, spaces and commas.
    names = ["Doe, Mr. Al\nBo", "Doe,\r\nMrs. \"Cy\"", "\nRoe", "a\rb", ' "x",\n ', "", None]
    rows = [(i, 1, 3, name, "male", None, 0, 0, "T\n1", float("nan"), None, "") for i, name in enumerate(names)]
    spark.createDataFrame(rows, LABELLED_SCHEMA).write.parquet(str(tmp_path / "passenger_train.parquet"))
    for job in (files.csv_write, files.csv_read):
        back = {r.PassengerId: (r.Name, r.Ticket, r.Embarked) for r in job(spark, str(tmp_path)).collect()}
        assert back == {i: (name, "T\n1", "") for i, name in enumerate(names)}


def test_no_file_of_the_export_is_larger_than_one_task_should_read(spark, tmp_path, monkeypatch):
    rows = [(i, 1, 3, f"Doe,\n{i}", "male", 1.5, 0, 0, "T", 1.5, "C1", "S") for i in range(95)]  # made up
    spark.createDataFrame(rows, LABELLED_SCHEMA).coalesce(1).write.parquet(str(tmp_path / "passenger_train.parquet"))
    monkeypatch.setattr(files, "ROWS_PER_FILE", 10)
    for job in (files.csv_write, files.csv_read):
        back = job(spark, str(tmp_path))
        assert sorted(map(tuple, back.collect())) == rows
        sizes = back.groupBy(F.input_file_name()).count().collect()
        assert len(sizes) == 10 and max(size["count"] for size in sizes) == 10


def test_every_unlabelled_line_gets_a_prediction(spark, tmp_path):
    output = str(tmp_path / "out")
    found = modeling.csv_to_predictions(spark, tables_dir("sf0.01"), output).collect()
    lines = manifest.manifest_csv_ingest(spark, tables_dir("sf0.01")).where("Survived is null")
    assert sorted(r[:3] for r in found) == sorted(map(tuple, lines.select("file_id", "line_no", "PassengerId").collect()))
    assert {r.Survived for r in found} == {0, 1}
    written = read_csv(spark, output, schema=spark.createDataFrame([], modeling.PREDICTION_SCHEMA).schema)
    assert sorted(map(tuple, written.collect())) == sorted((r.PassengerId, r.Survived) for r in found)


@pytest.fixture
def lines(spark, tmp_path):
    def written(*texts):
        rows = [(1, dt.datetime(2026, 3, 1), number, text) for number, text in enumerate(texts, 1)]
        spark.createDataFrame(rows, LINE_SCHEMA).write.parquet(str(tmp_path / "manifest_lines.parquet"))
        return str(tmp_path)

    return written


#: A made-up passenger.
PASSENGER = '1,1,3,"Doe, Mr. Al",male,22,1,0,A 1,7.25,,S'
HEADER = "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"


def test_nothing_to_predict(spark, lines):
    found = modeling.csv_to_predictions(spark, lines(HEADER, PASSENGER))
    assert found.columns == ["file_id", "line_no", "PassengerId", "Survived"] and found.count() == 0


def test_nothing_to_learn_from(spark, lines):
    folder = lines(HEADER.replace("Survived,", ""), PASSENGER.replace("1,1,", "1,", 1), "broken")
    with pytest.raises(ValueError, match="labelled"):
        modeling.csv_to_predictions(spark, folder)
    passengers, rejected = manifest.ingest_manifest(spark, folder)
    assert passengers.count() == 1 and [r.reason for r in rejected.select(F.col("reason")).collect()] == ["field_count"]
