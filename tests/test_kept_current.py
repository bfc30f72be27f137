"""Reports that grow with their input, against the same figures counted afresh."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from berth.operators.frequent import combine_frequent, frequent_values, summarize_values
from berth.operators.rates import stacked_outcome_rates
from berth.plans import arrivals, manifest, survival
from berth.streaming import summaries
from tests.conftest import assert_same_rows, data_root


@pytest.fixture()
def tables():
    return tempfile.mkdtemp(prefix="berth-landing-")


def _source(name: str, scale: str = "sf0.001"):
    return pq.read_table(os.path.join(data_root(), scale, f"{name}.parquet"))


def _landing(tables: str, name: str) -> str:
    folder = os.path.join(tables, f"{name}.parquet")
    os.makedirs(folder)
    return folder


def _fresh_report(spark, tables):
    current = manifest.manifest_upsert(spark, tables).fillna(0, ["Survived"])
    return stacked_outcome_rates(current, survival.report_dimensions()).collect()


def test_report_follows_corrections(spark, tables):
    """Late, repeated and deleting changes in several batches, with a restart between them."""
    pq.write_table(_source("passenger_train"), os.path.join(tables, "passenger_train.parquet"))
    landing = _landing(tables, "manifest_changes")
    changes = _source("manifest_changes").sort_by("loaded_at")
    step = -(-changes.num_rows // 3)
    for i in range(3):
        pq.write_table(changes.slice(i * step, step), os.path.join(landing, f"part-{i}.parquet"))
        report = summaries.streaming_survival_report(spark, tables)
        assert_same_rows(report, _fresh_report(spark, tables))
    pq.write_table(changes, os.path.join(landing, "part-3.parquet"))
    assert_same_rows(summaries.streaming_survival_report(spark, tables), report.collect())


def test_report_orders_and_drops_groups(spark, tables):
    """The only passenger of a class is deleted; another one's changed row has nulls."""
    train = _source("passenger_train").slice(0, 2).to_pylist()
    for row, number, travel_class in zip(train, (1, 2), (1, 3)):
        row.update(PassengerId=number, Pclass=travel_class, Survived=1)
    pq.write_table(pa.Table.from_pylist(train, _source("passenger_train").schema), os.path.join(tables, "passenger_train.parquet"))
    schema = _source("manifest_changes").schema
    at = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    made = [{"change_id": 1, "PassengerId": 1, "op": "delete"}, {"change_id": 2, "PassengerId": 2, "op": " Update "}]
    made = [{name: None for name in schema.names} | row | {"changed_at": at, "loaded_at": at} for row in made]
    pq.write_table(pa.Table.from_pylist(made, schema), os.path.join(tables, "manifest_changes.parquet"))
    rows = [tuple(row) for row in summaries.streaming_survival_report(spark, tables).collect()]
    assert rows == [(name, None, 1, 0, 0.0) for name in ("Pclass", "Sex", "FamilySize", "Embarked")]


def test_frequent_values_stay_within_their_bounds(spark, tables):
    """More different values than counters, the frequent ones partly late in the stream."""
    draw = random.Random(5)
    rare = [f"rare {i}" for i in range(60_000)]
    parts = [rare[:30_000] + ["early"] * 200, rare[30_000:] + ["late"] * 95 + ["", None] * 40 + ["both"] * 60, ["both "] * 50 + ["both"] * 60]
    parts = [draw.sample(part, len(part)) for part in parts]
    frames = [spark.createDataFrame([(value,) for value in part], "v string") for part in parts]
    summary = summarize_values(frames[0], {"v": F.col("v")})
    for frame in frames[1:]:
        summary = combine_frequent(summary.unionByName(summarize_values(frame, {"v": F.col("v")})))
    counts = Counter(value for part in parts for value in part)
    total = sum(counts.values())
    assert summary.first()["row_count"] == total
    found = {row["value"]: row["row_count"] for row in frequent_values(summary).collect()}
    assert {value for value, count in counts.items() if value and count >= 0.001 * total} <= set(found)
    assert all(counts[value] >= 0.0008 * total and abs(counts[value] - count) <= 0.0002 * total for value, count in found.items())


def test_frequent_values_stream_resumes(spark, tables):
    train = _source("passenger_train", "sf0.01")
    landing, half = _landing(tables, "passenger_train"), train.num_rows // 2
    for i in range(2):
        pq.write_table(train.slice(i * half, half if i == 0 else None), os.path.join(landing, f"part-{i}.parquet"))
        found = summaries.streaming_frequent_values(spark, tables).collect()
    assert sorted(summaries.streaming_frequent_values(spark, tables).collect()) == sorted(found)
    tickets = Counter(train.column("Ticket").to_pylist())
    listed = {row["value"]: row["row_count"] for row in found if row["column_name"] == "Ticket"}
    assert {t for t, count in tickets.items() if t and count >= 0.001 * train.num_rows} <= set(listed)
    assert all(abs(tickets[t] - count) <= 0.0002 * train.num_rows for t, count in listed.items())
    assert {row["column_name"] for row in found} <= {"Ticket", "Surname", "Cabin"}


def _check_medians(spark, tables, found):
    rows, _ = manifest.ingest_manifest(spark, tables)
    values = rows.select("file_id", "Age", "Fare").toPandas()
    days: dict[int, dt.date] = {}
    for line in pq.read_table(os.path.join(tables, "manifest_lines.parquet")).select(["file_id", "arrived_at"]).to_pylist():
        day = line["arrived_at"].astimezone(dt.timezone.utc).date()
        days[line["file_id"]] = min(day, days.get(line["file_id"], day))
    assert sorted((r["arrived_on"], r["column_name"]) for r in found) == sorted((d, c) for d in set(days.values()) for c in ("Age", "Fare"))
    for row in found:
        until = values["file_id"].map(days) <= row["arrived_on"]
        known = values.loc[until, row["column_name"]].dropna()
        assert row["value_count"] == len(known)
        if len(known) == 0:
            assert row["median"] is None
            continue
        below, upto = (known < row["median"]).sum(), (known <= row["median"]).sum()
        assert upto > below
        assert below + 1 <= len(known) / 2 + 0.01 * len(known) + 1 and upto >= len(known) / 2 - 0.01 * len(known) - 1


def test_running_medians_add_days(spark, tables):
    """Days are added between runs; then an early file gets more lines, and a day has no valid row."""
    lines = _source("manifest_lines", "sf0.01").sort_by("arrived_at")
    landing = _landing(tables, "manifest_lines")
    rows = lines.to_pylist()
    first_file = rows[0]["file_id"]
    late = [row for row in rows if row["file_id"] == first_file and row["line_no"] > 20]
    rest = [row for row in rows if not (row["file_id"] == first_file and row["line_no"] > 20)]
    newest = rows[-1]["arrived_at"]
    late = [row | {"arrived_at": newest + dt.timedelta(days=3)} for row in late]
    empty = [rows[0] | {"file_id": -1, "line_no": 1, "line": "PassengerId", "arrived_at": newest + dt.timedelta(days=2)}]
    earlier: dict = {}
    for i, part in enumerate((rest[:3000], rest[3000:], empty, late)):
        pq.write_table(pa.Table.from_pylist(part, lines.schema), os.path.join(landing, f"part-{i}.parquet"))
        found = arrivals.running_medians(spark, tables).collect()
        _check_medians(spark, tables, found)
        if i == 2:
            assert earlier.items() <= {tuple(row[:2]): row for row in found}.items()
        earlier = {tuple(row[:2]): row for row in found}


def test_running_medians_of_no_lines(spark, tables):
    pq.write_table(_source("manifest_lines").slice(0, 0), os.path.join(tables, "manifest_lines.parquet"))
    assert arrivals.running_medians(spark, tables).collect() == []
