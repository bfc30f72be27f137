"""Streaming jobs fed by landing folders whose files arrive between runs.

Each test splits a table into several files, lets the stream process the first ones, adds
the rest, and runs it again: the final result must equal the batch job over the whole
table, with nothing lost or counted twice.
"""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from berth.operators.changes import latest_changes
from berth.operators.profile import column_profile
from berth.plans import manifest
from berth.sources import job_dir, labelled_passengers, unlabelled_passengers
from berth.streaming import jobs
from tests.conftest import assert_same_rows, data_root, duck_rows

TABLES = ["passenger_train", "passenger_test", "manifest_lines", "manifest_changes"]


def _source(name: str):
    return pq.read_table(os.path.join(data_root(), "sf0.01", f"{name}.parquet"))


def _landing(tables: str, name: str) -> str:
    folder = os.path.join(tables, f"{name}.parquet")
    os.makedirs(folder)
    return folder


def _slices(table, order_column: str, parts: int):
    table = table.sort_by(order_column)
    step = -(-table.num_rows // parts)
    return [table.slice(i * step, step) for i in range(parts)]


@pytest.fixture()
def tables():
    return tempfile.mkdtemp(prefix="berth-landing-")


def test_upsert_stream_resumes_to_batch_result(spark, tables):
    pq.write_table(_source("passenger_train"), os.path.join(tables, "passenger_train.parquet"))
    landing = _landing(tables, "manifest_changes")
    first, second, third = _slices(_source("manifest_changes"), "loaded_at", 3)
    pq.write_table(first, os.path.join(landing, "part-0.parquet"))
    pq.write_table(second, os.path.join(landing, "part-1.parquet"))
    jobs.streaming_manifest_upsert(spark, tables)
    pq.write_table(third, os.path.join(landing, "part-2.parquet"))
    result = jobs.streaming_manifest_upsert(spark, tables)
    expected = duck_rows(os.path.join(data_root(), "sf0.01"), manifest.CURRENT_PASSENGERS_SQL, TABLES)
    assert_same_rows(result, expected)
    rerun = jobs.streaming_manifest_upsert(spark, tables)
    assert_same_rows(rerun, expected)


def test_passengers_are_current_after_every_batch(spark, tables):
    """Late and repeated changes over several batches, each applied a second time as after a failure."""
    source = os.path.join(data_root(), "sf0.001")
    changes = pq.read_table(os.path.join(source, "manifest_changes.parquet"))
    pq.write_table(pq.read_table(os.path.join(source, "passenger_train.parquet")), os.path.join(tables, "passenger_train.parquet"))
    store = jobs.PassengerStore(spark, os.path.join(tables, "store"))
    for _ in range(2):
        store.start(labelled_passengers(spark, tables))
    parts = _slices(changes, "loaded_at", 3)
    for batch_id, part in enumerate(parts):
        pq.write_table(part, os.path.join(tables, f"part-{batch_id}.parquet"))
        latest = latest_changes(spark.read.parquet(os.path.join(tables, f"part-{batch_id}.parquet")), "PassengerId", manifest.IMAGE_COLUMNS)
        for _ in range(2):
            store.upsert(latest, batch_id)
        pq.write_table(pa.concat_tables(parts[: batch_id + 1]), os.path.join(tables, "manifest_changes.parquet"))
        expected = duck_rows(tables, manifest.CURRENT_PASSENGERS_SQL, ["passenger_train", "manifest_changes"])
        assert_same_rows(store.current(batch_id), expected)


def test_csv_stream_processes_each_file_once(spark, tables):
    lines = _source("manifest_lines")
    landing = _landing(tables, "manifest_lines")
    file_ids = sorted(set(lines.column("file_id").to_pylist()))
    half = len(file_ids) // 2
    for i, chunk in enumerate((file_ids[:half], file_ids[half:])):
        mask = pc.is_in(lines.column("file_id"), value_set=pa.array(chunk))
        pq.write_table(lines.filter(mask), os.path.join(landing, f"part-{i}.parquet"))
        jobs.streaming_csv_ingest(spark, tables)
    accepted = jobs.streaming_csv_ingest(spark, tables)
    batch_accepted, _ = manifest.ingest_manifest(spark, os.path.join(data_root(), "sf0.01"))
    assert_same_rows(accepted, batch_accepted.collect())
    assert_same_rows(jobs.streaming_quarantine(spark, tables), manifest.manifest_quarantine(
        spark, os.path.join(data_root(), "sf0.01")).collect())


def test_profile_stream_keeps_running_totals(spark, tables):
    landing = _landing(tables, "passenger_test")
    first, second = _slices(_source("passenger_test"), "PassengerId", 2)
    pq.write_table(first, os.path.join(landing, "part-0.parquet"))
    jobs.streaming_column_profile(spark, tables)
    pq.write_table(second, os.path.join(landing, "part-1.parquet"))
    jobs.streaming_column_profile(spark, tables)
    result = jobs.streaming_column_profile(spark, tables)
    whole = column_profile(unlabelled_passengers(spark, os.path.join(data_root(), "sf0.01")))
    assert_same_rows(result, whole.collect())


def _newest_change(folder: str) -> float:
    return max(
        os.path.getmtime(os.path.join(root, name)) for root, _, names in os.walk(folder) for name in names
    )


def test_scoring_stream_reuses_its_model_after_restart(spark, tables):
    train = pq.read_table(os.path.join(data_root(), "sf0.001", "passenger_train.parquet"))
    test = pq.read_table(os.path.join(data_root(), "sf0.001", "passenger_test.parquet"))
    pq.write_table(train, os.path.join(tables, "passenger_train.parquet"))
    landing = _landing(tables, "passenger_test")
    first, second = _slices(test, "PassengerId", 2)
    pq.write_table(first, os.path.join(landing, "part-0.parquet"))
    jobs.streaming_batch_score(spark, tables)
    model = os.path.join(job_dir(spark, "streaming_batch_score", tables), "model")
    saved_at = _newest_change(model)
    pq.write_table(second, os.path.join(landing, "part-1.parquet"))
    result = jobs.streaming_batch_score(spark, tables)
    assert _newest_change(model) == saved_at
    rows = result.collect()
    assert sorted(r["PassengerId"] for r in rows) == sorted(test.column("PassengerId").to_pylist())
    assert {r["Survived"] for r in rows} <= {0, 1}


def test_scoring_state_missing_or_half_saved_means_fit_again(spark, tables):
    model, fills = os.path.join(tables, "model"), os.path.join(tables, "fill_values")
    assert jobs._saved_scoring_state(spark, model, fills) is None
    # A start that stopped while saving leaves the folder without data files.
    os.makedirs(fills)
    assert jobs._saved_scoring_state(spark, model, fills) is None


def test_csv_stream_joins_files_cut_across_parts(spark, tables):
    """A manifest file's lines arrive in several parts, some before their header."""
    lines = _source("manifest_lines")
    landing = _landing(tables, "manifest_lines")
    size = -(-lines.num_rows // 5)
    parts = [lines.slice(i * size, size) for i in range(5)]
    for i, part in enumerate(reversed(parts)):
        pq.write_table(part, os.path.join(landing, f"part-{i}.parquet"))
        if i == 2:
            jobs.streaming_csv_ingest(spark, tables, max_files_per_trigger=1)
    accepted = jobs.streaming_csv_ingest(spark, tables, max_files_per_trigger=1)
    batch_accepted, batch_rejected = manifest.ingest_manifest(spark, os.path.join(data_root(), "sf0.01"))
    assert_same_rows(accepted, batch_accepted.collect())
    assert_same_rows(jobs.streaming_quarantine(spark, tables), batch_rejected.collect())
