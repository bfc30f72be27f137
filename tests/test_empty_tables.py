"""Jobs over empty passenger, line and change tables."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from berth.plans import manifest, profiling, survival
from berth.streaming import jobs
from tests.conftest import data_root

TABLES = ["passenger_train", "passenger_test", "manifest_lines", "manifest_changes"]


@pytest.fixture(scope="module")
def empty_tables():
    folder = tempfile.mkdtemp(prefix="berth-empty-")
    for name in TABLES:
        table = pq.read_table(os.path.join(data_root(), "sf0.001", f"{name}.parquet"))
        pq.write_table(table.slice(0, 0), os.path.join(folder, f"{name}.parquet"))
    return folder


def test_profiles_of_empty_tables(spark, empty_tables):
    counts = {r["table_name"]: r["row_count"] for r in profiling.row_count(spark, empty_tables).collect()}
    assert counts == {"passenger_train": 0, "passenger_test": 0}
    profile = profiling.column_profile(spark, empty_tables).collect()
    assert len(profile) == 12 and all(r["missing"] == 0 and r["missing_pct"] is None for r in profile)
    assert profiling.most_frequent(spark, empty_tables).count() == 0
    assert all(r["median"] is None for r in profiling.column_median_exact(spark, empty_tables).collect())
    assert survival.rate_by_class(spark, empty_tables).count() == 0


def test_manifest_jobs_on_empty_tables(spark, empty_tables):
    assert manifest.manifest_csv_ingest(spark, empty_tables).count() == 0
    assert jobs.streaming_csv_ingest(spark, empty_tables).count() == 0
    assert jobs.streaming_quarantine(spark, empty_tables).count() == 0
    audit = {r["check_name"]: r["changes"] for r in manifest.change_feed_audit(spark, empty_tables).collect()}
    assert len(audit) == 7 and set(audit.values()) == {0}
    assert manifest.manifest_upsert(spark, empty_tables).count() == 0
