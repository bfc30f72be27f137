"""The exploratory report and the hourly change stream against their batch counterparts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from berth.operators.changes import is_valid_change
from berth.plans import profiling, report, survival
from berth.sources import manifest_changes
from berth.streaming import jobs
from tests.conftest import assert_same_rows, data_root


def test_report_agrees_with_single_queries(spark):
    tables = os.path.join(data_root(), "odd")
    rows = report.exploratory_report(spark, tables).collect()
    sizes = {r["table_name"]: r["value"] for r in rows if r["section"] == "size"}
    counts = {r["table_name"]: r["row_count"] for r in profiling.row_count(spark, tables).collect()}
    assert sizes == {k: float(v) for k, v in counts.items()}

    missing = {
        r["item"]: r["value"]
        for r in rows
        if r["section"] == "missing" and r["table_name"] == "passenger_train" and r["metric"] == "missing"
    }
    profile = {r["column_name"]: float(r["missing"]) for r in profiling.column_profile(spark, tables).collect()}
    assert missing == profile

    by_class = {
        (r["key_value"], r["metric"]): r["value"]
        for r in rows
        if r["section"] == "outcome_rate" and r["item"] == "Pclass"
    }
    for r in survival.rate_by_class(spark, tables).collect():
        key = None if r["Pclass"] is None else str(r["Pclass"])
        assert by_class[(key, "total")] == r["total"]
        assert by_class[(key, "positives")] == r["positives"]
        assert by_class[(key, "rate_pct")] == r["rate_pct"]


def test_hourly_stream_equals_batch_count(spark):
    tables = tempfile.mkdtemp(prefix="berth-hourly-")
    source = os.path.join(data_root(), "sf0.01")
    pq.write_table(
        pq.read_table(os.path.join(source, "manifest_changes.parquet")),
        os.path.join(tables, "manifest_changes.parquet"),
    )
    streamed = jobs.streaming_changes_by_hour(spark, tables)

    changes = manifest_changes(spark, source)
    watermark = changes.agg(F.max("changed_at")).first()[0] - dt.timedelta(hours=24)
    expected = (
        changes.filter(is_valid_change())
        .dropDuplicates(["change_id"])
        .groupBy(F.window("changed_at", "1 hour"))
        .agg(F.count(F.lit(1)).alias("changes"))
        .select("window.start", "window.end", "changes", F.col("window.end") <= F.lit(watermark))
    )
    assert_same_rows(streamed, expected.collect())
