"""Physical-plan shape: single scans, pruned columns, pushed filters, no Python in the hot path."""

from __future__ import annotations

import contextlib
import io
import os
import re

import pytest

from berth.operators.impute import ModeValue
from berth.plans import manifest, passengers, profiling, survival
from berth.plans.passengers import FillValues, engineer_features
from berth.sources import labelled_passengers
from tests.conftest import data_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def node_count(plan: str, node: str) -> int:
    """How many operators named ``node`` the formatted plan lists."""
    return len(re.findall(rf"^\(\d+\) {node}", plan, re.M))


def first_node(plan: str, node: str) -> int:
    """Number of the first operator named ``node`` (operators are numbered from the scan up)."""
    return int(re.search(rf"^\((\d+)\) {node}", plan, re.M).group(1))


@pytest.fixture(scope="module")
def tables():
    return os.path.join(data_root(), "sf0.01")


def test_profile_reads_the_table_once(spark, tables):
    plan = plan_text(profiling.column_profile(spark, tables))
    assert node_count(plan, "Scan parquet") == 1
    assert not any(node in plan for node in PYTHON_NODES)


def test_rates_prune_columns_and_aggregate_partially(spark, tables):
    plan = plan_text(survival.rate_by_class(spark, tables))
    assert "ReadSchema: struct<PassengerId:bigint,Survived:int,Pclass:int>" in plan
    assert first_node(plan, "HashAggregate") < first_node(plan, "Exchange")
    stacked = plan_text(survival.survival_report(spark, tables))
    assert node_count(stacked, "Scan parquet") == 1 and node_count(stacked, "Expand") == 1


def test_as_of_filter_reaches_the_scan(spark, tables):
    plan = plan_text(manifest.manifest_as_of(spark, tables))
    assert "LessThanOrEqual(loaded_at" in plan


def test_feature_derivation_needs_no_shuffle(spark, tables):
    fills = FillValues(28.0, 14.45, ModeValue(True, "S"))
    plan = plan_text(engineer_features(labelled_passengers(spark, tables), fills))
    assert "Exchange" not in plan and "Join" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize(
    "query",
    [
        passengers.title_extract,
        passengers.surname_query,
        profiling.numeric_summary,
        profiling.duplicate_passengers,
        manifest.manifest_quarantine,
    ],
    ids=lambda f: f.__name__,
)
def test_no_python_evaluation(spark, tables, query):
    plan = plan_text(query(spark, tables))
    assert not any(node in plan for node in PYTHON_NODES)
