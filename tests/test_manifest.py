"""Manifest ingestion against a brute-force line parser, and the change-feed jobs against SQL."""

from __future__ import annotations

import math
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Row

from berth.plans import manifest
from berth.sources.manifest_csv import accepted_rows, parse_manifest_lines, rejected_lines
from berth.sources.tables import LINE_SCHEMA
from tests.conftest import assert_same_rows, data_root, duck_rows

TABLES = ["passenger_train", "passenger_test", "manifest_lines", "manifest_changes"]
INT_TEXT = set("0123456789")


def _split(text):
    fields, cur, quotes = [], [], 0
    for ch in text:
        if ch == '"':
            quotes += 1
        if ch == "," and quotes % 2 == 0:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    return fields


def _value(raw):
    if len(raw) >= 2 and raw[0] == '"' and raw[-1] == '"':
        return raw[1:-1].replace('""', '"')
    return None if raw == "" else raw


def _int(text):
    if text is None:
        return None
    t = text.strip()
    body = t[1:] if t[:1] in "+-" else t
    return int(t) if body and set(body) <= INT_TEXT else None


def _dec(text):
    t = text.strip()
    if t.lower() == "nan":
        return float("nan")
    body = t[1:] if t[:1] in "+-" else t
    parts = body.split(".")
    if len(parts) > 2 or not body or body == ".":
        return None
    if all(set(p) <= INT_TEXT for p in parts) and (parts[0] or (len(parts) == 2 and parts[1])):
        return float(t)
    return None


def brute_force_parse(rows):
    """Brute-force parse of (file_id, line_no, line) rows, one file at a time, in Python."""
    files = {}
    for file_id, line_no, line in rows:
        files.setdefault(file_id, {})[line_no] = line
    good, bad = [], []
    for file_id, lines in files.items():
        header = lines[1].lstrip("\ufeff") if lines[1].startswith("\ufeff") else lines[1]
        header = header[:-1] if header.endswith("\r") else header
        names = [_value(f) for f in _split(header)]
        for line_no in sorted(lines):
            if line_no == 1:
                continue
            line = lines[line_no]
            text = line[:-1] if line.endswith("\r") else line
            if text.strip() == "" or text == header:
                continue
            fields = [_value(f) for f in _split(text)]
            rec = dict(zip(names, fields))
            labelled = "Survived" in names
            pid = _int(rec.get("PassengerId"))
            pclass = _int(rec.get("Pclass"))
            surv = _int(rec.get("Survived"))
            nums_ok = all(rec.get(c) is None or _int(rec.get(c)) is not None for c in ("SibSp", "Parch")) and all(
                rec.get(c) is None or _dec(rec.get(c)) is not None for c in ("Age", "Fare")
            )
            if len(fields) != len(names):
                reason = "field_count"
            elif pid is None:
                reason = "bad_id"
            elif pclass not in (1, 2, 3):
                reason = "bad_class"
            elif labelled and surv not in (0, 1):
                reason = "bad_label"
            elif not nums_ok:
                reason = "bad_number"
            else:
                reason = None
            if reason:
                bad.append((file_id, line_no, line, reason))
                continue
            good.append(
                (
                    file_id, line_no, pid, surv if labelled else None, pclass, rec.get("Name"), rec.get("Sex"),
                    None if rec.get("Age") is None else _dec(rec["Age"]),
                    _int(rec.get("SibSp")), _int(rec.get("Parch")), rec.get("Ticket"),
                    None if rec.get("Fare") is None else _dec(rec["Fare"]),
                    rec.get("Cabin"), rec.get("Embarked"),
                )
            )
    return good, bad


def _scales():
    return [s for s in ("sf0.01", "odd") if os.path.isdir(os.path.join(data_root(), s))]


@pytest.mark.parametrize("scale", _scales())
def test_ingest_matches_brute_force_parser(spark, scale):
    tables = os.path.join(data_root(), scale)
    rows = pq.read_table(os.path.join(tables, "manifest_lines.parquet")).to_pylist()
    good, bad = brute_force_parse([(r["file_id"], r["line_no"], r["line"]) for r in rows])
    accepted, rejected = manifest.ingest_manifest(spark, tables)
    assert_same_rows(accepted, good)
    assert_same_rows(rejected, bad)
    assert_same_rows(manifest.manifest_quarantine(spark, tables), bad)


def test_ingest_edge_lines(spark):
    # Made-up manifest lines covering each parsing and validation rule.
    header = "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"
    lines = [
        (1, 1, "\ufeff" + header + "\r"),
        (1, 2, '7,1,3,"Doe, Mr. Al (""Bo"")",male, 22 ,0,0,A 1,7.25,"",S\r'),
        (1, 3, "   "),
        (1, 4, header),
        (1, 5, "8,x,3,Roe,male,,0,0,B 2,NaN,,"),
        (1, 6, "9,0,3,Roe,male,thirty,0,0,B 2,1,,"),
        (1, 7, ",0,3,Roe,male,1,0,0,B 2,1,,"),
        (1, 8, "10,0,4,Roe,male,1,0,0,B 2,1,,"),
        (1, 9, "11,0,3,Roe,male,1,0"),
        (2, 1, "PassengerId,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"),
        (2, 2, "12,2,Poe,female,.5,,1,C 3, 8 ,,Q"),
    ]
    import datetime as dt

    t = dt.datetime(2026, 3, 1)
    df = spark.createDataFrame([Row(file_id=f, arrived_at=t, line_no=n, line=s) for f, n, s in lines], LINE_SCHEMA)
    parsed = parse_manifest_lines(df)
    got = {r["line_no"] + 100 * r["file_id"]: r for r in accepted_rows(parsed).collect()}
    assert sorted(got) == [102, 202]
    first = got[102]
    assert first["Name"] == 'Doe, Mr. Al ("Bo")' and first["Age"] == 22.0 and first["Cabin"] == ""
    assert first["Embarked"] == "S"
    second = got[202]
    assert second["Survived"] is None and second["Age"] == 0.5 and second["SibSp"] is None and second["Fare"] == 8.0
    reasons = {r["line_no"]: r["reason"] for r in rejected_lines(parsed).collect()}
    assert reasons == {5: "bad_label", 6: "bad_number", 7: "bad_id", 8: "bad_class", 9: "field_count"}


@pytest.mark.parametrize("scale", [s for s in ("sf0.01", "odd") if os.path.isdir(os.path.join(data_root(), s))])
@pytest.mark.parametrize(
    "query,sql",
    [
        (manifest.manifest_upsert, manifest.CURRENT_PASSENGERS_SQL),
        (manifest.manifest_as_of, manifest.PASSENGERS_AS_OF_SQL),
        (manifest.change_feed_audit, manifest.CHANGE_FEED_AUDIT_SQL),
    ],
    ids=["manifest_upsert", "manifest_as_of", "change_feed_audit"],
)
def test_change_feed_matches_reference_sql(spark, scale, query, sql):
    tables = os.path.join(data_root(), scale)
    assert_same_rows(query(spark, tables), duck_rows(tables, sql, TABLES))


def test_upsert_rerun_gives_same_table(spark):
    tables = os.path.join(data_root(), "sf0.001")
    first = sorted(map(tuple, manifest.manifest_upsert(spark, tables).collect()), key=str)
    second = sorted(map(tuple, manifest.manifest_upsert(spark, tables).collect()), key=str)
    assert len(first) == len(second)
    assert all(
        all((a == b) or (isinstance(a, float) and math.isnan(a) and math.isnan(b)) for a, b in zip(x, y))
        for x, y in zip(first, second)
    )
