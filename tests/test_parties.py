"""Travel parties against a search from passenger to passenger."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest

from berth.plans import parties as parties_plan
from berth.plans.parties import parties, travel_parties
from berth.sources import labelled_passengers, unlabelled_passengers
from tests.conftest import data_root

COLUMNS = ["PassengerId", "Ticket", "Name", "Cabin"]


def _searched(rows):
    root = {row[0]: row[0] for row in rows}

    def find(item):
        while root[item] != item:
            root[item] = root[root[item]]
            item = root[item]
        return item

    first: dict = {}
    for number, ticket, name, cabin in rows:
        family = name.split(",")[0] if name else name
        for key in ([("ticket", ticket)] if ticket else []) + ([("cabin", family, cabin)] if family and cabin else []):
            one, two = find(number), find(first.setdefault(key, number))
            root[max(one, two)] = min(one, two)
    sizes = Counter(map(find, root))
    return sorted((item, find(item), sizes[find(item)]) for item in root)


def test_long_chains_and_empty_values(spark):
    """Made-up passengers: a chain of 400 tickets in mixed order, a large ticket, and values that link nobody."""
    order = [(i * 173) % 400 for i in range(400)]
    rows = [(one, f"chain {i}", None, None) for i, one in enumerate(order)]
    rows += [(two, f"chain {i}", None, None) for i, two in enumerate(order[1:])]
    rows += [(1000 + i, "large", "Roe, Al", "") for i in range(300)]
    rows += [(2000, "", "Doe, Al", "C1"), (2001, None, "Doe, Bo", "C1"), (2002, "", "doe, Bo", "C1"), (2003, None, None, None)]
    found = parties(spark.createDataFrame(rows, "PassengerId long, Ticket string, Name string, Cabin string"), tempfile.mkdtemp(prefix="berth-parties-"))
    assert sorted(map(tuple, found.collect())) == _searched(rows)


def test_tables_agree_with_the_search(spark):
    tables = os.path.join(data_root(), "sf0.01")
    rows = [tuple(row) for table in (labelled_passengers(spark, tables), unlabelled_passengers(spark, tables)) for row in table.select(*COLUMNS).collect()]
    assert sorted(map(tuple, travel_parties(spark, tables).collect())) == _searched(rows)


def test_rows_are_dealt_out_before_repeats_are_dropped(spark, monkeypatch):
    """A task that reads a large part of a table never holds all of its rows."""
    class Planned(Exception):
        pass

    def planned(links, keep):
        raise Planned(links._jdf.queryExecution().executedPlan().toString())

    monkeypatch.setattr(parties_plan, "component_roots", planned)
    made = spark.range(100).selectExpr("id AS PassengerId", "string(id % 40) AS Ticket", "'Doe, Al' AS Name", "string(null) AS Cabin")
    with pytest.raises(Planned) as found:
        parties(made, "no folder is written")
    plan = str(found.value)
    assert plan.rindex("Aggregate") < plan.rindex("Exchange")
