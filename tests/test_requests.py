"""Features at a moment against the whole table as known then."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from berth.plans import manifest
from berth.plans.requests import OWN_VALUES, features_at
from berth.sources import labelled_passengers, manifest_changes
from tests.conftest import sorted_rows, tables_dir


def test_features_equal_the_table_of_each_moment(spark):
    folder = tables_dir("sf0.001")
    passengers, changes = labelled_passengers(spark, folder), manifest_changes(spark, folder)
    moments = [dt.datetime(2026, 3, day, tzinfo=dt.timezone.utc) for day in (1, 9, 20, 30)]
    ids = passengers.select("PassengerId").union(changes.select("PassengerId").where("PassengerId is not null")).distinct().cache()
    requests = ids.withColumn("requested_at", F.explode(F.array(*map(F.lit, moments))))
    found = features_at(requests, passengers, changes).cache()
    for moment in moments:
        then = manifest.manifest_as_of(spark, folder, moment)
        answered = found.where(F.col("requested_at") == F.lit(moment))
        known = answered.where("known").select("PassengerId", *OWN_VALUES, "FamilySize")
        expected = then.select("PassengerId", *OWN_VALUES, (F.col("SibSp") + F.col("Parch") + 1).alias("FamilySize"))
        assert sorted_rows(map(tuple, known.collect())) == sorted_rows(map(tuple, expected.collect()))
        unknown = answered.where("not known")
        assert unknown.count() == ids.join(then, "PassengerId", "left_anti").count()
        assert {tuple(r) for r in unknown.select(*OWN_VALUES, "Title", "CabinLetter").collect()} <= {(None,) * 8}
