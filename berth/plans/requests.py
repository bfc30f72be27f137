"""Features as they were known at the moment of a request.

A model trained on today's table learns from corrections that came too late for the decision
it is meant to support. Here each request gets the passenger's row from the changes that had
arrived by then, whatever arrived later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from berth.operators.changes import is_valid_change, normalized_op
from berth.plans.passengers import age_group, cabin_letter, family_size, fare_group, is_alone, surname, title
from berth.sources.tables import ID, LABELLED_COLUMNS

ROW_COLUMNS = [name for name in LABELLED_COLUMNS if name != ID]
OWN_VALUES = ["Survived", "Pclass", "Sex", "Age", "Fare", "Embarked"]


def features_at(requests: DataFrame, passengers: DataFrame, changes: DataFrame) -> DataFrame:
    """The row and features of each request (PassengerId, requested_at) at that moment.

    ``passengers`` is the table before ``changes``. The latest valid change by event time that
    had arrived counts; it collapses in a partial aggregate, so a passenger with very many
    changes is no single task's work. Without one the passenger's own rows count, repeated
    ones too. A passenger unknown or deleted at that moment gets one row with ``known`` false and
    nulls. Repeated requests are answered once.
    """
    asked = requests.select(ID, "requested_at").distinct()
    valid = changes.where(is_valid_change()).withColumn("op", normalized_op())
    arrived = asked.join(valid, ID).where(F.col("loaded_at") <= F.col("requested_at"))
    image = F.struct(*ROW_COLUMNS).alias("row")
    latest = arrived.groupBy(ID, "requested_at").agg(F.max(F.struct("changed_at", "change_id", "op", image)).alias("change"))
    answered = asked.join(latest, [ID, "requested_at"], "left")
    changed = answered.where("change is not null").select(ID, "requested_at", (F.col("change.op") != "delete").alias("known"), "change.row.*")
    own = passengers.select(ID, *ROW_COLUMNS, F.lit(True).alias("held"))
    unchanged = answered.where("change is null").join(own, ID, "left").select(ID, "requested_at", F.coalesce("held", F.lit(False)).alias("known"), *ROW_COLUMNS)
    derived = {
        "Title": title(), "FamilySize": family_size(), "IsAlone": is_alone(), "AgeGroup": age_group(),
        "FareGroup": fare_group(), "Surname": surname(), "CabinLetter": cabin_letter(),
    }
    features = {name: F.col(name) for name in OWN_VALUES} | derived
    return changed.unionByName(unchanged).select(ID, "requested_at", "known", *[F.when(F.col("known"), value).alias(name) for name, value in features.items()])
