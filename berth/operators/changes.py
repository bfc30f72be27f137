"""Change-feed merging: validate changes, pick the latest per key, apply to a base table.

A change is valid when its key is present and its operation, stripped and ignoring case,
is ``insert``, ``update`` or ``delete``. The latest valid change per key wins, by event
time then change id, whatever order the changes arrived in; repeated deliveries of one
change id therefore cannot change the result. A delete removes the key; an insert or
update leaves exactly one row holding the change's row image. Keys without a valid change
keep their base rows exactly, repeats included.

Picking the latest change is one ``max`` over a struct ordered (event time, change id, ...):
a partial aggregate, so a key with very many changes collapses per partition before the
shuffle. Applying it is an anti-join of the base on the changed keys plus a union of the
surviving row images; no window over the base table is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from berth.functions import strip_space

VALID_OPS = ["insert", "update", "delete"]


def normalized_op(op: str = "op") -> Column:
    return F.lower(strip_space(F.col(op)))


def is_valid_change(key: str = "PassengerId", op: str = "op") -> Column:
    return F.coalesce(F.col(key).isNotNull() & normalized_op(op).isin(VALID_OPS), F.lit(False))


def latest_changes(
    changes: DataFrame,
    key: str,
    image_columns: Sequence[str],
    order_columns: Sequence[str] = ("changed_at", "change_id"),
) -> DataFrame:
    """Per key, the latest valid change: ``key, op, <order columns>, <image columns>``."""
    valid = changes.filter(is_valid_change(key)).withColumn("op", normalized_op())
    latest = F.max(F.struct(*order_columns, "op", *image_columns)).alias("latest")
    return valid.groupBy(key).agg(latest).select(
        key, "latest.op", *[f"latest.{c}" for c in order_columns], *[f"latest.{c}" for c in image_columns]
    )


def apply_latest(base: DataFrame, latest: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Base rows of unchanged keys plus one row image per key whose latest change is no delete."""
    kept = base.join(latest.select(key), key, "left_anti").select(*columns)
    images = latest.filter(F.col("op") != F.lit("delete")).select(*columns)
    return kept.unionByName(images)


def invalid_changes(changes: DataFrame, key: str = "PassengerId") -> DataFrame:
    """Changes that fail validation, as delivered."""
    return changes.filter(~is_valid_change(key))
