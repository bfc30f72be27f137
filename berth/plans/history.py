"""Reviews of what arrived: every manifest file's lines, and every passenger's changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from berth.operators.changes import is_valid_change, normalized_op
from berth.plans.manifest import IMAGE_COLUMNS
from berth.sources import labelled_passengers, manifest_changes, manifest_lines
from berth.sources.manifest_csv import file_headers, parse_manifest_lines
from berth.sources.tables import ID


def account_for_lines(lines: DataFrame) -> DataFrame:
    """One row per manifest file that accounts for each of its lines.

    A line is the header, skipped, valid or rejected. ``last_line_no`` above ``line_count``
    means lost lines. A file without a header has only the counts that need none.
    """
    files = lines.groupBy("file_id").agg(
        F.min("arrived_at").alias("arrived_at"), F.count("*").alias("line_count"), F.max("line_no").alias("last_line_no")
    )
    headers = file_headers(lines).select("file_id", F.coalesce("_labelled", F.lit(False)).alias("labelled"))
    outcomes = parse_manifest_lines(lines).groupBy("file_id").agg(
        F.count_if(F.col("reason").isNull()).alias("valid"), F.count_if(F.col("reason").isNotNull()).alias("rejected")
    )
    has_header = F.col("labelled").isNotNull()
    valid, rejected = F.coalesce("valid", F.lit(0)), F.coalesce("rejected", F.lit(0))
    return files.join(headers, "file_id", "left").join(outcomes, "file_id", "left").select(
        "file_id",
        "arrived_at",
        "labelled",
        "line_count",
        "last_line_no",
        F.when(has_header, F.col("line_count") - 1 - valid - rejected).alias("skipped_lines"),
        F.when(has_header, valid).alias("valid_lines"),
        F.when(has_header, rejected).alias("rejected_lines"),
    )


def manifest_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Damaged files and lost lines, visible before their passengers are used."""
    return account_for_lines(manifest_lines(spark, tables_dir))


def change_history(passengers: DataFrame, changes: DataFrame) -> DataFrame:
    """Every valid change of each passenger in order of event, with the row before and after.

    ``after`` is null for a delete. The first change starts from the passenger's row in
    ``passengers``: null without one, and one output row for each different one.
    """
    image = F.struct(*IMAGE_COLUMNS)
    valid = changes.where(is_valid_change()).dropDuplicates(["change_id"]).withColumn("op", normalized_op())
    after = F.when(F.col("op") != "delete", image)
    order = Window.partitionBy(ID).orderBy("changed_at", "change_id")
    steps = valid.select(ID, "change_id", "changed_at", "op", after.alias("after")).withColumns(
        {"step": F.row_number().over(order), "previous": F.lag("after").over(order)}
    )
    first = passengers.select(ID, *IMAGE_COLUMNS).distinct().select(ID, F.lit(1).alias("step"), image.alias("start"))
    before = F.when(F.col("step") == 1, F.col("start")).otherwise(F.col("previous"))
    return steps.join(first, [ID, "step"], "left").select(ID, "step", "change_id", "changed_at", "op", before.alias("before"), "after")


def passenger_changes_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the change feed did to each labelled passenger, step by step."""
    return change_history(labelled_passengers(spark, tables_dir), manifest_changes(spark, tables_dir))
