"""Manifest ingestion and change-feed jobs.

* ``manifest_csv_ingest`` / ``manifest_quarantine``: raw CSV lines -> typed passenger rows,
  with rejected lines set aside with a reason.
* ``manifest_upsert`` / ``manifest_as_of``: apply the change feed to the labelled table,
  now or as known at a given moment.
* ``change_feed_audit``: quality counts of the feed, with the offending change ids written
  to an audit table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from berth.operators.changes import apply_latest, invalid_changes, is_valid_change, latest_changes, normalized_op
from berth.sources import (
    job_dir,
    labelled_passengers,
    manifest_changes,
    manifest_lines,
    materialize,
    new_version,
    publish,
    read_output,
    run_dir,
    write_table,
)
from berth.sources.manifest_csv import accepted_rows, parse_manifest_lines, rejected_lines
from berth.sources.tables import ID, LABELLED_COLUMNS

IMAGE_COLUMNS = [c for c in LABELLED_COLUMNS if c != ID]
# Moment at which the labelled table is reconstructed by ``manifest_as_of``.
AS_OF = dt.datetime(2026, 3, 15, 0, 0, 0, tzinfo=dt.timezone.utc)


def ingest_manifest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Parse every manifest line once and write the passenger table and the quarantine.

    Both are folders of one written table, so neither is parsed or filtered again.
    """
    if out_dir is None:
        out_dir = job_dir(spark, "manifest_ingest", tables_dir)
    parsed = parse_manifest_lines(manifest_lines(spark, tables_dir))
    rejected = F.col("reason").isNotNull()
    version = new_version(f"{out_dir}/manifest")
    # An accepted line's text is in its columns.
    outcome = parsed.withColumns({"line": F.when(rejected, F.col("line")), "rejected": rejected})
    write_table(outcome, version, ["rejected"])
    passengers = read_output(spark, f"{version}/rejected=false", accepted_rows(parsed).schema)
    return passengers, read_output(spark, f"{version}/rejected=true", rejected_lines(parsed).schema)


def manifest_csv_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed passenger rows of every valid manifest line."""
    return ingest_manifest(spark, tables_dir)[0]


def manifest_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected manifest lines with the first validation rule each one breaks."""
    return rejected_lines(parse_manifest_lines(manifest_lines(spark, tables_dir)))


def upsert_passengers(spark: SparkSession, tables_dir: str, changes: DataFrame, out_dir: str) -> DataFrame:
    """Apply ``changes`` to the labelled table and publish the next version of the current table under ``out_dir``.

    Invalid changes are written aside; the latest valid change per passenger is written
    once (so its two consumers, the anti-join and the union, read the same rows); the
    current table is rewritten whole. Reruns with the same inputs give the same table.
    """
    publish(invalid_changes(changes), f"{out_dir}/invalid_changes")
    snapshot = run_dir(spark, "manifest_upsert", tables_dir)
    latest = materialize(latest_changes(changes, ID, IMAGE_COLUMNS), f"{snapshot}/latest_changes")
    current = apply_latest(labelled_passengers(spark, tables_dir), latest, ID, LABELLED_COLUMNS)
    return publish(current, f"{out_dir}/current")


def manifest_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled table with the whole change feed applied."""
    out_dir = job_dir(spark, "manifest_upsert", tables_dir)
    return upsert_passengers(spark, tables_dir, manifest_changes(spark, tables_dir), out_dir)


def manifest_as_of(spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """The labelled table as known at ``as_of``: only changes loaded by then are applied."""
    changes = manifest_changes(spark, tables_dir).filter(F.col("loaded_at") <= F.lit(as_of))
    latest = latest_changes(changes, ID, IMAGE_COLUMNS)
    return apply_latest(labelled_passengers(spark, tables_dir), latest, ID, LABELLED_COLUMNS)


AUDIT_CHECKS = ["invalid", "late", "clock_skew", "unknown_passenger"]


def change_feed_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts of the change feed; offending change ids go to an audit table.

    Counts: delivered rows, distinct change ids, repeated deliveries, and among distinct
    changes the invalid ones, those loaded more than an hour late, those loaded before they
    happened, and valid updates or deletes of passengers that exist neither in the labelled
    table nor in any valid insert.

    The feed is de-duplicated once (one shuffle on change id) into a narrow table of
    per-change flags, written for this run; every check then reads that table.
    """
    audit_dir = job_dir(spark, "change_feed_audit", tables_dir)
    changes = manifest_changes(spark, tables_dir)
    op = normalized_op()
    valid = is_valid_change()
    flags = (
        changes.select("change_id", ID, "op", "changed_at", "loaded_at")
        .dropDuplicates(["change_id"])
        .select(
            "change_id",
            ID,
            (~valid).alias("invalid"),
            F.coalesce(F.col("loaded_at") > F.col("changed_at") + F.expr("INTERVAL 1 HOUR"), F.lit(False)).alias("late"),
            F.coalesce(F.col("loaded_at") < F.col("changed_at"), F.lit(False)).alias("clock_skew"),
            (valid & op.isin("update", "delete")).alias("changes_existing"),
            (valid & (op == "insert")).alias("inserts"),
        )
    )
    flags = materialize(flags, f"{run_dir(spark, 'change_feed_audit', tables_dir)}/distinct_changes")
    known = (
        labelled_passengers(spark, tables_dir)
        .select(ID)
        .unionByName(flags.filter("inserts").select(ID))
        .distinct()
    )
    unknown = flags.filter("changes_existing").join(known, ID, "left_anti")
    per_change = F.array(*[F.when(F.col(c), F.lit(c)) for c in ("invalid", "late", "clock_skew")])
    offending = (
        flags.select("change_id", F.explode(per_change).alias("check_name"))
        .filter(F.col("check_name").isNotNull())
        .unionByName(unknown.select("change_id", F.lit("unknown_passenger").alias("check_name")))
    )
    repeated = changes.groupBy("change_id").count().where("count > 1").select("change_id", F.lit("repeated_deliveries").alias("check_name"))
    audited = publish(offending.unionByName(repeated), f"{audit_dir}/offending_changes", partition_by=["check_name"])
    delivered, distinct_count = changes.count(), flags.count()
    headline = spark.createDataFrame(
        [
            ("delivered", delivered),
            ("distinct_changes", distinct_count),
            ("repeated_deliveries", delivered - distinct_count),
        ],
        "check_name string, changes bigint",
    )
    checks = spark.createDataFrame([(c,) for c in AUDIT_CHECKS], "check_name string")
    per_check = checks.join(
        audited.groupBy("check_name").agg(F.count(F.lit(1)).alias("changes")), "check_name", "left"
    ).select("check_name", F.coalesce("changes", F.lit(0)).cast("bigint").alias("changes"))
    return headline.unionByName(per_check)


_VALID_SQL = (
    "PassengerId IS NOT NULL AND lower(regexp_replace(op, '^\\s+|\\s+$', '', 'g')) IN ('insert', 'update', 'delete')"
)
_NOP_SQL = "lower(regexp_replace(op, '^\\s+|\\s+$', '', 'g'))"
_IMAGE_SQL = "PassengerId, Survived, Pclass, Name, Sex, Age, SibSp, Parch, Ticket, Fare, Cabin, Embarked"


def _upsert_sql(change_filter: str) -> str:
    return f"""
WITH valid AS (
  SELECT *, {_NOP_SQL} AS nop FROM manifest_changes WHERE {_VALID_SQL} AND ({change_filter})
), latest AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (PARTITION BY PassengerId ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT t.* FROM passenger_train t
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.PassengerId = t.PassengerId)
UNION ALL
SELECT {_IMAGE_SQL} FROM latest WHERE nop <> 'delete'
"""


# Reference SQL (DuckDB) for the change-feed jobs.
CURRENT_PASSENGERS_SQL = _upsert_sql("TRUE")
PASSENGERS_AS_OF_SQL = _upsert_sql("loaded_at <= TIMESTAMPTZ '2026-03-15 00:00:00+00'")
CHANGE_FEED_AUDIT_SQL = f"""
WITH d AS (
  SELECT * FROM manifest_changes QUALIFY row_number() OVER (PARTITION BY change_id) = 1
), n AS (
  SELECT *, {_NOP_SQL} AS nop, coalesce({_VALID_SQL}, FALSE) AS ok FROM d
)
SELECT 'delivered' AS check_name, COUNT(*) AS changes FROM manifest_changes
UNION ALL SELECT 'distinct_changes', COUNT(DISTINCT change_id) FROM manifest_changes
UNION ALL SELECT 'repeated_deliveries', COUNT(*) - COUNT(DISTINCT change_id) FROM manifest_changes
UNION ALL SELECT 'invalid', COUNT(*) FROM n WHERE NOT ok
UNION ALL SELECT 'late', COUNT(*) FROM n WHERE loaded_at > changed_at + INTERVAL 1 HOUR
UNION ALL SELECT 'clock_skew', COUNT(*) FROM n WHERE loaded_at < changed_at
UNION ALL SELECT 'unknown_passenger', COUNT(*) FROM n
  WHERE ok AND nop IN ('update', 'delete')
    AND NOT EXISTS (SELECT 1 FROM passenger_train t WHERE t.PassengerId = n.PassengerId)
    AND NOT EXISTS (SELECT 1 FROM n i WHERE i.ok AND i.nop = 'insert' AND i.PassengerId = n.PassengerId)
"""
