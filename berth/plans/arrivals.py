"""Medians of a passenger table that grows with every day's manifest files.

Each day leaves one small quantile sketch per column, which covers all rows so far. The next
day's is merged from it and from that day's rows, so earlier files are not read again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from berth.operators.joins import join_checked
from berth.sources import current_version, job_dir, manifest_lines, publish, read_output
from berth.sources.manifest_csv import accepted_rows, parse_manifest_lines

#: Size of a quantile sketch. The rank error stays near 0.25% of the rows, however many are merged.
SKETCH_SIZE = 2_000
MEDIAN_COLUMNS = ["Age", "Fare"]
STORED = "arrived_on date, column_name string, sketch binary"
FILES = "file_id bigint, arrived_on date"


def _utc_day(moment: Column) -> Column:
    """The UTC date, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(moment) / F.lit(86_400_000_000)).cast("int"))


def _since(lines: DataFrame, day: dt.date | None) -> DataFrame:
    """Lines that arrived on or after a UTC day; the scan skips the older parts."""
    if day is None:
        return lines
    return lines.where(F.col("arrived_at") >= F.lit(dt.datetime.combine(day, dt.time(), dt.timezone.utc)))


def _days_of(lines: DataFrame) -> DataFrame:
    return lines.groupBy("file_id").agg(_utc_day(F.min("arrived_at")).alias("arrived_on"))


def day_sketches(lines: DataFrame, files: DataFrame) -> DataFrame:
    """One sketch per day and column of the valid rows in ``lines``; empty for days without any."""
    numbers = [F.when(~F.isnan(c), F.col(c)).alias(c) for c in MEDIAN_COLUMNS]
    rows = join_checked(accepted_rows(parse_manifest_lines(lines)), files, "file_id").select("arrived_on", *numbers)
    none = [F.lit(None).cast("double").alias(c) for c in MEDIAN_COLUMNS]
    sketches = [F.kll_sketch_agg_double(c, SKETCH_SIZE).alias(c) for c in MEDIAN_COLUMNS]
    daily = rows.unionByName(files.select("arrived_on", *none)).groupBy("arrived_on").agg(*sketches)
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("sketch")) for c in MEDIAN_COLUMNS])
    return daily.select("arrived_on", F.inline(entries))


def running_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median age and fare of all valid manifest rows up to each day on which files arrived.

    A file belongs to the UTC day of its first line. Parts that are added to the table arrive
    after the ones before them, so a run reads the newest day that it knows and later ones. If lines have been added to a file of an earlier day, it starts
    again from that day.
    """
    work = job_dir(spark, "running_medians", tables_dir)
    lines = manifest_lines(spark, tables_dir)
    stored = read_output(spark, current_version(spark, f"{work}/days") or f"{work}/days", STORED)
    known = read_output(spark, current_version(spark, f"{work}/files") or f"{work}/files", FILES)
    since = stored.agg(F.max("arrived_on")).first()[0]
    if since is not None:
        continued = known.where(F.col("arrived_on") < F.lit(since)).join(_since(lines, since).select("file_id"), "file_id", "left_semi")
        since = continued.agg(F.min("arrived_on")).first()[0] or since
    recent = _since(lines, since)
    earlier = stored.where(F.lit(False) if since is None else F.col("arrived_on") < F.lit(since))
    counted = known.where(F.lit(False) if since is None else F.col("arrived_on") < F.lit(since))
    files = publish(counted.unionByName(_days_of(recent)), f"{work}/files")
    if since is not None:
        files = files.where(F.col("arrived_on") >= F.lit(since))
    # The newest of the earlier days stands for all rows before the recent ones.
    newest = earlier.groupBy("column_name").agg(F.max_by("sketch", "arrived_on").alias("sketch"), F.max("arrived_on").alias("arrived_on"))
    daily = day_sketches(recent, files).withColumn("recent", F.lit(True)).unionByName(newest.withColumn("recent", F.lit(False)))
    so_far = Window.partitionBy("column_name").orderBy("arrived_on").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = daily.withColumn("sketch", F.kll_merge_agg_double("sketch", SKETCH_SIZE).over(so_far)).where("recent")
    days = publish(earlier.unionByName(running.drop("recent")), f"{work}/days")
    count = F.kll_sketch_get_n_double("sketch")
    median = F.when(count > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(0.5)))
    return days.select("arrived_on", "column_name", count.alias("value_count"), median.alias("median"))
