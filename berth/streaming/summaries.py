"""Reports that are brought up to date by each arriving batch instead of being counted again.

What a report has to remember is a small table. Each batch derives its version of that table
from the version of the batch before and from its own rows, so a batch that runs again after
a failure gives the same table, and nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from berth.functions import rate_pct
from berth.operators.frequent import combine_frequent, frequent_values, summarize_values
from berth.operators.rates import signed_outcome_counts, sum_outcome_counts
from berth.plans.passengers import surname
from berth.plans.survival import report_dimensions
from berth.sources import job_dir, labelled_passengers, read_output, write_table
from berth.streaming.jobs import PassengerStore, follow_changes
from berth.streaming.sources import run_available, stream_table


class Versions:
    """A small table with one version for each batch; -1 is the one before the first."""

    def __init__(self, spark: SparkSession, path: str, schema):
        self.spark, self.path, self.schema = spark, path, schema

    def after(self, batch_id: int) -> DataFrame:
        """The version of a batch; empty if there is none."""
        return read_output(self.spark, f"{self.path}/batch_id={batch_id}", self.schema)

    def write(self, version: DataFrame, batch_id: int) -> None:
        write_table(version.coalesce(1), f"{self.path}/batch_id={batch_id}")

    def newest(self) -> DataFrame:
        batches = read_output(self.spark, self.path, f"{self.schema.fieldNames()[0]} string, batch_id int")
        last = batches.agg(F.max("batch_id")).first()[0]
        return self.after(-1 if last is None else last)


def streaming_survival_report(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Outcome rates by class, sex, family size and port, current after every batch of corrections.

    The labelled table is counted once. From then on, each changed passenger's rows before
    the batch are subtracted and those after it added. Late, repeated and deleting changes
    need no rules of their own: they count by what they did to the stored passengers.
    """
    work = job_dir(spark, "streaming_survival_report", tables_dir)
    store = PassengerStore(spark, f"{work}/passengers")
    store.start(labelled_passengers(spark, tables_dir))
    at_start = signed_outcome_counts(store.current(-1).withColumn("sign", F.lit(1)), report_dimensions())
    totals = Versions(spark, f"{work}/totals", at_start.schema)
    if totals.after(-1).isEmpty():
        totals.write(at_start, -1)

    def adjust(changed: DataFrame, batch_id: int) -> None:
        difference = signed_outcome_counts(store.differences(changed, batch_id), report_dimensions())
        totals.write(sum_outcome_counts(totals.after(batch_id - 1).unionByName(difference)).where("members > 0"), batch_id)

    follow_changes(store, tables_dir, work, max_files_per_trigger, adjust)
    return _report(totals.newest())


def _report(totals: DataFrame) -> DataFrame:
    """The totals with their rates, in the order of the report; numbers sort as numbers."""
    position = F.array_position(F.array(*map(F.lit, report_dimensions())), F.col("dimension"))
    order = [position, F.asc_nulls_first(F.col("key_value").try_cast("int")), F.asc_nulls_first("key_value")]
    rates = totals.withColumn("rate_pct", rate_pct("positives", "total"))
    return rates.orderBy(*order).select("dimension", "key_value", "total", "positives", "rate_pct")


def streaming_frequent_values(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Tickets, surnames and cabins that at least one labelled row in a thousand has.

    The table is read as a stream into one bounded summary for each column. Empty values are
    never listed, but their rows count in the thousand.
    """
    work = job_dir(spark, "streaming_frequent_values", tables_dir)
    columns = {"Ticket": F.col("Ticket"), "Surname": surname(), "Cabin": F.col("Cabin")}
    rows = stream_table(spark, tables_dir, "passenger_train", max_files_per_trigger)
    summary = Versions(spark, f"{work}/summary", summarize_values(labelled_passengers(spark, tables_dir), columns).schema)

    def add(batch: DataFrame, batch_id: int) -> None:
        summary.write(combine_frequent(summary.after(batch_id - 1).unionByName(summarize_values(batch, columns))), batch_id)

    run_available(rows.writeStream.foreachBatch(add), f"{work}/checkpoint")
    return frequent_values(summary.newest())
