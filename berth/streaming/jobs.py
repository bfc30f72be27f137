"""Streaming versions of the passenger jobs.

Every job reads its input table as a stream, keeps its progress (and any running state) in a
checkpoint folder under the shared storage area, and writes its output so that replaying a
micro-batch after a failure rewrites exactly the same files:

* running totals (``streaming_column_profile``, ``streaming_rate_by_class``) live in Spark's
  state store; each batch rewrites the small totals table whole;
* per-batch outputs (``streaming_csv_ingest``, ``streaming_manifest_upsert``,
  ``streaming_batch_score``) go to a folder named after the batch id, replaced on replay;
* windowed counts (``streaming_changes_by_hour``) use a watermark and the exactly-once
  Parquet file sink.

Each function runs the stream until everything available is processed, then returns the
result table read back from storage. Running it again resumes from the checkpoint: files
already committed are neither lost nor processed twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from berth.functions import rate_pct
from berth.operators import models
from berth.operators.changes import is_valid_change, latest_changes
from berth.operators.impute import ModeValue
from berth.operators.profile import missing_counts, profile_from_counts
from berth.plans import modeling
from berth.plans.manifest import IMAGE_COLUMNS
from berth.plans.passengers import FillValues, build_feature_tables, engineer_features
from berth.sources import current_version, job_dir, labelled_passengers, materialize, publish, read_output, read_table, write_table
from berth.sources.manifest_csv import PARSED_SCHEMA, accepted_rows, parse_manifest_lines, rejected_lines
from berth.sources.tables import ID, LABEL, LABELLED_COLUMNS, SCHEMAS
from berth.streaming.sources import run_available, stream_table


# Per-batch parsed manifest lines, partitioned by batch and outcome.
_PARSED_BATCHES = T.StructType(
    [*PARSED_SCHEMA.fields, T.StructField("batch_id", T.IntegerType()), T.StructField("outcome", T.StringType())]
)


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def _latest(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The current version of a published table; empty before the first batch."""
    return read_output(spark, current_version(spark, path) or path, schema)


# --- running totals -------------------------------------------------------------------------


def streaming_column_profile(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Missing-value profile of the unlabelled table, kept current as its rows stream in."""
    work = job_dir(spark, "streaming_column_profile", tables_dir)
    counts = missing_counts(stream_table(spark, tables_dir, "passenger_test", max_files_per_trigger))

    def replace_totals(batch: DataFrame, batch_id: int) -> None:
        publish(batch, f"{work}/totals")

    run_available(counts.writeStream.outputMode("complete").foreachBatch(replace_totals), f"{work}/checkpoint")
    totals = _latest(spark, f"{work}/totals", counts.schema)
    return profile_from_counts(totals, SCHEMAS["passenger_test"])


def streaming_rate_by_class(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Outcome rate per ticket class, kept current as labelled rows stream in."""
    work = job_dir(spark, "streaming_rate_by_class", tables_dir)
    stream = stream_table(spark, tables_dir, "passenger_train", max_files_per_trigger)
    totals = stream.groupBy("Pclass").agg(
        F.count(F.col(ID)).alias("total"), F.sum(F.col(LABEL)).cast("bigint").alias("positives")
    )

    def replace_totals(batch: DataFrame, batch_id: int) -> None:
        publish(batch, f"{work}/totals")

    run_available(totals.writeStream.outputMode("complete").foreachBatch(replace_totals), f"{work}/checkpoint")
    result = _latest(spark, f"{work}/totals", totals.schema)
    return result.select("Pclass", "total", "positives", rate_pct("positives", "total").alias("rate_pct")).orderBy(
        F.asc_nulls_first("Pclass")
    )


# --- event-time windows -------------------------------------------------------------------------

LATE_CHANGE_DELAY = "24 hours"


def streaming_changes_by_hour(spark: SparkSession, tables_dir: str, delay: str = LATE_CHANGE_DELAY) -> DataFrame:
    """Valid changes per hour of event time; changes later than ``delay`` behind the newest
    event seen are dropped, and an hour is ``final`` once the watermark has passed it.

    Repeated deliveries of a change count once (deduplicated within the watermark). The hours
    after the last final one are still open: they are counted afresh from the changes since
    then, a part of the feed that ``delay`` bounds.
    """
    work = job_dir(spark, "streaming_changes_by_hour", tables_dir)
    changes = (
        stream_table(spark, tables_dir, "manifest_changes")
        .withWatermark("changed_at", delay)
        .filter(is_valid_change())
        .dropDuplicatesWithinWatermark(["change_id"])
    )
    hourly = changes.groupBy(F.window("changed_at", "1 hour")).agg(F.count(F.lit(1)).alias("changes"))
    out = hourly.select(
        F.col("window.start").alias("hour_start"), F.col("window.end").alias("hour_end"), "changes"
    )
    writer = out.writeStream.outputMode("append").format("parquet").option("path", f"{work}/hourly")
    run_available(writer, f"{work}/checkpoint")
    final = read_output(spark, f"{work}/hourly", out.schema)
    since = final.agg(F.max("hour_end")).first()[0]
    recent = read_table(spark, tables_dir, "manifest_changes").filter(is_valid_change())
    if since is not None:
        recent = recent.where(F.col("changed_at") >= F.lit(since))
    hour = F.window("changed_at", "1 hour")
    counted = recent.dropDuplicates(["change_id"]).groupBy(hour.alias("window")).agg(F.count(F.lit(1)).alias("changes"))
    still_open = counted.select(F.col("window.start").alias("hour_start"), F.col("window.end").alias("hour_end"), "changes")
    both = final.withColumn("final", F.lit(True)).unionByName(still_open.withColumn("final", F.lit(False)))
    return both.orderBy("hour_start")


# --- per-batch outputs -------------------------------------------------------------------------


def streaming_csv_ingest(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Manifest files, as they arrive, parsed into the passenger table and the quarantine.

    The lines of one manifest file may arrive in several batches and in any order. Every
    header is kept for the batches to come, and lines wait until their file's header is there.
    """
    work = job_dir(spark, "streaming_csv_ingest", tables_dir)
    lines = stream_table(spark, tables_dir, "manifest_lines", max_files_per_trigger)
    kept = T.StructType([*SCHEMAS["manifest_lines"].fields, T.StructField("batch_id", T.IntegerType())])

    def ingest(batch: DataFrame, batch_id: int) -> None:
        write_table(batch.where("line_no = 1"), _batch_path(f"{work}/headers", batch_id))
        headers = read_output(spark, f"{work}/headers", kept).where(F.col("batch_id") <= batch_id).drop("batch_id")
        waiting = read_output(spark, f"{work}/waiting", kept).where(F.col("batch_id") == batch_id - 1).drop("batch_id")
        data = batch.where("line_no > 1").unionByName(waiting)
        write_table(data.join(headers, "file_id", "left_anti").select(*batch.columns), _batch_path(f"{work}/waiting", batch_id))
        parsed = parse_manifest_lines(data.unionByName(headers)).withColumn(
            "outcome", F.when(F.col("reason").isNull(), F.lit("passengers")).otherwise(F.lit("quarantine"))
        )
        write_table(parsed, _batch_path(f"{work}/parsed", batch_id), partition_by=["outcome"])

    run_available(lines.writeStream.foreachBatch(ingest), f"{work}/checkpoint")
    return accepted_rows(read_output(spark, f"{work}/parsed", _PARSED_BATCHES).where("outcome = 'passengers'"))


def streaming_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine written by ``streaming_csv_ingest`` (runs the stream first)."""
    streaming_csv_ingest(spark, tables_dir)
    work = job_dir(spark, "streaming_csv_ingest", tables_dir)
    return rejected_lines(read_output(spark, f"{work}/parsed", _PARSED_BATCHES).where("outcome = 'quarantine'"))


# A stored passenger row: from the labelled table (no change id), or its latest change.
_IMAGE = [field for field in SCHEMAS["manifest_changes"].fields if field.name in IMAGE_COLUMNS]
_STORED = T.StructType(
    [
        T.StructField(ID, T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("change_id", T.LongType()),
        *_IMAGE,
        T.StructField("bucket", T.IntegerType()),
    ]
)
ROWS_PER_BUCKET = 1_000_000


class PassengerStore:
    """A passenger table in buckets by id, of which a batch rewrites only those it touches.

    Every batch writes a folder with the touched buckets and then a small index: for each
    bucket, the batch that wrote it last. Batch ``n`` starts from the index of batch ``n - 1``,
    so replaying it after a failure gives the same files. A passenger's latest change is
    stored with its time and id, deletes included; an older change that arrives later
    therefore has no effect.
    """

    PRESENT = "op IS NULL OR op != 'delete'"

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _index(self, batch_id: int) -> list[int]:
        """For each bucket, the batch whose folder holds it; empty if that batch left none."""
        rows = read_output(self.spark, _batch_path(f"{self.path}/index", batch_id), "bucket int, written_by int")
        return [row["written_by"] for row in rows.orderBy("bucket").collect()]

    def _write(self, rows: DataFrame, batch_id: int, index: list[int]) -> None:
        write_table(rows.hint("rebalance", "bucket"), _batch_path(f"{self.path}/rows", batch_id), partition_by=["bucket"])
        entries = self.spark.createDataFrame(list(enumerate(index)), "bucket int, written_by int")
        write_table(entries.coalesce(1), _batch_path(f"{self.path}/index", batch_id))

    def _read(self, index: list[int], buckets: list[int]) -> DataFrame:
        rows = self.spark.createDataFrame([], _STORED)
        for batch_id in sorted({index[bucket] for bucket in buckets}):
            own = [bucket for bucket in buckets if index[bucket] == batch_id]
            written = read_output(self.spark, _batch_path(f"{self.path}/rows", batch_id), _STORED)
            rows = rows.unionByName(written.where(F.col("bucket").isin(own)))
        return rows

    def start(self, labelled: DataFrame) -> None:
        """Store the labelled table as it is before the first batch, unless that was done."""
        if self._index(-1):
            return
        buckets = 8 + labelled.count() // ROWS_PER_BUCKET
        none = [F.lit(None).cast(_STORED[name].dataType).alias(name) for name in ("op", "changed_at", "change_id")]
        self._write(labelled.select(*LABELLED_COLUMNS, *none, self._bucket(buckets)).select(_STORED.names), -1, [-1] * buckets)

    @staticmethod
    def _bucket(buckets: int):
        return F.pmod(F.xxhash64(ID), F.lit(buckets)).cast("int").alias("bucket")

    def upsert(self, latest: DataFrame, batch_id: int) -> None:
        """Apply a batch's latest change of each passenger."""
        index = self._index(batch_id - 1)
        latest = latest.select("*", self._bucket(len(index)))
        touched = sorted(row["bucket"] for row in latest.select("bucket").distinct().collect())
        stored = self._read(index, touched)
        unchanged = stored.where("change_id IS NULL").join(latest.select(ID), ID, "left_anti")
        changed = latest_changes(stored.where("change_id IS NOT NULL").unionByName(latest), ID, IMAGE_COLUMNS)
        rows = unchanged.select(_STORED.names).unionByName(changed.select("*", self._bucket(len(index))))
        self._write(rows, batch_id, [batch_id if bucket in touched else last for bucket, last in enumerate(index)])

    def current(self, batch_id: int) -> DataFrame:
        """The passengers after a batch (-1: before the first)."""
        index = self._index(batch_id)
        return self._read(index, list(range(len(index)))).where(self.PRESENT).select(*LABELLED_COLUMNS)

    def differences(self, changed: DataFrame, batch_id: int) -> DataFrame:
        """The ``changed`` passengers' rows before a batch, with ``sign`` -1, and after it, with 1.

        Only the buckets that the batch rewrote are read.
        """
        before, after = self._index(batch_id - 1), self._index(batch_id)
        touched = [bucket for bucket, written_by in enumerate(after) if written_by == batch_id]
        old, new = (self._read(index, touched).where(self.PRESENT).select(*LABELLED_COLUMNS) for index in (before, after))
        both = old.withColumn("sign", F.lit(-1)).unionByName(new.withColumn("sign", F.lit(1)))
        return both.join(changed.select(ID), ID, "left_semi")

    def last_batch(self) -> int:
        written = read_output(self.spark, f"{self.path}/index", "bucket int, written_by int, batch_id int")
        return written.agg(F.max("batch_id")).first()[0]


def follow_changes(
    store: PassengerStore,
    tables_dir: str,
    work: str,
    max_files_per_trigger: int | None = None,
    after_batch: Callable[[DataFrame, int], None] | None = None,
) -> None:
    """Apply the change feed, read as a stream, to a started ``store``.

    Each batch sets invalid changes aside and merges its per-passenger latest changes into
    the store. ``after_batch`` then gets these changes and the batch's number; after a
    failure it may get the same batch again.
    """
    changes = stream_table(store.spark, tables_dir, "manifest_changes", max_files_per_trigger)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_table(batch.filter(~is_valid_change()), _batch_path(f"{work}/invalid_changes", batch_id))
        latest = materialize(latest_changes(batch, ID, IMAGE_COLUMNS), _batch_path(f"{work}/latest_changes", batch_id))
        store.upsert(latest, batch_id)
        if after_batch:
            after_batch(latest, batch_id)

    run_available(changes.writeStream.foreachBatch(upsert), f"{work}/checkpoint")


def streaming_manifest_upsert(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the labelled table current from the change feed read as a stream.

    The stored table is current after every batch.
    """
    work = job_dir(spark, "streaming_manifest_upsert", tables_dir)
    store = PassengerStore(spark, f"{work}/passengers")
    store.start(labelled_passengers(spark, tables_dir))
    follow_changes(store, tables_dir, work, max_files_per_trigger)
    return store.current(store.last_batch())


# --- scoring --------------------------------------------------------------------------------


_FILLS_SCHEMA = "median_age double, median_fare double, port_found boolean, port string"


def _save_fills(spark: SparkSession, fills: FillValues, path: str) -> None:
    row = [(fills.median_age, fills.median_fare, fills.port.found, fills.port.value)]
    write_table(spark.createDataFrame(row, _FILLS_SCHEMA), path)


def _load_fills(spark: SparkSession, path: str) -> FillValues | None:
    row = read_output(spark, path, _FILLS_SCHEMA).first()
    if row is None:
        return None
    return FillValues(row["median_age"], row["median_fare"], ModeValue(row["port_found"], row["port"]))


def _saved_scoring_state(spark: SparkSession, model_path: str, fills_path: str):
    """The model and fill values saved by an earlier start of this stream, if any.

    The fill values are written after the model, so finding them means both were saved;
    without them (first start, or a start that stopped before saving) the caller fits and
    saves again. Any other failure to read the saved state is raised, so a stream never
    switches models silently.
    """
    fills = _load_fills(spark, fills_path)
    if fills is None:
        return None
    return PipelineModel.load(model_path), fills


def streaming_batch_score(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Score unlabelled passengers as they arrive with a model chosen and fitted once.

    The model (selected as in the batch job) and the labelled table's fill values are saved
    beside the stream's checkpoint before the stream starts; a restart reuses them, so every
    row is scored by the same model. Arriving rows are filled with the labelled table's
    values, so a row's prediction does not depend on the batch it arrives in.
    """
    work = job_dir(spark, "streaming_batch_score", tables_dir)
    model_path, fills_path = f"{work}/model", f"{work}/fill_values"
    saved = _saved_scoring_state(spark, model_path, fills_path)
    if saved is None:
        tables = build_feature_tables(spark, tables_dir)
        _, _, chosen = modeling.fitted_selection(spark, tables)
        chosen.write().overwrite().save(model_path)
        _save_fills(spark, tables.train_fills, fills_path)
        saved = (PipelineModel.load(model_path), _load_fills(spark, fills_path))
    model, fills = saved
    arriving = stream_table(spark, tables_dir, "passenger_test", max_files_per_trigger)

    def score(batch: DataFrame, batch_id: int) -> None:
        scored = models.score(model, engineer_features(batch, fills), [ID])
        predictions = scored.select(ID, F.col("prediction").cast("int").alias(LABEL))
        write_table(predictions, _batch_path(f"{work}/predictions", batch_id))

    run_available(arriving.writeStream.foreachBatch(score), f"{work}/checkpoint")
    predictions = read_output(spark, f"{work}/predictions", "PassengerId bigint, Survived int, batch_id int")
    return predictions.select(ID, LABEL)
