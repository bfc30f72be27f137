"""Streaming readers and the run-to-completion helper.

A landing folder is read with Spark's file stream source; progress lives in the query's
checkpoint folder, so a stopped job resumes with the first file it has not committed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from berth.sources.tables import SCHEMAS, table_path


def stream_parquet(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read Parquet files under ``path`` as a stream; ``path`` may also name a single file."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isdir(path) or "://" in path:
        return reader.parquet(path)
    parent, name = os.path.split(path.rstrip("/"))
    # A one-file pattern (last character as a one-letter class) keeps the parent as base path.
    return reader.option("basePath", parent).parquet(os.path.join(parent, f"{name[:-1]}[{name[-1]}]"))


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` under ``tables_dir`` as a stream, with its declared schema."""
    return stream_parquet(spark, table_path(tables_dir, name), SCHEMAS[name], max_files_per_trigger)


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, then stop; a rerun resumes from ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
