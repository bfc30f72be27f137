"""The shared storage area where jobs write their tables, audits and stream progress.

Jobs never write to machine-local scratch space on a cluster: everything goes under the
folder the cluster names in ``spark.checkpoint.dir``, which every executor can reach and
which survives the loss of any one machine. Only a local-mode session without that setting
(a developer laptop, a unit test) gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local sessions that lack one.

    This is the folder the cluster names (``spark.checkpoint.dir``), not the per-application
    subfolder Spark creates inside it, so a restarted application finds its streams'
    progress and earlier tables again.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/").rsplit("/", 1)[0]
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors before running jobs"
        )
    folder = tempfile.mkdtemp(prefix="berth-checkpoints-")
    sc.setCheckpointDir(folder)
    return folder


def _slug(text: str) -> str:
    cleaned = re.sub(r"[^A-Za-z0-9]+", "-", text).strip("-")[-40:]
    digest = hashlib.sha1(text.encode("utf-8")).hexdigest()[:10]
    return f"{cleaned}-{digest}"


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for one job over one input (so a restart finds its own progress).

    The library version is part of the path: a new release never resumes from stream
    state or tables written by an older one.
    """
    from berth import __version__

    root = checkpoint_root(spark)
    if "://" not in root and root.startswith("file:"):
        root = root[len("file:") :]
    location = source if "://" in source else os.path.abspath(source)
    return os.path.join(root, f"berth-{__version__}", job, _slug(location))


def new_version(path: str) -> str:
    """A fresh folder for the next version of the table published at ``path``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{path}/{stamp}-{time.time_ns() % 10**9:09d}-{uuid.uuid4().hex[:8]}"


def current_version(spark: SparkSession, path: str) -> str | None:
    """The newest completely written version at ``path``; None before the first.

    Spark writes a version's ``_SUCCESS`` file last, so a write that fails midway leaves the
    version before it current.
    """
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return max((status.getPath().getParent().toString() for status in found or []), default=None)


def publish(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write the next version of the table at ``path`` and return it as written.

    Results of earlier runs go on reading their own version. Old versions may be removed by
    the retention policy of the storage folder once no result uses them.
    """
    version = new_version(path)
    write_table(df, version, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(version)


def run_dir(spark: SparkSession, job: str, source: str) -> str:
    """A fresh folder for one run's intermediate tables.

    Intermediates (statistics-bearing feature tables, snapshots of the latest changes) are
    read lazily by the DataFrames a job returns, so they must never be replaced by another
    job or another run while still in use. Published outputs and stream progress stay in
    the stable ``job_dir`` instead.
    """
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return os.path.join(job_dir(spark, job, source), "runs", f"{stamp}-{uuid.uuid4().hex[:12]}")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the table at ``path`` as a whole with ``df`` (Parquet)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_output(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a job's output table with its known schema; empty when nothing was written yet.

    A partitioned write of no rows, or a stream that has not run a batch, leaves no data
    files to infer a schema from, so outputs are always read with the schema they have.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        return spark.createDataFrame([], schema)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back, cutting the lineage at a durable table.

    Every later consumer then sees exactly the written rows, and a lost executor only
    re-reads files instead of recomputing the whole plan.
    """
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
