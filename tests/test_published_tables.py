"""Published tables keep earlier versions readable, and models do not depend on the layout."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from berth.operators import models
from berth.plans import files, manifest
from berth.sources.storage import current_version, publish
from tests.conftest import tables_dir


@pytest.mark.parametrize("job", [manifest.manifest_upsert, files.csv_write, manifest.manifest_csv_ingest])
def test_first_result_is_readable_after_a_second_run(spark, job):
    first = job(spark, tables_dir("sf0.001"))
    rows = first.count()
    assert job(spark, tables_dir("sf0.001")).count() == rows
    assert len(first.collect()) == rows


def test_a_failed_write_leaves_the_version_before_it(spark, tmp_path):
    path = str(tmp_path / "table")
    publish(spark.range(3), path)
    before = current_version(spark, path)
    broken = spark.range(3).select(F.raise_error(F.lit("made up for the test")).cast("long").alias("id"))
    with pytest.raises(Exception, match="made up"):
        publish(broken, path)
    assert current_version(spark, path) == before and spark.read.parquet(before).count() == 3


def test_folds_and_training_order_do_not_depend_on_partitions(spark):
    rows = spark.range(500).select("id", (F.col("id") % 7).alias("x"))
    folds = lambda df: {r[0]: r[1] for r in df.select("id", models.fold_of(5, 42, df.columns)).collect()}
    assert folds(rows.repartition(3)) == folds(rows.repartition(11)) and len(set(folds(rows).values())) == 5
    order = lambda df: models.spread(df).rdd.glom().collect()
    assert order(rows.repartition(3)) == order(rows.repartition(11))
