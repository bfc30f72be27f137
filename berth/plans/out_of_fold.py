"""Where the forest errs, measured on passengers it never saw."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from berth.operators import models
from berth.plans.modeling import FOLD_SEED, FOLDS, in_folds
from berth.plans.passengers import CATEGORICAL_FEATURES, NUMERIC_FEATURES, engineer_features, family_size
from berth.sources import labelled_passengers, materialize, run_dir
from berth.sources.tables import ID

LABEL = "Survived"
#: The report's groups, by the column that carries each one's raw value through the scoring.
GROUPS = {"Pclass": "raw_class", "Sex": "raw_sex", "FamilySize": "raw_family", "Embarked": "raw_port"}


def _scored_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every labelled row scored by the forest fitted without its fold, with its raw groups.

    A passenger's fold is a seeded hash of the id, so all rows of one id are held out
    together and the folds are the same on any cluster.
    """
    work = run_dir(spark, "out_of_fold_scores", tables_dir)
    raw = labelled_passengers(spark, tables_dir)
    groups = {"raw_class": F.col("Pclass"), "raw_sex": F.col("Sex"), "raw_family": family_size(), "raw_port": F.col("Embarked")}
    kept = raw.withColumns({name: value.cast("string") for name, value in groups.items()})
    kept = kept.withColumn("fold", models.fold_of(FOLDS, FOLD_SEED, [ID]))
    inputs = [ID, LABEL, *NUMERIC_FEATURES, *CATEGORICAL_FEATURES]
    table = materialize(engineer_features(kept).select("fold", *inputs, *groups), f"{work}/inputs")
    with in_folds(table, [ID]) as split:
        split.table.unpersist()
        scored = [
            models.score(fitted, table.where(F.col("fold") == fold), [ID, LABEL, "fold", *groups], seen=split.held_out(fold))
            for fold, fitted in enumerate(split.fit_each(models.random_forest()))
        ]
        return materialize(reduce(DataFrame.unionByName, scored), f"{work}/scores")


def out_of_fold_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance of survival of every labelled row, by a forest that never saw the passenger."""
    return _scored_folds(spark, tables_dir).select(ID, LABEL, "fold", "probability", "prediction")


def report_errors(scored: DataFrame, groups: dict[str, str]) -> DataFrame:
    """Hits, false alarms, precision and recall of ``prediction``, overall and per group.

    ``groups`` maps each dimension to its column in ``scored``. Every row counts once in each
    dimension, so the counts of a dimension add up to those of ``all``.
    """
    keys = [F.struct(F.lit(name).alias("dimension"), F.col(column).alias("key_value")) for name, column in groups.items()]
    keys.append(F.struct(F.lit("all").alias("dimension"), F.lit(None).cast("string").alias("key_value")))
    rows = scored.select((F.col(LABEL) == 1).alias("label"), (F.col("prediction") == 1).alias("said"), F.explode(F.array(*keys)).alias("key"))
    label, said = F.col("label"), F.col("said")
    counts = rows.groupBy("key.dimension", "key.key_value").agg(
        F.count("*").alias("total"),
        F.count_if(label).alias("positives"),
        F.count_if(label & said).alias("true_positives"),
        F.count_if(~label & said).alias("false_positives"),
        F.count_if(label & ~said).alias("false_negatives"),
        F.count_if(~label & ~said).alias("true_negatives"),
    )
    hits = F.col("true_positives").cast("double")
    return counts.withColumns(
        {
            "accuracy": F.try_divide(hits + F.col("true_negatives"), F.col("total")),
            "precision": F.try_divide(hits, F.col("true_positives") + F.col("false_positives")),
            "recall": F.try_divide(hits, F.col("positives")),
        }
    )


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The out-of-fold forest's errors by class, sex, family size and port, and overall."""
    return report_errors(_scored_folds(spark, tables_dir), GROUPS)
