"""What predictions rest on: the features behind each one, the corrections that change it,
and how sure the ranking of the models is.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from berth.operators import encode, models
from berth.plans import modeling
from berth.plans.manifest import upsert_passengers
from berth.plans.passengers import CATEGORICAL_FEATURES, NUMERIC_FEATURES, build_feature_tables, engineer_features, fill_values
from berth.sources import job_dir, labelled_passengers, manifest_changes, materialize, new_version, run_dir, unlabelled_passengers, write_csv
from berth.sources.tables import ID, LABEL


# --- reasons --------------------------------------------------------------------------------


def prediction_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each feature moves a passenger's log-odds of survival from the average passenger's.

    The logistic regression's log-odds are a sum over the slots of its input, so they split
    exactly: ``base`` belongs to the mean of the labelled rows, and each feature adds the
    difference that the passenger's own value makes.
    """
    tables = build_feature_tables(spark, tables_dir)
    model = modeling.fit_logistic(tables.train)
    weights = model.stages[-1].coefficients.toArray()
    means = model.transform(tables.train).agg(Summarizer.mean(F.col("features"))).first()[0].toArray()
    base = float(model.stages[-1].intercept + weights @ means)
    effects = _feature_effects(model, weights, means)
    encoded = PipelineModel(stages=model.stages[:-1]).transform(tables.test)
    probability = models.score(PipelineModel(stages=model.stages[-1:]), encoded.withColumns(effects), [ID, *effects])
    return probability.select(ID, "probability", F.lit(base).alias("base"), *[F.col(name).alias(name.removeprefix("effect_")) for name in effects])


def _feature_effects(model: PipelineModel, weights: np.ndarray, means: np.ndarray) -> dict[str, F.Column]:
    """For each feature, the log-odds its slots add to those of the mean, as a column."""
    assembled = model.stages[-2].getInputCols()
    effects = {}
    for slot, (feature, column) in enumerate(zip(NUMERIC_FEATURES, assembled)):
        effects[f"effect_{feature}"] = F.lit(float(weights[slot])) * (F.col(column) - F.lit(float(means[slot])))
    at = len(NUMERIC_FEATURES)
    for feature, labels in zip(CATEGORICAL_FEATURES, model.stages[1].labelsArray):
        block = slice(at, at + len(labels))
        # A missing or unseen value has no slot of its own and leaves the whole block at zero.
        own = F.get(F.array(*[F.lit(float(w)) for w in weights[block]]), F.col(encode.index_col(feature)).cast("int"))
        effects[f"effect_{feature}"] = F.coalesce(own, F.lit(0.0)) - F.lit(float(weights[block] @ means[block]))
        at += len(labels)
    return effects


# --- corrections ----------------------------------------------------------------------------


def _reproducible_forest(passengers: DataFrame) -> PipelineModel:
    """The forest for a labelled table; equal rows give an equal forest, however they are stored.

    Approximate medians depend on how the rows are split, so the fill values are exact here.
    """
    train = engineer_features(passengers, fill_values(passengers, 0.0))
    return modeling.fit_forest(train)


def retrain_after_corrections(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Predictions before and after the change feed is applied to the labelled table.

    The updated table is written, the forest fitted again on its rows with a label of 0 or 1,
    and its predictions go as CSV with a header to ``output_path``, which is replaced whole;
    by default that is a new version in the job's folder.
    """
    out_dir = job_dir(spark, "retrain_after_corrections", tables_dir)
    current = upsert_passengers(spark, tables_dir, manifest_changes(spark, tables_dir), out_dir)
    test = engineer_features(unlabelled_passengers(spark, tables_dir))
    forests = {"before": _reproducible_forest(labelled_passengers(spark, tables_dir)), "after": _reproducible_forest(current.where(F.col(LABEL).isin(0, 1)))}
    both = materialize(with_predictions(test, forests).select(ID, *forests), f"{run_dir(spark, 'retrain_after_corrections', tables_dir)}/predictions")
    write_csv(both.select(ID, F.col("after").alias(LABEL)), output_path or new_version(f"{out_dir}/predictions"))
    return both.withColumn("changed", F.col("before") != F.col("after"))


def with_predictions(df: DataFrame, fitted: dict[str, PipelineModel]) -> DataFrame:
    """``df`` with a column of predicted classes for each model, under the model's name."""
    features = df
    for name, model in fitted.items():
        scored = models.score(model, df, df.columns, seen=features)
        df = scored.drop("probability").withColumnRenamed("prediction", name)
    return df


# --- certainty of a ranking -----------------------------------------------------------------

RESAMPLES = 5_000


def model_ranking_certainty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each model's distance to the best on held-out passengers, with its 95% range."""
    fitted, held_out = modeling.held_out_candidates(spark, tables_dir)
    scored = with_predictions(held_out.features, fitted).withColumns({"majority_class": F.lit(held_out.majority), "sex_rule": modeling.sex_rule()})
    names = [*fitted, "majority_class", "sex_rule"]
    hits = scored.select(ID, *[F.coalesce(F.col(name) == F.col(LABEL), F.lit(False)).cast("int").alias(name) for name in names])
    return ranking_certainty(materialize(hits, f"{run_dir(spark, 'model_ranking_certainty', tables_dir)}/hits"), names)


def ranking_certainty(hits: DataFrame, names: Sequence[str], key: str = ID) -> DataFrame:
    """Compare models by their right predictions: ``hits`` has a column of 0 and 1 for each.

    The best model has the most hits, the first of ``names`` among equals. The range of a
    model's gap to it comes from drawing the keys anew with replacement, each with all its
    rows. Keys with as many rows and the same difference are interchangeable, so Spark counts
    them and the draws are made from these counts.
    """
    totals = hits.agg(*[F.sum(name).alias(name) for name in names]).first()
    best = max(names, key=lambda name: totals[name] or 0)
    compared = F.array(*[
        F.struct(
            F.lit(name).alias("model"),
            F.col(name).alias("hit"),
            (F.col(best) > F.col(name)).cast("int").alias("best_only"),
            (F.col(best) < F.col(name)).cast("int").alias("this_only"),
        )
        for name in names
    ])
    sums = [F.sum(c).alias(c) for c in ("hit", "best_only", "this_only")]
    keys = hits.select(key, F.inline(compared)).groupBy("model", key).agg(F.count(F.lit(1)).alias("rows"), *sums)
    alike = keys.withColumn("difference", F.col("best_only") - F.col("this_only")).groupBy("model", "rows", "difference")
    return alike.agg(F.count(F.lit(1)).alias("keys"), *sums).groupBy("model").applyInPandas(_gap_range, CERTAINTY)


CERTAINTY = "model string, accuracy double, held_out_rows long, best_only long, this_only long, gap double, gap_low double, gap_high double"


def _gap_range(alike: pd.DataFrame) -> pd.DataFrame:
    """One model's row from the counts of its interchangeable keys."""
    alike = alike.sort_values(["rows", "difference"])
    keys, size, difference = (alike[c].to_numpy() for c in ("keys", "rows", "difference"))
    rows, best_only, this_only = int(keys @ size), int(alike["best_only"].sum()), int(alike["this_only"].sum())
    drawn = np.random.default_rng(42).multinomial(keys.sum(), keys / keys.sum(), RESAMPLES)
    low, high = np.percentile((drawn @ difference) / (drawn @ size), [2.5, 97.5])
    return pd.DataFrame([{
        "model": alike["model"].iloc[0], "accuracy": alike["hit"].sum() / rows, "held_out_rows": rows,
        "best_only": best_only, "this_only": this_only, "gap": (best_only - this_only) / rows, "gap_low": low, "gap_high": high,
    }])
