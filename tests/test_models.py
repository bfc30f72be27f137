"""Encoding rules, selection ties, CSV round trips and learned-model properties."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from berth.operators import encode, models
from berth.plans import modeling
from berth.plans.passengers import CATEGORICAL_FEATURES, NUMERIC_FEATURES, engineer_features
from berth.sources import labelled_passengers, read_csv, write_csv
from tests.conftest import data_root


def test_index_order_and_unseen_values(spark):
    fit = spark.createDataFrame([("z",), ("z",), ("b",), ("a",)], "c string")
    index = {r["value"]: r["label_index"] for r in encode.category_index(fit, ["c"]).collect()}
    assert index == {"z": 0, "a": 1, "b": 2}
    fitted = encode.one_hot_pipeline(["c"]).fit(fit)
    apply = spark.createDataFrame([("new",), (None,), ("a",), ("",)], "c string")
    out = fitted.transform(apply).select("c", F.col("c_idx"), vector_to_array("c_vec").alias("v")).collect()
    got = {r["c"]: (r["c_idx"], r["v"]) for r in out}
    assert got["new"] == (3.0, [0.0, 0.0, 0.0])
    assert got[None] == (3.0, [0.0, 0.0, 0.0])
    assert got["a"] == (1.0, [0.0, 1.0, 0.0])


def test_empty_string_is_a_category(spark):
    fit = spark.createDataFrame([("",), ("",), ("x",)], "c string")
    fitted = encode.one_hot_pipeline(["c"]).fit(fit)
    out = fitted.transform(fit).select("c", vector_to_array("c_vec").alias("v")).collect()
    assert {r["c"]: tuple(r["v"]) for r in out} == {"": (1.0, 0.0), "x": (0.0, 1.0)}


def test_leaderboard_ties_go_to_lower_priority(spark):
    def acc(v):
        return spark.createDataFrame([(v,)], "accuracy double")

    board = models.leaderboard([("a", 1, acc(0.8)), ("b", 2, acc(0.8)), ("c", 3, acc(0.7))]).collect()
    assert [r["model"] for r in board if r["selected"]] == ["a"]


def test_csv_round_trip_replaces_output(spark):
    # Made-up rows with a quoted comma, doubled quotes and a null.
    df = spark.createDataFrame([(1, 'Doe, Mr. Al (Bo")"', None), (2, "Roe", 3.5)], "id bigint, name string, x double")
    path = os.path.join(tempfile.mkdtemp(prefix="berth-csv-"), "out")
    write_csv(spark.createDataFrame([(9, "old", 1.0)], df.schema), path)
    write_csv(df, path)
    back = read_csv(spark, path, schema=df.schema, escape='"')
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def split_tables(spark):
    raw = labelled_passengers(spark, os.path.join(data_root(), "sf0.01"))
    fit = engineer_features(raw.filter(~modeling.held_out())).cache()
    test = engineer_features(raw.filter(modeling.held_out())).cache()
    return fit, test


@pytest.mark.parametrize("name", ["random_forest", "logistic_regression", "boosted_trees"])
def test_models_beat_majority_on_held_out_rows(spark, split_tables, name):
    fit, test = split_tables
    classifier = getattr(models, name)()
    fitted = encode.model_pipeline(NUMERIC_FEATURES, CATEGORICAL_FEATURES, classifier, modeling.MODEL_FILLED).fit(fit)
    scored = models.score(fitted, test, ["PassengerId", "Survived"])
    assert scored.count() == test.count()
    assert scored.filter((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    acc = models.accuracy(scored).first()["accuracy"]
    majority = modeling.majority_label(fit)
    majority_acc = test.select(F.avg((F.col("Survived") == majority).cast("double"))).first()[0]
    assert acc > majority_acc


def test_refit_repeats(spark, split_tables):
    fit, test = split_tables

    def pipe():
        return encode.model_pipeline(
            NUMERIC_FEATURES, CATEGORICAL_FEATURES, models.random_forest(numTrees=10), modeling.MODEL_FILLED
        )

    a = models.score(pipe().fit(fit), test, ["PassengerId"]).orderBy("PassengerId").collect()
    b = models.score(pipe().fit(fit), test, ["PassengerId"]).orderBy("PassengerId").collect()
    assert a == b


def test_tuning_reports_each_grid_point(spark, split_tables):
    fit, _ = split_tables
    forest = models.random_forest()
    encoding = encode.model_input_pipeline(NUMERIC_FEATURES, CATEGORICAL_FEATURES, modeling.MODEL_FILLED)
    result = models.tune_forest(spark, encoding, forest, fit, num_trees=(5, 10), max_depth=(2, 3), folds=3)
    rows = result.grid.collect()
    assert len(rows) == 4 and sum(r["best"] for r in rows) == 1
    best = max(rows, key=lambda r: r["mean_accuracy"])
    assert [r for r in rows if r["best"]][0]["mean_accuracy"] == best["mean_accuracy"]
    assert all(0 <= r["mean_accuracy"] <= 1 for r in rows)
    best_forest = result.best_model.stages[-1]
    assert (best_forest.getNumTrees, best_forest.getMaxDepth()) == (
        [r for r in rows if r["best"]][0]["num_trees"],
        [r for r in rows if r["best"]][0]["max_depth"],
    )


def test_logistic_scores_follow_coefficients(spark, split_tables):
    import math

    fit, test = split_tables
    fitted = encode.model_pipeline(
        NUMERIC_FEATURES, CATEGORICAL_FEATURES, models.logistic_regression(), modeling.MODEL_FILLED
    ).fit(fit)
    lr = fitted.stages[-1]
    weights, bias = lr.coefficients.toArray(), lr.intercept
    encoded = PipelineModel(stages=fitted.stages[:-1]).transform(test.limit(50))
    scored = models.score(fitted, test.limit(50), ["PassengerId"]).collect()
    for row, enc in zip(scored, encoded.select("features").collect()):
        margin = float(sum(w * x for w, x in zip(weights, enc["features"].toArray()))) + bias
        assert math.isclose(row["probability"], 1.0 / (1.0 + math.exp(-margin)), rel_tol=1e-9)


def test_accuracy_matches_mllib_evaluator(spark, split_tables):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator

    fit, test = split_tables
    fitted = encode.model_pipeline(
        NUMERIC_FEATURES, CATEGORICAL_FEATURES, models.random_forest(numTrees=20), modeling.MODEL_FILLED
    ).fit(fit)
    ours = models.accuracy(models.score(fitted, test, ["Survived"])).first()["accuracy"]
    evaluator = MulticlassClassificationEvaluator(labelCol="Survived", metricName="accuracy")
    transformed = fitted.transform(test).withColumn("Survived", F.col("Survived").cast("double"))
    assert abs(ours - evaluator.evaluate(transformed)) < 1e-12


def test_one_pass_accuracies_equal_separate_scoring(spark, split_tables):
    fit, test = split_tables
    encoding = encode.model_input_pipeline(NUMERIC_FEATURES, CATEGORICAL_FEATURES, modeling.MODEL_FILLED).fit(fit)
    encoded = encoding.transform(fit).select("Survived", "features")
    classifiers = [
        ("forest", models.random_forest(numTrees=10).fit(encoded)),
        ("logistic", models.logistic_regression().fit(encoded)),
    ]
    together = {r["model"]: r["accuracy"] for r in models.shared_encoding_accuracies(encoding, classifiers, test).collect()}
    for name, model in classifiers:
        alone = models.accuracy(models.score(PipelineModel(stages=[*encoding.stages, model]), test, ["Survived"]))
        assert together[name] == alone.first()["accuracy"]


def test_feature_importance_covers_every_slot(spark):
    tables = os.path.join(data_root(), "sf0.001")
    rows = modeling.feature_importance(spark, tables).collect()
    width = len(modeling.assemble_features(spark, tables).first()["features"])
    assert len(rows) == width
    assert abs(sum(r["importance"] for r in rows) - 1.0) < 1e-9
    assert sorted(r["rank"] for r in rows) == list(range(1, width + 1))
    names = {r["feature"] for r in rows}
    assert {"Pclass", "Age", "Fare", "FamilySize", "IsAlone"} <= names
    assert any(n.startswith("Sex=") for n in names)


def test_nested_forest_equals_the_fitted_one_and_agrees_with_smaller_ones(spark, split_tables):
    from berth.operators.nested_forest import nested_predictions

    fit, test = split_tables
    encoding = encode.model_input_pipeline(NUMERIC_FEATURES, CATEGORICAL_FEATURES, modeling.MODEL_FILLED).fit(fit)
    fit_rows = models.spread(encoding.transform(fit).select("PassengerId", "Survived", "features")).cache()
    held = encoding.transform(test).select("Survived", "features").cache()
    grid = [(20, 3), (40, 3), (20, 6), (40, 6)]
    large = models.random_forest(numTrees=40, maxDepth=6).fit(fit_rows)
    scored = large.transform(held).select("Survived", F.col("prediction").cast("int").alias("own"), nested_predictions(large, grid).alias("all"))
    assert scored.where(F.col("own") != F.col("all")[3]).count() == 0
    nested = scored.agg(*[F.avg((F.col("all")[i] == F.col("Survived")).cast("double")) for i in range(4)]).first()

    def separate(trees, depth, seed):
        model = models.random_forest(numTrees=trees, maxDepth=depth, seed=seed).fit(fit_rows)
        return model.transform(held).select(F.avg((F.col("prediction") == F.col("Survived")).cast("double"))).first()[0]

    for place, (trees, depth) in enumerate(grid[:3]):
        others = [separate(trees, depth, seed) for seed in (1, 2, 3, 4)]
        spread = max(others) - min(others)
        assert min(others) - spread - 0.002 <= nested[place] <= max(others) + spread + 0.002


def test_training_parts_follow_the_rows():
    assert [models.training_parts(rows) for rows in (0, 1, 25_000, 180_000, 10**9, 10**12)] == [1, 1, 1, 8, 1265, 10**6]


def test_trees_learn_from_as_many_rows_as_there_are_combinations(spark):
    """Made-up rows: 300,000 with few combinations, one of them very common."""
    row = F.col("id")
    made = spark.range(300_000).select(
        row.alias("PassengerId"), (row % 3 == 0).cast("int").alias("Survived"), F.when(row % 2 == 0, row % 40).otherwise(7).cast("double").alias("age"),
        F.when(row % 7 == 0, "b").otherwise("a").alias("kind"),
    )
    encoding = encode.with_bins(encode.model_input_pipeline(["age"], ["kind"], ["age"]).fit(made), made)
    counts = encode.count_alike(encoding, made, "Survived")
    rows = models.weighted_rows(counts).agg(F.count("*"), F.sum("weight"), F.max("weight")).first()
    assert counts.agg(F.sum("rows")).first()[0] == 300_000
    assert rows[0] <= 100_000 + counts.count() and rows[1] == pytest.approx(300_000) and rows[2] <= 3
    few = encode.count_alike(encoding, made.limit(5000), "Survived")
    assert {row["weight"] for row in models.weighted_rows(few).collect()} == {1.0} and models.weighted_rows(few).count() == 5000


def test_bins_hold_about_as_many_rows_each_and_do_not_depend_on_storage(spark):
    values = spark.range(20_000).select((F.pow(F.col("id") / 1000, 3) - 500).alias("x"), (F.col("id") % 9).cast("double").alias("few"))
    edges = encode.bin_edges(values, ["x", "few"])
    assert edges == encode.bin_edges(values.repartition(7).orderBy(F.desc("x")), ["x", "few"])
    assert edges["few"] == [i + 0.5 for i in range(8)] and 24 <= len(edges["x"]) <= 31
    counts = [values.where(F.col("x").between(low, high)).count() for low, high in zip(edges["x"], edges["x"][1:])]
    assert max(counts) < 2 * 20_000 / 32


def test_folds_are_encoded_from_one_count_as_if_fitted_alone(spark):
    """Made-up rows with missing numbers; few combinations stand for all of them."""
    row = F.col("id")
    made = spark.range(20_000).select(
        (row % 3 == 0).cast("int").alias("Survived"), F.when(row % 11 == 0, F.lit(float("nan"))).when(row % 13 > 0, row % 40).cast("double").alias("age"),
        F.when(row % 7 > 0, F.when(row % 3 == 0, "b").otherwise("a")).alias("kind"), F.pmod(F.xxhash64(row), F.lit(3)).alias("fold"),
    )
    encoding = encode.model_input_pipeline(["age"], ["kind"], ["age"])
    fitted, alike = encode.fit_folds(encoding, made, "Survived", "fold", 3)
    assert len(fitted) == 4 and alike.count() < 1500 and alike.agg(F.sum("rows")).first()[0] == 20_000
    for fold, together in enumerate(fitted):
        rows = made.where(F.col("fold") != fold)  # the last encoding is fitted on all rows
        alone = encode.with_bins(encoding.fit(rows), rows)
        counts = encode.count_alike(together, alike.where(F.col("fold") != fold), "Survived", "rows")
        assert sorted(map(str, counts.collect())) == sorted(map(str, encode.count_alike(alone, rows, "Survived").collect()))


def test_more_folds_need_no_more_passes(spark):
    """Made-up rows with missing numbers; each reading of a number is counted."""
    reads = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def age(row):
        reads.add(1)
        return float(row % 40) if row % 13 else None

    row = F.col("id")
    made = spark.range(500).select((row % 3 == 0).cast("int").alias("Survived"), age("id").alias("age"), F.lit("a").alias("kind"), row.alias("place"))
    encoding, counts = encode.model_input_pipeline(["age"], ["kind"], ["age"]), []
    for folds in (2, 6):
        before = reads.value
        encode.fit_folds(encoding, made.withColumn("fold", F.col("place") % folds), "Survived", "fold", folds)
        counts.append(reads.value - before)
    assert counts[0] == counts[1] > 0


def test_linear_input_equals_the_encoding(spark):
    """Made-up rows with missing numbers and kinds, an empty kind, and one that fitting never saw."""
    made = spark.createDataFrame(
        [(1, 4.0, 2, ""), (0, None, 1, "b"), (1, float("nan"), 0, None), (0, 7.5, None, "b"), (1, 9.0, 5, "=c")], "Survived int, age double, size int, kind string"
    )
    pipeline = encode.model_input_pipeline(["age", "size"], ["kind"], ["age"])
    more = made.unionByName(made.limit(1).withColumn("kind", F.lit("new")))
    for encoding in (pipeline.fit(made), encode.fit_folds(pipeline, made, "Survived")[0][0]):
        expected = encoding.transform(more).select("Survived", vector_to_array("features").alias("features"))
        found = encode.linear_input(encoding, more, "Survived").select("Survived", vector_to_array("features").alias("features"))
        assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))


def test_trees_score_each_combination_once_and_every_row_gets_its_result(spark):
    """Made-up rows with repeats, missing numbers, and a kind that fitting never saw."""
    row = F.col("id")
    made = spark.range(3000).select(
        (row % 1000).alias("PassengerId"), (row % 3 == 0).cast("int").alias("Survived"),
        F.when(row % 11 > 0, row % 30).cast("double").alias("age"), F.when(row % 7 > 0, F.when(row % 3 == 0, "b").otherwise("a")).alias("kind"),
    )
    forest = models.fit_tree_pipeline(encode.model_input_pipeline(["age"], ["kind"], ["age"]), models.random_forest(numTrees=5), made)
    more = made.unionByName(made.limit(10).withColumn("kind", F.lit("new")))
    scored = models.score(forest, more, ["PassengerId", "age", "kind"])
    positive = vector_to_array("probability").getItem(1)
    each = forest.transform(more).select("PassengerId", "age", "kind", positive.alias("probability"), (positive > 0.5).cast("int").alias("prediction"))
    assert sorted(map(str, scored.collect())) == sorted(map(str, each.collect()))
    assert "Aggregate" in scored._jdf.queryExecution().optimizedPlan().toString()
    *encoding, trees = forest.stages
    together = models.shared_encoding_accuracies(PipelineModel(stages=encoding), [("forest", trees)], more).first()
    right = forest.transform(more).select(F.avg(((positive > 0.5).cast("int") == F.col("Survived")).cast("double"))).first()[0]
    assert together["accuracy"] == pytest.approx(right)


def test_remembered_nodes_give_the_same_forest(spark, split_tables):
    fit, _ = split_tables
    encoding = encode.model_input_pipeline(NUMERIC_FEATURES, CATEGORICAL_FEATURES, modeling.MODEL_FILLED)
    rows = models.spread(encoding.fit(fit).transform(fit).select("PassengerId", "Survived", "features")).cache()
    forests = [models.random_forest(numTrees=5, cacheNodeIds=remember).fit(rows) for remember in (True, False)]
    assert len({forest.toDebugString.split("\n", 1)[1] for forest in forests}) == 1
