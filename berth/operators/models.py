"""Classifiers, scoring, accuracy, model selection and cross-validated tuning.

Training and scoring are MLlib's distributed implementations. Accuracy is one aggregate
over scored rows; a leaderboard compares a handful of such one-row results.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from berth.operators import encode
from berth.operators.nested_forest import nested_predictions


def random_forest(label: str = "Survived", features: str = "features", **params) -> RandomForestClassifier:
    """Forest of 100 trees, depth at most 5, seed 42 (Gini, bootstrap, 32 bins by default).

    Remembering the node of each training row saves time and gives the same forest.
    """
    settings = {"numTrees": 100, "maxDepth": 5, "seed": 42, "cacheNodeIds": True}
    settings.update(params)
    return RandomForestClassifier(labelCol=label, featuresCol=features, **settings)


def logistic_regression(label: str = "Survived", features: str = "features", **params) -> LogisticRegression:
    """L2 logistic regression: at most 10 iterations, regularization 0.01, standardized."""
    settings = {"maxIter": 10, "regParam": 0.01}
    settings.update(params)
    return LogisticRegression(labelCol=label, featuresCol=features, **settings)


def boosted_trees(label: str = "Survived", features: str = "features", **params) -> GBTClassifier:
    """Gradient-boosted trees: 10 rounds, depth at most 5, seed 42, logistic loss, step 0.1."""
    settings = {"maxIter": 10, "maxDepth": 5, "seed": 42}
    settings.update(params)
    return GBTClassifier(labelCol=label, featuresCol=features, **settings)


def score(model: PipelineModel, df: DataFrame, keep: Sequence[str], seen: DataFrame | None = None) -> DataFrame:
    """``keep`` plus ``probability`` of the positive class and ``prediction`` (1 above 0.5).

    Trees fitted on binned features give rows alike in them the same probability, so each
    combination in ``df`` is scored once and joined to its rows. ``seen`` may name a table with
    the same features that is cheaper to read.
    """
    probability = vector_to_array(F.col("probability")).getItem(1).alias("probability")
    classifier = model.stages[-1]
    if classifier.getFeaturesCol() == encode.BINNED:
        numbers, keys, vectors = encode.alike_stages(PipelineModel(stages=model.stages[:-1]))
        kinds = numbers.transform(df if seen is None else seen).select(*keys).distinct()
        scored = classifier.transform(vectors.transform(kinds)).select(*keys, probability)
        out = numbers.transform(df).select(*keep, *keys).join(scored, keys, "left")
    else:
        out = model.transform(df).select(*keep, probability)
    return out.select(*keep, "probability", F.when(F.col("probability") > 0.5, F.lit(1)).otherwise(F.lit(0)).alias("prediction"))


def accuracy(scored: DataFrame, label: str = "Survived", prediction: str = "prediction") -> DataFrame:
    """One row: the share of rows whose prediction equals the label (null for no rows)."""
    hit = F.when(F.col(label) == F.col(prediction), F.lit(1.0)).otherwise(F.lit(0.0))
    return scored.agg(F.avg(hit).alias("accuracy"))


def rank_candidates(accuracies: DataFrame, priorities: dict[str, int]) -> DataFrame:
    """``model, priority, accuracy, selected`` from a ``model, accuracy`` table.

    Exactly one row is selected: the highest accuracy, ties to the lowest priority.
    """
    ranks = accuracies.sparkSession.createDataFrame(list(priorities.items()), "model string, priority int")
    rows = ranks.join(accuracies, "model").select("model", "priority", "accuracy")
    rank = Window.orderBy(F.desc_nulls_last("accuracy"), F.asc("priority"))
    return rows.withColumn("selected", F.row_number().over(rank) == 1).orderBy("priority")


def leaderboard(entries: Sequence[tuple[str, int, DataFrame]]) -> DataFrame:
    """``model, priority, accuracy, selected`` from (name, priority, one-row accuracy) entries."""
    rows = None
    for name, _, acc in entries:
        part = acc.select(F.lit(name).alias("model"), "accuracy")
        rows = part if rows is None else rows.unionByName(part)
    return rank_candidates(rows, {name: priority for name, priority, _ in entries})


def shared_encoding_accuracies(
    encoding: PipelineModel, classifiers: Sequence[tuple[str, object]], df: DataFrame, label: str = "Survived", counts: DataFrame | None = None
) -> DataFrame:
    """``model, accuracy`` of several classifiers that share one fitted encoding.

    The rows are encoded once and every classifier adds its own output columns. Trees fitted
    on binned features score each combination of them once, counted with its rows; ``counts``
    may hold these combinations if ``encode.count_alike`` has counted them already.
    """
    trees = [(name, model) for name, model in classifiers if model.getFeaturesCol() == encode.BINNED]
    others = [(name, model) for name, model in classifiers if model.getFeaturesCol() != encode.BINNED]
    tables = []
    if trees:
        tables.append(_accuracies(encode.count_alike(encoding, df, label) if counts is None else counts, trees, label))
    if others:
        tables.append(_accuracies(encode.linear_input(encoding, df, label).withColumn("rows", F.lit(1)), others, label))
    return reduce(DataFrame.unionByName, tables)


def _accuracies(encoded: DataFrame, classifiers: Sequence[tuple[str, object]], label: str) -> DataFrame:
    """``model, accuracy`` of classifiers on encoded rows that stand for ``rows`` rows each."""
    hits = []
    for i, (_, model) in enumerate(classifiers):
        stage = model.copy()
        stage.setPredictionCol(f"_pred_{i}").setProbabilityCol(f"_prob_{i}").setRawPredictionCol(f"_raw_{i}")
        encoded = stage.transform(encoded)
        positive = vector_to_array(F.col(f"_prob_{i}")).getItem(1) > 0.5
        predicted = F.when(positive, F.lit(1)).otherwise(F.lit(0))
        right = F.sum(F.when(F.col(label) == predicted, F.col("rows")).otherwise(F.lit(0)))
        hits.append(F.try_divide(right, F.sum("rows")).alias(f"_acc_{i}"))
    entries = F.array(
        *[
            F.struct(F.lit(name).alias("model"), F.col(f"_acc_{i}").alias("accuracy"))
            for i, (name, _) in enumerate(classifiers)
        ]
    )
    return encoded.agg(*hits).select(F.inline(entries))


@contextmanager
def kept(df: DataFrame) -> Iterator[DataFrame]:
    """``df``, cached while in use."""
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        df.unpersist()


#: Training rows in a partition: at least so many, at most so many.
LEAST_ROWS, MOST_ROWS = 25_000, 1_000_000


def training_parts(rows: int) -> int:
    """How many partitions, and so tasks, ``rows`` training rows make.

    Both the partitions and their number grow with the table. The number doesn't depend on
    the cluster, so neither does the model.
    """
    size = min(max(LEAST_ROWS, int(25 * rows**0.5)), MOST_ROWS)
    return max(1, -(-rows // size))


def spread(df: DataFrame) -> DataFrame:
    """``df`` in partitions by a hash of its rows, in a fixed order.

    A forest draws its samples partition by partition, so the same rows give the same model
    however they were stored. Keep the id among the columns: once encoded, many rows differ in
    nothing else, and equal rows share a partition.
    """
    row = F.xxhash64(*df.columns)
    return df.repartition(training_parts(df.count()), row).sortWithinPartitions(row)


#: A training row stands for at most this share of its table.
LARGEST_SHARE = 1 / 100_000


def weighted_rows(counts: DataFrame) -> DataFrame:
    """Training rows with a ``weight`` from ``encode.count_alike``; every row counts in full.

    Trees cannot tell equal rows apart, so one training row stands for several. Forests draw
    training rows at random, so none may weigh too much: up to 100,000 rows stay single, and
    in larger tables a frequent combination is dealt into several training rows.
    """
    total = counts.agg(F.sum("rows")).first()[0] or 0
    parts = F.least("rows", F.ceil(F.col("rows") / max(1.0, total * LARGEST_SHARE)))
    return spread(counts.withColumn("weight", F.col("rows") / parts).withColumn("part", F.explode(F.sequence(F.lit(1), parts))))


def fit_trees(encoding: PipelineModel, classifier, rows: DataFrame) -> PipelineModel:
    """Fit a forest or boosted trees on ``weighted_rows``; return the whole model."""
    weighted = classifier.copy({classifier.featuresCol: encode.BINNED, classifier.weightCol: "weight"})
    return PipelineModel(stages=[*encoding.stages, weighted.fit(rows)])


def fit_tree_pipeline(encoding: Pipeline, classifier, train: DataFrame, label: str = "Survived") -> PipelineModel:
    """Fit ``encoding`` and a forest or boosted trees on ``train``; return the whole model."""
    with kept(train) as train:
        (fitted,), alike = encode.fit_folds(encoding, train, label)
        with kept(encode.count_alike(fitted, alike, label, "rows")) as counts, kept(weighted_rows(counts)) as rows:
            return fit_trees(fitted, classifier, rows)


@dataclass
class Folds:
    """A table in folds, its encodings fitted without each fold and on all rows, and the rows alike to them.

    ``alike`` serves all trees; ``table`` stays cached until it is released.
    """

    table: DataFrame
    without: list[PipelineModel]
    encoding: PipelineModel
    alike: DataFrame
    label: str

    def fit(self, fold: int, classifier) -> PipelineModel:
        """A forest or boosted trees, with their encoding, fitted on all other folds."""
        counts = encode.count_alike(self.without[fold], self.alike.where(F.col("_fold") != fold), self.label, "rows")
        with kept(counts) as counts, kept(weighted_rows(counts)) as rows:
            return fit_trees(self.without[fold], classifier, rows)

    def fit_each(self, classifier, parallelism: int = 5) -> list[PipelineModel]:
        """``fit`` for every fold, ``parallelism`` of them at once."""
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            return list(pool.map(lambda fold: self.fit(fold, classifier), range(len(self.without))))

    def held_out(self, fold: int) -> DataFrame:
        return self.alike.where(F.col("_fold") == fold)


@contextmanager
def folded(encoding: Pipeline, train: DataFrame, fold: Column, folds: int, label: str = "Survived") -> Iterator[Folds]:
    """``train`` in folds, prepared for fitting trees without each of them."""
    with kept(train.withColumn("_fold", fold)) as with_fold:
        (*without, everything), alike = encode.fit_folds(encoding, with_fold, label, "_fold", folds)
        with kept(alike) as alike:
            alike.count()
            yield Folds(with_fold, without, everything, alike, label)


@dataclass
class TuningResult:
    best_model: PipelineModel
    grid: DataFrame


def fold_of(folds: int, seed: int, columns: Sequence[str]) -> Column:
    """Fold of each row (0 to folds - 1) by a seeded hash of ``columns``.

    It depends on the row alone, not on how the input is split. Equal rows share a fold, so
    no row is held out while its copy is trained on.
    """
    return F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(folds)).cast("int")


def _grid_accuracies(folds: Folds, fold: int, forest: RandomForestClassifier, grid: Sequence[tuple[int, int]]) -> list[float | None]:
    """Accuracy of each (trees, depth) point on a fold held out; null where it has no row.

    One forest, the largest of the grid, is fitted, and the smaller ones are read off it.
    Rows alike in all features get the same prediction, so each combination is scored once.
    """
    trees, depth = max(t for t, _ in grid), max(d for _, d in grid)
    model = folds.fit(fold, forest.copy({forest.numTrees: trees, forest.maxDepth: depth})).stages[-1]
    held = encode.count_alike(folds.without[fold], folds.held_out(fold), folds.label, "rows")
    held = held.select(folds.label, "rows", nested_predictions(model, grid, encode.BINNED).alias("predicted"))
    hits = [F.sum(F.when(F.col("predicted")[i] == F.col(folds.label), F.col("rows")).otherwise(0)) / F.sum("rows") for i in range(len(grid))]
    return list(held.agg(*hits).first())


def tune_forest(
    spark: SparkSession,
    encoding: Pipeline,
    forest: RandomForestClassifier,
    train: DataFrame,
    num_trees: Sequence[int] = (50, 100),
    max_depth: Sequence[int] = (3, 5, 7),
    folds: int = 5,
    seed: int = 42,
    parallelism: int = 5,
    label: str = "Survived",
) -> TuningResult:
    """K-fold search of the forest over tree count and depth; the best point refitted on all rows."""
    with folded(encoding, train, fold_of(folds, seed, train.columns), folds, label) as split:
        split.table.unpersist()
        counts = encode.count_alike(split.encoding, split.alike, label, "rows")
        with kept(counts) as counts, kept(weighted_rows(counts)) as rows:
            return search_forest(spark, split, rows, forest, num_trees, max_depth, parallelism)


def search_forest(
    spark: SparkSession,
    split: Folds,
    rows: DataFrame,
    forest: RandomForestClassifier,
    num_trees: Sequence[int] = (50, 100),
    max_depth: Sequence[int] = (3, 5, 7),
    parallelism: int = 5,
) -> TuningResult:
    """``tune_forest`` for a table already in folds and all its ``weighted_rows``.

    Per fold, the encoding and one forest are fitted on the other folds, and the held-out
    fold is scored by every forest of the grid within it; ``parallelism`` folds run at once.
    ``mean_accuracy`` is the mean of the per-fold accuracies; the best point (first on ties)
    is refitted, with its encoding, on all rows.
    """
    grid = [(int(t), int(d)) for t in num_trees for d in max_depth]
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        per_fold = list(pool.map(lambda fold: _grid_accuracies(split, fold, forest, grid), range(len(split.without))))
    measured = [[acc for acc in point if acc is not None] for point in zip(*per_fold)]  # an empty fold measures nothing
    means = [sum(point) / max(len(point), 1) for point in measured]
    best = max(range(len(grid)), key=lambda i: (means[i], -i))
    best_trees, best_depth = grid[best]
    best_model = fit_trees(split.encoding, forest.copy({forest.numTrees: best_trees, forest.maxDepth: best_depth}), rows)
    table = [(t, d, float(m), i == best) for i, ((t, d), m) in enumerate(zip(grid, means))]
    return TuningResult(best_model, spark.createDataFrame(table, "num_trees int, max_depth int, mean_accuracy double, best boolean"))
