"""Encoding, training, selection and scoring jobs for the survival model.

The candidates are a random forest, a logistic regression, boosted trees and a forest tuned
by 5-fold search. All are fitted on the engineered labelled table; the job keeps the one
with the highest accuracy on that same table (ties to the earlier candidate) and writes one
prediction per unlabelled passenger. Training accuracy favours over-fitted models, so
``holdout_leaderboard`` also reports accuracy on passengers held out from fitting.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from berth.functions import strip_space
from berth.operators import encode, models
from berth.plans.manifest import ingest_manifest
from berth.plans.passengers import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    FeatureTables,
    build_feature_tables,
    engineer_features,
    feature_tables,
)
from berth.sources import (
    job_dir,
    labelled_passengers,
    new_version,
    publish,
    read_csv,
    unlabelled_passengers,
    write_csv,
)
from berth.sources.tables import ID, LABEL

# Candidates in selection priority: on equal accuracy the earlier one is kept.
CANDIDATES = [
    ("random_forest", 1),
    ("logistic_regression", 2),
    ("boosted_trees", 3),
    ("tuned_random_forest", 4),
]
# Numbers that may be missing and are filled with training medians before a model sees them.
MODEL_FILLED = ["Pclass", "Age", "Fare", "FamilySize"]
FOLDS, FOLD_SEED = 5, 42


def _pipeline(classifier):
    return encode.model_pipeline(NUMERIC_FEATURES, CATEGORICAL_FEATURES, classifier, fill_missing=MODEL_FILLED)


def _model_input():
    return encode.model_input_pipeline(NUMERIC_FEATURES, CATEGORICAL_FEATURES, MODEL_FILLED)


def _encoding():
    return encode.encoding_pipeline(NUMERIC_FEATURES, CATEGORICAL_FEATURES)


def _tables(spark: SparkSession, tables_dir: str) -> FeatureTables:
    return build_feature_tables(spark, tables_dir)


# --- encoding -------------------------------------------------------------------------------


def string_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index of each category value of the engineered labelled table, by descending frequency."""
    train = engineer_features(labelled_passengers(spark, tables_dir))
    return encode.category_index(train, CATEGORICAL_FEATURES)


def one_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-hot arrays of the unlabelled passengers, with indexes fitted on the labelled table."""
    tables = _tables(spark, tables_dir)
    fitted = encode.one_hot_pipeline(CATEGORICAL_FEATURES).fit(tables.train)
    return encode.one_hot_arrays(fitted, tables.test, CATEGORICAL_FEATURES, [ID])


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model input of each labelled passenger: five numbers and four one-hot blocks."""
    tables = _tables(spark, tables_dir)
    fitted = _encoding().fit(tables.train)
    return fitted.transform(tables.train).select(ID, LABEL, encode.feature_array().alias("features"))


def encode_for_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model input of each unlabelled passenger, encoded with indexes fitted on the labelled table."""
    tables = _tables(spark, tables_dir)
    fitted = _encoding().fit(tables.train)
    return fitted.transform(tables.test).select(ID, encode.feature_array().alias("features"))


def category_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category values of the engineered unlabelled table never seen in the labelled one.

    Both sides are reduced to (feature, value) counts before the anti-join, so the join sees
    one row per distinct category value, whatever the table sizes.
    """
    tables = _tables(spark, tables_dir)

    def pairs(df: DataFrame) -> DataFrame:
        entries = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in CATEGORICAL_FEATURES])
        return df.select(F.inline(entries))

    seen = pairs(tables.train).filter(F.col("value").isNotNull()).distinct()
    test_counts = pairs(tables.test).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("test_rows"))
    return test_counts.join(seen, ["feature", "value"], "left_anti")


# --- fitting ----------------------------------------------------------------------------------


@dataclass
class Candidates:
    fitted: dict[str, PipelineModel]
    grid: DataFrame
    accuracies: DataFrame | None


def model_columns(train: DataFrame) -> DataFrame:
    """What fitting needs of an engineered table."""
    return train.select(ID, LABEL, *NUMERIC_FEATURES, *CATEGORICAL_FEATURES)


def fit_trees(train: DataFrame, classifier) -> PipelineModel:
    """A forest or boosted trees for an engineered labelled table."""
    return models.fit_tree_pipeline(_model_input(), classifier, model_columns(train))


def in_folds(train: DataFrame, columns: Sequence[str] | None = None):
    """An engineered labelled table in folds by a hash of ``columns``, all by default, for fitting trees."""
    train = model_columns(train)
    return models.folded(_model_input(), train, models.fold_of(FOLDS, FOLD_SEED, columns or train.columns), FOLDS)


def fit_candidates(spark: SparkSession, train: DataFrame, measure: bool = True) -> Candidates:
    """Fit forest, logistic regression and boosted trees, and tune a forest by 5-fold search.

    The candidates share one fitted encoding, and the trees one table of weighted rows. To
    ``measure`` their accuracy on ``train``, both are read again while they are at hand.
    """
    with in_folds(train) as split:
        encoding = split.encoding
        logistic = models.logistic_regression().fit(encode.linear_input(encoding, split.table, LABEL))
        measured = models.shared_encoding_accuracies(encoding, [("logistic_regression", logistic)], split.table).collect() if measure else []
        split.table.unpersist()
        with models.kept(encode.count_alike(encoding, split.alike, LABEL, "rows")) as counts, models.kept(models.weighted_rows(counts)) as rows:
            # Boosting is a long chain of short stages, which the search leaves room for.
            with ThreadPoolExecutor() as pool:
                fixed = {
                    "random_forest": pool.submit(models.fit_trees, encoding, models.random_forest(), rows),
                    "boosted_trees": pool.submit(models.fit_trees, encoding, models.boosted_trees(), rows),
                }
                tuned = models.search_forest(spark, split, rows, models.random_forest())
                trees = {name: fit.result() for name, fit in fixed.items()} | {"tuned_random_forest": tuned.best_model}
            if measure:
                classifiers = [(name, model.stages[-1]) for name, model in trees.items()]
                measured += models.shared_encoding_accuracies(encoding, classifiers, split.alike, counts=counts).collect()
    fitted = trees | {"logistic_regression": PipelineModel(stages=[*encoding.stages, logistic])}
    return Candidates(fitted, tuned.grid, spark.createDataFrame(measured, "model string, accuracy double") if measure else None)


def candidate_board(candidates: Candidates) -> DataFrame:
    """Training accuracy of every fitted candidate, with the kept one marked."""
    return models.rank_candidates(candidates.accuracies, dict(CANDIDATES))


def selected_name(board: DataFrame) -> str:
    return board.filter("selected").select("model").first()["model"]


def _scored_test(spark: SparkSession, tables_dir: str, fit: Callable[[DataFrame], PipelineModel]) -> DataFrame:
    tables = _tables(spark, tables_dir)
    return models.score(fit(tables.train), tables.test, [ID])


def fit_forest(train: DataFrame) -> PipelineModel:
    return fit_trees(train, models.random_forest())


def fit_logistic(train: DataFrame) -> PipelineModel:
    return _pipeline(models.logistic_regression()).fit(model_columns(train))


def random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forest fitted on the labelled passengers, scoring every unlabelled passenger."""
    return _scored_test(spark, tables_dir, fit_forest)


def logistic_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic regression fitted on the labelled passengers, scoring the unlabelled ones."""
    return _scored_test(spark, tables_dir, fit_logistic)


def boosted_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boosted trees fitted on the labelled passengers, scoring the unlabelled ones."""
    return _scored_test(spark, tables_dir, lambda train: fit_trees(train, models.boosted_trees()))


def batch_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every labelled passenger scored by the forest fitted on that same table."""
    train = _tables(spark, tables_dir).train
    return models.score(fit_forest(train), train, [ID, LABEL])


def accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training accuracy of the forest."""
    train = _tables(spark, tables_dir).train
    *encoding, forest = fit_forest(train).stages
    return models.shared_encoding_accuracies(PipelineModel(stages=encoding), [("random_forest", forest)], train)


def cross_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean held-out accuracy of each forest grid point over 5 folds; the best is marked."""
    tables = _tables(spark, tables_dir)
    forest = models.random_forest()
    return models.tune_forest(spark, _model_input(), forest, model_columns(tables.train)).grid


def select_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaderboard of the four candidates by training accuracy, the kept one marked."""
    tables = _tables(spark, tables_dir)
    candidates = fit_candidates(spark, tables.train)
    return candidate_board(candidates)


def fitted_selection(spark: SparkSession, tables: FeatureTables, keys: Sequence[str] = ()) -> tuple[DataFrame, DataFrame, PipelineModel]:
    """Fit the candidates, pick the kept one, and score the unlabelled table with it.

    Returns (predictions, leaderboard, kept model). Predictions have ``keys`` too.
    """
    candidates = fit_candidates(spark, tables.train)
    board = candidate_board(candidates).cache()
    chosen = candidates.fitted[selected_name(board)]
    scored = models.score(chosen, tables.test, [*keys, ID])
    return scored.select(*keys, ID, F.col("prediction").cast("int").alias(LABEL)), board, chosen


def prediction_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each unlabelled passenger's id and the kept model's predicted class (nothing written)."""
    return fitted_selection(spark, _tables(spark, tables_dir))[0]


PREDICTION_SCHEMA = "PassengerId bigint, Survived int"


def predict_passengers(train: DataFrame, test: DataFrame, out_dir: str, output_path: str | None = None, keys: Sequence[str] = ()) -> DataFrame:
    """The whole job on two passenger tables: features, four candidates, selection, predictions.

    ``test`` has no label, or only nulls. The fitted model, the leaderboard and the
    predictions with ``keys``, columns of ``test`` that tell its rows apart, are saved in
    ``out_dir``. PassengerId and prediction are also written as CSV with a header to
    ``output_path``, which is replaced whole; by default that is a new version in ``out_dir``.
    Returns the predictions as saved, one for each row of ``test``.
    """
    spark = train.sparkSession
    predictions, board, chosen = fitted_selection(spark, feature_tables(train, test, keys=keys), keys)
    publish(board, f"{out_dir}/leaderboard")
    chosen.write().overwrite().save(f"{out_dir}/model")
    saved = publish(predictions, f"{out_dir}/scored")
    write_csv(saved.select(ID, LABEL), output_path or new_version(f"{out_dir}/predictions"))
    return saved


def train_and_predict(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """``predict_passengers`` for the labelled and unlabelled table of a folder; returns the CSV as written."""
    out_dir = job_dir(spark, "train_and_predict", tables_dir)
    output_path = output_path or new_version(f"{out_dir}/predictions")
    predict_passengers(labelled_passengers(spark, tables_dir), unlabelled_passengers(spark, tables_dir), out_dir, output_path)
    return read_csv(spark, output_path, schema=_schema(spark, PREDICTION_SCHEMA))


LINE_KEYS = ["file_id", "line_no"]


def csv_to_predictions(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """From manifest files to predictions: one for each valid line of a file without labels.

    Lines are parsed and validated as in ``manifest_csv_ingest``; rejected ones go to its
    quarantine. Files whose header names Survived are what the models learn from. Without
    lines to predict the result is empty; without lines to learn from there is an error.
    """
    out_dir = job_dir(spark, "csv_to_predictions", tables_dir)
    passengers, _ = ingest_manifest(spark, tables_dir, out_dir)
    train, test = passengers.where(F.col(LABEL).isNotNull()), passengers.where(F.col(LABEL).isNull())
    if test.isEmpty():
        nothing = test.select(*LINE_KEYS, ID, LABEL)
        write_csv(nothing.select(ID, LABEL), output_path or new_version(f"{out_dir}/predictions"))
        return nothing
    if train.isEmpty():
        raise ValueError("no valid line of a labelled manifest file to learn from")
    return predict_passengers(train, test, out_dir, output_path, LINE_KEYS)


def _schema(spark: SparkSession, ddl: str):
    return spark.createDataFrame([], ddl).schema


# --- baselines and held-out comparison -------------------------------------------------------


def sex_rule() -> F.Column:
    """1 when Sex, stripped and ignoring case, is 'female'; else 0 (null gives 0)."""
    return F.when(F.lower(strip_space(F.col("Sex"))) == "female", F.lit(1)).otherwise(F.lit(0))


def sex_rule_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule predictions for the unlabelled table: female passengers survive."""
    return unlabelled_passengers(spark, tables_dir).select(ID, sex_rule().alias(LABEL))


def majority_label(df: DataFrame) -> int:
    """The more frequent label of ``df`` (0 on a tie or an empty table)."""
    row = df.agg(F.sum(F.when(F.col(LABEL) == 1, 1).otherwise(0)).alias("ones"), F.count(F.lit(1)).alias("n")).first()
    ones, n = row["ones"] or 0, row["n"] or 0
    return 1 if ones > n - ones else 0


def baseline_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of the majority-class rule and the sex rule on the labelled table (one pass)."""
    df = labelled_passengers(spark, tables_dir)
    counts = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(LABEL) == 1).alias("ones"),
        F.count_if(F.col(LABEL) == 0).alias("zeros"),
        F.count_if(sex_rule() == 1).alias("female"),
        F.count_if((sex_rule() == 1) & (F.col(LABEL) == 1)).alias("female_hits"),
        F.count_if((sex_rule() == 0) & (F.col(LABEL) == 0)).alias("other_hits"),
    )
    majority_is_one = F.col("ones") > F.col("n") - F.col("ones")

    def share(hits):
        return F.try_divide(hits.cast("double"), F.col("n").cast("double"))

    return counts.select(
        F.inline(
            F.array(
                F.struct(
                    F.lit("majority_class").alias("rule"),
                    F.when(majority_is_one, F.col("n")).otherwise(F.lit(0)).cast("bigint").alias("predicted_positive"),
                    share(F.when(majority_is_one, F.col("ones")).otherwise(F.col("zeros"))).alias("accuracy"),
                ),
                F.struct(
                    F.lit("sex_rule").alias("rule"),
                    F.col("female").cast("bigint").alias("predicted_positive"),
                    share(F.col("female_hits") + F.col("other_hits")).alias("accuracy"),
                ),
            )
        )
    )


HELD_OUT_FOLDS = 5


def held_out(id_col: str = ID) -> F.Column:
    """True for the fifth of passengers held out from fitting (all rows of an id together)."""
    return F.pmod(F.xxhash64(F.col(id_col)), F.lit(HELD_OUT_FOLDS)) == 0


@dataclass(frozen=True)
class HeldOut:
    """Engineered passengers that no model was fitted on, and the others' most common label."""

    features: DataFrame
    majority: int


def held_out_candidates(spark: SparkSession, tables_dir: str) -> tuple[dict[str, PipelineModel], HeldOut]:
    """The candidates, in order of priority, fitted without the held-out passengers."""
    raw = labelled_passengers(spark, tables_dir)
    fit_side = engineer_features(raw.filter(~held_out()))
    test_side = engineer_features(raw.filter(held_out()))
    fitted = fit_candidates(spark, fit_side, measure=False).fitted
    return {name: fitted[name] for name, _ in CANDIDATES}, HeldOut(test_side, majority_label(fit_side))


def holdout_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidates and simple rules compared on passengers held out from fitting."""
    fitted, unseen = held_out_candidates(spark, tables_dir)
    test_side, majority = unseen.features, unseen.majority
    encoding = PipelineModel(stages=fitted["random_forest"].stages[:-1])
    classifiers = [(name, model.stages[-1]) for name, model in fitted.items()]
    parts = [models.shared_encoding_accuracies(encoding, classifiers, test_side)]
    for name, rule in (("majority_class", F.lit(majority)), ("sex_rule", sex_rule())):
        hit = F.when(F.col(LABEL) == rule, F.lit(1.0)).otherwise(F.lit(0.0))
        parts.append(test_side.agg(F.lit(name).alias("model"), F.avg(hit).alias("accuracy")))
    board = parts[0]
    for part in parts[1:]:
        board = board.unionByName(part)
    return board.withColumn("held_out_rows", F.lit(test_side.count()).cast("bigint"))


# Reference SQL (DuckDB) for the exact modelling helpers.
SEX_RULE_SQL = r"""
SELECT PassengerId,
  CASE WHEN lower(regexp_replace(Sex, '^\s+|\s+$', '', 'g')) = 'female' THEN 1 ELSE 0 END AS Survived
FROM passenger_test
"""

RULE_ACCURACY_SQL = r"""
WITH r AS (
  SELECT Survived,
    CASE WHEN lower(regexp_replace(Sex, '^\s+|\s+$', '', 'g')) = 'female' THEN 1 ELSE 0 END AS sex_pred
  FROM passenger_train
), m AS (
  SELECT CASE WHEN SUM(CASE WHEN Survived = 1 THEN 1 ELSE 0 END) > COUNT(*) - SUM(CASE WHEN Survived = 1 THEN 1 ELSE 0 END)
    THEN 1 ELSE 0 END AS maj FROM r
)
SELECT 'majority_class' AS rule, CAST(SUM(maj) AS BIGINT) AS predicted_positive,
  AVG(CASE WHEN Survived = maj THEN 1.0 ELSE 0.0 END) AS accuracy FROM r, m
UNION ALL
SELECT 'sex_rule', CAST(SUM(sex_pred) AS BIGINT), AVG(CASE WHEN Survived = sex_pred THEN 1.0 ELSE 0.0 END) FROM r
"""


def slot_names(encoded_schema_field) -> list[str]:
    """Names of the feature-vector slots, from the assembler's column metadata."""
    attrs = encoded_schema_field.metadata.get("ml_attr", {}).get("attrs", {})
    slots = [a for group in attrs.values() for a in group]
    size = encoded_schema_field.metadata.get("ml_attr", {}).get("num_attrs", len(slots))
    names = [f"slot_{i}" for i in range(size)]
    for a in slots:
        names[a["idx"]] = _readable(a.get("name", names[a["idx"]]))
    return names


def _readable(slot: str) -> str:
    """``Sex_vec_=male`` -> ``Sex=male``; ``Age_filled_bin`` -> ``Age``."""
    for c in CATEGORICAL_FEATURES:
        marker = f"{encode.vector_col(c)}_{encode.CATEGORY_PREFIX}"
        if slot.startswith(marker):
            return f"{c}={slot[len(marker):]}"
    for c in NUMERIC_FEATURES:
        if slot in (encode.bin_col(encode.filled_col(c)), encode.bin_col(c)):
            return c
    return slot


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance of each model input slot in the forest fitted on the labelled table.

    One row per slot of the feature vector (five numbers, then one slot per category
    value), named after its column and value, with the forest's normalized importance and
    its rank (1 = most important).
    """
    train = _tables(spark, tables_dir).train
    fitted = fit_forest(train)
    forest = fitted.stages[-1]
    encoded = PipelineModel(stages=fitted.stages[:-1]).transform(train.limit(0))
    names = slot_names(encoded.schema[encode.BINNED])
    weights = forest.featureImportances.toArray().tolist()
    rows = [(name, float(weight)) for name, weight in zip(names, weights)]
    table = spark.createDataFrame(rows, "feature string, importance double")
    order = F.row_number().over(Window.orderBy(F.desc("importance"), F.asc("feature")))
    return table.withColumn("rank", order.cast("int"))


_TITLE_SQL = (
    "CASE regexp_extract(Name, '([A-Za-z]+)\\.', 1) WHEN 'Mr' THEN 'Mr' WHEN 'Miss' THEN 'Miss' "
    "WHEN 'Ms' THEN 'Miss' WHEN 'Mlle' THEN 'Miss' WHEN 'Mrs' THEN 'Mrs' WHEN 'Mme' THEN 'Mrs' "
    "WHEN 'Master' THEN 'Master' ELSE 'Other' END"
)


def _categories_sql(table: str) -> str:
    """The four engineered category columns of ``table`` (the port filled with its mode)."""
    return f"""
SELECT PassengerId, Sex,
  CASE WHEN Embarked IS NULL OR Embarked = '' THEN (
    SELECT Embarked FROM {table} GROUP BY Embarked ORDER BY COUNT(*) DESC, Embarked ASC NULLS LAST LIMIT 1
  ) ELSE Embarked END AS Embarked,
  {_TITLE_SQL} AS Title,
  COALESCE(substr(Cabin, 1, 1), 'U') AS CabinLetter
FROM {table}
"""


# Reference SQL (DuckDB): category indexes of the engineered labelled table.
CATEGORY_INDEX_SQL = f"""
WITH eng AS ({_categories_sql("passenger_train")}),
long AS (
  SELECT 'Sex' AS column_name, Sex AS value FROM eng
  UNION ALL SELECT 'Embarked', Embarked FROM eng
  UNION ALL SELECT 'Title', Title FROM eng
  UNION ALL SELECT 'CabinLetter', CabinLetter FROM eng
), counts AS (
  SELECT column_name, value, COUNT(*) AS frequency FROM long WHERE value IS NOT NULL GROUP BY 1, 2
)
SELECT column_name, value,
  CAST(row_number() OVER (PARTITION BY column_name ORDER BY frequency DESC, value) - 1 AS INTEGER) AS label_index,
  frequency
FROM counts
"""


def _one_hot_position_sql(column: str) -> str:
    k = f"(SELECT COUNT(*) FROM idx WHERE column_name = '{column}')"
    return f"COALESCE(i_{column}.label_index, {k}) AS p_{column}, {k} AS k_{column}"


def _one_hot_sql(column: str) -> str:
    return (
        f"list_transform(range(k_{column}), lambda x: CASE WHEN x = p_{column} "
        f"THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END) AS {column}_vec"
    )


def _one_hot_joins(column: str) -> str:
    return (
        f"LEFT JOIN (SELECT value, label_index FROM idx WHERE column_name = '{column}') i_{column} "
        f"ON t.{column} = i_{column}.value"
    )


# Reference SQL (DuckDB): one-hot arrays of the unlabelled passengers.
ONE_HOT_SQL = f"""
WITH idx AS ({CATEGORY_INDEX_SQL}), t AS ({_categories_sql("passenger_test")}),
positions AS (
  SELECT t.PassengerId, {", ".join(_one_hot_position_sql(c) for c in CATEGORICAL_FEATURES)}
  FROM t {" ".join(_one_hot_joins(c) for c in CATEGORICAL_FEATURES)}
)
SELECT PassengerId, {", ".join(_one_hot_sql(c) for c in CATEGORICAL_FEATURES)}
FROM positions
"""


def _category_pairs_sql(table: str) -> str:
    cats = _categories_sql(table)
    return " UNION ALL ".join(
        f"SELECT '{c}' AS feature, {c} AS value FROM ({cats})" for c in CATEGORICAL_FEATURES
    )


# Reference SQL (DuckDB): unlabelled category values the labelled table never shows.
CATEGORY_DRIFT_SQL = f"""
WITH seen AS (SELECT DISTINCT feature, value FROM ({_category_pairs_sql("passenger_train")}) WHERE value IS NOT NULL),
test AS (SELECT feature, value, COUNT(*) AS test_rows FROM ({_category_pairs_sql("passenger_test")}) GROUP BY 1, 2)
SELECT t.feature, t.value, t.test_rows FROM test t
WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.feature = t.feature AND s.value = t.value)
"""
