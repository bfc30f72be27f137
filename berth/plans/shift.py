"""How far the model inputs' distributions differ between the two passenger tables.

A model fitted on the labelled table can be trusted on the unlabelled one only as far as
their inputs look alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from berth.plans.passengers import CATEGORICAL_FEATURES, NUMERIC_FEATURES, cabin_letter, family_size, is_alone, title
from berth.sources import labelled_passengers, materialize, run_dir, unlabelled_passengers

# Ranges of distinct values whose running totals are formed side by side.
VALUE_RANGES = 200


def _value_counts(df: DataFrame) -> DataFrame:
    """How often each value of each model input occurs in either table, before any filling."""
    derived = df.withColumns({"FamilySize": family_size(), "IsAlone": is_alone(), "Title": title(), "CabinLetter": cabin_letter()})
    nothing = F.lit(None)
    values = [
        F.struct(F.lit(name).alias("feature"), F.col(name).cast("double").alias("number"), nothing.cast("string").alias("text"))
        for name in NUMERIC_FEATURES
    ] + [
        F.struct(F.lit(name).alias("feature"), nothing.cast("double").alias("number"), F.col(name).alias("text"))
        for name in CATEGORICAL_FEATURES
    ]
    stacked = derived.select("labelled", F.explode(F.array(*values)).alias("value")).select("labelled", "value.*")
    countable = F.col("feature").isin(CATEGORICAL_FEATURES) | (F.col("number").isNotNull() & ~F.isnan("number"))
    return stacked.where(countable).groupBy("feature", "number", "text").agg(
        F.count_if("labelled").alias("one"), F.count_if(~F.col("labelled")).alias("other")
    )


def _running_counts(numbers: DataFrame) -> DataFrame:
    """``one`` and ``other`` summed over all values up to each value, by ranges of values."""
    shares = [i / VALUE_RANGES for i in range(1, VALUE_RANGES)]
    cuts = numbers.groupBy("feature").agg(F.percentile_approx("number", shares).alias("cuts"))
    part = F.size(F.filter("cuts", lambda cut: cut < F.col("number")))
    ranged = numbers.join(F.broadcast(cuts), "feature").select("feature", "number", "one", "other", part.alias("part"))
    before = Window.partitionBy("feature").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("feature", "part").agg(F.sum("one").alias("one"), F.sum("other").alias("other")).select(
        "feature", "part", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("one", "other")]
    )
    within = Window.partitionBy("feature", "part").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    return ranged.join(starts, ["feature", "part"]).select(
        "feature", *[(F.sum(c).over(within) + F.col(f"{c}_before")).alias(c) for c in ("one", "other")]
    )


def feature_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per model input with its distance, 0 for equal distributions and 1 at most.

    Numbers: the largest difference between the tables' shares of values up to any value.
    Categories: half the summed differences between the shares of each value. Null when a
    table has no value to count.
    """
    rows = labelled_passengers(spark, tables_dir).withColumn("labelled", F.lit(True)).unionByName(
        unlabelled_passengers(spark, tables_dir).withColumn("labelled", F.lit(False)), allowMissingColumns=True
    )
    counts = materialize(_value_counts(rows), f"{run_dir(spark, 'feature_shift', tables_dir)}/value_counts")
    totals = counts.groupBy("feature").agg(F.sum("one").alias("all_one"), F.sum("other").alias("all_other"))
    is_number = F.col("feature").isin(NUMERIC_FEATURES)
    apart = F.abs(F.try_divide("one", "all_one") - F.try_divide("other", "all_other"))
    numbers = _running_counts(counts.where(is_number)).join(F.broadcast(totals), "feature")
    texts = counts.where(~is_number).join(F.broadcast(totals), "feature")
    distances = numbers.groupBy("feature").agg(F.max(apart).alias("distance")).unionByName(
        texts.groupBy("feature").agg((F.sum(apart) / 2).alias("distance"))
    )
    features = spark.createDataFrame([(name,) for name in NUMERIC_FEATURES + CATEGORICAL_FEATURES], "feature string")
    return features.join(distances, "feature", "left")


_INPUTS_SQL = """
  Pclass::DOUBLE AS Pclass, Age, Fare, (SibSp + Parch + 1)::DOUBLE AS FamilySize,
  CASE WHEN SibSp + Parch = 0 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS IsAlone, Sex, Embarked,
  CASE WHEN token = 'Mr' THEN 'Mr' WHEN token IN ('Miss', 'Ms', 'Mlle') THEN 'Miss'
    WHEN token IN ('Mrs', 'Mme') THEN 'Mrs' WHEN token = 'Master' THEN 'Master' ELSE 'Other' END AS Title,
  coalesce(substr(Cabin, 1, 1), 'U') AS CabinLetter
"""
# Reference SQL (DuckDB) for feature_shift.
FEATURE_SHIFT_SQL = f"""
WITH inputs AS (
  SELECT 1 AS side, {_INPUTS_SQL} FROM (SELECT *, regexp_extract(Name, '([A-Za-z]+)\\.', 1) AS token FROM passenger_train)
  UNION ALL
  SELECT 2, {_INPUTS_SQL} FROM (SELECT *, regexp_extract(Name, '([A-Za-z]+)\\.', 1) AS token FROM passenger_test)
), numbers AS (
  SELECT side, unnest(['Pclass', 'Age', 'Fare', 'FamilySize', 'IsAlone']) AS feature,
    unnest([Pclass, Age, Fare, FamilySize, IsAlone]) AS x FROM inputs
), texts AS (
  SELECT side, unnest(['Sex', 'Embarked', 'Title', 'CabinLetter']) AS feature,
    unnest([Sex, Embarked, Title, CabinLetter]) AS x FROM inputs
), running AS (
  SELECT DISTINCT feature, x,
    count(*) FILTER (side = 1) OVER upto / count(*) FILTER (side = 1) OVER everything AS one,
    count(*) FILTER (side = 2) OVER upto / count(*) FILTER (side = 2) OVER everything AS other
  FROM numbers WHERE x IS NOT NULL AND NOT isnan(x)
  WINDOW upto AS (PARTITION BY feature ORDER BY x), everything AS (PARTITION BY feature)
), shares AS (
  SELECT feature, x, count(*) FILTER (side = 1) / (SELECT count(*) FROM passenger_train) AS one,
    count(*) FILTER (side = 2) / (SELECT count(*) FROM passenger_test) AS other
  FROM texts GROUP BY feature, x
)
SELECT feature, max(abs(one - other)) AS distance FROM running GROUP BY feature
UNION ALL SELECT feature, sum(abs(one - other)) / 2 FROM shares GROUP BY feature
"""
