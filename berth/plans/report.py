"""The exploratory report: sizes, missing values, outcome rates and numeric summaries.

One long table, ``section, table_name, item, key_value, metric, value``, so that every
part of the report lands in one place and can be filtered or pivoted by its reader. Each
passenger table is read once for its size, missing values and numeric summaries (a single
aggregate), and the labelled table once more for the outcome rates (grouping sets).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from berth.functions import is_missing
from berth.operators.rates import stacked_outcome_rates
from berth.plans import passengers as p
from berth.sources import labelled_passengers, unlabelled_passengers

REPORT_SCHEMA = "section string, table_name string, item string, key_value string, metric string, value double"
SUMMARY_COLUMNS = ["Survived", "Pclass", "Age", "SibSp", "Parch", "Fare"]


def _entry(section: str, item: str | None, metric: str, value) -> F.Column:
    return F.struct(
        F.lit(section).alias("section"),
        F.lit(item).cast("string").alias("item"),
        F.lit(None).cast("string").alias("key_value"),
        F.lit(metric).alias("metric"),
        value.cast("double").alias("value"),
    )


def table_overview(df: DataFrame, table_name: str) -> DataFrame:
    """Size, per-column missing counts and shares, and numeric summaries in one pass."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    entries = [_entry("size", None, "row_count", F.col("rows"))]
    for i, field in enumerate(df.schema.fields):
        aggs.append(F.count_if(is_missing(F.col(field.name), field.dataType)).alias(f"miss_{i}"))
        share = F.try_divide(F.col(f"miss_{i}").cast("double"), F.col("rows").cast("double")) * 100.0
        entries += [
            _entry("missing", field.name, "missing", F.col(f"miss_{i}")),
            _entry("missing", field.name, "missing_pct", share),
        ]
    for c in [c for c in SUMMARY_COLUMNS if c in df.columns]:
        v = F.col(c).cast("double")
        if isinstance(df.schema[c].dataType, T.DoubleType):
            v = F.when(~F.isnan(F.col(c)), v)
        aggs += [F.min(v).alias(f"min_{c}"), F.max(v).alias(f"max_{c}"), F.avg(v).alias(f"mean_{c}"),
                 F.stddev_samp(v).alias(f"sd_{c}")]
        entries += [
            _entry("numeric_summary", c, "min_value", F.col(f"min_{c}")),
            _entry("numeric_summary", c, "max_value", F.col(f"max_{c}")),
            _entry("numeric_summary", c, "mean_value", F.col(f"mean_{c}")),
            _entry("numeric_summary", c, "stddev_value", F.col(f"sd_{c}")),
        ]
    return df.agg(*aggs).select(F.inline(F.array(*entries))).select(
        "section", F.lit(table_name).alias("table_name"), "item", "key_value", "metric", "value"
    )


def outcome_rates_long(df: DataFrame, table_name: str) -> DataFrame:
    """Outcome rates by class, sex, family size, port and title as report rows."""
    dims = {
        "Pclass": F.col("Pclass"),
        "Sex": F.col("Sex"),
        "FamilySize": p.family_size(),
        "Embarked": F.col("Embarked"),
        "Title": p.title(),
    }
    rates = stacked_outcome_rates(df, dims)
    metrics = F.array(
        *[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in ("total", "positives", "rate_pct")]
    )
    return rates.select(
        F.lit("outcome_rate").alias("section"),
        F.lit(table_name).alias("table_name"),
        F.col("dimension").alias("item"),
        "key_value",
        F.inline(metrics),
    )


def exploratory_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole exploratory report over the labelled and the unlabelled table."""
    train = labelled_passengers(spark, tables_dir)
    test = unlabelled_passengers(spark, tables_dir)
    return (
        table_overview(train, "passenger_train")
        .unionByName(table_overview(test, "passenger_test"))
        .unionByName(outcome_rates_long(train, "passenger_train"))
    )
