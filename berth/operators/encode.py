"""Category indexing, one-hot encoding and feature assembly.

Encoders are stock MLlib stages, so fitting is a distributed count per category column and
applying them is a per-row map with no shuffle. Indexes follow descending frequency, ties
by value; null and values unseen at fit time get index k, which the one-hot step turns into
an all-zero block of width k. Numbers are not scaled; a null number becomes NaN.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Bucketizer, Imputer, ImputerModel, OneHotEncoder, OneHotEncoderModel, SQLTransformer, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


def index_col(c: str) -> str:
    return f"{c}_idx"


def vector_col(c: str) -> str:
    return f"{c}_vec"


def filled_col(c: str) -> str:
    return f"{c}_filled"


def key_col(c: str) -> str:
    return f"{c}_key"


def bin_col(c: str) -> str:
    return f"{c}_bin"


#: The feature vector whose numbers are bin numbers.
BINNED = "binned_features"


# Marker put in front of every category value before indexing. MLlib names one-hot slots
# after the values and rejects an empty name, while '' is a legitimate category here; a
# common prefix keeps every value distinct, keeps their order, and leaves null as null.
CATEGORY_PREFIX = "="


def category_keys(columns: Sequence[str]) -> SQLTransformer:
    """Stage adding ``<c>_key``: the category value behind a fixed prefix (null stays null)."""
    keys = ", ".join(f"concat('{CATEGORY_PREFIX}', `{c}`) AS `{key_col(c)}`" for c in columns)
    return SQLTransformer(statement=f"SELECT *, {keys} FROM __THIS__")


def category_index(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``column_name, value, label_index, frequency`` for each category column.

    Each column's k non-null values get indexes 0 to k-1 by descending frequency, ties by
    value (code point order). Counting is one partial aggregate over all columns; the
    ranking window then sees one row per (column, value), a small, bounded set.
    """
    entries = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]
    )
    counts = (
        df.select(F.inline(entries))
        .filter(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("frequency"))
    )
    order = Window.partitionBy("column_name").orderBy(F.desc("frequency"), F.asc("value"))
    return counts.select(
        "column_name",
        "value",
        (F.row_number().over(order) - 1).cast("int").alias("label_index"),
        "frequency",
    )


def indexer(columns: Sequence[str]) -> StringIndexer:
    """One multi-column indexer over the ``category_keys`` columns: descending frequency,
    ties by value, unseen and null kept as index k."""
    return StringIndexer(
        inputCols=[key_col(c) for c in columns],
        outputCols=[index_col(c) for c in columns],
        handleInvalid="keep",
        stringOrderType="frequencyDesc",
    )


def encoder(columns: Sequence[str]) -> OneHotEncoder:
    """One-hot blocks of width k (the extra unseen slot is dropped, leaving zeros)."""
    return OneHotEncoder(
        inputCols=[index_col(c) for c in columns],
        outputCols=[vector_col(c) for c in columns],
        dropLast=True,
    )


def assembler(numeric: Sequence[str], categorical: Sequence[str], output: str = "features") -> VectorAssembler:
    """Numbers first, then the one-hot blocks, in order; null numbers become NaN."""
    return VectorAssembler(
        inputCols=list(numeric) + [vector_col(c) for c in categorical],
        outputCol=output,
        handleInvalid="keep",
    )


def encoding_pipeline(numeric: Sequence[str], categorical: Sequence[str]) -> Pipeline:
    """Indexer, one-hot encoder and assembler: the model input without a model."""
    return Pipeline(
        stages=[category_keys(categorical), indexer(categorical), encoder(categorical), assembler(numeric, categorical)]
    )


def model_input_pipeline(
    numeric: Sequence[str], categorical: Sequence[str], fill_missing: Sequence[str] = ()
) -> Pipeline:
    """The encoding a model sees: indexes, one-hot blocks and numbers in one vector.

    MLlib's classifiers refuse NaN features, so the numbers in ``fill_missing`` are filled
    with their training medians (fitted with the encoding, so scoring reuses the same
    values) before they are assembled.
    """
    stages = [category_keys(categorical), indexer(categorical), encoder(categorical)]
    inputs = list(numeric)
    if fill_missing:
        stages.append(
            Imputer(inputCols=list(fill_missing), outputCols=[filled_col(c) for c in fill_missing], strategy="median")
        )
        inputs = [filled_col(c) if c in fill_missing else c for c in numeric]
    stages.append(assembler(inputs, categorical))
    return Pipeline(stages=stages)


def model_pipeline(
    numeric: Sequence[str], categorical: Sequence[str], classifier, fill_missing: Sequence[str] = ()
) -> Pipeline:
    """``model_input_pipeline`` followed by ``classifier``."""
    stages = model_input_pipeline(numeric, categorical, fill_missing).getStages()
    return Pipeline(stages=[*stages, classifier])


def _steps(df: DataFrame, columns: Sequence[str], *keys: str) -> DataFrame:
    """How many ``rows`` of each column have about the same number, and their ``low`` and ``high``.

    Numbers are counted on a logarithmic scale in steps of a thousandth, so a bounded table
    comes back. Missing numbers are one more step, null; infinite ones are left out.
    """
    value = F.col("value")
    entries = F.array(*[F.struct(F.lit(i).alias("place"), F.col(c).cast("double").alias("value")) for i, c in enumerate(columns)])
    values = df.select(*keys, F.inline(entries)).where(F.coalesce(F.abs(value) != math.inf, F.lit(True)))
    step = F.when(~F.isnan(value), F.signum(value) * F.round(F.log1p(F.abs(value)) * 1000))
    return values.groupBy(*keys, "place", step.alias("step")).agg(F.count(F.lit(1)).alias("rows"), F.min(value).alias("low"), F.max(value).alias("high"))


def _edges(steps: pd.DataFrame, bins: int) -> list[float]:
    """The values between at most ``bins`` about equally full bins, from a column's sorted steps."""
    if steps.empty:
        return []
    upto = steps["rows"].cumsum().to_numpy()
    place = range(len(steps)) if len(steps) <= bins else -(-upto * bins // upto[-1])
    low, high = steps["low"].to_numpy(), steps["high"].to_numpy()
    return [float(high[i - 1] / 2 + low[i] / 2) for i in range(1, len(steps)) if place[i] != place[i - 1]]


def bin_edges(df: DataFrame, columns: Sequence[str], bins: int = 32) -> dict[str, list[float]]:
    """The values between the bins of each column: at most ``bins`` bins, about equally full.

    The same values give the same edges, however they are stored. With at most ``bins``
    different steps, each is a bin of its own.
    """
    steps = _steps(df, columns).toPandas().dropna(subset="step").sort_values("low")
    return {c: _edges(steps[steps["place"] == i], bins) for i, c in enumerate(columns)}


def _buckets(edges: dict[str, list[float]]) -> Bucketizer:
    """Stage adding ``<c>_bucket``: the bin of each number, with one more for missing ones."""
    return Bucketizer(
        splitsArray=[[-math.inf, *(between or [0.0]), math.inf] for between in edges.values()],
        inputCols=list(edges),
        outputCols=[f"{c}_bucket" for c in edges],
        handleInvalid="keep",
    )


def with_bins(encoding: PipelineModel, df: DataFrame, bins: int = 32) -> PipelineModel:
    """``encoding`` with one more vector, ``BINNED``, that has bin numbers for its numbers.

    Trees only tell bins apart, so for them nothing is lost, and many rows become equal.
    """
    encoded = encoding.transform(df)
    numbers = [c for c in encoding.stages[-1].getInputCols() if isinstance(encoded.schema[c].dataType, NumericType)]
    return _add_bins(encoding, bin_edges(encoded, numbers, bins))


def _add_bins(encoding: PipelineModel, edges: dict[str, list[float]]) -> PipelineModel:
    # As plain integers the bins keep their order; MLlib would take buckets for categories.
    plain = ", ".join(f"CAST(`{c}_bucket` AS int) AS `{bin_col(c)}`" for c in edges)
    ordered = SQLTransformer(statement=f"SELECT *, {plain} FROM __THIS__")
    inputs = encoding.stages[-1].getInputCols()
    assembled = VectorAssembler(inputCols=[bin_col(c) if c in edges else c for c in inputs], outputCol=BINNED)
    return PipelineModel(stages=[*encoding.stages, _buckets(edges), ordered, assembled])


def fit_folds(encoding: Pipeline, df: DataFrame, label: str, fold: str | None = None, folds: int = 0, bins: int = 32) -> tuple[list[PipelineModel], DataFrame]:
    """``encoding``, from ``model_input_pipeline``, with bins, fitted for each fold and for all rows.

    Returns the encodings fitted without fold 0, 1 and so on, the one fitted on all rows last,
    and a table that stands for ``df`` wherever only these encodings' bins matter: ``label``,
    ``fold``, features, and how many ``rows`` have them. Two counts over ``df`` serve all
    fits, as the counts of several folds add up, and one more pass their medians.
    """
    stages = encoding.getStages()
    categories = [c.removesuffix(key_col("")) for stage in stages if isinstance(stage, StringIndexer) for c in stage.getInputCols()]
    filled = {new: c for stage in stages if isinstance(stage, Imputer) for c, new in zip(stage.getInputCols(), stage.getOutputCols())}
    assembled = [c for c in stages[-1].getInputCols() if c not in map(vector_col, categories)]
    numbers = [filled.get(c, c) for c in assembled]
    keys = [label] if fold is None else [label, fold]
    df = df.select(*keys, *numbers, *categories)
    steps = _steps(df, numbers, *keys[1:]).toPandas()
    kinds = df.groupBy(*keys[1:], *categories).agg(F.count(F.lit(1)).alias("rows")).toPandas()
    imputer = next((stage for stage in stages if isinstance(stage, Imputer)), None)
    missing = [c for place, c in enumerate(numbers) if steps.loc[steps["place"] == place, "step"].isna().any()]
    medians = _fold_medians(imputer, df, fold, folds, missing) if imputer else [{}] * (folds + 1)
    fitted, every = [], {c: set() for c in numbers}
    for left_out, values in zip([*range(folds), None], medians):
        fit_steps, fit_kinds = (counts if left_out is None else counts[counts[fold] != left_out] for counts in (steps, kinds))
        # The median of a single row is its value.
        fills = imputer and imputer.fit(df.sparkSession.range(1).select(*[F.lit(value).alias(c) for c, value in values.items()]))
        edges = {}
        for place, (c, number) in enumerate(zip(assembled, numbers)):
            own = fit_steps[fit_steps["place"] == place]
            missing = own.loc[own["step"].isna(), "rows"].sum()
            own = own.groupby("step").agg({"rows": "sum", "low": "min", "high": "max"}).sort_values("low")
            if c in filled and missing:
                place_filled = own["low"].searchsorted(values[number], side="right") - 1
                own.iloc[place_filled, 0] += missing
            edges[c] = _edges(own, bins)
            every[number].update(edges[c])
        fitted.append(_add_bins(_fit_counted(stages, df, fit_kinds, categories, fills), edges))
    buckets = _buckets({c: sorted(edges) for c, edges in every.items()})
    alike = buckets.transform(df).groupBy(*keys, *categories, *buckets.getOutputCols())
    return fitted, alike.agg(*[F.min(c).alias(c) for c in numbers], F.count(F.lit(1)).alias("rows")).drop(*buckets.getOutputCols())


def _fold_medians(imputer: Imputer, df: DataFrame, fold: str | None, folds: int, missing: Sequence[str]) -> list[dict[str, float]]:
    """The medians that ``imputer`` finds without fold 0, 1 and so on, and in all rows, from one pass.

    Only columns with ``missing`` numbers need medians of their own for each fold.
    """
    columns = imputer.getInputCols()
    own = {(left_out, c): f"{c} without {left_out}" for left_out in range(folds) for c in columns if c in missing}
    every = df.select(*columns, *[F.when(F.col(fold) != left_out, F.col(c)).alias(name) for (left_out, c), name in own.items()])
    fitted = imputer.copy({imputer.inputCols: every.columns, imputer.outputCols: [filled_col(c) for c in every.columns]}).fit(every)
    found = fitted.surrogateDF.first()
    return [{c: found[own.get((left_out, c), c)] for c in columns} for left_out in [*range(folds), None]]


def _fit_counted(stages: Sequence, df: DataFrame, kinds: pd.DataFrame, categories: Sequence[str], fills: ImputerModel | None) -> PipelineModel:
    """The stages of ``model_input_pipeline``, fitted on counted categories, with the medians in ``fills``."""
    fitted = []
    for stage in stages:
        if isinstance(stage, StringIndexer):
            for c in categories:
                found = sorted(kinds.groupby(c)["rows"].sum().items(), key=lambda entry: (-entry[1], entry[0]))
                labels = [f"{CATEGORY_PREFIX}{value}" for value, _ in found]
                fitted.append(StringIndexerModel.from_labels(labels, key_col(c), index_col(c), stage.getHandleInvalid()))
            continue
        if isinstance(stage, OneHotEncoder):
            stage = stage.fit(PipelineModel(stages=fitted).transform(df))  # the sizes are in the schema
        elif isinstance(stage, Imputer):
            stage = fills
        fitted.append(stage)
    return PipelineModel(stages=fitted)


def alike_stages(encoding: PipelineModel) -> tuple[PipelineModel, list[str], PipelineModel]:
    """An ``encoding`` from ``with_bins`` in two parts, and the columns between them.

    The first part adds category indexes and bins, all that trees tell rows apart by; the
    second makes them into the ``BINNED`` vector.
    """
    vectors = [stage for stage in encoding.stages if isinstance(stage, (OneHotEncoderModel, VectorAssembler))]
    numbers = [stage for stage in encoding.stages if stage not in vectors]
    bins = [c for c in vectors[-1].getInputCols() if c not in vectors[0].getOutputCols()]
    return PipelineModel(stages=numbers), [*vectors[0].getInputCols(), *bins], PipelineModel(stages=[vectors[0], vectors[-1]])


def count_alike(encoding: PipelineModel, df: DataFrame, label: str, rows: str | None = None) -> DataFrame:
    """``label``, the ``BINNED`` features and how many ``rows`` of ``df`` have both.

    ``encoding`` comes from ``with_bins``. Rows are counted by their bins and category
    indexes, and only one row of each combination is made into a vector. Where each row of
    ``df`` stands for several, ``rows`` is the column that has their number.
    """
    numbers, keys, vectors = alike_stages(encoding)
    count = F.count(F.lit(1)) if rows is None else F.sum(rows)
    counts = numbers.transform(df).groupBy(label, *keys).agg(count.alias("rows"))
    return vectors.transform(counts).select(label, BINNED, "rows")


def linear_input(encoding: PipelineModel, df: DataFrame, *keep: str) -> DataFrame:
    """``keep`` and the ``features`` that ``encoding`` makes, each row's in a single expression.

    The stages build a vector for each category column and copy all of them into another. On
    large tables that takes longer than fitting a linear model on the result.
    """
    labels = {}
    for stage in encoding.stages:
        if isinstance(stage, StringIndexerModel):
            keys = stage.getInputCols() if stage.isSet("inputCols") else [stage.getInputCol()]
            labels.update(zip([key.removesuffix(key_col("")) for key in keys], stage.labelsArray))
    values = {vector_col(c): [F.col(c) == label.removeprefix(CATEGORY_PREFIX) for label in found] for c, found in labels.items()}
    slots = []
    for c in next(stage for stage in encoding.stages if isinstance(stage, VectorAssembler)).getInputCols():
        if c in values:
            slots += [F.coalesce(value, F.lit(False)).cast("double") for value in values[c]]
        else:
            slots.append(F.coalesce(F.col(c).cast("double"), F.lit(math.nan)))
    fills = PipelineModel(stages=[stage for stage in encoding.stages if isinstance(stage, ImputerModel)])
    return fills.transform(df).select(*keep, array_to_vector(F.array(*slots)).alias("features"))


def feature_array(features: str = "features") -> F.Column:
    return vector_to_array(F.col(features))


def one_hot_pipeline(categorical: Sequence[str]) -> Pipeline:
    """Indexer and one-hot encoder only."""
    return Pipeline(stages=[category_keys(categorical), indexer(categorical), encoder(categorical)])


def one_hot_arrays(model: PipelineModel, df: DataFrame, categorical: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Apply a fitted encoding and return ``keep`` plus one array per category column."""
    out = model.transform(df)
    return out.select(*keep, *[vector_to_array(F.col(vector_col(c))).alias(vector_col(c)) for c in categorical])
